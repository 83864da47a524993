"""Transaction analysis and key change resolution for the change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, max_by, min_by

from rowtide.operators.envelopes import TABLE_NAME_COLUMNS
from rowtide.operators.graph import connected_components, resolve_chains
from rowtide.operators.ordered import as_of_join
from rowtide.operators.skew import salted_join
from rowtide.plans.replication import row_log
from rowtide.workspace import materialize


def summarize(log: DataFrame) -> DataFrame:
    """Return the log position range, commit time and size of each transaction."""
    changes = log.select(
        "txn_id", "log_pos", "committed_at", "op", *TABLE_NAME_COLUMNS, "id"
    ).distinct()
    per_table = changes.groupBy("txn_id", *TABLE_NAME_COLUMNS).agg(
        expr("min(log_pos) AS first_pos"),
        expr("max(log_pos) AS last_pos"),
        expr("max(committed_at) AS committed_at"),
        expr("count_if(op = 'c') AS inserts"),
        expr("count_if(op = 'u') AS updates"),
        expr("count_if(op = 'd') AS deletes"),
        expr("count(DISTINCT id) AS keys_touched"),
    )
    return per_table.groupBy("txn_id").agg(
        expr("min(first_pos) AS first_pos"),
        expr("max(last_pos) AS last_pos"),
        expr("max(committed_at) AS committed_at"),
        *[F.sum(name).alias(name) for name in ("inserts", "updates", "deletes")],
        expr("count(*) AS tables_touched"),
        expr("sum(keys_touched) AS keys_touched"),
    )


def find_bulk_transactions(log: DataFrame, min_rows: int) -> DataFrame:
    """Return the ``txn_id`` of each transaction with at least ``min_rows`` distinct log rows."""
    sizes = log.groupBy("txn_id").agg(count_distinct("log_pos").alias("size"))
    return sizes.filter(col("size") >= min_rows).select("txn_id")


def build_compensating_changes(log: DataFrame, txn_ids: DataFrame) -> DataFrame:
    """Build the changes that roll back each transaction in ``txn_ids``, one per row with a net change.

    ``undo_op`` is ``c``, ``u`` or ``d``, and the values are the row's pre-transaction state. Where
    ``changed_since`` is true, applying the change would also overwrite a later one.
    """
    row_key = [*TABLE_NAME_COLUMNS, "id"]
    transitions = row_log.to_key_transitions(log)
    net_changes = materialize(
        salted_join(transitions, txn_ids, ["txn_id"], ["log_pos"], "left_semi")
        .groupBy("txn_id", *row_key)
        .agg(
            min_by("found", "log_pos").alias("found"),
            max_by("left_behind", "log_pos").alias("left_behind"),
            F.max("log_pos").alias("last_pos"),
        )
        .filter("found IS DISTINCT FROM left_behind")
    )
    latest_positions = transitions.groupBy(*row_key).agg(
        F.max("log_pos").alias("newest_pos")
    )
    return salted_join(
        net_changes, latest_positions, row_key, spread_by=["txn_id"]
    ).selectExpr(
        "txn_id",
        *row_key,
        "if(found IS NULL, 'd', if(left_behind IS NULL, 'c', 'u')) AS undo_op",
        "found.*",
        "newest_pos > last_pos AS changed_since",
    )


def resolve_key_changes(log: DataFrame) -> DataFrame:
    """Resolve each key-changing update to its ``final_id`` and the number of ``hops`` to reach it."""
    key_changes = log.filter("op = 'u' AND old_id <> id")
    deduplicated = materialize(
        key_changes.select("log_pos", *TABLE_NAME_COLUMNS, "old_id", "id").distinct()
    )
    with_next_change = as_of_join(
        deduplicated,
        deduplicated.selectExpr(*TABLE_NAME_COLUMNS, "old_id AS id", "log_pos"),
        [*TABLE_NAME_COLUMNS, "id"],
        row_time="log_pos",
        event_time="log_pos",
        tie_break="log_pos",
        forward=True,
        strict=True,
    )
    links = with_next_change.select(
        *deduplicated.columns, col("match.log_pos").alias("next_pos")
    )
    return resolve_chains(links, "log_pos", "next_pos", "id").selectExpr(
        "log_pos", *TABLE_NAME_COLUMNS, "old_id", "final_value AS final_id", "hops"
    )


def find_conflict_groups(log: DataFrame) -> DataFrame:
    """Group each day's transactions so that no two groups modify the same row.

    Transactions that modify a row on the same day are each linked to their minimum ``txn_id``, which
    gives the same connected components as linking every pair. A group's id is its minimum ``txn_id``.
    """
    txns = materialize(
        log.groupBy("txn_id").agg(expr("date(max(committed_at)) AS commit_date"))
    )
    size = log.count()
    conflict_key = ["commit_date", *TABLE_NAME_COLUMNS, "id"]
    writes = salted_join(
        row_log.to_key_transitions(log),
        txns,
        ["txn_id"],
        spread_by=["log_pos"],
        size=size,
    )
    writes = materialize(writes.select(*conflict_key, "txn_id"))
    min_txn_ids = writes.groupBy(*conflict_key).agg(F.min("txn_id").alias("first"))
    links = salted_join(
        writes, min_txn_ids, conflict_key, spread_by=["txn_id"], size=size
    )
    edges = (
        links.filter("txn_id <> first")
        .selectExpr("txn_id AS a", "first AS b")
        .distinct()
    )

    members = materialize(connected_components(edges))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    assignments = salted_join(members, groups, ["component"], spread_by=["node"])
    return txns.join(
        assignments.withColumnRenamed("node", "txn_id"), "txn_id", "left"
    ).selectExpr(
        "txn_id",
        "commit_date",
        "coalesce(group_id, txn_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
