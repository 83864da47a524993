"""Audits for column changes, lost change events and replica drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    explode,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.types import TimestampNTZType

from rowtide.functions import times
from rowtide.operators.envelopes import TABLE_NAME_COLUMNS, cdc_screen
from rowtide.operators.merge import (
    ACTION,
    SEQ,
    UPSERT,
    compare_tables,
    changes_to_actions,
)
from rowtide.operators.ordered import last_before, with_running_aggregates
from rowtide.plans.replication import row_log
from rowtide.plans.replication.consumer import offset_order, source_order
from rowtide.schemas import AD_FIELDS, AD_KEY


def column_changes(log_df: DataFrame) -> DataFrame:
    """Return one row per column changed by an update, with the old and new values as strings."""

    def diff_column(
        name: str, old: Column, new: Column, is_timestamp: bool = False
    ) -> Column:
        to_string = (
            times.clock_text if is_timestamp else lambda value: value.cast("string")
        )
        values = lit(name), to_string(old), to_string(new)
        return when(~equal_null(old, new), array(*values))

    diffs = [diff_column("id", coalesce("old_id", "id"), col("id"))]
    for field in log_df.schema["after_row"].dataType:
        old, new = col(f"before_row.{field.name}"), col(f"after_row.{field.name}")
        diffs.append(
            diff_column(
                field.name, old, new, isinstance(field.dataType, TimestampNTZType)
            )
        )
    updates_df = log_df.filter(
        "op = 'u' AND before_row IS NOT NULL AND after_row IS NOT NULL"
    )
    # Deduplicate last, so that unchanged columns are filtered out before the shuffle.
    return (
        updates_df.withColumn("change", explode(array(*diffs)))
        .filter("change IS NOT NULL")
        .selectExpr(
            "log_pos",
            "change[0] AS column_name",
            *TABLE_NAME_COLUMNS,
            "id",
            "committed_at",
            "change[1] AS old_value",
            "change[2] AS new_value",
        )
        .distinct()
    )


def find_before_image_mismatches(log_df: DataFrame) -> DataFrame:
    """Find log rows whose before image differs from the last logged state of their key.

    The ``problem`` is ``unexpected_row``, ``missing_row`` or ``stale_image``. Each means that a
    change between ``previous_pos`` and this row was lost.
    """
    transitions_df = row_log.to_key_transitions(log_df).drop("txn_id")
    scans = {"previous": last_before(struct("log_pos", "left_behind"))}
    lagged_df = with_running_aggregates(
        transitions_df.distinct(),
        [*TABLE_NAME_COLUMNS, "id"],
        ["log_pos"],
        scans,
        like=transitions_df,
    )
    return lagged_df.filter(
        "starts AND previous IS NOT NULL AND found IS DISTINCT FROM previous.left_behind"
    ).selectExpr(
        "log_pos",
        *TABLE_NAME_COLUMNS,
        "id AS checked_id",
        "previous.log_pos AS previous_pos",
        """CASE WHEN found IS NULL THEN 'unexpected_row'
                WHEN previous.left_behind IS NULL THEN 'missing_row'
                ELSE 'stale_image' END AS problem""",
    )


def find_out_of_order_changes(records_df: DataFrame) -> DataFrame:
    """Find ids whose last change in offset order is older than their last in source order.

    Offsets are only ordered within a partition, so redelivered messages, a key change or a message
    without a key can leave a stale row in a replica. Returns the change ``applied`` last and the
    ``newest`` one by source position. Messages without a source position are never flagged.
    """
    accepted_df = cdc_screen(records_df, AD_FIELDS, AD_KEY).filter(
        "verdict = 'accepted'"
    )
    changes_df = accepted_df.select(
        "op",
        "id",
        "before_id",
        offset_order().alias("place"),
        source_order().alias("pos"),
    )
    return (
        changes_to_actions(changes_df, AD_KEY, "place")
        .groupBy("id")
        .agg(
            F.max(struct(SEQ, "pos")).alias("applied"),
            F.max(struct("pos", SEQ)).alias("newest"),
        )
        .filter("applied.pos < newest.pos")
        .selectExpr(
            "id",
            f"applied.{SEQ}.partition_no AS applied_partition",
            f"applied.{SEQ}.msg_offset AS applied_offset",
            "applied.pos AS applied_pos",
            f"newest.{SEQ}.partition_no AS newest_partition",
            f"newest.{SEQ}.msg_offset AS newest_offset",
            "newest.pos AS newest_pos",
        )
    )


def literal_drift(snapshot_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Find ids that exist in only one of a table's literal and mirrored replicas.

    A ``ghost`` row exists only in the literal replica, which never deletes. A ``missing`` row was
    only written by updates, which the literal replica doesn't treat as upserts. Whichever replica
    has the row holds the last upserted image, so one aggregation covers both cases.
    """
    flagged_df = log_df.withColumn("inserts", col("op") == "c")
    actions_df = row_log.to_actions(flagged_df, ["price", "seller"], keep=["inserts"])
    events_df = actions_df.selectExpr(
        "id", "price", "seller", SEQ, f"{ACTION} = '{UPSERT}' AS sets", "inserts"
    )
    initial_df = snapshot_df.selectExpr(
        "id", "price", "seller", "true AS sets", "true AS inserts"
    )
    return (
        events_df.unionByName(initial_df, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            expr(f"max_by(sets, struct({SEQ})) AS in_mirror"),
            expr("bool_or(sets AND inserts) AS in_literal"),
            expr(
                f"max_by(struct(price, seller), struct({SEQ})) FILTER (WHERE sets) AS last"
            ),
        )
        .filter("in_mirror <> in_literal")
        .selectExpr("id", "if(in_literal, 'ghost', 'missing') AS drift", "last.*")
    )


def reconcile_ranges(
    source_df: DataFrame, replica_df: DataFrame, width: int = 100
) -> DataFrame:
    """Count source, replica, missing, extra and differing rows per range of ``width`` ids."""
    return (
        compare_tables(replica_df, source_df, AD_KEY)
        .groupBy(expr(f"id - pmod(id, {width:d}) AS range_start"))
        .agg(
            expr("count(after) AS source_rows"),
            expr("count(before) AS replica_rows"),
            expr("count_if(op = 'c') AS missing_rows"),
            expr("count_if(op = 'd') AS extra_rows"),
            expr("count_if(op = 'u') AS different_rows"),
        )
    )
