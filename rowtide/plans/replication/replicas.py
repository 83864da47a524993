"""Update keyed replica tables from dumps and from the row log."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    url_encode,
    when,
)

from rowtide.operators import merge
from rowtide.operators.constraints import conform_to_table
from rowtide.operators.envelopes import TABLE_NAME_COLUMNS, cdc_route
from rowtide.operators.merge import ACTION, DELETE, SEQ, UPDATE, UPSERT, as_actions
from rowtide.operators.skew import salted_join
from rowtide.plans.replication import row_log
from rowtide.schemas import AD_SCHEMA, AD_KEY, AD_VALUE_COLUMNS, get_source_ad_rules
from rowtide.sources.tables import Batch, KeyedTable, MergeTarget, Table, hash_bucket
from rowtide.streaming.runner import run_batches
from rowtide.workspace import cached, materialize

SOFT_DELETE_SCHEMA = f"{AD_SCHEMA}, set_pos bigint, deleted_at timestamp_ntz"


def upsert_dump(target: KeyedTable, dump: DataFrame) -> DataFrame:
    """Upsert a dump's rows and return the new table with each row's ``outcome``.

    The outcome is ``inserted``, ``updated``, ``unchanged``, or ``kept`` if the key is not in the
    dump. A dump touches most rows, so the table is fully rewritten and loses its sequence values.
    """
    outcome = "decode(op, 'c', 'inserted', 'u', 'updated', 'd', 'kept', 'unchanged') AS outcome"
    merged = materialize(
        merge.compare_tables(target.read(), dump, target.keys)
        .withColumn("after", coalesce("after", "before"))
        .selectExpr(*target.keys, "after.*", outcome)
    )
    target.replace(merged.drop("outcome"))
    return merged


def apply_updates(target: MergeTarget, log: DataFrame) -> None:
    """Apply the latest logged update to each existing target row, without inserting new rows."""
    updates = log.filter("op = 'u' AND after_row IS NOT NULL").select(
        "id", "after_row.*", "log_pos"
    )
    target.merge(as_actions(updates, UPDATE, col("log_pos")).drop("log_pos"))


def purge_deleted(target: MergeTarget, log: DataFrame) -> None:
    """Remove the rows whose latest log entry is a delete."""
    latest_entries = merge.latest_per_key(
        log.select("id", "op", "log_pos"), AD_KEY, "log_pos"
    )
    deletes = as_actions(latest_entries.filter("op = 'd'"), DELETE, col("log_pos"))
    target.merge(deletes.drop("op", "log_pos"))


def apply_log_batch(target: KeyedTable, log: DataFrame) -> None:
    """Apply a range of log entries in one batch.

    The commit's ``log_pos`` note records the highest log position applied to the table.
    """
    committed_pos = lit(target.latest().notes.get("log_pos"))
    max_log_pos = log.agg(greatest(F.max("log_pos"), committed_pos)).first()[0]
    target.merge(row_log.to_actions(log), notes={"log_pos": max_log_pos})


def merge_net_changes(
    target: MergeTarget, log: DataFrame, writer: str = "log"
) -> DataFrame:
    """Reduce a log batch to one net action per key and commit the actions atomically.

    Keys with no net change are skipped. Returns the changed keys with their ``net_action``
    (``insert``, ``update`` or ``delete``), ``last_pos`` and final values. The batch is identified
    by its highest log position, and a batch that is already committed produces no actions.
    """
    (max_log_pos,) = log.agg(F.max("log_pos")).first()
    batch_id = Batch(writer, max_log_pos or 0)
    if target.includes(batch_id):
        log = log.limit(0)
    row_image = struct(*AD_VALUE_COLUMNS)
    compacted = merge.compact_actions(row_log.to_actions(log), AD_KEY)
    final_states = compacted.withColumn(
        "after", when(col(ACTION) == UPSERT, row_image)
    ).drop(*AD_VALUE_COLUMNS)
    net_changes = materialize(
        final_states.join(
            target.read().select("id", row_image.alias("before")), "id", "left"
        )
        .filter("before IS DISTINCT FROM after")
        .selectExpr(
            "id",
            """CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete'
                    ELSE 'update' END AS net_action""",
            f"{SEQ} AS last_pos",
            "after.*",
        )
    )
    action = expr(f"if(net_action = 'delete', '{DELETE}', '{UPSERT}')")
    actions = as_actions(net_changes, action, col("last_pos")).drop(
        "net_action", "last_pos"
    )
    target.merge(actions, batch_id)
    return net_changes


def restore_source_from_replica(
    replica: DataFrame, source: Table, rejected_table: Table, load_time: datetime
) -> None:
    """Overwrite ``source`` with the replica rows that satisfy its stricter constraints.

    The remaining rows are written to ``rejected_table``.
    """
    valid_rows, invalid_rows = conform_to_table(replica, get_source_ad_rules(load_time))
    rejected_table.replace(invalid_rows)
    source.replace(valid_rows)


class ReplicaSet:
    """Replicas of all captured tables, stored as one keyed table with a partition per replica.

    Each batch is one job and one commit however many tables it touches, so all replicas reflect
    the same log position.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"db_name string, table_name string, {AD_SCHEMA}, replica string"
        keys = ["replica", *TABLE_NAME_COLUMNS, *AD_KEY]
        self._table = KeyedTable(spark, path, keys, schema, partition_by=["replica"])

    @staticmethod
    def _folder(db_name: Column, table_name: Column) -> Column:
        return url_encode(concat_ws(".", db_name, table_name))

    def _filed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("replica", self._folder(*map(col, TABLE_NAME_COLUMNS)))

    def start_from(
        self, dumps: Mapping[tuple[str, str], DataFrame], capture_list: DataFrame
    ) -> None:
        """Initialize a new set from the dumps of captured tables. Other replicas start empty."""
        tagged_dumps = [
            dump.select(
                lit(db_name).alias("db_name"), lit(table_name).alias("table_name"), "*"
            )
            for (db_name, table_name), dump in dumps.items()
        ]
        if tagged_dumps and not self._table.latest().number:
            captured_rows = cdc_route(
                reduce(DataFrame.unionByName, tagged_dumps), capture_list
            )
            self._table.replace(self._filed(captured_rows.drop("topic")))

    def follow(
        self,
        log: DataFrame,
        capture_list: DataFrame,
        checkpoint: str,
        interval: timedelta | None = None,
    ) -> None:
        """Stream each captured table's changes from the log into that table's replica."""
        actions = row_log.to_actions(
            cdc_route(log, capture_list), keep=TABLE_NAME_COLUMNS
        )
        run_batches(self._filed(actions), self._table.merge, checkpoint, interval)

    def read(self, table: tuple[str, str] | None = None) -> DataFrame:
        """Read all replicas, or only the replica of ``table`` using partition pruning."""
        df = self._table.read()
        if table:
            partition_filter = col("replica") == self._folder(*map(lit, table))
            df = row_log.filter_by_table(df.filter(partition_filter), table)
        return df.select(*TABLE_NAME_COLUMNS, *AD_KEY, *AD_VALUE_COLUMNS)


def _get_latest_versions(actions: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Return the latest upserted or stored values, if any, for each id in ``actions``."""
    version = struct("set_pos", *AD_VALUE_COLUMNS)
    return (
        actions.withColumn("set_pos", when(col(ACTION) == UPSERT, col(SEQ)))
        .groupBy("id")
        .agg(max_by(version, "set_pos").alias("logged"))
        .join(stored_rows.select("id", version.alias("stored")), "id", "left")
        .select("id", greatest("logged", "stored").alias("latest"))
        .filter("latest IS NOT NULL")
        .select("id", "latest.*")
    )


def _with_deleted_at(versions: DataFrame, deletes: DataFrame) -> DataFrame:
    """Add ``deleted_at``, the commit time of the first delete after each version."""
    deletion_times = (
        salted_join(
            deletes, versions.select("id", "set_pos"), AD_KEY, ["removed_pos"], "inner"
        )
        .filter("set_pos IS NULL OR removed_pos > set_pos")
        .groupBy("id")
        .agg(min_by("committed_at", "removed_pos").alias("deleted_at"))
    )
    return versions.join(deletion_times, "id", "left")


def replicate_with_soft_deletes(
    log: DataFrame,
    target: KeyedTable,
    checkpoint: str,
    interval: timedelta | None = None,
) -> None:
    """Stream one table's log into a replica where a delete only sets ``deleted_at``.

    The target uses ``SOFT_DELETE_SCHEMA``. ``deleted_at`` is the time of the first delete after the
    row's latest upsert. Out-of-order batches can change which delete that is, so the id, log
    position and commit time of every delete are kept as state.
    """
    spark = log.sparkSession
    keys = ["id", "removed_pos"]
    delete_history = KeyedTable(
        spark, f"{checkpoint}/removals", keys, bucket=hash_bucket(spark, AD_KEY)
    )

    def process_batch(actions: DataFrame, batch_id: Batch) -> None:
        deletes = actions.filter(col(ACTION) == DELETE)
        history_rows = deletes.selectExpr("id", f"{SEQ} AS removed_pos", "committed_at")
        delete_history.merge(as_actions(history_rows, UPSERT, lit(0)), batch_id)
        with cached(
            _get_latest_versions(actions, target.read_for(actions))
        ) as versions:
            upserts = _with_deleted_at(versions, delete_history.read_for(versions))
            target.merge(
                as_actions(upserts, UPSERT, lit(target.latest().number)), batch_id
            )

    run_batches(
        row_log.to_actions(log, keep=["committed_at"]),
        process_batch,
        checkpoint,
        interval,
    )


def read_with_soft_deletes(target: KeyedTable) -> DataFrame:
    """Return all rows of a soft-delete replica, with ``is_deleted`` and ``deleted_at``."""
    is_deleted = isnotnull("deleted_at").alias("is_deleted")
    return target.read().select(*AD_KEY, *AD_VALUE_COLUMNS, is_deleted, "deleted_at")
