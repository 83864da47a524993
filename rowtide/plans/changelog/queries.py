"""History, audit and monitoring jobs that run on a directory of marketplace tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rowtide.plans.changelog import (
    audit,
    history,
    live_totals,
    monitoring,
    transactions,
)
from rowtide.plans.replication import row_log
from rowtide.schemas import AD_FIELDS, AD_KEY
from rowtide.sources import dataset
from rowtide.sources.tables import KeyedTable, Table
from rowtide.workspace import get_job_folder

RESTORE_POINT = datetime(2026, 3, 12, 12)


def _read_dump_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ad table's dump and the change log filtered to that table."""
    log = dataset.table(spark, data_dir, "ad_binlog")
    return dataset.table(spark, data_dir, "ads"), row_log.filter_by_table(log)


def _read_topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    names = ("change_topic", "listing_topic")
    return {name: dataset.table(spark, data_dir, name) for name in names}


def ad_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history table with every version of each ad and its validity interval.

    This supports point-in-time lookups, whereas the replica stores only the current state.
    """
    table = Table(spark, get_job_folder(spark, "history"))
    table.replace(history.build_version_history(*_read_dump_and_log(spark, data_dir)))
    return table.read()


def restore_ads_to_time(
    spark: SparkSession, data_dir: str, point: datetime = RESTORE_POINT
) -> DataFrame:
    """Restore the ad table to a point in time.

    Use this to recover from a bad write. Transactions are applied atomically, so no partial
    transaction is restored.
    """
    dump, log = dataset.tables(spark, data_dir, "ads", "ad_binlog")
    table = KeyedTable(spark, get_job_folder(spark, "restored"), AD_KEY)
    table.replace(history.restore_to_point_in_time(dump, log, point))
    return table.read()


def daily_live_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and total value of live ads at the end of each day.

    The totals are derived from the dump and change log, so no daily snapshots are needed.
    """
    dump, log = dataset.tables(spark, data_dir, "ads", "ad_binlog")
    return history.compute_daily_totals(dump, log)


def listings_with_ad_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing to its ad's price and seller as of the listing time.

    Joining to the current table would attribute later prices and sellers to old listings.
    """
    listings = dataset.table(spark, data_dir, "listing_events")
    return history.join_ads_as_of(listings, *_read_dump_and_log(spark, data_dir))


def ad_price_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ad's price changes per day.

    This shows how sellers reprice and which ads are repriced automatically.
    """
    return history.compute_daily_price_ohlc(dataset.table(spark, data_dir, "ad_binlog"))


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns changed by each update, with their old and new values.

    Auditors can look up a single field without comparing full row images.
    """
    return audit.column_changes(dataset.table(spark, data_dir, "ad_binlog"))


def broken_change_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log rows whose before image indicates that an earlier change was lost.

    A lost change raises no error. It is only detectable from the row's next before image.
    """
    return audit.find_before_image_mismatches(
        dataset.table(spark, data_dir, "ad_binlog")
    )


def overtaken_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads whose last change on the topic is not their latest change at the source.

    A consumer that applies changes in offset order has stale state for these ads, so they must be resent.
    """
    return audit.find_out_of_order_changes(
        dataset.table(spark, data_dir, "change_topic")
    )


def literal_mode_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extra or missing ads in a replica maintained in literal mode.

    This measures the impact of switching the replica to mirror mode.
    """
    return audit.literal_drift(*_read_dump_and_log(spark, data_dir))


def reconcile_replica_ranges(
    spark: SparkSession, data_dir: str, width: int = 100
) -> DataFrame:
    """Reconcile the replica against the dump in ranges of ``width`` ids.

    Only the ranges that differ need to be copied again.
    """
    source, replica = dataset.tables(spark, data_dir, "ads", "ad_replica")
    return audit.reconcile_ranges(source, replica, width)


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log position range and size of each transaction.

    This identifies bulk transactions, which a consumer must have the capacity to apply at once.
    """
    return transactions.summarize(dataset.table(spark, data_dir, "ad_binlog"))


def undo_bulk_transactions(
    spark: SparkSession, data_dir: str, min_rows: int = 20
) -> DataFrame:
    """Build compensating changes for each bulk transaction, flagging rows modified since.

    An accidental mass update can then be rolled back without restoring the whole table. A bulk
    transaction has at least ``min_rows`` log rows.
    """
    log = dataset.table(spark, data_dir, "ad_binlog")
    return transactions.build_compensating_changes(
        log, transactions.find_bulk_transactions(log, min_rows)
    )


def resolve_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each former id to its final id.

    Use the mapping to update other tables that still reference an old id.
    """
    return transactions.resolve_key_changes(dataset.table(spark, data_dir, "ad_binlog"))


def transaction_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each day's transactions into groups that can be replayed in parallel.

    No two groups on the same day modify the same row, so order matters only within a group.
    """
    return transactions.find_conflict_groups(
        dataset.table(spark, data_dir, "ad_binlog")
    )


def resent_change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered change messages.

    CDC delivery is at-least-once. This shows how many duplicates a restart produces and their delay.
    """
    return monitoring.find_duplicate_messages(
        dataset.table(spark, data_dir, "change_topic")
    )


def capture_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly lag between source commit and arrival on the topic.

    This lag bounds replica freshness, and an increase suggests that capture is overloaded.
    """
    return monitoring.compute_capture_lag(
        dataset.table(spark, data_dir, "change_topic")
    )


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag.

    Records and bytes are counted because offsets have gaps, so subtracting them overstates the lag.
    """
    offsets = dataset.table(spark, data_dir, "consumer_offsets")
    return monitoring.compute_consumer_lag(offsets, _read_topics(spark, data_dir))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume, peak hourly load and idle time of each partition of both topics.

    This shows when a topic needs more partitions and which partitions have stopped receiving records.
    """
    return monitoring.compute_partition_load(_read_topics(spark, data_dir))


def rejection_rates_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly count and share of change messages rejected for each reason.

    Invalid messages don't stop replication, so this is the metric to alert on.
    """
    return monitoring.compute_rejection_rates(
        dataset.table(spark, data_dir, "change_topic")
    )


def capture_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which logged tables are captured and which capture list entries are unmatched.

    Names must match exactly, so a misspelt entry silently leaves a table uncaptured.
    """
    return monitoring.compute_capture_coverage(
        *dataset.tables(spark, data_dir, "ad_binlog", "capture_list")
    )


def change_log_silences(
    spark: SparkSession, data_dir: str, longer_than: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find gaps between a database's commits that exceed ``longer_than``.

    On a busy database, these indicate an outage or a missing log segment.
    """
    return monitoring.find_commit_gaps(
        dataset.table(spark, data_dir, "ad_binlog"), longer_than
    )


def change_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and value types in the change messages and when each was seen.

    This shows when the source schema changed and which fields the replica does not store.
    """
    return monitoring.detect_schema_drift(
        dataset.table(spark, data_dir, "change_topic"), AD_FIELDS
    )


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct changed keys for each table.

    Merge cost scales with the number of changed keys rather than the number of changes.
    """
    return monitoring.estimate_changed_keys(dataset.table(spark, data_dir, "ad_binlog"))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find keys that account for approximately ``share`` or more of the log.

    All messages for a key go to the same partition, so these keys determine partition skew.
    """
    return monitoring.find_hot_keys(dataset.table(spark, data_dir, "ad_binlog"), share)


def stream_seller_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each seller's live ad count and value from the change log stream.

    The totals are up to date after every batch, including when ads are deleted or change seller.
    """
    ad_state = KeyedTable(
        spark, get_job_folder(spark, "holdings"), AD_KEY, live_totals.AD_STATE_SCHEMA
    )
    ad_state.start_from(dataset.path(data_dir, "ads"))
    totals = KeyedTable(
        spark,
        get_job_folder(spark, "totals"),
        ["seller"],
        live_totals.SELLER_TOTALS_SCHEMA,
    )
    log = row_log.filter_by_table(dataset.stream(spark, data_dir, "ad_binlog"))
    live_totals.maintain_seller_totals(
        log, ad_state, totals, get_job_folder(spark, "checkpoint")
    )
    return totals.read()


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly change counts for each table from the change log stream.

    The counts feed a dashboard, so redelivered log rows must not be double-counted.
    """
    path = get_job_folder(spark, "counts")
    counts = KeyedTable(
        spark, path, live_totals.HOUR_KEY, live_totals.CHANGE_COUNTS_SCHEMA
    )
    log = dataset.stream(spark, data_dir, "ad_binlog")
    live_totals.maintain_change_counts(log, counts, get_job_folder(spark, "checkpoint"))
    return counts.read()
