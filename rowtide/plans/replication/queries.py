"""Replication jobs that run on a directory of marketplace tables.

Targets and checkpoints are written to job folders. The input tables are never modified.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from rowtide.operators import envelopes
from rowtide.operators.merge import Mode
from rowtide.operators.nested import flatten_struct
from rowtide.plans.replication import capture, replicas, row_log, topic_upkeep
from rowtide.plans.replication.consumer import (
    ConsumerGroup,
    open_offsets_table,
    replicate_topic,
)
from rowtide.plans.replication.widening import WideningConsumer
from rowtide.schemas import AD_SCHEMA, AD_FIELDS, AD_KEY, AD_VALUE_COLUMNS
from rowtide.sources import dataset
from rowtide.sources.tables import Batch, KeyedTable, Table
from rowtide.sources.topics import POSITION_COLUMNS, Topic, scan_topic, write_topic
from rowtide.workspace import get_job_folder, new_run_folder_path

ADS_TOPIC = "mysql.market.ads"
LOAD_TIME = datetime(2026, 3, 9)

_PUBLISHED_IMAGE_SCHEMA = (
    "struct<id bigint, title string, description string, price int, seller string, "
    "created_at string>"
)
_PUBLISHED_PAYLOAD_SCHEMA = f"struct<op string, before {_PUBLISHED_IMAGE_SCHEMA}, after {_PUBLISHED_IMAGE_SCHEMA}, source struct<pos bigint>>"


def _read_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_log.filter_by_table(dataset.table(spark, data_dir, "ad_binlog"))


def _read_change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.table(spark, data_dir, "change_topic")


def _create_replica(
    spark: SparkSession, data_dir: str, start: str, schema: str = AD_SCHEMA
) -> KeyedTable:
    table = KeyedTable(spark, get_job_folder(spark, "replica"), AD_KEY, schema)
    return table.start_from(dataset.path(data_dir, start))


def _create_quarantine_table(spark: SparkSession) -> Table:
    return Table(spark, get_job_folder(spark, "quarantine"))


def _decode_records(records: DataFrame) -> DataFrame:
    """Add ``key_id`` and the payload fields to records written by this library."""
    return records.selectExpr(
        "*",
        "bigint(get_json_object(string(msg_key), '$.payload.id')) AS key_id",
        f"inline(array(from_json(string(msg_value), 'payload {_PUBLISHED_PAYLOAD_SCHEMA}').payload))",
    )


def _replicate(
    spark: SparkSession, data_dir: str, mode: Mode, group: ConsumerGroup | None = None
) -> DataFrame:
    target = _create_replica(spark, data_dir, "ad_replica")
    topic = dataset.topic(data_dir, "change_topic")
    checkpoint = get_job_folder(spark, "checkpoint")
    replicate_topic(
        spark, topic, target, _create_quarantine_table(spark), checkpoint, mode, group
    )
    return target.read()


def replicate_changes_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change topic's inserts, updates, deletes and snapshot rows, and return the replica.

    This is the main replication job. Invalid messages are quarantined with a rejection reason, so
    one bad record never stops replication.
    """
    return _replicate(spark, data_dir, Mode.MIRROR)


def replicate_changes_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change topic using only its after images, and return the replica.

    This emulates a consumer that runs one statement per message, so a team can migrate without its
    table changing. Updates never insert. Snapshot rows are ignored, as are deletes without an after
    image.
    """
    return _replicate(spark, data_dir, Mode.LITERAL)


def replicate_from_committed_offsets(
    spark: SparkSession, data_dir: str, group_name: str = "replica_writer"
) -> DataFrame:
    """Resume the change topic from a consumer group's committed offsets and return the replica.

    Taking over from the group needs no new snapshot. Offsets are committed after each merge, so
    they are never ahead of the table.
    """
    offsets = open_offsets_table(spark, get_job_folder(spark, "offsets"))
    offsets.start_from(dataset.path(data_dir, "consumer_offsets"))
    group = ConsumerGroup(offsets, group_name, "change_topic")
    return _replicate(spark, data_dir, Mode.MIRROR, group)


def replicate_with_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the change topic with schema evolution and return the replica.

    Each new source field becomes a column, so a schema change needs no redeployment and loses no
    data.
    """
    target = _create_replica(spark, data_dir, "ad_replica")
    topic = dataset.topic(data_dir, "change_topic")
    checkpoint = get_job_folder(spark, "checkpoint")
    WideningConsumer(target, _create_quarantine_table(spark)).run(
        spark, topic, checkpoint
    )
    return target.read()


def publish_binlog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the captured tables' binlog changes to their topics and return the messages.

    This is the producer side of replication: every distinct log row becomes one JSON envelope with
    full row images, keyed by id to keep each row's changes in order.
    """
    broker = Topic(get_job_folder(spark, "topics"))
    capture.publish_log(
        dataset.stream(spark, data_dir, "ad_binlog"),
        dataset.table(spark, data_dir, "capture_list"),
        broker,
        get_job_folder(spark, "checkpoint"),
    )
    return _decode_records(scan_topic(spark, broker)).selectExpr(
        "source.pos AS log_pos",
        "topic",
        "key_id",
        "op",
        "before.id AS before_id",
        "before.price AS before_price",
        *[f"after.{name} AS after_{name}" for name in AD_FIELDS],
    )


def snapshot_table_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ad table's dump to its topic and return the snapshot messages.

    The log only covers changes made after capture starts, so consumers need the snapshot to load
    existing rows.
    """
    topic = Topic(new_run_folder_path(spark, "topics"), ADS_TOPIC)
    capture.publish_snapshot(dataset.table(spark, data_dir, "ads"), topic)
    value_columns = [f"after.{name}" for name in AD_VALUE_COLUMNS]
    return _decode_records(scan_topic(spark, topic)).select(
        "after.id", "topic", "key_id", "op", *value_columns
    )


def capture_and_replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ad table's snapshot and log to a topic and build a new replica from it.

    The producer and consumer run from one entry point but share only the topic, and each resumes
    from its own checkpoint.
    """
    target = KeyedTable(spark, get_job_folder(spark, "replica"), AD_KEY, AD_SCHEMA)
    capture.capture_and_replicate(
        dataset.table(spark, data_dir, "ads"),
        dataset.stream(spark, data_dir, "ad_binlog"),
        Topic(get_job_folder(spark, "topics"), ADS_TOPIC),
        target,
        _create_quarantine_table(spark),
        get_job_folder(spark, "checkpoint"),
    )
    return target.read()


def replicate_captured_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the log to the replicas of all captured tables and return their rows.

    The log is read once for any number of tables, and all replicas reflect the same point in time.
    """
    capture_list = dataset.table(spark, data_dir, "capture_list")
    replica_set = replicas.ReplicaSet(spark, get_job_folder(spark, "replicas"))
    replica_set.start_from(
        {row_log.ADS_TABLE: dataset.table(spark, data_dir, "ads")}, capture_list
    )
    log = dataset.stream(spark, data_dir, "ad_binlog")
    replica_set.follow(log, capture_list, get_job_folder(spark, "checkpoint"))
    return replica_set.read()


def soft_delete_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the ad table with soft deletes, flagging deleted ads and keeping their last values.

    Reports that refer to past ads keep working after the source has deleted them.
    """
    target = _create_replica(spark, data_dir, "ads", replicas.SOFT_DELETE_SCHEMA)
    log = row_log.filter_by_table(dataset.stream(spark, data_dir, "ad_binlog"))
    replicas.replicate_with_soft_deletes(
        log, target, get_job_folder(spark, "checkpoint")
    )
    return replicas.read_with_soft_deletes(target)


def screen_change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each change message and return ``accepted`` or its rejection reason.

    Rejected records are quarantined with their original bytes for inspection and repair.
    """
    return topic_upkeep.validate_records(
        _read_change_messages(spark, data_dir), _create_quarantine_table(spark)
    )


def unwrap_change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap the change topic's CDC envelopes into a typed table.

    Analysts can then query the changes without knowing the envelope format. An invalid value
    becomes null and its row is kept.
    """
    changes = envelopes.cdc_unwrap(
        _read_change_messages(spark, data_dir), AD_FIELDS, AD_KEY
    )
    return changes.select(*POSITION_COLUMNS, "op", "before_id", *AD_FIELDS)


def diff_tables_to_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes needed to sync the replica with the dump.

    This is a fallback for when the log has expired, but it cannot recover intermediate states.
    """
    changes = envelopes.cdc_capture(
        *dataset.tables(spark, data_dir, "ad_replica", "ads"), AD_KEY
    )
    return flatten_struct(flatten_struct(changes, "before"), "after").drop(
        "before_id", "after_id"
    )


def resync_replica_over_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resync the replica with the dump through its change topic and return the replica.

    This corrects drift through the normal replication path: only differing rows are published, and
    the consumer remains the table's only writer.
    """
    target = _create_replica(spark, data_dir, "ad_replica")
    topic = Topic(get_job_folder(spark, "topics"), ADS_TOPIC)
    capture.publish_differences(
        target.read(), dataset.table(spark, data_dir, "ads"), topic
    )
    replicate_topic(
        spark,
        topic,
        target,
        _create_quarantine_table(spark),
        get_job_folder(spark, "checkpoint"),
    )
    return target.read()


def upsert_dump_into_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dump and return the replica with each row's outcome.

    This refreshes a replica in bulk without deleting rows that are missing from the dump.
    """
    target = _create_replica(spark, data_dir, "ad_replica")
    return replicas.upsert_dump(target, dataset.table(spark, data_dir, "ads"))


def update_existing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each row's latest logged update and return the replica with that update's position.

    Use this for a replica that holds a fixed subset of ads and must not receive inserts.
    """
    target = _create_replica(spark, data_dir, "ad_replica")
    replicas.apply_updates(target, _read_ad_log(spark, data_dir))
    return target.read(seq_as="applied_pos")


def purge_deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove rows whose latest log entry is a delete and return the replica.

    This cleans up stale rows left by a consumer that ignores deletes.
    """
    target = _create_replica(spark, data_dir, "ad_replica")
    replicas.purge_deleted(target, _read_ad_log(spark, data_dir))
    return target.read()


def bootstrap_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a current replica from the dump and log, with the position of each row's last upsert.

    Merging the backlog in one batch is much faster than replaying it. The commit records the log
    position from which streaming can resume.
    """
    target = _create_replica(spark, data_dir, "ads")
    replicas.apply_log_batch(target, _read_ad_log(spark, data_dir))
    return target.read(seq_as="last_pos")


def merge_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit and return the net action per ad that brings the dump up to date with the log.

    The target gets one write per changed key, however often it changed, in one atomic commit.
    """
    target = _create_replica(spark, data_dir, "ads")
    return replicas.merge_net_changes(target, _read_ad_log(spark, data_dir))


def merge_keeping_target_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into an ad table that has its own listing metrics and return the table.

    Rows are updated in place, so target-only columns are preserved until their row is deleted.
    """
    target = KeyedTable(spark, get_job_folder(spark, "replica"), AD_KEY)
    if not target.latest().number:
        ads, listings = dataset.tables(spark, data_dir, "ads", "listing_events")
        aggregations = [
            count("*").alias("listings"),
            F.max("arrived_at").alias("last_listed_at"),
        ]
        listing_metrics = listings.groupBy("id").agg(*aggregations)
        target.replace(ads.join(listing_metrics, "id", "left").fillna({"listings": 0}))
    replicas.apply_log_batch(target, _read_ad_log(spark, data_dir))
    return target.read()


def conform_replica_to_source(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Conform the replica's rows to the source's constraints and return them with any violations.

    Run this before restoring the source from the replica, whose schema is more permissive.
    """
    source, rejected_table = (
        Table(spark, get_job_folder(spark, name)) for name in ("source", "refused")
    )
    replicas.restore_source_from_replica(
        dataset.table(spark, data_dir, "ad_replica"), source, rejected_table, load_time
    )
    return source.read().unionByName(rejected_table.read(), allowMissingColumns=True)


def compact_change_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a compacted copy of the change topic with the latest record of each non-deleted key.

    A new consumer then reads one record per ad instead of the whole history.
    """
    compacted = Table(spark, get_job_folder(spark, "compacted"))
    compacted.replace(
        topic_upkeep.compact(dataset.table(spark, data_dir, "change_topic"))
    )
    return compacted.read()


def widen_change_topic(
    spark: SparkSession, data_dir: str, partitions: int = 24
) -> DataFrame:
    """Copy the change topic into more partitions and return its records with old and new positions.

    More partitions allow more consumers. Copying, unlike adding partitions in place, keeps each
    key's messages in one partition and in order.
    """
    target_topic = Topic(new_run_folder_path(spark, "topics"), ADS_TOPIC, partitions)
    topic_upkeep.copy_to(dataset.table(spark, data_dir, "change_topic"), target_topic)
    return scan_topic(spark, target_topic).selectExpr(
        "old_partition AS partition_no",
        "old_offset AS msg_offset",
        "msg_key",
        "msg_value",
        "partition_no AS new_partition",
        "msg_offset AS new_offset",
    )


def continue_change_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the ad table's log to a copy of the change topic and return the appended records.

    This lets a new producer take over without knowing the topic's partitions or the previous
    producer's partitioner, while preserving per-key ordering.
    """
    topic = Topic(get_job_folder(spark, "topics"), ADS_TOPIC)
    original_records = _read_change_messages(spark, data_dir)
    seed_records = original_records.selectExpr(
        "*", "msg_offset AS position", "bigint(NULL) AS log_pos"
    )
    write_topic(seed_records, topic, Batch("former producer", 0))
    is_appended = isnotnull("log_pos")
    already_appended = scan_topic(spark, topic).filter(is_appended)
    last_log_pos, appended_count = already_appended.agg(
        F.max("log_pos"), count("*")
    ).first()
    log = _read_ad_log(spark, data_dir)
    unpublished_log = (
        log if last_log_pos is None else log.filter(col("log_pos") > last_log_pos)
    )
    messages = capture.encode_log_messages(unpublished_log).select(
        "msg_key", "msg_value", "position", "log_pos"
    )
    appended_count += topic_upkeep.publish_to_existing_topic(messages, topic)
    appended = scan_topic(spark, topic).filter(is_appended)
    # Sample keys from the undecoded records so that each value is parsed only once.
    enriched = topic_upkeep.with_previous_partition(
        _decode_records(appended),
        original_records,
        "msg_offset",
        appended_count,
        appended,
    )
    return enriched.selectExpr(
        "source.pos AS log_pos", "key_id", "op", "former_partition", *POSITION_COLUMNS
    )


def repair_quarantined_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the recoverable rejected messages and flag those superseded by a later record.

    A price like ``"12.50"`` or a timestamp in an alternative format can be converted unambiguously.
    Repaired messages that are not superseded are published to a retry topic.
    """
    retry_topic = Topic(new_run_folder_path(spark, "topics"), f"{ADS_TOPIC}.retry")
    return topic_upkeep.repair(_read_change_messages(spark, data_dir), retry_topic)
