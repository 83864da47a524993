"""Publish database snapshots and row changes to CDC topics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter

from rowtide.functions import times
from rowtide.operators.envelopes import cdc_capture, cdc_encode, cdc_route, cdc_snapshot
from rowtide.plans.replication import row_log
from rowtide.plans.replication.consumer import ChangeConsumer, source_order
from rowtide.schemas import AD_KEY
from rowtide.sources.storage import Folder
from rowtide.sources.tables import AppendTarget, Batch, MergeTarget, Table
from rowtide.sources.topics import Producer, Topic, scan_topic, write_topic
from rowtide.streaming.runner import batch_sink, run_checkpointed, run_chained


def _publish_unordered(
    envelopes: DataFrame, topic: Topic, table: tuple[str, str], batch: Batch | None
) -> None:
    """Publish envelopes that have no log position. Keys are unique, so order doesn't matter."""
    source = {"db": lit(table[0]), "table": lit(table[1]), "snapshot": lit("true")}
    messages = cdc_encode(envelopes, AD_KEY, source).select(
        "msg_key", "msg_value", monotonically_increasing_id().alias("position")
    )
    write_topic(messages, topic, batch, ordered=False)


def publish_snapshot(
    rows: DataFrame, topic: Topic, table: tuple[str, str] = row_log.ADS_TABLE
) -> None:
    """Publish every row of a table as a snapshot message. Idempotent for file-based topics."""
    batch = Batch(f"snapshot of {topic.name}", 0)
    _publish_unordered(cdc_snapshot(rows, AD_KEY), topic, table, batch)


def publish_differences(
    replica: DataFrame,
    dump: DataFrame,
    topic: Topic,
    table: tuple[str, str] = row_log.ADS_TABLE,
    batch: Batch | None = None,
) -> None:
    """Publish the changes needed to reconcile a drifted replica with a dump.

    These changes have no log position, so the consumer must order them by offset.
    """
    _publish_unordered(cdc_capture(replica, dump, AD_KEY), topic, table, batch)


def encode_log_messages(log: DataFrame) -> DataFrame:
    """Deduplicate the log and add ``msg_key``, ``msg_value`` and ``position`` to each row.

    Rows with the same log position are duplicates. The output is range-partitioned by position.
    """
    source = {
        "db": col("db_name"),
        "table": col("table_name"),
        "pos": col("log_pos"),
        "ts_ms": times.epoch_millis(col("committed_at")),
    }
    deduplicated = log.repartitionByRange("log_pos").dropDuplicates(["log_pos"])
    encoded = cdc_encode(row_log.to_envelopes(deduplicated), AD_KEY, source)
    return encoded.withColumn("position", col("log_pos"))


def _unpublished(rows: DataFrame, lowest: int, broker: Topic) -> DataFrame:
    """Return the log rows, starting at position ``lowest``, not yet in their file-based topic."""
    # A record's offset is never below its log position, so this filter prunes older files.
    recent = scan_topic(rows.sparkSession, Topic(broker.location)).filter(
        f"msg_offset >= {lowest}"
    )
    position = (
        "try_cast(get_json_object(string(msg_value), '$.payload.source.pos') AS bigint)"
    )
    published = recent.selectExpr("topic", f"{position} AS log_pos")
    return rows.join(published, ["topic", "log_pos"], "left_anti")


def _build_log_writer(
    routed: DataFrame, broker: Topic, checkpoint: str, interval: timedelta | None
) -> DataStreamWriter:
    """Build a writer that publishes each distinct row of a log stream to its ``topic``.

    The only state is a high-water mark of published log positions, and batches normally start above
    it. If one doesn't, due to duplicate or out-of-order rows, it is deduplicated against the
    file-based topic. On Kafka, where delivery is at-least-once anyway, such rows are republished.
    """
    spark = routed.sparkSession
    producer = Producer(spark, broker)
    progress = Table(spark, f"{checkpoint}/published")

    def publish_batch(rows: DataFrame, batch: Batch) -> None:
        lowest, highest = rows.agg(F.min("log_pos"), F.max("log_pos")).first()
        if lowest is None:
            return
        high_water_mark = progress.latest().notes.get("log_pos", lowest - 1)
        if lowest <= high_water_mark and not broker.on_kafka:
            rows = _unpublished(rows, lowest, broker)
            (lowest,) = rows.agg(F.min("log_pos")).first()
        if lowest is not None:
            messages = encode_log_messages(rows).select(
                "topic", "msg_key", "msg_value", "position"
            )
            producer.send(messages, batch, lowest=lowest)
        progress.note({"log_pos": max(highest, high_water_mark)})

    return batch_sink(routed.drop("txn_id"), publish_batch, interval)


def publish_log(
    log: DataFrame,
    capture_list: DataFrame,
    broker: Topic,
    checkpoint: str,
    prefix: str = "mysql",
    interval: timedelta | None = None,
) -> None:
    """Publish the log rows of each table in ``capture_list`` to the topic ``prefix.db.table``.

    Messages with the same key are written to the same partition, in log order.
    """
    writer = _build_log_writer(
        cdc_route(log, capture_list, prefix), broker, checkpoint, interval
    )
    run_checkpointed(log.sparkSession, writer, checkpoint)


def capture_and_replicate(
    dump: DataFrame,
    log: DataFrame,
    topic: Topic,
    target: MergeTarget,
    quarantine: AppendTarget,
    checkpoint: str,
    table: tuple[str, str] = row_log.ADS_TABLE,
    interval: timedelta | None = None,
) -> None:
    """Publish a table's dump and then its log stream, and build a replica from the topic alone.

    The consumer orders changes by source log position, because a key change affects two
    partitions and offsets aren't comparable across partitions.
    """
    spark = dump.sparkSession
    progress = Folder(spark, checkpoint)
    if not progress.exists("snapshot.done"):
        publish_snapshot(dump, topic, table)
        progress.create_text("snapshot.done", topic.name)

    changes = row_log.make_self_contained(row_log.filter_by_table(log, table))
    routed = changes.withColumn("topic", lit(topic.name))
    consumer = ChangeConsumer(target, quarantine, order=source_order)
    stages = {
        "capture": _build_log_writer(routed, topic, checkpoint, interval),
        "consumer": consumer.sink(spark, topic, interval=interval),
    }
    run_chained(spark, stages, checkpoint, live=interval is not None)
