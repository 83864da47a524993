"""Message topics backed by Kafka or a Parquet folder.

With either backend, a record has ``partition_no``, ``msg_offset``, ``msg_key``, ``msg_value`` and
``broker_time``. Kafka requires the Spark Kafka connector on the classpath.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from rowtide.functions import times
from rowtide.session import get_core_count
from rowtide.sources.files import stream_parquet
from rowtide.sources.tables import Batch, Table

KAFKA_SCHEME = "kafka://"
FOLDER_PARTITIONS = 8
POSITION_COLUMNS = ["partition_no", "msg_offset"]
RECORD_COLUMNS = [*POSITION_COLUMNS, "msg_key", "msg_value", "broker_time"]
RECORD_SCHEMA = (
    "partition_no int, msg_offset bigint, msg_key binary, msg_value binary, "
    "broker_time timestamp_ntz"
)


@dataclass(frozen=True)
class Topic:
    """A topic's location and settings.

    ``location`` is ``kafka://host:port[,host:port]``, a folder that ``write_topic`` publishes to,
    or a Parquet dump of records. Without a ``name``, reads return every record in the folder or
    dump, and writes are routed by the ``topic`` column. ``batch_limit`` caps the micro-batch size,
    in records for Kafka and in files otherwise. ``options`` are passed to the Kafka connector.

    Kafka assigns partitions itself, so ``partitions`` is optional, but setting it lets a reader
    seek to its starting offsets. Folder topics default to ``FOLDER_PARTITIONS``.
    """

    location: str
    name: str | None = None
    partitions: int | None = None
    batch_limit: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def on_kafka(self) -> bool:
        """Whether the location points to Kafka brokers."""
        return self.location.startswith(KAFKA_SCHEME)


def kafka_options(topic: Topic) -> dict[str, str]:
    """Build the Kafka connector options shared by reads and writes."""
    return {
        "kafka.bootstrap.servers": topic.location.removeprefix(KAFKA_SCHEME),
        **topic.options,
    }


def kafka_read_options(
    topic: Topic, tasks: int, start: Mapping[int, int] | None = None
) -> dict[str, str]:
    """Build the connector options to subscribe from the ``start`` offsets, or else the earliest.

    ``start`` only applies if the partition count is known, as the connector needs an offset for
    every partition. Offset ranges are split across ``tasks`` so hot partitions are read in parallel.
    """
    if not topic.name:
        raise ValueError("Reading from Kafka needs the topic's name")
    options = {
        "subscribe": topic.name,
        "startingOffsets": "earliest",
        "minPartitions": str(tasks),
    }
    if start and topic.partitions:
        earliest_offsets = dict.fromkeys(range(topic.partitions), -2)
        options["startingOffsets"] = json.dumps(
            {topic.name: {**earliest_offsets, **start}}
        )
    if topic.batch_limit:
        options["maxOffsetsPerTrigger"] = str(topic.batch_limit)
    return options | kafka_options(topic)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the record schema, keeping ``topic``."""
    broker_time = times.from_instant(col("timestamp"))
    return kafka_df.select(
        "partition", "offset", "key", "value", broker_time, "topic"
    ).toDF(*RECORD_COLUMNS, "topic")


def to_kafka(df: DataFrame, ordered: bool = True) -> DataFrame:
    """Convert messages to the Kafka sink schema.

    If ``ordered``, messages with the same explicit partition, or otherwise the same key, are sent
    in order by one task. There is no shuffle if neither column exists or ``ordered`` is false.
    """
    column_map = {
        "topic": "topic",
        "partition_no": "partition",
        "msg_key": "key",
        "msg_value": "value",
    }
    renames = {
        name: kafka_name
        for name, kafka_name in column_map.items()
        if name in df.columns
    }
    shuffle_keys = {
        "partition_no": "partition_no",
        "msg_key": "nvl(msg_key, binary(string(position)))",
    }
    if shuffle_key := next(
        (shuffle_keys[name] for name in shuffle_keys if ordered and name in renames),
        None,
    ):
        df = df.repartition("topic", expr(shuffle_key)).sortWithinPartitions("position")
    return df.select(*renames).toDF(*renames.values())


def _store(spark: SparkSession, topic: Topic) -> Table:
    return Table(
        spark, topic.location, f"{RECORD_SCHEMA}, topic string", partition_by=["topic"]
    )


def _filter_by_topic(df: DataFrame, topic: Topic) -> DataFrame:
    """Filter records by topic name. Records from a dump have a null topic and are always kept."""
    matches_topic = (col("topic") == topic.name) | isnull("topic")
    return df.filter(matches_topic) if topic.name else df


def at_or_after_offsets(start: Mapping[int, int]) -> Column:
    """Build a predicate for offsets at or after ``start``. Unlisted partitions always match."""
    cases = " ".join(
        f"WHEN {part:d} THEN msg_offset >= {offset:d}" for part, offset in start.items()
    )
    return expr(f"CASE partition_no {cases} ELSE true END" if start else "true")


def between_offsets(start: Mapping[int, int], end: Mapping[int, int]) -> Column:
    """Build a predicate for offsets in each partition's ``[start, end)`` range.

    Partitions missing from ``start`` have no lower bound. This form allows predicate pushdown, so
    a Parquet scan skips files outside the ranges.
    """
    lower_bounds = {
        part: f" AND msg_offset >= {offset:d}" for part, offset in start.items()
    }
    ranges = [
        f"partition_no = {part:d} AND msg_offset < {end[part]:d}{lower_bounds.get(part, '')}"
        for part in end
    ]
    return expr(" OR ".join(ranges) or "false")


def read_topic(
    spark: SparkSession, topic: Topic, start: Mapping[int, int] | None = None
) -> DataFrame:
    """Stream a topic from each partition's ``start`` offset, defaulting to the earliest."""
    if topic.on_kafka:
        options = kafka_read_options(topic, get_core_count(spark), start)
        df = from_kafka(spark.readStream.load(format="kafka", **options))
    else:
        schema = f"{RECORD_SCHEMA}, commit_no bigint, topic string"
        df = _filter_by_topic(
            stream_parquet(spark, topic.location, schema, topic.batch_limit), topic
        )
    return df.filter(at_or_after_offsets(start or {})).select(*RECORD_COLUMNS)


def scan_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Batch-read all records published so far, including the ``topic`` column."""
    if topic.on_kafka:
        options = kafka_read_options(topic, get_core_count(spark))
        return from_kafka(spark.read.load(format="kafka", **options))
    table = _store(spark, topic)
    if table.latest().number or not table.folder.exists(""):
        return _filter_by_topic(table.read(), topic)
    return _filter_by_topic(
        spark.read.schema(f"{RECORD_SCHEMA}, topic string").parquet(topic.location),
        topic,
    )


def assign_partition(key: Column, fallback_key: Column, num_partitions: int) -> Column:
    """Assign a partition by hashing ``key``, or ``fallback_key`` when the key is null."""
    key_hash = when(isnotnull(key), xxhash64(key)).otherwise(xxhash64(fallback_key))
    return pmod(key_hash, lit(num_partitions)).cast("int")


class Producer:
    """Publishes batches of messages to a topic."""

    def __init__(self, spark: SparkSession, topic: Topic):
        self.topic = topic
        self._store = None if topic.on_kafka else _store(spark, topic)

    def send(
        self,
        df: DataFrame,
        batch_id: Batch | None = None,
        ordered: bool = True,
        lowest: int | None = None,
    ) -> None:
        """Publish messages, which need a ``msg_value`` and a ``position`` that defines their order.

        ``msg_key``, ``partition_no`` and ``topic`` columns are optional. Folder topics store extra
        columns as headers. Delivery is exactly-once for folders and at-least-once for Kafka.
        Pass the minimum position as ``lowest`` to avoid recomputing ``df`` to find it.
        """
        df = _with_default_column(df, "topic", lit(self.topic.name))
        if self.topic.on_kafka:
            to_kafka(df, ordered).write.save(
                format="kafka", **kafka_options(self.topic)
            )
        elif not self._store.includes(batch_id):
            num_partitions = self.topic.partitions or FOLDER_PARTITIONS
            keyed_df = _with_default_column(df, "msg_key", lit(None).cast("binary"))
            partition_no = assign_partition(
                col("msg_key"), col("position"), num_partitions
            )
            self._append(
                _with_default_column(keyed_df, "partition_no", partition_no),
                batch_id,
                lowest,
            )

    def _append(
        self, df: DataFrame, batch_id: Batch | None, lowest: int | None
    ) -> None:
        """Append messages without a shuffle, using positions shifted past existing offsets.

        If ``df`` already has ``msg_offset``, it is stored without checking existing offsets.
        """
        commit = self._store.latest()
        shift = 0
        notes = None
        if commit.number and "msg_offset" not in df.columns:
            lowest = df.agg(F.min("position")).first()[0] if lowest is None else lowest
            if lowest is None:
                return
            # All offsets in commits up to ``read_until`` are known to be below ``first_offset``.
            end_offset = commit.notes.get("first_offset", 0)
            read_until = commit.notes.get("read_until", 0)
            recent_df = self._store.read(since=read_until)
            end_offset = recent_df.agg(
                greatest(F.max("msg_offset") + 1, lit(end_offset))
            ).first()[0]
            shift = max(0, end_offset - lowest)
            notes = {"first_offset": end_offset, "read_until": commit.number}
        with_offsets_df = _with_default_column(
            df, "msg_offset", col("position").cast("bigint") + shift
        )
        records_df = _with_default_column(
            with_offsets_df, "broker_time", times.from_instant(current_timestamp())
        )
        self._store.append(records_df.drop("position"), batch_id, notes)


def _with_default_column(df: DataFrame, name: str, default: Column) -> DataFrame:
    return df if name in df.columns else df.withColumn(name, default)


def write_topic(
    df: DataFrame, topic: Topic, batch_id: Batch | None = None, ordered: bool = True
) -> None:
    """Publish a single batch of messages. See ``Producer.send``."""
    Producer(df.sparkSession, topic).send(df, batch_id, ordered)
