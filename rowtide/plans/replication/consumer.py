"""Consume a CDC topic and apply its changes to a keyed table."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, inline, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from rowtide.functions.json_values import Fields
from rowtide.operators.envelopes import cdc_screen, source_integer
from rowtide.operators.merge import SEQ, UPSERT, Mode, as_actions, changes_to_actions
from rowtide.schemas import AD_FIELDS, CONSUMER_OFFSET_SCHEMA
from rowtide.sources.tables import AppendTarget, Batch, KeyedTable, MergeTarget, Table
from rowtide.sources.topics import (
    POSITION_COLUMNS,
    RECORD_COLUMNS,
    Topic,
    between_offsets,
    at_or_after_offsets,
    read_topic,
    scan_topic,
)
from rowtide.streaming.runner import batch_sink, run_checkpointed
from rowtide.workspace import cached


def offset_order() -> Column:
    """Order changes by offset, then by partition."""
    return struct("msg_offset", "partition_no")


def source_order() -> Column:
    """Order changes by source log position. Snapshot rows have no position and sort first."""
    return source_integer("pos")


ORDERING_STRATEGIES = {"offset": offset_order, "source": source_order}


def open_offsets_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that stores ``next_offset`` per consumer group, topic and partition."""
    keys = ["group_name", "topic", "partition_no"]
    return KeyedTable(spark, path, keys, CONSUMER_OFFSET_SCHEMA, bucket="0")


def get_committed_offsets(offsets: DataFrame, group: str, topic: str) -> dict[int, int]:
    """Return a group's committed offsets by partition. Collects at most one row per partition."""
    group_offsets = offsets.filter(
        (col("group_name") == group) & (col("topic") == topic)
    )
    return dict(group_offsets.select("partition_no", "next_offset").collect())


@dataclass(frozen=True)
class ConsumerGroup:
    """Tracks a consumer group's offsets for a topic, in a table from ``open_offsets_table``."""

    offsets: KeyedTable
    name: str
    topic: str

    def committed(self) -> dict[int, int]:
        """Return the next offset to read for each partition that has a committed offset."""
        return get_committed_offsets(self.offsets.read(), self.name, self.topic)

    def taken_over(self, checkpoint: str) -> dict[int, int]:
        """Return a checkpoint's starting offsets, saved on the first run and reused on restarts."""
        start_offsets = Table(self.offsets.spark, f"{checkpoint}/takeover")
        if not start_offsets.latest().number:
            start_offsets.note({"offsets": list(self.committed().items())})
        return dict(start_offsets.latest().notes["offsets"])

    def advance(self, records: DataFrame, topic: Topic, batch: Batch) -> None:
        """Commit offsets for the consumed records without skipping any unread record.

        Kafka delivers each partition in order. A file-based topic's files may interleave, so a
        partition is committed only once its consumed count covers every record up to the highest
        consumed offset.
        """
        if (last_commit := self.offsets.latest()).includes(batch):
            return
        committed = self.committed()
        # Per partition, the count and end offset of records consumed but not yet committed.
        pending = {
            partition: (count, end)
            for partition, count, end in last_commit.notes.get(batch.writer, [])
        }
        consumed = records.filter(at_or_after_offsets(committed)).groupBy(
            "partition_no"
        )
        for partition, count, max_offset in consumed.agg(
            F.count("*"), F.max("msg_offset")
        ).collect():
            previous_count, end = pending.get(partition, (0, max_offset))
            pending[partition] = previous_count + count, max(end, max_offset + 1)
        end_offsets = {partition: end for partition, (_, end) in pending.items()}
        if not topic.on_kafka:
            in_range = between_offsets(committed, end_offsets)
            records_in_range = scan_topic(records.sparkSession, topic).filter(in_range)
            expected_counts = dict(
                records_in_range.groupBy("partition_no").count().collect()
            )
            end_offsets = {
                partition: end
                for partition, end in end_offsets.items()
                if expected_counts.get(partition, 0) <= pending[partition][0]
            }

        still_pending = [
            (partition, *progress)
            for partition, progress in pending.items()
            if partition not in end_offsets
        ]
        self.offsets.merge(
            self._moves(end_offsets), batch, {batch.writer: still_pending}
        )

    def _moves(self, end_offsets: Mapping[int, int]) -> DataFrame:
        offsets_json = json.dumps(
            [
                {"partition_no": partition, "next_offset": end}
                for partition, end in end_offsets.items()
            ]
        )
        entries = from_json(
            lit(offsets_json), "array<struct<partition_no int, next_offset bigint>>"
        )
        group_columns = {"group_name": lit(self.name), "topic": lit(self.topic)}
        updates = (
            self.offsets.spark.range(1)
            .select(inline(entries))
            .withColumns(group_columns)
        )
        return as_actions(updates, UPSERT, col("next_offset"))


@dataclass
class ChangeConsumer:
    """Validates change messages, merges the accepted ones and quarantines the rest.

    Invalid messages never fail the query; the full record is quarantined with a ``reason``. If
    ``group`` is set, its offsets are committed after the merge, so they are never ahead of the data.
    """

    target: MergeTarget
    quarantine: AppendTarget
    mode: Mode = Mode.MIRROR
    fields: Fields = field(default_factory=lambda: AD_FIELDS)
    order: Callable[[], Column] = offset_order
    group: ConsumerGroup | None = None

    def run(
        self,
        spark: SparkSession,
        topic: Topic,
        checkpoint: str,
        interval: timedelta | None = None,
    ) -> None:
        """Consume from the checkpoint, falling back to the group's offsets, then the earliest ones."""
        start_offsets = self.group.taken_over(checkpoint) if self.group else None
        run_checkpointed(
            spark, self.sink(spark, topic, start_offsets, interval), checkpoint
        )

    def sink(
        self,
        spark: SparkSession,
        topic: Topic,
        start_offsets: Mapping[int, int] | None = None,
        interval: timedelta | None = None,
    ) -> DataStreamWriter:
        """Build the stream writer that consumes a topic."""
        if topic.batch_limit and not topic.on_kafka and not self.target.keeps_sequence:
            raise ValueError(
                "A folder's files are in no order, so this target needs all at once"
            )
        records = read_topic(spark, topic, start_offsets)
        validated = cdc_screen(records, self.fields, self.target.keys, self.mode)
        # Each batch is cached during the write, so keep the raw bytes only for rejected records.
        projected = validated.withColumn(
            "change", struct(*self._change_columns())
        ).selectExpr(
            *POSITION_COLUMNS,
            "broker_time",
            "nullif(verdict, 'accepted') AS reason",
            "if(verdict = 'accepted', NULL, msg_key) AS msg_key",
            "if(verdict = 'accepted', NULL, msg_value) AS msg_value",
            "change",
        )
        return batch_sink(projected, partial(self._consume, topic), interval)

    def _change_columns(self) -> list[Column]:
        names = ["op", *self.fields, *(f"before_{key}" for key in self.target.keys)]
        return [self.order().alias(SEQ), *(col(f"`{name}`") for name in names)]

    def _consume(self, topic: Topic, records: DataFrame, batch: Batch) -> None:
        with cached(records):
            rejected = records.filter("reason IS NOT NULL").select(
                *RECORD_COLUMNS, "reason"
            )
            self.quarantine.append(rejected, batch)
            self._merge(records.filter("reason IS NULL").select("change.*"), batch)
            if self.group:
                self.group.advance(records, topic, batch)

    def _merge(self, changes: DataFrame, batch: Batch) -> None:
        self.target.merge(
            changes_to_actions(changes, self.target.keys, SEQ, self.mode), batch
        )


def replicate_topic(
    spark: SparkSession,
    topic: Topic,
    target: MergeTarget,
    quarantine: AppendTarget,
    checkpoint: str,
    mode: Mode = Mode.MIRROR,
    group: ConsumerGroup | None = None,
    interval: timedelta | None = None,
) -> None:
    """Keep a replica of the ad table in sync by consuming its CDC topic."""
    ChangeConsumer(target, quarantine, mode, group=group).run(
        spark, topic, checkpoint, interval
    )
