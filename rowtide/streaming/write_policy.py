"""How a stream of uneven load is cut into writers, files and flushes."""

import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from rowtide.functions import times
from rowtide.operators.merge import UPSERT, as_actions
from rowtide.operators.ordered import assign_sequence_ids
from rowtide.operators.skew import broadcast_or_salted_join
from rowtide.session import get_core_count, get_shuffle_partitions
from rowtide.sources.tables import Batch, KeyedTable, Table
from rowtide.sources.topics import POSITION_COLUMNS, RECORD_SCHEMA, Topic, read_topic
from rowtide.streaming.runner import run_batches
from rowtide.workspace import materialize

ROLLING_PARTITION_COLUMNS = ["span_start", "file_no"]
ROLLING_PARTITION_SCHEMA = "span_start timestamp_ntz, file_no int"
KAFKA_POLL_INTERVAL = timedelta(seconds=1)


def repartition_for_sink(
    rows: DataFrame, partitions: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Deal rows out to parallel writers: in turn, which no skew can upset, or by ``keys``."""
    return rows.repartition(partitions, *keys)


def write_rolling_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    clock: str,
    order: str,
    span: timedelta,
    max_rows: int,
    interval: timedelta | None = None,
) -> Table:
    """Write a stream to files that hold one ``span`` of ``clock`` and at most ``max_rows`` rows.

    Within a span, rows fill the files in ``order``. A written file never changes: if a later batch
    brings more rows for the span, they start the next file number.
    """
    layout = {"span_start": times.floor_time(col(clock), span), "file_no": lit(0)}
    labelled = stream.withColumns(layout)
    table = Table(stream.sparkSession, path, labelled.schema, ROLLING_PARTITION_COLUMNS)
    by_day = "zeroifnull(unix_date(date(span_start)))"
    key = ["span_start"]
    newest = KeyedTable(
        table.spark,
        f"{checkpoint}/newest",
        key,
        ROLLING_PARTITION_SCHEMA,
        bucket=by_day,
    )

    def write(rows: DataFrame, batch: Batch) -> None:
        placed = assign_sequence_ids(
            rows.drop("file_no"), [order], out="_place", within=key
        )
        placed = broadcast_or_salted_join(placed, newest.read_for(rows), key, [order])
        file_no = expr(
            f"CAST(zeroifnull(file_no) + _place DIV {max_rows:d} + 1 AS int)"
        )
        files = placed.withColumn("file_no", file_no).select(*labelled.columns)
        one_task_per_file = files.repartition(
            get_shuffle_partitions(table.spark), *ROLLING_PARTITION_COLUMNS
        )
        table.append(
            one_task_per_file.sortWithinPartitions(*ROLLING_PARTITION_COLUMNS, order),
            batch,
        )
        newest.merge(
            as_actions(
                files.select(*ROLLING_PARTITION_COLUMNS), UPSERT, col("file_no")
            ),
            batch,
        )

    run_batches(labelled, write, checkpoint, interval)
    return table


@dataclass(frozen=True)
class FlushPolicy:
    """How large and how parallel flushes may be."""

    # A flush should take no longer than this, and a live stream is flushed at least this often.
    interval: timedelta = timedelta(minutes=2)
    first_flush_rows: int = 10_000
    min_flush_rows: int = 1_000
    max_growth: int = 8
    # The most files of a folder topic in one batch.
    max_files: int = 4_096
    rows_per_writer: int = 5_000
    rows_per_file: int = 1_000_000

    def paced(self, topic: Topic) -> tuple[Topic, timedelta]:
        """The topic and the trigger interval with which a live stream follows this policy.

        Kafka tells how many records are waiting, so a batch starts once there are enough or the
        interval is over, whichever comes first. A folder is read at the interval.
        """
        if not topic.on_kafka:
            return topic, self.interval
        limits = {
            "minOffsetsPerTrigger": str(self.first_flush_rows),
            "maxTriggerDelay": f"{self.interval // timedelta(milliseconds=1)}ms",
        }
        return replace(topic, options={**limits, **topic.options}), KAFKA_POLL_INTERVAL

    def next_flush_rows(self, planned: int, written: int, seconds: float) -> int:
        """The number of rows that the sink can take in one interval, at the speed just seen."""
        sustainable = written * self.interval.total_seconds() / max(seconds, 0.001)
        if sustainable < written:
            return max(self.min_flush_rows, int(sustainable))
        return max(planned, int(min(sustainable, written * self.max_growth)))

    def writers(self, rows: int, cores: int) -> int:
        """The number of writers, and so of files, for a flush: one when quiet, more in a surge."""
        busy = min(cores, math.ceil(rows / self.rows_per_writer))
        return max(1, busy, math.ceil(rows / self.rows_per_file))


class AdaptiveWriter:
    """Appends batches to a table in flushes whose size and width follow the load and the sink.

    A batch above ``flush_rows`` is numbered by the unique ``order`` and cut into several flushes,
    each visible as soon as it is written. They grow while the sink keeps up and shrink when it
    falls behind. Rows are stored with their ``flush_no``. Every commit notes how far its batch has
    got, so a batch that is delivered again goes on where it was interrupted.
    """

    def __init__(
        self,
        table: Table,
        order: Sequence[str],
        policy: FlushPolicy,
        stopwatch: Callable[[], float] = time.monotonic,
    ):
        self.table = table
        self.order = order
        self.policy = policy
        self.stopwatch = stopwatch
        self.flush_rows = policy.first_flush_rows

    def write(self, rows: DataFrame, batch: Batch) -> int:
        """Flush what is left of a batch, and return the number of its rows."""
        notes = self.table.latest().notes
        size = rows.count()
        done = notes["flushed_rows"] if notes.get("batch") == list(batch) else 0
        if not done and 0 < size <= self.flush_rows:
            self._flush(rows, batch, 0, size)
        elif done < size:
            # Its files hold runs of consecutive numbers, so each flush reads little but its own.
            numbered = materialize(assign_sequence_ids(rows, self.order, out="_place"))
            while done < size:
                until = min(done + self.flush_rows, size)
                due = numbered.filter(col("_place").between(done, until - 1))
                self._flush(due.drop("_place"), batch, done, until)
                done = until
        return size

    def _flush(self, rows: DataFrame, batch: Batch, done: int, until: int) -> None:
        writers = self.policy.writers(until - done, get_core_count(rows.sparkSession))
        numbered = rows.withColumn("flush_no", lit(self.table.latest().number + 1))
        started = self.stopwatch()
        progress = {"batch": batch, "flushed_rows": until}
        self.table.append(repartition_for_sink(numbered, writers), notes=progress)
        seconds = self.stopwatch() - started
        self.flush_rows = self.policy.next_flush_rows(
            self.flush_rows, until - done, seconds
        )


class _PaceChanged(Exception):
    """Ends a query between two batches. Spark reads a source's limit only when a query starts."""


def store_topic(
    spark: SparkSession,
    topic: Topic,
    path: str,
    checkpoint: str,
    policy: FlushPolicy,
    live: bool = False,
    stopwatch: Callable[[], float] = time.monotonic,
) -> Table:
    """Append a topic's records to a table through an ``AdaptiveWriter``.

    A batch takes from the topic about what the sink can take in one flush, so a slow sink leaves
    the backlog where it is. When that amount has halved or doubled, the query starts again with the
    new limit. A ``live`` query runs until it is stopped and flushes at least every
    ``policy.interval``, however little has come. Otherwise it works off the backlog and ends.
    """
    table = Table(spark, path, f"{RECORD_SCHEMA}, flush_no int")
    writer = AdaptiveWriter(
        table, ["broker_time", *POSITION_COLUMNS], policy, stopwatch
    )
    # The limit counts records on Kafka and files in a folder.
    limit = wanted = topic.batch_limit or (
        policy.first_flush_rows if topic.on_kafka else 1
    )

    def write(rows: DataFrame, batch: Batch) -> None:
        nonlocal wanted
        is_repeat = table.latest().notes.get("batch") == list(batch)
        size = writer.write(rows, batch)
        if not limit / 2 < wanted < limit * 2:
            raise _PaceChanged
        if size and not is_repeat:
            growth = min(writer.flush_rows / size, policy.max_growth)
            files = min(int(limit * growth), policy.max_files)
            wanted = writer.flush_rows if topic.on_kafka else max(files, 1)

    while True:
        limited = replace(topic, batch_limit=limit)
        source, trigger = policy.paced(limited) if live else (limited, None)
        try:
            run_batches(read_topic(spark, source), write, checkpoint, trigger)
            return table
        except StreamingQueryException as error:
            if _PaceChanged.__name__ not in str(error):
                raise
            limit = wanted
