"""Run checkpointed streaming queries that resume without data loss or duplicates.

Throughout this module, ``interval`` is the trigger interval of a query that runs until stopped.
If it is omitted, the query processes all available data and terminates.
"""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowtide.functions.times import to_interval_string
from rowtide.session import get_core_count, is_local, preferring
from rowtide.sources.files import CSV_DIALECT
from rowtide.sources.tables import Batch

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, Batch], None]

# A cluster may still be starting its executors when a query starts.
MIN_PARTITIONS = 200
STREAM_SETTINGS = {
    # A backlog loads all of its distinct rows into state at once, so state must spill to disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions locally first, so a hot key shuffles sessions instead of individual rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def with_write_policy(
    writer: DataStreamWriter,
    interval: timedelta | None = None,
    max_rows_per_file: int | None = None,
) -> DataStreamWriter:
    """Configure a writer's trigger and its maximum number of rows per file."""
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=to_interval_string(interval))


def start_checkpointed(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> StreamingQuery:
    """Start a query that stores its offsets, watermark and state in ``checkpoint``."""
    # Spark fixes the number of state partitions on the first run and never coalesces them.
    num_partitions = (
        get_core_count(spark)
        if is_local(spark)
        else max(get_core_count(spark), MIN_PARTITIONS)
    )
    with preferring(
        spark, STREAM_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        return writer.option("checkpointLocation", checkpoint).start()


def _log_progress(name: str, query: StreamingQuery, last_logged: int) -> int:
    """Log batches completed after ``last_logged`` and return the latest logged batch number."""
    for progress in query.recentProgress if log.isEnabledFor(logging.INFO) else ():
        if progress.batchId > last_logged and "addBatch" in progress.durationMs:
            last_logged = progress.batchId
            late_count = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            metrics = (
                last_logged,
                progress.numInputRows,
                progress.batchDuration,
                late_count,
            )
            log.info(
                "%s: batch %d read %d rows in %d ms and dropped %d as late",
                name,
                *metrics,
            )
    return last_logged


def run_concurrently(
    spark: SparkSession, writers: dict[str, DataStreamWriter], checkpoint: str
) -> None:
    """Run named queries concurrently until all terminate. If one fails, stop the others."""
    active_queries = {}
    last_logged = dict.fromkeys(writers, -1)
    try:
        for name, writer in writers.items():
            active_queries[name] = start_checkpointed(
                spark, writer, f"{checkpoint}/{name}"
            )
        while active_queries:
            for name, query in list(active_queries.items()):
                if query.awaitTermination(1):
                    del active_queries[name]
                last_logged[name] = _log_progress(name, query, last_logged[name])
    finally:
        for query in active_queries.values():
            query.stop()


def run_chained(
    spark: SparkSession,
    writers: dict[str, DataStreamWriter],
    checkpoint: str,
    live: bool,
) -> None:
    """Run a pipeline of dependent queries, concurrently if ``live`` and sequentially otherwise."""
    for group in (
        [writers] if live else [{name: writer} for name, writer in writers.items()]
    ):
        run_concurrently(spark, group, checkpoint)


def run_checkpointed(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> None:
    """Run a single query until it terminates, resuming from its checkpoint."""
    run_concurrently(spark, {"query": writer}, checkpoint)


def batch_sink(
    stream_df: DataFrame, handler: BatchHandler, interval: timedelta | None = None
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` per micro-batch, with an ID stable across replays."""

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, Batch(query_id, batch_number))

    return with_write_policy(
        stream_df.writeStream.foreachBatch(process_batch), interval
    )


def run_batches(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: timedelta | None = None,
) -> None:
    """Run ``handler`` on each micro-batch of a stream."""
    run_checkpointed(
        stream_df.sparkSession, batch_sink(stream_df, handler, interval), checkpoint
    )


def parquet_sink(
    stream_df: DataFrame, path: str, interval: timedelta | None = None
) -> DataStreamWriter:
    """Build an exactly-once writer that appends to a Parquet folder."""
    return with_write_policy(
        stream_df.writeStream.format("parquet").option("path", path), interval
    )


def csv_sink(
    stream_df: DataFrame,
    path: str,
    interval: timedelta | None = None,
    max_rows_per_file: int | None = None,
    sep: str = ",",
) -> DataStreamWriter:
    """Build an exactly-once writer that appends to a folder of headerless CSV files."""
    writer = stream_df.writeStream.format("csv").options(
        **CSV_DIALECT, path=path, sep=sep
    )
    return with_write_policy(writer, interval, max_rows_per_file)


def write_csv_stream(
    stream_df: DataFrame,
    path: str,
    checkpoint: str,
    sep: str = ",",
    interval: timedelta | None = None,
) -> None:
    """Append a stream to a folder of CSV files."""
    run_checkpointed(
        stream_df.sparkSession, csv_sink(stream_df, path, interval, sep=sep), checkpoint
    )


def write_parquet_stream(
    stream_df: DataFrame, path: str, checkpoint: str, interval: timedelta | None = None
) -> DataFrame:
    """Append a stream to a Parquet folder and read the folder back once the query terminates."""
    run_checkpointed(
        stream_df.sparkSession, parquet_sink(stream_df, path, interval), checkpoint
    )
    return stream_df.sparkSession.read.schema(stream_df.schema.toDDL()).parquet(path)
