"""Read text files with line numbers, so invalid lines can be quarantined and traced to their source."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from rowtide.functions import times
from rowtide.operators.ordered import assign_sequence_ids
from rowtide.sources.tables import AppendTarget, Batch
from rowtide.workspace import cached

LINE_KEY = ["file_name", "line_no"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name``, ``line_no`` (1-based), ``line_text`` and ``received_at``.

    Large files are still read in splits, which are ordered by byte offset.
    """
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
        times.from_instant(col("_metadata.file_modification_time")).alias(
            "received_at"
        ),
    )
    order_by = ["split_start", "read_order"]
    numbered_df = assign_sequence_ids(
        lines, order_by, start=1, out="line_no", within=["file_name"]
    )
    return numbered_df.select("file_name", "line_no", "line_text", "received_at")


@contextmanager
def usable_lines(
    decoded: DataFrame, set_aside: AppendTarget, batch: Batch | None = None
) -> Iterator[DataFrame]:
    """Quarantine decoded lines whose ``status`` isn't ``ok`` and yield the valid ones.

    The lines are cached so they are parsed only once. Invalid lines are appended to ``set_aside``
    with their file name, line number, raw text and ``reason``.
    """
    pruned_df = decoded.withColumn(
        "line_text", expr("if(status = 'ok', NULL, line_text)")
    )
    with cached(pruned_df) as lines:
        invalid_df = lines.filter("status <> 'ok'")
        set_aside.append(
            invalid_df.selectExpr(*LINE_KEY, "line_text", "status AS reason"), batch
        )
        yield lines.filter("status = 'ok'").drop("line_text")
