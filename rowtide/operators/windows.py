"""Tumbling event-time windows over a table or a recorded stream."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from rowtide.functions import times
from rowtide.operators.ordered import max_before, min_before, with_running_aggregates
from rowtide.operators.skew import broadcast_or_salted_join
from rowtide.workspace import materialize

# The pricing window size and the watermark delay allowed for late data.
WINDOW_SIZE = timedelta(minutes=2)
WATERMARK_DELAY = timedelta(seconds=5)


def with_window_start(
    df: DataFrame,
    time_col: str,
    size: timedelta = WINDOW_SIZE,
    output_col: str = "window_start",
) -> DataFrame:
    """Add the start of each row's epoch-aligned window, or null if its event time is null."""
    return df.withColumn(output_col, times.floor_time(col(time_col), size))


def window_distinct(
    df: DataFrame, time_col: str, columns: Sequence[str], size: timedelta = WINDOW_SIZE
) -> DataFrame:
    """Return the distinct ``columns`` per ``window_start``, ignoring rows with no event time."""
    windowed_df = with_window_start(df.filter(isnotnull(time_col)), time_col, size)
    return windowed_df.select(*columns, "window_start").distinct()


def with_latest_time(df: DataFrame, time_col: str, arrival_col: str) -> DataFrame:
    """Add ``latest_time``, the maximum event time among the rows that arrived earlier."""
    return with_running_aggregates(
        df, [], [arrival_col], {"latest_time": max_before(col(time_col))}
    )


def classify_lateness(
    df: DataFrame,
    time_col: str,
    arrival_col: str,
    size: timedelta = WINDOW_SIZE,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Replay a recorded stream with a watermark that advances on every row.

    Adds ``window_start``, ``watermark_at`` and a ``verdict``: ``no_time`` if the event time is
    null, ``late`` if the row's window had closed when it arrived, or ``kept`` otherwise.
    """
    status = (
        when(isnull(time_col), "no_time")
        .when(col("window_start") + lit(size) <= col("watermark_at"), "late")
        .otherwise("kept")
    )
    return (
        with_window_start(with_latest_time(df, time_col, arrival_col), time_col, size)
        .withColumn("watermark_at", col("latest_time") - lit(delay))
        .withColumn("verdict", status)
        .drop("latest_time")
    )


def find_window_closing_rows(
    df: DataFrame,
    time_col: str,
    arrival_col: str,
    size: timedelta = WINDOW_SIZE,
    delay: timedelta = WATERMARK_DELAY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each window of a recorded stream with its ``row_count`` and the row that closed it.

    ``closer`` holds that row's ``arrival_col`` and ``keep`` columns, or is null if the window is
    still open. A row closes every window before its ``slot``, the window containing its event time
    minus the delay, so only the first row to arrive in each slot needs to be sorted.
    """
    watermark_window = times.floor_time(col(time_col) - lit(delay), size).alias("slot")
    first_row_aggs = [
        min_by(name, arrival_col).alias(name) for name in (arrival_col, *keep)
    ]
    unpivot_expr = "stack(2, window_start, size, NULL, slot, 0L, first)"
    windows_df = materialize(
        with_window_start(df.filter(isnotnull(time_col)), time_col, size)
        .groupBy("window_start", watermark_window)
        .agg(count("*").alias("size"), struct(*first_row_aggs).alias("first"))
        .selectExpr(f"{unpivot_expr} AS (window_start, size, first)")
        .groupBy("window_start")
        .agg(F.sum("size").alias("row_count"), F.min("first").alias("first"))
        .withColumn("age", -times.epoch_micros(col("window_start")))
    )
    closing_rows_df = with_running_aggregates(
        windows_df, [], ["age"], {"closer": min_before(col("first"))}
    )
    return closing_rows_df.filter("row_count > 0").select(
        "window_start", "row_count", "closer"
    )


def mark_late(
    windowed_df: DataFrame, closing_rows_df: DataFrame, arrival_col: str
) -> DataFrame:
    """Add ``is_late``, which is true if a row arrived after the row that closed its window."""
    cutoffs_df = closing_rows_df.select(
        "window_start", col("closer")[arrival_col].alias("_closed_by")
    )
    joined_df = broadcast_or_salted_join(
        windowed_df, cutoffs_df, ["window_start"], spread_by=[arrival_col]
    )
    is_late = coalesce(col(arrival_col) > col("_closed_by"), lit(False))
    return joined_df.select(*windowed_df.columns, is_late.alias("is_late"))


def drop_late_rows(
    df: DataFrame,
    time_col: str,
    arrival_col: str,
    size: timedelta = WINDOW_SIZE,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Keep rows that arrived while their window was open, without sorting the recorded stream."""
    windowed_df = with_window_start(df.filter(isnotnull(time_col)), time_col, size)
    flagged_df = mark_late(
        windowed_df,
        find_window_closing_rows(df, time_col, arrival_col, size, delay),
        arrival_col,
    )
    return flagged_df.filter("NOT is_late").select(*df.columns)
