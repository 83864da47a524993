"""Watermarked windows and sessions over streams with timezone-naive event times."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from rowtide.functions import times
from rowtide.operators.windows import WATERMARK_DELAY, WINDOW_SIZE, with_window_start

EVENT_TIME = "event_time"


def with_event_time(
    stream_df: DataFrame,
    time_col: str,
    delay: timedelta = WATERMARK_DELAY,
    window_size: timedelta = WINDOW_SIZE,
) -> DataFrame:
    """Drop rows with a null ``time_col`` and add ``event_time`` with a watermark of ``delay``.

    Spark's watermark starts at the epoch, so any earlier timestamp would immediately count as late.
    ``event_time`` is therefore shifted forward by a multiple of ``window_size`` large enough to put
    year 1 after the epoch. Use it only for grouping, not in output.
    """
    shift = ((datetime(1970, 1, 1) - datetime.min) // window_size + 1) * window_size
    event_time = times.to_instant(col(time_col), shift)
    events_df = stream_df.filter(isnotnull(time_col)).withColumn(EVENT_TIME, event_time)
    return events_df.withWatermark(EVENT_TIME, times.to_interval_string(delay))


def deduplicate_closed_windows(
    stream_df: DataFrame,
    time_col: str,
    columns: Sequence[str],
    window_size: timedelta = WINDOW_SIZE,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Emit the distinct ``columns`` of each tumbling window once the watermark passes its end.

    The result includes ``window_start``, and Spark's ``window`` for chained aggregations. This uses
    ``groupBy`` because ``dropDuplicates`` would shuffle every copy of a heavily duplicated row.
    """
    events_df = with_event_time(
        with_window_start(stream_df, time_col, window_size),
        time_col,
        delay,
        window_size,
    )
    window = F.window(EVENT_TIME, times.to_interval_string(window_size))
    return events_df.groupBy(window, "window_start", *columns).count().drop("count")


def aggregate_closed_sessions(
    stream_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    aggregates: Sequence[Column],
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Aggregate each key's session windows with inactivity ``gap``, emitting them once closed."""
    session_window = F.session_window(EVENT_TIME, times.to_interval_string(gap))
    sessions = with_event_time(stream_df, time_col, delay).groupBy(
        *keys, session_window
    )
    return sessions.agg(*aggregates).drop("session_window")
