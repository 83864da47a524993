"""Analyze late-arriving data and watermark latency in a recorded listing stream."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, min_by, try_divide

from rowtide.functions import times
from rowtide.operators.columns import add_price_with_tax
from rowtide.operators.json_codec import decode_json
from rowtide.operators.ordered import max_before, with_running_aggregates
from rowtide.operators.windows import (
    WATERMARK_DELAY,
    WINDOW_SIZE,
    classify_lateness,
    mark_late,
    with_window_start,
    find_window_closing_rows,
    with_latest_time,
)
from rowtide.plans.listings.pricing import PRICED_COLUMNS, EVENT_TIME_COLUMN
from rowtide.schemas import LISTING_FIELDS, LISTING_COLUMNS, PRICED_LISTING_SCHEMA
from rowtide.sources.files import read_csv, write_csv
from rowtide.sources.tables import Table
from rowtide.workspace import materialize

CANDIDATE_DELAYS = (0, 5, 30, 120, 600, 3600)


def partition_by_lateness(listings: DataFrame, path: str) -> Table:
    """Write the listings partitioned by ``verdict``: on time, late or missing an event time."""
    table = Table(listings.sparkSession, path, partition_by=["verdict"])
    table.replace(classify_lateness(listings, EVENT_TIME_COLUMN, "arrival_no"))
    return table


def compute_corrections(listings: DataFrame) -> DataFrame:
    """Return the priced rows missing from the streaming output because every occurrence was late.

    The watermark is monotonic, so it is enough to check whether the first occurrence was late.
    """
    first_arrivals = (
        with_window_start(
            listings.filter(isnotnull(EVENT_TIME_COLUMN)), EVENT_TIME_COLUMN
        )
        .groupBy(*LISTING_COLUMNS, "window_start")
        .agg(F.min("arrival_no").alias("arrival_no"))
    )
    flagged = mark_late(
        first_arrivals,
        find_window_closing_rows(listings, EVENT_TIME_COLUMN, "arrival_no"),
        "arrival_no",
    )
    late_listings = add_price_with_tax(flagged.filter("is_late"))
    return late_listings.selectExpr(*PRICED_COLUMNS, "arrival_no AS first_arrival_no")


def write_corrections(listings: DataFrame, stream_output: str) -> DataFrame:
    """Write the corrections as CSV files to ``<stream_output>-corrections`` and read them back."""
    folder = f"{stream_output.rstrip('/')}-corrections"
    write_csv(compute_corrections(listings), folder)
    return read_csv(
        listings.sparkSession,
        folder,
        f"{PRICED_LISTING_SCHEMA}, first_arrival_no bigint",
    )


def evaluate_watermark_delays(
    listings: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the rows behind the watermark and the rows dropped for each delay, given in seconds."""
    event_times = listings.filter(isnotnull(EVENT_TIME_COLUMN)).select(
        "arrival_no", EVENT_TIME_COLUMN
    )
    max_event_time = col("latest_time")
    lags = with_window_start(
        with_latest_time(event_times, EVENT_TIME_COLUMN, "arrival_no"),
        EVENT_TIME_COLUMN,
    ).select(
        (max_event_time - col(EVENT_TIME_COLUMN)).alias("behind_by"),
        (max_event_time - col("window_start") - lit(WINDOW_SIZE)).alias("closed_for"),
    )
    agg_exprs = [
        f"""struct({delay:d} AS delay_seconds, count(*) AS timed_rows,
                   count_if(behind_by > INTERVAL {delay:d} SECONDS) AS behind_rows,
                   count_if(closed_for >= INTERVAL {delay:d} SECONDS) AS dropped_rows)"""
        for delay in delays
    ]
    return (
        lags.selectExpr(f"array({', '.join(agg_exprs)}) AS counts")
        .selectExpr("inline(counts)")
        .withColumn("dropped_share", try_divide("dropped_rows", "timed_rows"))
    )


def compute_window_closing_times(
    listings: DataFrame,
    size: timedelta = WINDOW_SIZE,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Return when the watermark closed each non-empty window and which arrival triggered it.

    ``latency_ms`` is the time from the window end to that arrival. It is high after an outage,
    negative if a producer's clock ran ahead, and null while the window is open.
    """
    closed_at = col("closer.arrived_at")
    window_end = col("window_start") + lit(size)
    return find_window_closing_rows(
        listings, EVENT_TIME_COLUMN, "arrival_no", size, delay, keep=["arrived_at"]
    ).select(
        "window_start",
        "row_count",
        col("closer.arrival_no").alias("closing_arrival_no"),
        closed_at.alias("closed_at"),
        (times.epoch_millis(closed_at) - times.epoch_millis(window_end)).alias(
            "latency_ms"
        ),
    )


def _partition_wait_intervals(watermarks: DataFrame) -> DataFrame:
    """Return the intervals during which each partition blocks windows from ``window_start`` onward.

    An interval ends at ``until``, when the partition's watermark first advances to a later window
    (``slot``). Each partition's last interval is open-ended and flagged as ``endless``.
    """
    running_aggs = {"reached": max_before(col("slot"))}
    progress = with_running_aggregates(
        watermarks, ["partition_no"], ["msg_offset"], running_aggs
    )
    closed_intervals = progress.filter("reached IS NULL OR slot > reached").selectExpr(
        "reached AS window_start",
        "false AS endless",
        "broker_time AS until",
        "partition_no",
    )
    open_intervals = watermarks.groupBy("partition_no").agg(
        F.max("slot").alias("window_start")
    )
    return closed_intervals.unionByName(
        open_intervals.withColumn("endless", lit(True)), allowMissingColumns=True
    )


def compute_window_completion_times(
    records: DataFrame,
    size: timedelta = WINDOW_SIZE,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """For each window of a listing topic, return when every partition's watermark had passed it.

    ``completed_at`` is a broker timestamp, or null if ``slowest_partition`` has not caught up yet.
    """
    event_time = col(EVENT_TIME_COLUMN)
    valid_df = decode_json(records, LISTING_FIELDS).filter(
        f"status = 'ok' AND {EVENT_TIME_COLUMN} IS NOT NULL"
    )
    watermarks = materialize(
        with_window_start(valid_df, EVENT_TIME_COLUMN, size)
        .withColumn("slot", times.floor_time(event_time - lit(delay), size))
        .groupBy("partition_no", "window_start", "slot")
        .agg(
            F.min("msg_offset").alias("msg_offset"),
            min_by("broker_time", "msg_offset").alias("broker_time"),
        )
    )
    wait_expr = "struct(endless, until, partition_no) AS hold"
    wait_intervals = _partition_wait_intervals(watermarks).selectExpr(
        "window_start", "0 AS turn", wait_expr
    )
    windows = watermarks.selectExpr("window_start", "1 AS turn").distinct()
    combined = materialize(
        wait_intervals.unionByName(windows, allowMissingColumns=True)
    )
    latest_waits = with_running_aggregates(
        combined, [], ["window_start", "turn"], {"hold": max_before(col("hold"))}
    )
    return latest_waits.filter("turn = 1").selectExpr(
        "window_start",
        "hold.until AS completed_at",
        "hold.partition_no AS slowest_partition",
    )
