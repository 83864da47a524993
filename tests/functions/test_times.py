from datetime import datetime, timedelta

from pyspark.sql.functions import col

from rowtide.functions import times
from tests.helpers import evaluate

EPOCH = datetime(1970, 1, 1)
# Edge cases: pre-epoch, a window boundary, and New York's DST gap and overlap.
TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
    datetime(2026, 3, 9, 12, 2),
    datetime(2026, 3, 8, 2, 31, 59, 999_999),
    datetime(2026, 11, 1, 1, 30, 0, 1),
]


def evaluate_on_times(spark, function):
    return evaluate(spark, function(col("x")), TIMES, "timestamp_ntz")


def test_epoch_conversions_assume_utc_and_round_down(spark):
    expected_micros = [(ts - EPOCH) // timedelta(microseconds=1) for ts in TIMES]
    assert evaluate_on_times(spark, times.epoch_micros) == expected_micros
    assert evaluate_on_times(spark, times.epoch_millis) == [
        micros // 1000 for micros in expected_micros
    ]


def test_timestamp_round_trips_through_instant(spark):
    assert (
        evaluate_on_times(spark, lambda ts: times.from_instant(times.to_instant(ts)))
        == TIMES
    )


def test_floor_time_aligns_to_the_epoch(spark):
    interval = timedelta(minutes=2)
    window_starts = [ts - (ts - EPOCH) % interval for ts in TIMES]
    assert (
        evaluate_on_times(spark, lambda ts: times.floor_time(ts, interval))
        == window_starts
    )


def test_formatting_truncates_to_seconds(spark):
    assert evaluate_on_times(spark, times.clock_text) == [
        f"{ts:%Y-%m-%d %H:%M:%S}" for ts in TIMES
    ]
    assert evaluate_on_times(spark, times.iso_text) == [
        f"{ts:%Y-%m-%dT%H:%M:%SZ}" for ts in TIMES
    ]
