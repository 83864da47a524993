from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rowtide.streaming.event_time import (
    aggregate_closed_sessions,
    deduplicate_closed_windows,
)
from rowtide.streaming.runner import write_parquet_stream
from tests.helpers import Inbox, make_timestamp, to_multiset


@pytest.fixture
def run(spark, tmp_path):
    """Add input rows, restart the query from its checkpoint and return the cumulative output."""
    inbox = Inbox(spark, tmp_path / "in", "id int, time timestamp_ntz")

    def deliver_and_run(transform, *rows):
        stream = transform(inbox.deliver(rows).stream())
        return to_multiset(
            write_parquet_stream(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        )

    return deliver_and_run


def windows(stream):
    return deduplicate_closed_windows(stream, "time", ["id"]).select(
        "id", "window_start"
    )


def sessions(stream):
    aggregations = [F.min("time").alias("first"), count("*").alias("rows")]
    return aggregate_closed_sessions(
        stream, ["id"], "time", timedelta(minutes=30), aggregations
    )


def test_window_stays_open_across_restarts_until_watermark_reaches_window_end(run):
    assert not run(
        windows,
        (1, make_timestamp("07:28:10")),
        (9, None),
        (3, make_timestamp("07:30:04.999")),
    )
    first_window = to_multiset(
        [(1, make_timestamp("07:28")), (4, make_timestamp("07:28"))]
    )
    assert (
        run(
            windows,
            (1, make_timestamp("07:29:49")),
            (4, make_timestamp("07:28:01")),
            (1, make_timestamp("07:30:05")),
        )
        == first_window
    )
    late_row = (5, make_timestamp("07:29:00"))
    next_window = to_multiset(
        [(1, make_timestamp("07:30")), (3, make_timestamp("07:30"))]
    )
    assert (
        run(windows, late_row, (7, make_timestamp("07:32:05")))
        == first_window + next_window
    )


def test_pre_epoch_event_is_not_dropped_by_initial_watermark(run):
    pre_epoch_time = datetime(1960, 1, 1)
    assert run(
        windows, (1, pre_epoch_time), (2, make_timestamp("12:00"))
    ) == to_multiset([(1, pre_epoch_time)])


def test_session_continues_across_restart_and_gap_equal_to_timeout(run):
    assert not run(sessions, (1, make_timestamp("10:00")), (1, make_timestamp("10:30")))
    next_batch = [
        (1, make_timestamp("11:00")),
        (1, make_timestamp("11:30:00.001")),
        (2, make_timestamp("12:00:05.001")),
    ]
    assert run(sessions, *next_batch) == to_multiset(
        [(1, make_timestamp("10:00"), 3), (1, make_timestamp("11:30:00.001"), 1)]
    )


def test_session_gaps_are_preserved_for_pre_epoch_events(run):
    early_times = [
        datetime(1969, 1, 1),
        datetime(1969, 6, 1),
        datetime(1970, 1, 1, 0, 10),
    ]
    rows = [(1, time) for time in [*early_times, make_timestamp("12:00")]]
    assert run(sessions, *rows) == to_multiset((1, time, 1) for time in early_times)
