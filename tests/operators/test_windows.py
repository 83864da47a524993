from rowtide.operators import windows
from tests.helpers import make_timestamp, to_multiset, make_df

SCHEMA = "no int, time timestamp_ntz"


def test_window_distinct_deduplicates_within_but_not_across_windows(spark):
    rows = [
        (1, make_timestamp("07:28:00")),
        (1, make_timestamp("07:29:59.999999")),
        (1, make_timestamp("07:30:00")),
        (1, None),
    ]
    distinct_df = windows.window_distinct(make_df(spark, rows, SCHEMA), "time", ["no"])
    assert to_multiset(distinct_df) == to_multiset(
        [(1, make_timestamp("07:28")), (1, make_timestamp("07:30"))]
    )


def test_row_is_late_once_watermark_reaches_window_end(spark):
    cases = [
        (make_timestamp("07:30:04"), "kept"),
        (make_timestamp("07:28:01"), "kept"),
        (None, "no_time"),
        (make_timestamp("07:30:05"), "kept"),
        (make_timestamp("07:29:59"), "late"),
        (make_timestamp("07:30:00"), "kept"),
    ]
    df = make_df(spark, enumerate(time for time, _ in cases), SCHEMA)
    assert to_multiset(
        windows.classify_lateness(df, "time", "no"), "time", "verdict"
    ) == to_multiset(cases)
    assert to_multiset(windows.drop_late_rows(df, "time", "no"), "no") == to_multiset(
        [(0,), (1,), (3,), (5,)]
    )
