from datetime import UTC, datetime, timedelta

import pytest

from rowtide.operators import columns
from tests.helpers import make_timestamp, to_multiset, make_df, get_physical_plan


def test_add_price_with_tax_uses_doubles_without_rounding(spark):
    rows = [(18_000, 0.18), (50_000, 0.1), (None, 0.1), (5, None)]
    result_df = columns.add_price_with_tax(
        make_df(spark, rows, "price bigint, kdv double")
    )
    assert to_multiset(result_df, "price_with_kdv") == to_multiset(
        [(21240.0,), (55000.00000000001,), (None,), (None,)]
    )


def test_project_columns_reorders_renames_and_selects_nested_fields(spark):
    df = make_df(spark, [(1, {"x": 2})], "a int, s struct<x int>")
    assert columns.project_columns(df, ["s", "a"]).columns == ["s", "a"]
    renamed_df = columns.project_columns(df, {"y": "s.x", "b": "a"})
    assert renamed_df.first().asDict() == {"y": 2, "b": 1}


@pytest.mark.parametrize(
    ("kind", "values", "expected"),
    [
        (
            "string",
            ["12", "-3", "12.7", " 1", "", "3000000000"],
            [12, -3, None, None, None, None],
        ),
        ("double", [12.7, -12.7, 3e9, float("nan")], [12, -12, None, None]),
        ("bigint", [2**31 - 1, 2**31, None], [2**31 - 1, None, None]),
    ],
)
def test_coerce_int_truncates_and_returns_null_on_overflow(
    spark, kind, values, expected
):
    coerced_df = columns.coerce_int(
        make_df(spark, enumerate(values), f"no int, x {kind}"), "x"
    )
    assert to_multiset(coerced_df) == to_multiset(enumerate(expected))


def test_parse_timestamp_preserves_wall_clock_time(spark):
    df = make_df(
        spark, [("2026-03-08T02:30:00Z",), ("2026-03-08 02:30:00",)], "t string"
    )
    assert to_multiset(columns.parse_timestamp(df, "t")) == to_multiset(
        [(make_timestamp("02:30", day=8),), (None,)]
    )


def test_stamp_event_time_uses_clock_column_or_defaults_to_utc_now(spark):
    df = make_df(spark, [(make_timestamp("07:29:49.900"),)], "clock timestamp_ntz")
    assert columns.stamp_event_time(df, "t", "clock").first().t == "2026-03-09 07:29:49"
    event_time = datetime.fromisoformat(
        columns.stamp_event_time(df, "t").first().t + "Z"
    )
    assert abs(datetime.now(UTC) - event_time) < timedelta(minutes=5)


def test_ordered_preview_avoids_full_sort(spark):
    preview_df = columns.preview_rows(
        spark.range(100, 0, -1, numPartitions=4), 3, ["id"]
    )
    assert [row.id for row in preview_df.collect()] == [1, 2, 3]
    assert "TakeOrderedAndProject" in get_physical_plan(preview_df)


def test_unique_column_name_sanitizes_and_avoids_case_insensitive_collisions():
    assert columns.unique_column_name("a.b c", []) == "abc"
    assert columns.unique_column_name("$", []) == "field"
    assert columns.unique_column_name("Price", ["price", "PRICE_2"]) == "Price_3"
