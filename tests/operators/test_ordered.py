import random
from time import monotonic

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from rowtide.operators import ordered
from rowtide.operators.skew import MIN_BLOCK_ROWS_SETTING
from tests.helpers import to_multiset, configured, make_df, get_physical_plan


@pytest.fixture(params=["8", "1000000"], ids=["in blocks", "whole groups"])
def any_block_size(spark, request):
    with configured(spark, {MIN_BLOCK_ROWS_SETTING: request.param}):
        yield


def test_running_aggregates_match_brute_force(spark, any_block_size):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, str(seq % 9)]),
            seq,
            rng.choice([None, seq % 17 - 8]),
        )
        for seq in range(300)
    ]
    # A long run of nulls forces running values to propagate across entire blocks.
    rows = [(key, seq, None if 90 < seq < 220 else value) for key, seq, value in rows]
    aggregates = {
        "count": ordered.count_before(),
        "sum": ordered.sum_before(col("value")),
        "total": ordered.group_sum(col("value")),
        "max": ordered.max_before(col("value")),
        "min": ordered.min_before(col("value")),
        "last": ordered.last_before(col("value")),
        "next": ordered.first_after(col("value")),
    }

    def compute_expected_row(key, seq, value):
        group = [row for row in rows if row[0] == key]
        non_null = [(pos, val) for _, pos, val in group if val is not None]
        preceding = [val for pos, val in non_null if pos < seq]
        following = [val for pos, val in non_null if pos > seq]
        sums = sum(preceding), sum(val for _, val in non_null) if non_null else None
        extremes = max(preceding, default=None), min(preceding, default=None)
        nearest = next(reversed(preceding), None), next(iter(following), None)
        return (
            key,
            seq,
            value,
            group.index((key, seq, value)),
            *sums,
            *extremes,
            *nearest,
        )

    unordered_df = make_df(
        spark, rng.sample(rows, len(rows)), "key string, no int, value int"
    )
    result_df = ordered.with_running_aggregates(
        unordered_df, ["key"], ["no"], aggregates
    )
    assert to_multiset(result_df) == to_multiset(
        compute_expected_row(*row) for row in rows
    )


def test_sequence_ids_are_contiguous_and_in_code_point_order(spark, any_block_size):
    sort_keys = [
        (name, line) for name in ("", "B", "a", "￮", "😀") for line in range(0, 90, 3)
    ]
    lines_df = make_df(spark, reversed(sort_keys), "name string, line int").repartition(
        5
    )
    numbered_df = ordered.assign_sequence_ids(lines_df, ["name", "line"], start=10)
    assert to_multiset(numbered_df) == to_multiset(
        (*sort_key, id) for id, sort_key in enumerate(sort_keys, 10)
    )


def test_assign_sequence_ids_does_not_collapse_to_single_partition(spark):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = ordered.assign_sequence_ids(spark.range(20_000), ["id"], out="no")
        partition_ids_df = numbered_df.select(spark_partition_id().alias("task"), "no")
        assert partition_ids_df.groupBy("task").agg(F.max("no")).toArrow().num_rows == 4


def test_query_planning_is_fast_with_thousands_of_blocks(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2000"}):
        numbered_df = ordered.assign_sequence_ids(spark.range(64_000), ["id"], out="no")
        start_time = monotonic()
        assert get_physical_plan(numbered_df).count("_place") > 12
        assert monotonic() - start_time < 30


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_matches_brute_force(spark, forward, strict):
    rng = random.Random(2)

    def sample_key_and_time():
        return rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, 5, 5, *range(30)])

    rows = [(*sample_key_and_time(), row_id) for row_id in range(200)]
    events = [(*sample_key_and_time(), tiebreaker) for tiebreaker in range(80)]

    def find_nearest(key, time):
        if key is None or time is None:
            return None
        key_events = [
            (-1 if ts is None else ts, tiebreaker)
            for event_key, ts, tiebreaker in events
            if event_key == key
        ]
        candidates = [
            (ts, tiebreaker)
            for ts, tiebreaker in key_events
            if not (strict and ts == time)
        ]
        if forward:
            return min(
                (event for event in candidates if event[0] >= time), default=(0, None)
            )[1]
        return max(
            (event for event in candidates if event[0] <= time), default=(0, None)
        )[1]

    left_df = make_df(spark, rows, "key int, time int, no int")
    right_df = make_df(spark, events * 2, "key int, since int, tie int")
    joined_df = ordered.as_of_join(
        left_df, right_df, ["key"], "time", "since", "tie", forward, strict
    )
    assert to_multiset(joined_df, "no", "match.tie") == to_multiset(
        (row_id, find_nearest(key, time)) for key, time, row_id in rows
    )
    assert "SortMergeJoin" not in get_physical_plan(joined_df)
