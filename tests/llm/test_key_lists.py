from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from rowtide.llm.key_lists import (
    LIST_KEYS,
    TASK_KEYS,
    fit_layout,
    unpack_start_and_length,
)
from tests.helpers import to_multiset, make_df

KEY_SCHEMA = "bucket bigint, line bigint, start int, length int"


@pytest.mark.parametrize("first_line", [0, (100_000 << 33) + 5_000_000])
def test_generates_all_pairs_for_small_buckets_and_none_for_hot_buckets(
    spark, first_line
):
    bucket_sizes = [1, 2, 3, 17, 31, 32, 33, 100, 5]
    buckets = [
        [first_line + (i << 33) + bucket_index for i in range(size)]
        for bucket_index, size in enumerate(bucket_sizes)
    ]
    rows = [
        (1024 * bucket_index, line, 0, 9)
        for bucket_index, lines in enumerate(buckets)
        for line in lines
    ]
    keys_df = make_df(spark, rows, KEY_SCHEMA)
    layout = fit_layout(keys_df)
    pairs_df = layout.mates(layout.gather(keys_df, col("bucket") == 1024 * 8), 32)
    expected_pairs = [pair for lines in buckets[:5] for pair in combinations(lines, 2)]
    expected_unpaired = [(line, None) for lines in buckets[5:] for line in lines]
    result_df = pairs_df.select(
        layout.line("key").alias("a"), layout.line("mate").alias("b")
    )
    assert to_multiset(result_df, "a", "b") == to_multiset(
        expected_pairs + expected_unpaired
    )


def test_positions_are_exact_in_short_lines_and_rounded_down_in_long_lines(spark):
    exact = [(0, 1), (126, 127), (127, 128), (0, 255), (254, 255)]
    quantized = {
        (0, 256): (0, 256),
        (286, 287): (256, 256),
        (69_999, 70_000): (4_064, 4_064),
    }
    keys_df = make_df(
        spark, [(7, 1, *position) for position in [*exact, *quantized]], KEY_SCHEMA
    )
    packed_df = (
        fit_layout(keys_df)
        .gather(keys_df, lit(False))
        .selectExpr("explode(keys) AS key")
    )
    result_df = packed_df.select(*unpack_start_and_length("key")).toDF(
        "start", "length"
    )
    assert to_multiset(result_df, "start", "length") == to_multiset(
        [*exact, *quantized.values()]
    )


def test_list_and_task_counts_scale_with_word_count(spark):
    lines_df = make_df(
        spark, [(line, 10**9) for line in range(40)], "line bigint, length int"
    )
    layout = fit_layout(lines_df, parts=4)
    assert layout.lists * LIST_KEYS >= 10**10 and layout.tasks * TASK_KEYS >= 10**10
