import random

import pytest
from pyspark.sql.functions import col, lit

from rowtide.llm import expected_sql, queries
from rowtide.llm.hamming_search import find_nearest_codes, sign_code
from tests.compare import data_dir
from tests.helpers import to_multiset, evaluate, make_df
from tests.llm.samples import assert_matches_sql


def make_codes_df(spark, pairs):
    def to_int64_words(code):
        return [((code >> shift) + 2**63) % 2**64 - 2**63 for shift in (0, 64)]

    rows = [
        (item_id, None if code is None else to_int64_words(code))
        for item_id, code in pairs
    ]
    conflicting_columns = dict.fromkeys(["rank", "distance", "value"], lit("extra"))
    return make_df(spark, rows, "id bigint, code array<bigint>").withColumns(
        conflicting_columns
    )


@pytest.mark.parametrize(
    ("bits", "count"), [(100, 600), (12, 3)], ids=["two words", "too few"]
)
def test_nearest_neighbours_match_brute_force(spark, bits, count):
    rng = random.Random(12)
    centres = [rng.getrandbits(bits) for _ in range(20)]

    def flip_random_bits(centre):
        return centre ^ sum(
            {1 << rng.randrange(bits) for _ in range(rng.randrange(20))}
        )

    items = [
        (
            item_id,
            centres[0] if item_id % 3 == 0 else flip_random_bits(rng.choice(centres)),
        )
        for item_id in range(count)
    ]
    query_items = [*items[:8], (-1, flip_random_bits(centres[1]))]
    expected = []
    for query_id, query_code in query_items:
        nearest = sorted(
            ((query_code ^ item_code).bit_count(), item_id)
            for item_id, item_code in items
        )[:5]
        expected += [
            (query_id, rank, item_id, distance)
            for rank, (distance, item_id) in enumerate(nearest, 1)
        ]
    edge_cases = [(None, centres[0]), (-2, None), items[1]]
    result_df = find_nearest_codes(
        make_codes_df(spark, query_items + edge_cases),
        make_codes_df(spark, items + edge_cases),
        bits,
        k=5,
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_returns_no_rows_when_either_input_is_empty(spark):
    codes_df = make_codes_df(spark, [(1, 5)])
    empty_df = make_codes_df(spark, [])
    assert (
        find_nearest_codes(codes_df, empty_df, 8).isEmpty()
        and find_nearest_codes(empty_df, codes_df, 8).isEmpty()
    )


def test_only_positive_elements_set_bits(spark):
    vectors = [
        None,
        [],
        [1.0, -1.0, 0.0, None, float("nan"), 2.0],
        [0.0] * 63 + [1.0] * 9,
    ]
    assert evaluate(spark, sign_code(col("x"), 66), vectors, "array<float>") == [
        None,
        [0, 0],
        [33, 0],
        [-(2**63), 3],
    ]


def test_query_matches_reference_sql(spark):
    corpus_dir = data_dir("sf0.1")
    assert_matches_sql(
        queries.hamming_top_k(spark, corpus_dir),
        corpus_dir,
        expected_sql.NEAREST_SIGN_CODES,
    )
