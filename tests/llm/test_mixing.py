import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from rowtide.llm.mixing import NO_DEADLINE, capped_weights, mix_sources
from tests.helpers import to_multiset
from tests.llm.samples import make_documents, make_edge_case_rows


def earliest_deadline_first(weights, block_counts):
    """Return the source scheduled in each slot, stopping when the next source is exhausted."""
    consumed, schedule = Counter(), []
    while True:
        released = [
            name for name in weights if consumed[name] // weights[name] <= len(schedule)
        ]
        next_source = min(
            released,
            key=lambda name: (
                math.ceil((consumed[name] + 1) / weights[name]),
                -weights[name],
                name,
            ),
        )
        if consumed[next_source] == block_counts[next_source]:
            return schedule
        consumed[next_source] += 1
        schedule.append(next_source)


def assert_fair_order(mixed_df, shares, sizes):
    """Assert that the mix matches the reference schedule and each source stays within one block of its share."""
    columns = ["doc.source", "release", "slot", "deadline"]
    selected_rows = (
        mixed_df.filter("selected").orderBy("slot").select(*columns).collect()
    )
    total = sum(shares.values())
    weights = {name: Fraction(share, total) for name, share in shares.items()}
    assert [row.source for row in selected_rows] == earliest_deadline_first(
        weights, sizes
    )
    consumed = Counter()
    for slot, row in enumerate(selected_rows):
        consumed[row.source] += 1
        assert row.release <= row.slot == slot < row.deadline
        assert all(
            abs(consumed[name] * total - shares[name] * (slot + 1)) < total
            for name in shares
        )


def make_source_documents(spark, sizes):
    sources = Counter(sizes).elements()
    return make_documents(
        spark, [(id, "text", "en", source) for id, source in enumerate(sources)]
    )


@pytest.mark.parametrize("frame_bits", [5, 14])
def test_mix_meets_deadlines_and_stays_within_one_block_of_each_weight(
    spark, frame_bits
):
    # Sorting by deadline alone would let the heavy source run several blocks ahead.
    shares = {"heavy": 53, "medium": 17, **dict.fromkeys("abcdefghij", 3)}
    sizes = {
        "heavy": 300,
        "medium": 45,
        **dict.fromkeys("abcdefghij", 30),
        "unwanted": 5,
    }
    weights = {name: share / 100 for name, share in shares.items()} | {
        "absent": 50,
        "unwanted": 0,
    }
    mixed_df = mix_sources(
        make_source_documents(spark, sizes), weights, frame_bits=frame_bits
    )
    assert_fair_order(mixed_df, shares, sizes)
    assert (
        mixed_df.count() == sum(sizes.values())
        and mixed_df.filter("selected").count() > 250
    )


def test_mix_of_many_sources_is_fair_when_blocks_are_deferred_across_frames(spark):
    rng = random.Random(4)
    shares = {f"site{n}": int(1.6 ** rng.uniform(0, 14)) for n in range(70)}
    sizes = {name: share // 8 + 2 for name, share in shares.items()}
    mixed_df = mix_sources(make_source_documents(spark, sizes), shares, frame_bits=6)
    assert_fair_order(mixed_df, shares, sizes)


def test_long_mix_does_not_drift_and_includes_lowest_weight_source(spark):
    sizes = {"web": 22_857, "books": 11_429, "code": 5_714, "rare": 1}
    case_prefix = (
        "CASE WHEN id = 40000 THEN 'rare' WHEN id < 22857 THEN 'web' WHEN id < 34286"
    )
    docs_df = spark.range(40_001).selectExpr(
        "id AS doc_id", f"{case_prefix} THEN 'books' ELSE 'code' END AS source"
    )
    mixed_df = mix_sources(docs_df, sizes)
    assert_fair_order(mixed_df, sizes, sizes)
    assert mixed_df.filter("NOT selected").isEmpty()


def test_blocks_can_be_sized_by_column_and_long_documents_span_multiple_blocks(spark):
    rows = [(id, "", "en", "long", 40) for id in range(5)]
    rows += [(id, "", "en", "short", 5) for id in range(20, 80)]
    mixed_df = mix_sources(
        make_documents(spark, rows), {"long": 1, "short": 1}, "n_chars", block_size=20
    )
    slot_counts_df = (
        mixed_df.filter("selected").groupBy("slot", "weight", "doc.n_chars").count()
    )
    expected_long = [(slot, 0.5, 40, 1) for slot in range(0, 20, 4)]
    assert to_multiset(slot_counts_df) == to_multiset(
        expected_long + [(slot, 0.5, 5, 4) for slot in range(1, 20, 2)]
    )


def test_extreme_weight_ratios_do_not_overflow(spark):
    rows = [
        (0, "", "en", "vast", 3),
        *((id, "", "en", "slight", 60_000) for id in (1, 2)),
    ]
    mixed_df = mix_sources(
        make_documents(spark, rows), {"vast": 1e300, "slight": 1e-300}, "n_chars"
    )
    assert to_multiset(mixed_df, "release", "slot") == to_multiset(
        [(0, 0), (0, None), (NO_DEADLINE, None)]
    )


def test_capped_weights_downsample_only_dominant_source_and_keep_edge_case_rows(
    spark, without_broadcasts
):
    docs_df = make_documents(
        spark, [(id, "text", "en", "hot") for id in range(48)] + make_edge_case_rows()
    )
    mixed_df = mix_sources(docs_df, capped_weights(docs_df))
    # The weights sum to 42 slots; the highest-weight source gets three more before a source is exhausted.
    selected = to_multiset(mixed_df.filter("selected"), "doc.source")
    assert selected == {("hot",): 33, ("web",): 6, ("books",): 2, (None,): 4}
    assert to_multiset(mixed_df.filter("NOT selected"), "doc.source") == {("hot",): 15}
