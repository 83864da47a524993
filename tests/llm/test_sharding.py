import random
import re
from collections import Counter, defaultdict

import pytest

from rowtide.llm import queries
from rowtide.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    find_shard_capacity,
    write_shards,
)
from tests.compare import data_dir
from tests.helpers import configured, get_physical_plan
from tests.llm.samples import make_documents, make_edge_case_rows


def one_by_one(sizes, capacity):
    """Return the item sizes in each bin, using a reference best-fit decreasing implementation."""
    bins = []
    for size in sorted(sizes, reverse=True):
        if candidate_bins := [bin for bin in bins if sum(bin) + size <= capacity]:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


@pytest.mark.parametrize("seed", range(20))
def test_batched_best_fit_matches_sequential_reference(seed):
    rng, bins = random.Random(seed), defaultdict(list)
    sizes = [rng.randint(1, rng.choice([5, 40, 120])) for _ in range(200)]
    for size, first, last, shard in best_fit_decreasing(histogram(sizes), 100):
        bins[shard] += [size] * (last - first + 1)
    assert list(bins.values()) == one_by_one(sizes, 100)


def test_skewed_group_leaves_other_shards_balanced():
    sizes = [*range(1, 300), 22_000]
    hot_size, *other_sizes = map(
        sum, one_by_one(sizes, find_shard_capacity(histogram(sizes), 16))
    )
    assert (
        hot_size == 22_000
        and len(other_sizes) == 15
        and max(other_sizes) < 1.02 * min(other_sizes)
    )


def test_duplicate_texts_are_colocated_in_fixed_capacity_shards(spark, tmp_path):
    rows = [
        (id, "hot" if id % 3 == 0 else f"é{id:04}" * (1 + (id % 7 == 0)))
        for id in range(900)
    ]
    assigned_df = assign_shards(
        make_documents(spark, rows + make_edge_case_rows()), capacity=1_000
    )
    group_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for doc, size, shard, slot in assigned_df.collect():
        assert size == len((doc.text or "").encode()) + 1
        group_sizes[doc.text or "", shard] += size
        slots_by_shard[shard].append(slot)
    assert len(group_sizes) == len({text for text, _ in group_sizes})
    assert sum(map(len, slots_by_shard.values())) == 900 + len(make_edge_case_rows())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    shard_contents = [
        [
            size
            for (_, group_shard), size in group_sizes.most_common()
            if group_shard == shard
        ]
        for shard in sorted(slots_by_shard)
    ]
    assert shard_contents == one_by_one(group_sizes.values(), 1_000)

    write_shards(assigned_df, f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards/shard=2").count() == 300


def test_sixteen_shards_are_balanced_by_bytes_without_shuffling_text(
    spark, without_broadcasts
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assigned_df = queries.sharding(spark, data_dir("sf0.01"))
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput.*", get_physical_plan(assigned_df)
        )
    assert shuffle_inputs and not re.search(r"\b(doc|text)#", "".join(shuffle_inputs))
    shard_sizes = dict(assigned_df.groupBy("shard").sum("size").collect())
    assert set(shard_sizes) == set(range(16)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())


@pytest.mark.parametrize("limits", [{}, {"capacity": 5, "shards": 2}, {"shards": 0}])
def test_requires_exactly_one_positive_limit(spark, limits):
    with pytest.raises(ValueError, match="either"):
        assign_shards(make_documents(spark, []), **limits)
