"""Assign documents to shards using best-fit-decreasing bin packing.

Groups of equal size are interchangeable, so the packing only needs a histogram of sizes and places
a whole run of groups at a time. Sizes totalling n bytes have fewer than sqrt(2n) distinct values,
regardless of the number of groups. The result is the same as placing the groups individually.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, md5, octet_length, unhex

from rowtide.llm.bins import Bin, OpenBins
from rowtide.llm.corpus import with_row_key, text_or_empty
from rowtide.operators.ordered import assign_sequence_ids
from rowtide.operators.skew import salted_join, broadcast_or_salted_join
from rowtide.workspace import materialize

# Ranks per page in the range join of groups to runs. Paging keeps the join balanced and linear.
PAGE_SIZE = 256

# (group size, group count) pairs, sorted by size in descending order.
Histogram = Sequence[tuple[int, int]]


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    group: str = "text",
) -> DataFrame:
    """Pack documents into shards, co-locating those with the same value in the ``group`` column.

    Pass either a shard ``capacity``, to pack into few shards, or a number of ``shards``, to use the
    smallest capacity that binary search finds for that count. A group that exceeds the capacity
    gets its own shard. A document's size is its text length in UTF-8 bytes plus one.

    Returns one row per input row, with the original columns in a ``doc`` struct, its ``size``, its
    zero-based ``shard`` and its consecutive ``slot`` in that shard, ordered by id with nulls last.
    Null text and group values are treated as empty. Duplicate rows each get a slot. Ties are broken
    by digest for groups of equal size, and by shard number for shards with equal free space. Empty
    input returns no rows.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    keyed = with_row_key(docs)
    digest = unhex(md5(coalesce(col("doc")[group].cast("string"), lit(""))))
    sized = materialize(
        keyed.select("row", digest.alias("group"), _document_size().alias("size"))
    )
    groups = materialize(sized.groupBy("group").agg(F.sum("size").alias("bytes")))

    counts = (
        groups.groupBy("bytes").count().toArrow().sort_by([("bytes", "descending")])
    )
    histogram = list(zip(counts["bytes"].to_pylist(), counts["count"].to_pylist()))
    runs = list(
        best_fit_decreasing(
            histogram, capacity or find_shard_capacity(histogram, shards)
        )
    )

    assigned = salted_join(
        sized, _map_groups_to_shards(groups, runs), ["group"], ["row"], "inner"
    )
    assigned = materialize(assigned.select("row", "size", "shard"))
    with_slots = assign_sequence_ids(assigned, ["row"], out="slot", within=["shard"])
    return broadcast_or_salted_join(keyed, with_slots, ["row"], ["row"]).select(
        "doc", "size", "shard", "slot"
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot."""
    ordered = assigned.select("doc", "slot", "shard").orderBy("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def best_fit_decreasing(
    histogram: Histogram, capacity: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield runs of groups as ``(size, first_rank, last_rank, shard)``, ranked within each size."""
    bins, num_bins = OpenBins(), 0
    for size, count in histogram:
        rank = 0
        while rank < count:
            if not (best_bin := bins.take_tightest(size)):
                best_bin = Bin(num_bins, capacity)
                num_bins = num_bins + 1
            # Each group reduces the bin's free space, so it remains the best fit until it is full.
            num_packed = min(count - rank, max(best_bin.room // size, 1))
            yield size, rank, rank + num_packed - 1, best_bin.number
            rank += num_packed
            bins.add(Bin(best_bin.number, best_bin.room - num_packed * size))


def find_shard_capacity(histogram: Histogram, shards: int) -> int:
    """Find a capacity that fits the groups into ``shards``, by exponential then binary search.

    The search starts from the average shard size after giving each oversized group its own shard,
    so that one very large group doesn't leave other shards empty.
    """
    remaining_bytes = sum(size * count for size, count in histogram)
    free_shards = shards
    for size, count in histogram:
        if size * free_shards <= remaining_bytes or count >= free_shards:
            break
        remaining_bytes = remaining_bytes - size * count
        free_shards = free_shards - count

    def fits(capacity: int) -> bool:
        return all(
            shard < shards for *_, shard in best_fit_decreasing(histogram, capacity)
        )

    avg_shard_size = max(-(-remaining_bytes // free_shards), 1)
    tolerance = max(avg_shard_size // 10_000, 1)
    low = avg_shard_size - 1
    high = avg_shard_size - 1 + tolerance
    while not fits(high):
        low, high = high, high + 2 * (high - low)
    while high - low > tolerance:
        mid = (low + high) // 2
        low, high = (low, mid) if fits(mid) else (mid, high)
    return high


def _document_size() -> Column:
    return octet_length(text_or_empty("doc.text")).cast("bigint") + 1


def _map_groups_to_shards(
    groups: DataFrame, runs: list[tuple[int, int, int, int]]
) -> DataFrame:
    columns = ["bytes", "first", "last", "shard"]
    runs_table = pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(columns)).T), columns
    )
    pages = expr(f"explode(sequence(first div {PAGE_SIZE}, last div {PAGE_SIZE}))")
    paged_runs = groups.sparkSession.createDataFrame(runs_table).withColumn(
        "page", pages
    )
    ranked = assign_sequence_ids(groups, ["group"], out="rank", within=["bytes"])
    # Hint a sort-merge join: Spark ignores the explode in its size estimate and would broadcast.
    paged_groups = ranked.withColumn("page", expr(f"rank div {PAGE_SIZE}"))
    joined = paged_groups.join(paged_runs.hint("merge"), ["bytes", "page"])
    return joined.filter("rank BETWEEN first AND last").select(
        "group", col("shard").cast("int")
    )
