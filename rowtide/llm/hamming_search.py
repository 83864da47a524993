"""Exact nearest neighbour search over binary codes using incremental multi-index hashing.

Codes are split into m segments, and each segment is a join key. Two codes within a Hamming distance
of m * (r + 1) - 1 differ in at most r bits of some segment. The search therefore probes all segment
values at radius 0, 1, 2 and so on, and a query is finished once its k-th verified distance lies
within that bound (Norouzi, Punjani and Fleet, "Fast exact search in Hamming space with multi-index
hashing", 2014).
"""

import math
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    get,
    lit,
    nanvl,
    row_number,
    sequence,
    shiftleft,
    when,
)

from rowtide.operators.skew import salted_join, broadcast_or_salted_join
from rowtide.session import get_shuffle_partitions
from rowtide.workspace import materialize

MAX_SEGMENT_BITS = 32
PROBES_PER_TASK = 250_000

# (start bit, width in bits)
Segment = tuple[int, int]


def sign_code(vector: Column, num_bits: int) -> Column:
    """Pack a vector into an array of bigints, lowest bit first, setting a bit per positive element.

    Null, NaN and missing elements are encoded as 0. A null vector returns null.
    """

    def append_bit(acc: Column, position: Column) -> Column:
        is_set = coalesce(nanvl(get(vector, position), lit(0.0)) > 0, lit(False))
        return shiftleft(acc, 1).bitwiseOR(is_set.cast("bigint"))

    starts = range(0, num_bits, 64)
    bit_ranges = [
        sequence(lit(min(start + 64, num_bits) - 1), lit(start)) for start in starts
    ]
    words = [
        aggregate(bit_range, lit(0).cast("bigint"), append_bit)
        for bit_range in bit_ranges
    ]
    return when(vector.isNotNull(), array(*words))


def find_nearest_codes(
    queries: DataFrame,
    items: DataFrame,
    num_bits: int,
    k: int = 10,
    num_segments: int | None = None,
) -> DataFrame:
    """Find the ``k`` nearest items to each query by Hamming distance, breaking ties by lowest ID.

    Both inputs need an ``id`` and a ``code`` of ``num_bits`` bits in the ``sign_code`` format; other
    columns are ignored. Returns ``query_id``, a 1-based ``rank``, ``neighbour_id`` and ``distance``.
    A query that is also an item matches itself. Rows with a null ID or code are dropped, missing
    words default to 0, and rows are deduplicated. If there are fewer than ``k`` items, all are
    returned; if either input is empty, so is the result. ``num_segments`` only affects performance.
    By default, each segment has about as many possible values as there are items.
    """
    if min(num_bits, k) < 1:
        raise ValueError("The numbers of bits and of neighbours must be positive")
    # Among items with the same code, only the k lowest IDs can ever be returned.
    items = _top_k_per_group(
        _normalize_codes(items, num_bits), ["code"], ["id"], k
    ).drop("rank")
    items = materialize(items.toDF("neighbour_id", "theirs"))
    num_items = items.count()
    layout = _layout(
        num_bits,
        num_segments or math.ceil(num_bits / max(num_items.bit_length() - 1, 1)),
    )
    index = _explode_segments(items, "theirs", layout)

    pending = (
        _normalize_codes(queries, num_bits)
        .toDF("query_id", "code")
        .withColumn("bound", lit(num_bits))
    )
    pending = materialize(pending)
    best = None
    finished = []
    radius = 0
    while (num_pending := pending.count()) or not finished:
        candidates = _search_at_radius(
            pending, num_pending, index, num_items, layout, radius
        )
        candidates = candidates if best is None else candidates.unionByName(best)
        ranked = _top_k_per_group(
            candidates, ["query_id", "code"], ["distance", "neighbour_id"], k
        )
        is_kth = col("rank") == min(k, num_items)
        kth_distance = F.max(when(is_kth, col("distance"))).over(
            Window.partitionBy("query_id", "code")
        )
        ranked = materialize(
            ranked.withColumn("kth", kth_distance), at_most=num_pending * k
        )

        is_finished = coalesce(
            col("kth") < len(layout) * (radius + 1), lit(num_items == 0)
        )
        finished.append(ranked.filter(is_finished))
        best = ranked.filter(~is_finished).drop("rank", "kth")
        bounds = ranked.filter("rank = 1").select("query_id", "code", "kth")
        pending = broadcast_or_salted_join(
            pending, bounds, ["query_id", "code"], ["query_id"], at_most=num_pending
        )
        pending = pending.filter(~is_finished).withColumn(
            "bound", coalesce("kth", "bound")
        )
        pending = materialize(pending.drop("kth"), at_most=num_pending)
        radius += 1
    return reduce(DataFrame.union, finished).select(
        "query_id", "rank", "neighbour_id", "distance"
    )


def _normalize_codes(df: DataFrame, num_bits: int) -> DataFrame:
    """Return distinct non-null (id, code) rows, with codes padded or truncated to ``num_bits``."""
    masks = [
        -1 if num_bits - start >= 64 else 2 ** (num_bits - start) - 1
        for start in range(0, num_bits, 64)
    ]
    words_sql = ", ".join(
        f"coalesce(get(code, {i}), 0) & {mask}L" for i, mask in enumerate(masks)
    )
    return (
        df.select("id", "code")
        .dropna()
        .selectExpr("id", f"array({words_sql}) AS code")
        .distinct()
    )


def _top_k_per_group(
    df: DataFrame, group_cols: list[str], order_cols: list[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group. Spark applies the limit before and after the shuffle."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def _layout(num_bits: int, num_segments: int) -> list[Segment]:
    num_segments = min(
        max(num_segments, math.ceil(num_bits / MAX_SEGMENT_BITS)), num_bits
    )
    boundaries = [num_bits * i // num_segments for i in range(num_segments + 1)]
    return [(start, end - start) for start, end in pairwise(boundaries)]


def _segment_sql(code_col: str, segment: Segment) -> str:
    """Build the SQL that extracts one segment of a code. A segment may span two 64-bit words."""
    (word_idx, shift), width = divmod(segment[0], 64), segment[1]
    carry_sql = (
        f" | shiftleft({code_col}[{word_idx + 1}], {64 - shift})"
        if shift + width > 64
        else ""
    )
    return f"((shiftrightunsigned({code_col}[{word_idx}], {shift}){carry_sql}) & {2**width - 1})"


def _explode_segments(df: DataFrame, code_col: str, layout: list[Segment]) -> DataFrame:
    """Explode each code into one row per ``segment``, with that segment's ``value``."""
    values_sql = ", ".join(_segment_sql(code_col, segment) for segment in layout)
    return df.selectExpr("*", f"posexplode(array({values_sql})) AS (segment, value)")


def _search_at_radius(
    queries: DataFrame,
    num_queries: int,
    index: DataFrame,
    num_items: int,
    layout: list[Segment],
    radius: int,
) -> DataFrame:
    """Find items within each query's ``bound`` whose closest segment differs by ``radius`` bits."""
    widths = [width for _, width in layout]
    num_tasks = (
        num_queries
        * sum(math.comb(width, radius) for width in widths)
        // PROBES_PER_TASK
        + 1
    )
    probes = queries.repartition(
        min(num_tasks, get_shuffle_partitions(queries.sparkSession)), "query_id"
    )
    probes = _explode_segments(probes, "code", layout)
    probes = probes.withColumn("bit", get(lit(widths), "segment"))
    # Flip bits in descending order so that each combination is generated once.
    for remaining in reversed(range(radius)):
        next_bit = expr(
            f"explode(if(bit > {remaining}, sequence({remaining}, bit - 1), NULL))"
        )
        probes = probes.withColumn("bit", next_bit).withColumn(
            "value", expr("value ^ (1L << bit)")
        )

    distances = [
        f"bit_count({_segment_sql('code', seg)} ^ {_segment_sql('theirs', seg)})"
        for seg in layout
    ]
    # A pair can match on several segments. Deduplicate by keeping the first with minimum distance.
    sort_keys = ", ".join(
        f"{distance} * {len(layout)} + {i}" for i, distance in enumerate(distances)
    )
    current_key = f"{radius * len(layout)} + segment"
    # Force a sort-merge join: Spark would estimate the probes' size from the queries and broadcast them.
    probes = probes.drop("bit").hint("merge")
    return (
        salted_join(
            index,
            probes,
            ["segment", "value"],
            ["neighbour_id"],
            "inner",
            num_items * len(layout),
        )
        .withColumn("distance", expr(" + ".join(distances)))
        .filter(
            f"distance <= bound AND least({current_key}, {sort_keys}) = {current_key}"
        )
        .select("query_id", "code", "neighbour_id", "distance")
    )
