"""Data skew handling: split groups that are too large for one task.

A fixed-size sample identifies the groups that exceed one task's share of the rows and their split
boundaries. The boundaries only affect load balancing, never the results.
"""

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from rowtide.operators.columns import compute_once
from rowtide.session import get_shuffle_partitions
from rowtide.workspace import materialize

MIN_BLOCK_ROWS_SETTING = "spark.rowtide.minBlockRows"
MIN_BLOCK_ROWS = 2_000
BLOCKS_PER_PARTITION = 4
MAX_BLOCKS = 32_768
SAMPLES_PER_BLOCK = 20
MAX_BROADCAST_ROWS = 500_000

BLOCK = "_block"


def _group_hash(keys: Sequence[str]) -> str:
    return "xxhash64(" + ", ".join(["0", *(f"`{key}`" for key in keys)]) + ")"


def _in_groups_sql(keys: Sequence[str], group_hashes: Iterable[int]) -> str:
    return (
        f"{_group_hash(keys)} IN ({', '.join(f'{group}L' for group in group_hashes)})"
    )


def _place(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    order_exprs = [f"`{name}` AS by{index}" for index, name in enumerate(order_by)]
    return expr(f"struct({', '.join([f'{_group_hash(keys)} AS group', *order_exprs])})")


def _block_count(spark: SparkSession, size: int) -> int:
    min_rows = int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(MIN_BLOCK_ROWS)))
    return min(
        get_shuffle_partitions(spark) * BLOCKS_PER_PARTITION,
        size // min_rows,
        MAX_BLOCKS,
    )


def _sample_boundaries(sort_keys_df: DataFrame, size: int | None) -> list[dict]:
    """Sample the sort keys and return the skewed groups' block boundaries in ascending order."""
    size = sort_keys_df.count() if size is None else size
    num_blocks = _block_count(sort_keys_df.sparkSession, size)
    if num_blocks < 2:
        return []
    stride = min(SAMPLES_PER_BLOCK, size // num_blocks)
    sample_df = sort_keys_df.sample(
        fraction=num_blocks * stride / size, seed=1
    ).orderBy("place")
    # The limit leaves the sample in one sorted partition, so the generated ids are consecutive.
    ranked_df = sample_df.limit(4 * num_blocks * stride).withColumn(
        "rank", monotonically_increasing_id()
    )
    json_rows = (
        ranked_df.filter(col("rank") % stride == 0).select(to_json("place")).collect()
    )
    quantiles = [json.loads(text) for (text,) in json_rows]
    return [
        curr for prev, curr in pairwise(quantiles) if curr["group"] == prev["group"]
    ]


@dataclass(frozen=True)
class BlockBoundaries:
    """Range boundaries that split skewed groups into a bounded number of contiguous blocks."""

    is_large: Column
    place: Column
    place_type: DataType
    cuts: list[dict]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``BLOCK`` index, which is non-decreasing in sort order and 0 for unsplit groups.

        This is a binary search with one projection per step, since Spark generates code for
        projections but not for lambdas. Each step embeds only the boundaries it can reach.
        """
        block = col(BLOCK)
        result_df = df.withColumns(
            {"_place": when(self.is_large, self.place), BLOCK: lit(0)}
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            step = 1 << bit
            boundaries_json = lit(json.dumps(self.cuts[step - 1 :: 2 * step]))
            boundaries = from_json(boundaries_json, ArrayType(self.place_type))
            in_upper_half = col("_place") >= get(boundaries, shiftright(block, bit + 1))
            result_df = result_df.withColumn(
                BLOCK, when(in_upper_half, block + step).otherwise(block)
            )
            # Each step triples the time the optimizer takes to trace a join key through the
            # projections, so insert an optimization barrier every four steps.
            if bit % 4 == 0:
                result_df = compute_once(result_df, BLOCK, block)
        return result_df.drop("_place")


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], size: int | None = None
) -> BlockBoundaries | None:
    """Return block boundaries for groups that exceed one task's share, or ``None`` if none do.

    Reads only the key and sort columns, once to count the rows and once to sample them.
    Pass the row count as ``size`` to skip the count.
    """
    sort_key = _place(keys, order_by)
    sort_keys_df = df.select(sort_key.alias("place"))
    boundaries = _sample_boundaries(sort_keys_df, size)
    if not boundaries:
        return None
    is_skewed = expr(
        _in_groups_sql(keys, {boundary["group"] for boundary in boundaries})
    )
    return BlockBoundaries(
        is_skewed, sort_key, sort_keys_df.schema["place"].dataType, boundaries
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    size: int | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting the hot keys in ``df``.

    The salt is a hash of ``spread_by`` and the row's input partition id. This spreads even
    identical rows and, unlike a random salt, is deterministic across task retries. Only lookup
    rows with hot keys are replicated, once per salt value.

    Pass the row count as ``size`` to skip a count. If ``df`` is expensive to compute, pass a
    cheaper DataFrame to sample as ``like``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the repeated table rows")
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise ValueError(
            f"The keys {list(keys)} must have the same types on both sides"
        )
    sampling_df = df if like is None else like
    boundaries = _sample_boundaries(
        sampling_df.select(_place(keys, []).alias("place")), size
    )
    if not boundaries:
        return df.join(lookup_df, list(keys), how)

    hot_keys = Counter(boundary["group"] for boundary in boundaries)
    map_args = ", ".join(
        f"{group}L, {count + 1}" for group, count in hot_keys.most_common()
    )
    num_salts = expr(
        f"if({_in_groups_sql(keys, hot_keys)}, map({map_args})[{_group_hash(keys)}], 1)"
    )
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(*spread_by, spark_partition_id()), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    at_most: int | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Broadcast join a narrow, derived lookup table if it is small, else use ``salted_join``.

    The lookup table is materialized and counted unless ``at_most`` gives a guaranteed upper bound
    on its row count.
    """
    if at_most is None:
        lookup_df = materialize(lookup_df)
        at_most = lookup_df.count()
    if at_most <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, spread_by, how, like=like)
