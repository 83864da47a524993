"""Prefilter a large table to avoid shuffling all of it when a join needs only a few keys.

This is typical for a micro-batch. Its join keys are counted and then broadcast as 8-byte hashes, so
the broadcast size is bounded regardless of key width. Key matching is null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

MAX_BROADCAST_KEYS = 1_000_000


def prefilter_by_keys(
    table: DataFrame, batch_df: DataFrame, keys: Sequence[str], size: int | None = None
) -> DataFrame:
    """Filter ``table`` by the batch's key hashes, unless the batch is too large to broadcast.

    ``size`` is an optional upper bound on the rows in ``batch_df``, which avoids a ``count()``.
    """
    if batch_df.select(*keys).dtypes != table.select(*keys).dtypes:
        raise ValueError(
            f"The keys {list(keys)} must have the same types on both sides"
        )
    if (batch_df.count() if size is None else size) > MAX_BROADCAST_KEYS:
        return table
    key_hashes_df = broadcast(batch_df.select(xxhash64(*keys).alias("_wanted")))
    return table.join(key_hashes_df, xxhash64(*keys) == col("_wanted"), "left_semi")
