"""Skew-tolerant running aggregates over ordered groups.

A plain window sends each group to one task, and an unpartitioned window sends the whole table to
one task. Here skewed groups are split into blocks. Each block is aggregated independently and then
combined with a carry value, computed from one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rowtide.operators.skew import BLOCK, split_skewed_groups


@dataclass(frozen=True)
class Scan:
    """A running aggregate that can be computed block by block."""

    value: Column
    # Aggregates a named column over a window of rows or block summaries.
    over: Callable[[str, WindowSpec], Column]
    # Summarizes a named column for one block, given the sort key.
    summarize: Callable[[str, Column], Column]
    # Combines the block-local result with the carry, which may be null.
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> Scan:
    """Build a scan that sums the preceding rows in the group, or gives 0 if there are none."""
    return Scan(
        value,
        lambda name, window: zeroifnull(F.sum(name).over(_preceding_frame(window))),
        lambda name, order: F.sum(name),
        lambda local, carry: local + zeroifnull(carry),
    )


def count_before() -> Scan:
    """Build a scan that counts the preceding rows in the group."""
    return sum_before(lit(1))


def group_sum(value: Column) -> Scan:
    """Build a scan that sums all rows in the group."""
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return Scan(
        value,
        lambda name, window: F.sum(name).over(window.rowsBetween(*full_frame)),
        lambda name, order: F.sum(name),
        lambda local, carry: coalesce(carry, local),
    )


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum over the preceding rows in the group."""
    return Scan(
        value,
        lambda name, window: F.max(name).over(_preceding_frame(window)),
        lambda name, order: F.max(name),
        greatest,
    )


def min_before(value: Column) -> Scan:
    """Build a scan for the minimum over the preceding rows in the group."""
    return Scan(
        value,
        lambda name, window: F.min(name).over(_preceding_frame(window)),
        lambda name, order: F.min(name),
        least,
    )


def last_before(value: Column) -> Scan:
    """Build a scan for the last non-null value among the preceding rows in the group."""
    return Scan(
        value,
        lambda name, window: last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda name, order: max_by(name, when(isnotnull(name), order)),
        coalesce,
    )


def first_after(value: Column) -> Scan:
    """Build a scan for the first non-null value among the following rows in the group."""
    return Scan(
        value,
        lambda name, window: expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        lambda name, order: min_by(name, when(isnotnull(name), order)),
        coalesce,
    )


def _apply_scans(
    df: DataFrame, scans: Mapping[str, Scan], window: WindowSpec
) -> DataFrame:
    return df.withColumns(
        {name: scan.over(name, window) for name, scan in scans.items()}
    )


def _compute_block_carries(
    blocked_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    """Return each block's key (``_owner``) and carry (``_carried``) from the rest of its group."""
    aggs = [
        scan.summarize(name, struct(*order_by)).alias(name)
        for name, scan in scans.items()
    ]
    summary_df = blocked_df.groupBy(*keys, BLOCK).agg(*aggs)
    return _apply_scans(
        summary_df, scans, Window.partitionBy(*keys).orderBy(BLOCK)
    ).select(struct(*keys, BLOCK).alias("_owner"), struct(*scans).alias("_carried"))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Scan],
    like: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and sorted ascending by ``order_by``.

    Null keys form a group and nulls sort first. ``df`` is shuffled once but read more than once, so
    it must be deterministic. If it is expensive to compute, pass a cheaper DataFrame with similar
    key and sort values as ``like`` to sample the block boundaries from. Rows with equal key and
    sort values share a block, so deduplicate first. Pass the row count as ``size`` to skip a count.
    """
    blocks = split_skewed_groups(df if like is None else like, keys, order_by, size)
    values_df = df.withColumns({name: scan.value for name, scan in scans.items()})
    if blocks is None:
        return _apply_scans(
            values_df, scans, Window.partitionBy(*keys).orderBy(*order_by)
        )

    skewed_df = blocks.assign(values_df.filter(blocks.is_large))
    # Safe to broadcast: there is one carry per block, and the number of blocks is bounded.
    carries_df = broadcast(_compute_block_carries(skewed_df, keys, order_by, scans))
    carry = col("_carried")
    result_cols = {
        name: scan.combine(col(name), carry[name]) for name, scan in scans.items()
    }
    return (
        _apply_scans(
            blocks.assign(values_df),
            scans,
            Window.partitionBy(*keys, BLOCK).orderBy(*order_by),
        )
        .join(carries_df, struct(*keys, BLOCK) == col("_owner"), "left")
        .withColumns(result_cols)
        .select(*values_df.columns)
    )


def assign_sequence_ids(
    df: DataFrame,
    order_by: Sequence[str],
    start: int = 0,
    out: str = "id",
    within: Sequence[str] = (),
    size: int | None = None,
) -> DataFrame:
    """Set ``out`` to a gapless sequence number, sorted by ``order_by`` per ``within`` group.

    Pass the row count as ``size`` to skip a count.
    """
    counted_df = with_running_aggregates(
        df, within, order_by, {"_earlier": count_before()}, size=size
    )
    return counted_df.withColumn(out, col("_earlier") + start).drop("_earlier")


def _as_probes(
    df: DataFrame, keys: Sequence[str], time_col: str, after_event: bool
) -> DataFrame:
    """Build probe rows that sort just before or after an event with the same timestamp.

    The tie-breaker ``_turn`` is 0 for events and a nonzero hash for probes, so that many rows
    sharing one key and timestamp can still be split into blocks.
    """
    value_cols = [name for name in df.columns if name not in keys]
    salt = pmod(xxhash64(*value_cols), lit(2**31)) + 1
    return df.select(
        *keys,
        col(time_col).alias("_time"),
        (salt if after_event else -salt).alias("_turn"),
        struct(*value_cols).alias("_row"),
    )


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    tie_break: str,
    forward: bool = False,
    strict: bool = False,
    size: int | None = None,
) -> DataFrame:
    """Join each row to the nearest event with the same keys, added as the struct ``match``.

    By default, match the latest event at or before the row's timestamp, breaking ties by the
    highest ``tie_break``. Events with a null timestamp sort first. With ``forward``, match the
    earliest event at or after it, breaking ties by the lowest ``tie_break``. ``strict`` excludes
    equal timestamps. Rows with a null key or timestamp never match. Both sides are unioned into
    one ordered scan, which avoids generating row-event pairs. Pass the combined count of rows and
    events as ``size`` to skip a count.
    """
    values = struct(*[name for name in events_df.columns if name not in keys])
    agg_fn, scan_fn = (min_by, first_after) if forward else (max_by, last_before)
    order_by = ["_time", "_turn"]
    timed_df = events_df.withColumns({"_time": col(event_time), "_turn": lit(0)})
    deduped_df = timed_df.groupBy(*keys, *order_by).agg(
        agg_fn(values, struct(tie_break)).alias("match")
    )
    probes_df = _as_probes(df, keys, row_time, after_event=forward == strict)
    matched_df = with_running_aggregates(
        probes_df.unionByName(deduped_df, allowMissingColumns=True),
        keys,
        order_by,
        {"match": scan_fn(col("match"))},
        like=probes_df.select(*keys, *order_by).union(
            timed_df.select(*keys, *order_by)
        ),
        size=size,
    )
    can_match = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in [*keys, "_time"]))
    return (
        matched_df.filter("_turn <> 0")
        .select(*keys, "_row.*", when(can_match, col("match")).alias("match"))
        .select(*df.columns, "match")
    )
