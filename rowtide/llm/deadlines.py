"""Earliest-deadline-first scheduling using ranking passes instead of iterating over slots.

Each block starts at its release slot. A pass ranks the blocks within intervals of 2 ** n slots
and defers those that exceed an interval's capacity to the start of the next. Processing the odd
intervals from shortest to longest, then the even ones from longest to shortest, assigns each block
the same slot as a sequential scheduler would (Dekel and Sahni, "Binary trees and parallel
scheduling algorithms", 1983).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    row_number,
    shiftleft,
    shiftright,
    when,
)

from rowtide.operators.ordered import with_running_aggregates, sum_before
from rowtide.session import get_shuffle_partitions
from rowtide.workspace import materialize

PRIORITY_COLUMNS = ["deadline", "lane"]
EVEN, ODD = 0, 1


def assign_slots(blocks_df: DataFrame, horizon: int, frame_bits: int) -> DataFrame:
    """Assign each ``slot`` below ``horizon`` to the released block with the earliest deadline.

    Each block has a ``release``, a ``deadline`` and a ``lane`` tiebreaker, and a feasible schedule
    must exist. Blocks not scheduled before ``horizon`` are dropped. The passes within a frame of
    ``2 ** frame_bits`` slots share one shuffle.
    """
    levels = range(horizon.bit_length())
    intra_frame_levels = levels[:frame_bits]
    cross_frame_levels = levels[frame_bits:]
    num_partitions = min(
        (horizon >> frame_bits) + 1, get_shuffle_partitions(blocks_df.sparkSession)
    )

    def schedule_within_frames(
        df: DataFrame, levels: Sequence[int], parity: int
    ) -> DataFrame:
        df = df.withColumn("frame", _interval_index(frame_bits)).repartition(
            num_partitions, "frame"
        )
        for level in levels:
            priority_window = Window.partitionBy(
                "frame", _interval_index(level)
            ).orderBy(*PRIORITY_COLUMNS)
            rank = row_number().over(priority_window) - 1
            df = df.withColumn("slot", _deferred_slot(rank, level, parity))
        return materialize(df.drop("frame")).filter(col("slot") < horizon)

    released_df = blocks_df.filter(col("release") < horizon).withColumn(
        "slot", col("release")
    )
    scheduled_df = schedule_within_frames(released_df, intra_frame_levels, ODD)
    return schedule_within_frames(
        _schedule_across_frames(scheduled_df, cross_frame_levels, frame_bits),
        intra_frame_levels[::-1],
        EVEN,
    )


def _schedule_across_frames(
    blocks_df: DataFrame, levels: Sequence[int], frame_bits: int
) -> DataFrame:
    """Run the cross-frame passes. Blocks due within their frame are counted but never moved.

    The longest odd interval is skipped because there is no later interval to defer to.
    """
    is_due_in_frame = col("deadline") <= _interval_end(frame_bits)
    fixed_df = blocks_df.filter(is_due_in_frame)
    frame_counts_df = fixed_df.groupBy(_interval_end(frame_bits).alias("deadline")).agg(
        F.min("slot").alias("slot"), count("*").alias("load")
    )
    movable_df = blocks_df.filter(~is_due_in_frame).withColumn("load", lit(1))
    df = movable_df.unionByName(frame_counts_df, allowMissingColumns=True)
    for level, parity in [(n, ODD) for n in levels[:-1]] + [
        (n, EVEN) for n in levels[::-1]
    ]:
        df = materialize(df.withColumn("stretch", _interval_index(level)))
        ranked_df = with_running_aggregates(
            df, ["stretch"], PRIORITY_COLUMNS, {"ahead": sum_before(col("load"))}
        )
        df = ranked_df.withColumn(
            "slot", _deferred_slot(col("ahead"), level, parity)
        ).drop("ahead")
    return fixed_df.union(df.filter("lane IS NOT NULL").select(*blocks_df.columns))


def _interval_index(level: int) -> Column:
    return shiftright("slot", level)


def _interval_end(level: int) -> Column:
    return shiftleft(_interval_index(level) + 1, level)


def _deferred_slot(rank: Column, level: int, parity: int) -> Column:
    """Return a block's slot after one pass, given its zero-based ``rank`` within its interval."""
    exceeds_capacity = (_interval_index(level) % 2 == parity) & (rank >= 2**level)
    return when(exceeds_capacity, _interval_end(level)).otherwise(col("slot"))
