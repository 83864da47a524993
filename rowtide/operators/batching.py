"""Split ordered rows into batches bounded by row count and age.

A batch boundary depends on all earlier rows in its group, but a large group can still be processed
across tasks. The batch that is open at the start of a block ends within ``max_rows`` rows, so the
block has only that many possible entry offsets (where its first new batch starts). Blocks are
summarized in parallel for every entry offset, a sequential scan of the summaries resolves the
actual offsets, and then all blocks are split in parallel.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, lit, struct, when

from rowtide.functions import times
from rowtide.operators.skew import split_skewed_groups

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMMARY_SCHEMA = (
    "_block int, size bigint, head array<bigint>, "
    "opened array<bigint>, open_rows array<bigint>, open_since array<bigint>"
)
_ENTRY_SCHEMA = "_block int, entry bigint, opened_before bigint, is_last boolean"
_PARTIAL_BATCH_SCHEMA = (
    "batch_no bigint, first bigint, last bigint, row_count bigint, is_last boolean"
)


@dataclass(frozen=True)
class _BatchSplitter:
    keys: list[str]
    max_rows: int
    max_age: int

    def summarize(self, block: pa.Table) -> pa.Table:
        """Compute a block's batch count and final open-batch state for each entry offset."""
        timestamps = block.sort_by("_order")["_clock"].to_numpy()
        size = len(timestamps)
        next_start = self._following(timestamps)
        # Pointer jumping: each row points to a later batch start, or to itself if there is none.
        # Every pass doubles the distance covered.
        last_start = np.where(next_start < size, next_start, np.arange(size))
        hops = (next_start < size).astype(np.int64)
        for _ in range(size.bit_length()):
            hops = hops + hops[last_start]
            last_start = last_start[last_start]
        open_batch_start = last_start[: self.max_rows]
        return self._with_keys(
            block,
            _block=block["_block"][:1],
            size=[size],
            head=[timestamps[: self.max_rows]],
            opened=[hops[: self.max_rows] + 1],
            open_rows=[size - open_batch_start],
            open_since=[timestamps[open_batch_start]],
        )

    def enter(self, summaries: pa.Table) -> pa.Table:
        """Resolve the entry offset and number of preceding batches for each block in a group."""
        summaries = summaries.sort_by("_block")
        entry_offsets, opened_before = [], []
        num_batches, open_rows, open_since = 0, self.max_rows, 0
        for block in summaries.to_pylist():
            candidates = block["head"][: self.max_rows - open_rows]
            expired = (
                i for i, ts in enumerate(candidates) if ts - open_since >= self.max_age
            )
            offset = next(expired, len(candidates))
            entry_offsets.append(offset)
            opened_before.append(num_batches)
            if offset == block["size"]:
                open_rows += offset
            else:
                num_batches += block["opened"][offset]
                open_rows, open_since = (
                    block["open_rows"][offset],
                    block["open_since"][offset],
                )
        return self._with_keys(
            summaries,
            _block=summaries["_block"],
            entry=entry_offsets,
            opened_before=opened_before,
            is_last=np.arange(len(entry_offsets)) == len(entry_offsets) - 1,
        )

    def cut(self, block: pa.Table) -> pa.Table:
        """Split a block into partial batches. Rows before the entry offset join the prior batch."""
        block = block.sort_by("_order")
        order = block["_order"].to_numpy()
        next_start = self._following(block["_clock"].to_numpy())
        state = (
            block.select(["entry", "opened_before", "is_last"])
            .slice(0, 1)
            .to_pylist()[0]
        )
        bounds = [0, state["entry"]] if state["entry"] else [0]
        while bounds[-1] < len(order):
            bounds.append(min(next_start[bounds[-1]], len(order)))
        starts = np.array(bounds[:-1])
        ends = np.array(bounds[1:])
        first_batch_no = state["opened_before"] + (0 if state["entry"] else 1)
        return self._with_keys(
            block,
            batch_no=first_batch_no + np.arange(len(starts)),
            first=order[starts],
            last=order[ends - 1],
            row_count=ends - starts,
            is_last=(ends == len(order)) & state["is_last"],
        )

    def _following(self, timestamps: np.ndarray) -> np.ndarray:
        """For each row, return the next batch's start index if a batch started at that row."""
        # Sparse table of max timestamps over windows of 1, 2, 4, ... rows, for a binary search.
        range_max = [timestamps]
        indices = np.arange(len(timestamps))
        for level in range(min(self.max_rows, len(timestamps)).bit_length() - 1):
            range_max.append(
                np.maximum(
                    range_max[-1], range_max[-1].take(indices + 2**level, mode="clip")
                )
            )
        end = indices + 1
        for level, window_max in reversed(list(enumerate(range_max))):
            end += (
                window_max.take(end, mode="clip") - timestamps < self.max_age
            ) * 2**level
        return np.minimum(end, indices + self.max_rows)

    def _with_keys(self, group: pa.Table, **columns: Sequence) -> pa.Table:
        values = pa.table(columns)
        keys = group.select(self.keys).take(np.zeros(values.num_rows, dtype=int))
        return pa.table([*keys.columns, *values.columns], names=[*self.keys, *columns])


def split_into_batches(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    time_col: str,
    max_rows: int,
    max_age: timedelta,
) -> DataFrame:
    """Split each group's rows into batches, ordered by the unique integer column ``order_col``.

    A row joins the open batch unless the batch is full or the row's ``time_col`` is at least
    ``max_age`` after that of the batch's first row. Timestamps may be out of order but not null.
    Returns one row per batch with the keys, ``batch_no``, the ``first`` and ``last`` order values,
    ``row_count`` and ``closed_by``: ``count``, ``time`` or, for an incomplete last batch, ``end``.
    """
    splitter = _BatchSplitter(list(keys), max_rows, times.to_microseconds(max_age))
    key_fields = "".join(
        f"`{key}` {df.schema[key].dataType.simpleString()}, " for key in keys
    )
    projected = df.select(
        *keys,
        col(order_col).cast("bigint").alias("_order"),
        times.epoch_micros(col(time_col)).alias("_clock"),
    )
    default_state = {"_block": 0, "entry": 0, "opened_before": 0, "is_last": True}
    if blocks := split_skewed_groups(projected, keys, ["_order"]):
        block_states = (
            blocks.assign(projected.filter(blocks.is_large))
            .groupBy(*keys, "_block")
            .applyInArrow(
                lambda block: splitter.summarize(block), key_fields + _SUMMARY_SCHEMA
            )
            .groupBy(*keys)
            .applyInArrow(
                lambda summaries: splitter.enter(summaries), key_fields + _ENTRY_SCHEMA
            )
            .select(
                struct(*keys, "_block").alias("_owner"),
                "entry",
                "opened_before",
                "is_last",
            )
        )
        # Safe to broadcast: there is one row per block, and the number of blocks is bounded.
        join_condition = struct(*keys, "_block") == col("_owner")
        joined = blocks.assign(projected).join(
            broadcast(block_states), join_condition, "left"
        )
        with_state = joined.drop("_owner").fillna(default_state)
    else:
        with_state = projected.withColumns(
            {name: lit(value) for name, value in default_state.items()}
        )

    partial_batches = with_state.groupBy(*keys, "_block").applyInArrow(
        lambda block: splitter.cut(block), key_fields + _PARTIAL_BATCH_SCHEMA
    )
    closed_by = when(F.sum("row_count") == max_rows, "count").when(
        bool_or("is_last"), "end"
    )
    return partial_batches.groupBy(*keys, "batch_no").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("row_count").alias("row_count"),
        closed_by.otherwise("time").alias("closed_by"),
    )
