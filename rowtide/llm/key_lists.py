"""Group lines that share a key by shuffling arrays of packed integers instead of rows.

There is one key per word, and shuffling, sorting and windowing cost Spark far more per row than per
array element. Each key is therefore packed into a bigint that holds, from high to low bits, its
slot, its line and its position in that line. The bucket determines the list and the slot, so
sorting a list makes keys from the same bucket adjacent. Buckets that collide on a slot are merged,
which can only add candidate pairs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, when

from rowtide.session import get_shuffle_partitions

# Keys per list, keys per task and slots per key. These only affect load balancing.
LIST_KEYS = 50_000
TASK_KEYS = 2_000_000
SLOTS_PER_KEY = 4
# A key's start and its line's length take one byte each. For lines of ROUGH_WORDS words or more,
# both are rounded down to a multiple of ROUGH_STEP and capped at LONG_LINE_WORDS.
PLACE_BITS, ROUGH_WORDS, ROUGH_STEP = 16, 256, 32
LONG_LINE_WORDS = 127 * ROUGH_STEP
# monotonically_increasing_id() stores the partition ID above this many low bits.
ROW_BITS = 33


@dataclass(frozen=True)
class KeyLayout:
    """Packed key layout, based on the maximum IDs per partition and the line number bit width."""

    stride: int
    line_bits: int
    lists: int
    tasks: int

    def settings(self) -> dict[str, str]:
        """Return Spark settings that scale tasks with key count, since lists are built in memory."""
        return {
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "131072",
            "spark.sql.files.minPartitionNum": str(self.tasks),
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                self.tasks
            ),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(4 * TASK_KEYS),
        }

    def gather(self, keys: DataFrame, is_hot_key: Column) -> DataFrame:
        """Pack (bucket, line, start, length) rows into a sorted ``keys`` array per ``list``.

        Known hot keys do not need to be paired, so they are distributed by line across lists with
        negative IDs.
        """
        num_slots = 1 << (63 - self.line_bits - PLACE_BITS)
        slot = f"(bucket DIV {self.lists}) & {num_slots - 1}"
        line_number = (
            f"(line >> {ROW_BITS}) * {self.stride} + (line & {(1 << ROW_BITS) - 1})"
        )
        start, length = (
            f"least({name}, {LONG_LINE_WORDS}) DIV {ROUGH_STEP}"
            for name in ("start", "length")
        )
        # The high byte exceeds the low byte only for exact positions, which identifies the encoding.
        quantized = f"256 * ({start}) + 128 + {length}"
        position = f"if(length < {ROUGH_WORDS}, 256 * length + start, {quantized})"
        key = expr(
            f"(((({slot}) << {self.line_bits}) + {line_number}) << {PLACE_BITS}) + {position}"
        )
        list_id = when(is_hot_key, expr("~(line >> 8)")).otherwise(
            col("bucket") % self.lists
        )
        packed = keys.select(list_id.alias("list"), key.alias("key"))
        return packed.groupBy("list").agg(sort_array(collect_list("key")).alias("keys"))

    def mates(self, key_lists: DataFrame, hot_key_threshold: int) -> DataFrame:
        """Pair each ``key`` with every later key in its bucket as ``mate``; hot keys get null."""
        slot_shift = self.line_bits + PLACE_BITS

        def in_same_bucket(offset: str) -> str:
            return (
                f"(get(keys, at + ({offset})) >> {slot_shift}) = (key >> {slot_shift})"
            )

        exploded = key_lists.selectExpr("*", "posexplode(keys) AS (at, key)")
        matched = exploded.filter(
            f"list < 0 OR {in_same_bucket('1')} OR {in_same_bucket('-1')}"
        )
        matched = matched.withColumns({"ahead": lit(0), "behind": lit(0)})
        # Binary search for both ends of the bucket, only as far as needed to detect a hot key.
        for bit in reversed(range((hot_key_threshold - 1).bit_length())):
            ahead = f"ahead + {1 << bit}"
            behind = f"behind - {1 << bit}"
            updated_bounds = {
                "ahead": expr(f"if({in_same_bucket(ahead)}, {ahead}, ahead)"),
                "behind": expr(f"if({in_same_bucket(behind)}, {behind}, behind)"),
            }
            matched = matched.withColumns(updated_bounds)
        is_hot_key = f"list < 0 OR ahead - behind + 1 >= {hot_key_threshold}"
        later_keys = (
            f"if({is_hot_key}, array(bigint(NULL)), slice(keys, at + 2, ahead))"
        )
        return matched.selectExpr("key", f"explode({later_keys}) AS mate")

    def line(self, key_col: str) -> Column:
        """Extract the line ID from a packed key."""
        line_number = f"(({key_col} >> {PLACE_BITS}) & {(1 << self.line_bits) - 1})"
        return expr(
            f"(({line_number} DIV {self.stride}) << {ROW_BITS}) + {line_number} % {self.stride}"
        )


def fit_layout(lines: DataFrame, parts: int = 1) -> KeyLayout:
    """Compute the layout for one of ``parts`` key splits from the ``line`` and ``length`` columns."""
    max_partition, max_row, num_words = lines.selectExpr(
        f"nvl(max(line >> {ROW_BITS}), 0)",
        f"nvl(max(line & {(1 << ROW_BITS) - 1}), 0)",
        "nvl(sum(length), 0)",
    ).first()
    line_bits = ((max_partition + 1) * (max_row + 1)).bit_length()
    num_slots = 1 << (63 - line_bits - PLACE_BITS)
    keys_per_list = max(min(LIST_KEYS, num_slots // SLOTS_PER_KEY), 1)
    num_tasks = max(
        num_words // parts // TASK_KEYS, get_shuffle_partitions(lines.sparkSession)
    )
    return KeyLayout(
        max_row + 1,
        line_bits,
        max(num_words // parts // keys_per_list, 8 * num_tasks),
        num_tasks,
    )


def unpack_start_and_length(key_col: str) -> tuple[Column, Column]:
    """Extract a packed key's start position and line length, both rounded down for long lines."""
    high = f"int(({key_col} >> 8) & 255)"
    low = f"int({key_col} & 255)"
    start = expr(f"if({high} > {low}, {low}, {high} * {ROUGH_STEP})")
    return start, expr(f"if({high} > {low}, {high}, ({low} & 127) * {ROUGH_STEP})")
