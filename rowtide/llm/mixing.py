"""Weighted source interleaving using proportionate-fair scheduling. No Python runs on executors.

Block k of a source with weight w is released at slot floor(k / w) and due before slot
ceil((k + 1) / w). Each slot is assigned to the released block with the earliest deadline, so after
any t slots the source deviates from w * t by less than one block (Baruah, Cohen, Plaxton and
Varvel, "Proportionate progress", 1996). Release times and deadlines use integer arithmetic, so the
bound holds for arbitrarily long mixes and arbitrarily small weights.
"""

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    rint,
    xxhash64,
)

from rowtide.llm.corpus import with_row_key
from rowtide.llm.deadlines import assign_slots
from rowtide.operators.ordered import (
    assign_sequence_ids,
    with_running_aggregates,
    sum_before,
)
from rowtide.operators.skew import broadcast_or_salted_join
from rowtide.session import get_shuffle_partitions
from rowtide.workspace import materialize

# Significant decimal digits that a double is guaranteed to preserve.
WEIGHT_DIGITS = 15
# Unreachable sentinel that caps release times and deadlines that would otherwise overflow.
NO_DEADLINE = 2**62
# Blocks are generated in pages of this size so that large sources are distributed across tasks.
PAGE_SIZE = 4_096


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    size_col: str | None = None,
    block_size: int = 1,
    seed: int = 0,
    frame_bits: int = 14,
) -> DataFrame:
    """Interleave documents so that every prefix contains each ``source`` at its target weight.

    ``weights`` is a mapping of sources to relative weights, or a DataFrame with ``source`` and
    ``weight`` columns. Each source's documents are shuffled using ``seed`` and split into blocks
    of ``block_size`` documents, or ``block_size`` units of ``size_col`` if given. A document
    belongs to the block in which it starts. The mix ends at the first slot whose source is
    exhausted, so no document is repeated.

    Returns one row per input row, with the original columns in the ``doc`` struct, the source's
    normalized ``weight``, the ``block`` and its ``release`` and ``deadline``, a ``selected`` flag,
    and the ``slot`` if selected. Sources without a positive weight get nulls and are not selected.
    Null is treated as a regular source, and null sizes or sizes below 1 count as 1. Document text
    is not inspected. Deadline ties are broken by higher weight, then by source name. Duplicate
    rows are scheduled separately, and empty input returns no rows. ``frame_bits`` controls task
    size and does not affect the result.
    """
    if block_size < 1:
        raise ValueError(f"The block size must be positive, not {block_size}")
    keyed_docs = with_row_key(docs)
    doc_size = lit(1) if size_col is None else greatest(col("doc")[size_col], lit(1))
    doc_sizes = keyed_docs.select(
        "row",
        _source_join_key(col("doc.source")),
        doc_size.cast("bigint").alias("amount"),
    )
    lanes = materialize(
        _build_lanes(doc_sizes, _build_weight_table(docs, weights), block_size)
    )
    num_lanes, total_units = lanes.selectExpr(
        "count(*)", "sum(CAST(units AS decimal(38)))"
    ).first()
    total_units = int(total_units or 1)

    weighted_docs = broadcast_or_salted_join(
        doc_sizes, lanes.drop("blocks"), ["origin"], ["row"], "inner", num_lanes
    )
    weighted_docs = weighted_docs.withColumn("luck", xxhash64("row", lit(seed)))
    doc_offsets = with_running_aggregates(
        weighted_docs, ["lane"], ["luck", "row"], {"before": sum_before(col("amount"))}
    )
    doc_blocks = doc_offsets.selectExpr(
        "row", "lane", "units", f"before div {block_size} AS block"
    )
    # Skew is bounded: each join key has at most ``block_size`` rows.
    scheduled = doc_blocks.join(
        _schedule_blocks(lanes, total_units, frame_bits), ["lane", "block"], "left"
    )
    weight = (col("units") / float(total_units)).alias("weight")
    assignments = scheduled.select(
        "row", weight, "block", *_release_and_deadline("block", total_units), "slot"
    )
    mixed_docs = broadcast_or_salted_join(keyed_docs, assignments, ["row"], ["row"])
    return mixed_docs.drop("row").withColumn("selected", isnotnull("slot"))


def capped_weights(docs: DataFrame, cap_multiplier: float = 2.0) -> DataFrame:
    """Weight each ``source`` by its document count, capped at ``cap_multiplier`` times the mean.

    A mix with these weights includes every document from the sources below the cap.
    """
    source_counts = docs.groupBy("source").count()
    (avg_count,) = source_counts.agg(avg("count")).first()
    cap = lit((avg_count or 0.0) * cap_multiplier)
    return source_counts.select("source", least("count", cap).alias("weight"))


def _source_join_key(source: Column) -> Column:
    """Encode a source as a non-null join key."""
    return coalesce(concat(lit("="), source.cast("string")), lit("null")).alias(
        "origin"
    )


def _build_weight_table(
    docs: DataFrame, weights: Mapping[str | None, float] | DataFrame
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_json = json.dumps(
            [{"source": source, "weight": weight} for source, weight in weights.items()]
        )
        entries = from_json(
            lit(weights_json), "array<struct<source: string, weight: double>>"
        )
        weights = docs.sparkSession.range(1).select(inline(entries))
    valid_weights = weights.filter("weight > 0 AND weight < double('infinity')")
    total_weight = F.sum("weight").cast("double").alias("weight")
    return valid_weights.groupBy(_source_join_key(col("source"))).agg(total_weight)


def _build_lanes(
    doc_sizes: DataFrame, weights: DataFrame, block_size: int
) -> DataFrame:
    """Return each weighted source's ``blocks`` count, integer weight (``units``) and ``lane`` rank."""
    num_blocks = expr(f"(sum(amount) + {block_size - 1}) div {block_size} AS blocks")
    weighted_sources = materialize(
        doc_sizes.groupBy("origin").agg(num_blocks).join(weights, "origin")
    )
    (max_weight,) = weighted_sources.agg(F.max("weight")).first()
    # Scaling by powers of ten keeps the ratios of weights such as 0.1 and 0.3 exact.
    scaled_weight = col("weight") / 10.0 ** math.floor(math.log10(max_weight or 1.0))
    units = greatest(rint(scaled_weight * 10 ** (WEIGHT_DIGITS - 1)), lit(1)).cast(
        "bigint"
    )
    scaled = weighted_sources.withColumns({"units": units, "lightness": -units})
    ranked = assign_sequence_ids(scaled, ["lightness", "origin"], out="lane")
    return ranked.select("origin", "lane", "units", "blocks")


def _release_and_deadline(block_col: str, total_units: int) -> list[Column]:
    """Return a block's ``release`` and ``deadline`` for a weight of ``units / total_units``."""
    total_sql = f"CAST({total_units} AS decimal(38))"
    units_sql = "CAST(units AS decimal(38))"
    numerators = {
        "release": f"{block_col} * {total_sql}",
        "deadline": f"({block_col} + 1) * {total_sql} + units - 1",
    }
    return [
        expr(f"least({numerator}, {units_sql} * {NO_DEADLINE}) div units").alias(name)
        for name, numerator in numerators.items()
    ]


def _schedule_blocks(lanes: DataFrame, total_units: int, frame_bits: int) -> DataFrame:
    """Assign a ``slot`` to each (``lane``, ``block``) until any lane is exhausted.

    Each lane gets one extra sentinel block, and the mix ends at the first scheduled sentinel.
    """
    (horizon,) = (
        lanes.select(*_release_and_deadline("blocks", total_units))
        .agg(F.min("deadline"))
        .first()
    )
    pages = lanes.withColumn(
        "first", expr(f"explode(sequence(0L, blocks, {PAGE_SIZE}L))")
    )
    repartitioned = pages.repartition(
        get_shuffle_partitions(lanes.sparkSession), "lane", "first"
    )
    block_index = expr(
        f"explode(sequence(first, least(first + {PAGE_SIZE - 1}, blocks)))"
    )
    blocks = repartitioned.withColumn("block", block_index).select(
        "lane",
        "block",
        expr("block = blocks AS is_missing"),
        *_release_and_deadline("block", total_units),
    )
    scheduled = assign_slots(blocks, horizon or 0, frame_bits)
    (end_slot,) = scheduled.filter("is_missing").agg(F.min("slot")).first()
    return scheduled.filter(col("slot") < (end_slot or 0)).select(
        "lane", "block", "slot"
    )
