"""Exact deduplication using deterministic block IDs. No Python code runs on the executors.

Texts are split into fixed-size blocks, and sorting assigns equal blocks the same integer ID (the
``name`` column). Adjacent IDs are then paired and assigned new IDs, level by level, until each text
has a single ID (Karp, Miller and Rosenberg, "Rapid identification of repeated patterns in strings,
trees and arrays", 1972). IDs come from comparing values, so unlike hashes they cannot collide.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    expr,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from rowtide.llm.corpus import draw, with_row_key, text_or_empty
from rowtide.operators.skew import broadcast_or_salted_join
from rowtide.session import get_shuffle_partitions
from rowtide.workspace import materialize

BUCKETS = 2**30
# Rows to sample per task. A value is frequent if its sample count is at least half this number.
SAMPLES_PER_TASK = 64
MAX_FREQUENT_VALUES = 32_768


def remove_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace to normalize text for comparison."""
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group documents whose texts are identical, ignoring ASCII whitespace.

    Returns one row per input row, with the original columns in the ``doc`` struct, the
    ``group_size``, a ``kept`` flag, and the ID of the group's retained row as ``keep_id``. The row
    with the most code points is retained, with ties broken by lowest ID, nulls last. Null text is
    treated as empty, and texts are never truncated. Only one of a set of duplicate rows is kept.
    Empty input returns no rows.
    """
    keyed_docs = with_row_key(docs)
    text_ids = assign_text_ids(
        keyed_docs, remove_whitespace(text_or_empty("doc.text")), block_bytes
    )
    sort_key = struct(
        (-length(text_or_empty("doc.text"))).alias("brevity"), "row", "doc.doc_id"
    )
    candidates = materialize(
        keyed_docs.select("row", sort_key.alias("claim")).join(text_ids, "row")
    )
    agg_exprs = [F.min("claim").alias("best"), count("*").alias("group_size")]
    groups = (
        candidates.groupBy("level", "name").agg(*agg_exprs).filter("group_size > 1")
    )
    duplicates = broadcast_or_salted_join(
        candidates, groups, ["level", "name"], ["row"], "inner"
    )
    joined = broadcast_or_salted_join(
        keyed_docs, duplicates.select("row", "best", "group_size"), ["row"], ["row"]
    )
    return joined.selectExpr(
        "doc",
        "if(best IS NULL, doc.doc_id, best.doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(best.row = row, true) AS kept",
    )


def assign_text_ids(df: DataFrame, text: Column, block_bytes: int) -> DataFrame:
    """Assign each unique ``row`` a (``level``, ``name``) ID. IDs are equal iff ``text`` is equal."""
    encoded = df.select("row", text.cast("binary").alias("bytes"))
    num_blocks_sql = f"greatest(1, int(ceil(length(bytes) / {block_bytes})))"
    block_sql = f"substr(bytes, n * {block_bytes} + 1, {block_bytes})"
    split_sql = f"transform(sequence(0, width - 1), n -> {block_sql})"
    pieces = encoded.withColumn("width", expr(num_blocks_sql)).selectExpr(
        "row", "width", f"posexplode({split_sql}) AS (position, value)"
    )

    text_ids, num_pending, level = None, df.count(), 0
    while text_ids is None or num_pending:
        piece_ids = materialize(_assign_value_ids(pieces, num_pending))
        finished = piece_ids.filter("width = 1").select(
            "row", lit(level).alias("level"), "name"
        )
        text_ids = finished if text_ids is None else text_ids.union(finished)
        pending = piece_ids.filter("width > 1")
        pieces = _pair_adjacent_pieces(pending)
        level = level + 1
        num_pending = pending.filter("position = 0").count()
    return text_ids


def _pair_adjacent_pieces(piece_ids: DataFrame) -> DataFrame:
    """Pair adjacent IDs to build the next level. A trailing unpaired ID is paired with null."""
    children_sql = ", ".join(
        f"max(if(position % 2 = {side}, name, NULL))" for side in (0, 1)
    )
    parent_cols = [
        expr("(width + 1) div 2 AS parents"),
        expr("position div 2 AS parent"),
    ]
    pairs = piece_ids.groupBy("row", *parent_cols).agg(
        expr(f"struct({children_sql}) AS value")
    )
    return pairs.toDF("row", "width", "position", "value")


def _assign_value_ids(pieces: DataFrame, num_docs: int) -> DataFrame:
    """Replace each ``value`` with an ID, ``name``, built from its bucket and its rank in that bucket.

    Hashing only selects the bucket. To avoid skew, frequent values are detected in a sample of
    documents and get negative IDs from a sorted, size-limited lookup table, so their occurrences
    do not have to be shuffled to the same partition.
    """
    sample_size = get_shuffle_partitions(pieces.sparkSession) * SAMPLES_PER_TASK
    sample = pieces.filter(draw("row") < sample_size / max(num_docs, 1))
    frequent_values = (
        sample.groupBy("value").count().filter(col("count") >= SAMPLES_PER_TASK / 2)
    )
    top_values = frequent_values.orderBy(desc("count"), "value").limit(
        MAX_FREQUENT_VALUES
    )
    frequent_ids = top_values.select(
        "value", (-1 - monotonically_increasing_id()).alias("listed")
    )

    is_frequent = isnotnull("listed")
    bucket_hash = when(is_frequent, xxhash64("row", "position")).otherwise(
        xxhash64("value")
    )
    bucketed = pieces.join(broadcast(frequent_ids), "value", "left").withColumns(
        {
            "bucket": pmod(bucket_hash, lit(BUCKETS)),
            "value": when(~is_frequent, col("value")),
        }
    )
    rank = (
        dense_rank().over(Window.partitionBy("bucket").orderBy("value")).cast("bigint")
    )
    value_id = coalesce("listed", rank * BUCKETS + col("bucket"))
    return bucketed.select("row", "width", "position", value_id.alias("name"))
