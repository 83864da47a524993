"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Only documents longer than the context length are split (Ding et al., "Fewer truncations improve
language modeling", 2024). The pieces are partitioned into pools whose size is bounded regardless of
source or cluster skew, and each pool is packed by one task. Pools are contiguous ranges if an order
is given, such as that of a source mix, and hash partitions otherwise. Hash-partitioned pools are
paired up to repack their least-filled sequences, recursively, until one pool remains.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    expr,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from rowtide.llm.bins import Bin, OpenBins
from rowtide.llm.corpus import with_row_key
from rowtide.operators.ordered import (
    assign_sequence_ids,
    with_running_aggregates,
    sum_before,
)
from rowtide.operators.skew import broadcast_or_salted_join
from rowtide.session import get_shuffle_partitions
from rowtide.workspace import materialize

PIECE_COLUMNS = ["doc_id", "source", "start", "tokens"]
PACKED_SCHEMA = (
    "doc_id bigint, source string, start bigint, tokens bigint, "
    "row bigint, cluster bigint, pool bigint, bin bigint, offset bigint, passed_on boolean"
)


def pack_sequences(
    docs: DataFrame,
    tokens: Column,
    cluster: Column,
    context_length: int = 2_048,
    max_per_source: int = 1,
    pool_pieces: int = 8_192,
    order: Column | None = None,
) -> DataFrame:
    """Pack documents into sequences of at most ``context_length`` tokens, dropping no tokens.

    ``tokens`` is a document's token count and ``cluster`` is its duplicate cluster. A sequence
    holds at most one piece per cluster and ``max_per_source`` pieces per ``source``. Packing is
    best-fit decreasing: each piece goes to the fullest sequence in its pool that has capacity and
    no conflict. If ``order`` is given, it is preserved across pools, so a source mix keeps its
    weights throughout. Otherwise, the least-filled sequences are repacked across pools, which
    never increases the sequence count.

    Returns one row per piece, with ``doc_id``, ``source``, its ``start`` in the document, its
    number of ``tokens``, a gapless ``sequence`` id and its ``offset`` in that sequence. A document
    with a null or zero length yields one row with a null sequence. Null sources and clusters never
    conflict. Ties are broken by id, then by earliest-opened sequence. Duplicate rows are packed
    separately, other columns are ignored, and empty input returns no rows.
    """
    if min(context_length, max_per_source, pool_pieces) < 1:
        raise ValueError(
            "The context, the pieces per source and the pool size must be positive"
        )
    length = greatest(tokens.cast("bigint"), lit(0)).alias("length")
    cluster_hash = _hash_cluster(cluster).alias("cluster")
    columns = [
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        length,
        cluster_hash,
    ]
    columns += [] if order is None else [order.alias("place")]
    keyed_docs = with_row_key(materialize(docs.select(*columns))).select("row", "doc.*")
    piece_start = expr(
        f"explode(sequence(0L, greatest(length - 1, 0), {context_length}L))"
    )
    piece_length = expr(f"least(length - start, {context_length})")
    pieces = keyed_docs.withColumn("start", piece_start).withColumn(
        "tokens", piece_length
    )

    non_empty = pieces.filter("tokens > 0")
    num_pieces = non_empty.count()
    num_pools = num_pieces // pool_pieces + 1
    if order is None:
        pooled = non_empty.withColumn(
            "pool", pmod(xxhash64("row", "start"), lit(num_pools))
        )
    else:
        ranked = assign_sequence_ids(
            non_empty, ["place", "row", "start"], out="rank"
        ).drop("place")
        pooled = ranked.withColumn(
            "pool", expr(f"rank div {num_pieces // num_pools + 1}")
        )
    packed = _pack_pools(
        pooled, num_pools, context_length, max_per_source, joins_pools=order is None
    )

    bin_counts = packed.groupBy("pool").agg(expr("max(bin) + 1 AS bins"))
    pool_offsets = with_running_aggregates(
        bin_counts, [], ["pool"], {"earlier": sum_before(col("bins"))}
    )
    with_offsets = broadcast_or_salted_join(
        packed, pool_offsets, ["pool"], ["bin"], at_most=3 * num_pools
    )
    assignments = with_offsets.select(
        *PIECE_COLUMNS, expr("earlier + bin AS sequence"), "offset"
    )
    return assignments.unionByName(
        pieces.filter("tokens = 0").select(*PIECE_COLUMNS), allowMissingColumns=True
    )


def build_sequences(
    docs: DataFrame,
    token_ids: Column,
    cluster: Column,
    context_length: int = 2_048,
    max_per_source: int = 1,
    order: Column | None = None,
) -> DataFrame:
    """Pack documents with ``pack_sequences`` and assemble each sequence's ``token_ids``.

    Returns one row per ``sequence``, with its unpadded ``token_ids`` and its ordered ``pieces``
    for attention masking. Each piece has an ``offset``, a ``doc_id`` and its ``start`` in the
    document. Documents with no tokens are omitted, and rows that share an id each contribute their
    own tokens.
    """
    columns = [token_ids.alias("ids"), _hash_cluster(cluster).alias("cluster")]
    columns += [] if order is None else [order.alias("place")]
    keyed_docs = with_row_key(
        materialize(docs.select("doc_id", "source", *columns))
    ).select("row", "doc.*")
    assignments = pack_sequences(
        keyed_docs.withColumn("doc_id", col("row")),
        array_size("ids"),
        col("cluster"),
        context_length,
        max_per_source,
        order=None if order is None else col("place"),
    ).select(col("doc_id").alias("row"), "start", "sequence", "offset")

    starts_sql = f"sequence(0, size(ids) - 1, {context_length})"
    piece_sql = (
        f"named_struct('start', bigint(n), 'ids', slice(ids, n + 1, {context_length}))"
    )
    pieces = keyed_docs.filter("size(ids) > 0").selectExpr(
        "row", "doc_id", f"inline(transform({starts_sql}, n -> {piece_sql}))"
    )
    # collect_list is bounded: each group holds at most ``context_length`` tokens.
    sorted_pieces_sql = (
        "sort_array(collect_list(struct(struct(offset, doc_id, start) AS piece, ids)))"
    )
    per_sequence = pieces.join(assignments, ["row", "start"]).groupBy("sequence")
    return per_sequence.agg(expr(sorted_pieces_sql).alias("parts")).selectExpr(
        "sequence", "flatten(parts.ids) AS token_ids", "parts.piece AS pieces"
    )


def _hash_cluster(cluster: Column) -> Column:
    return when(cluster.isNotNull(), xxhash64(cluster))


def _pack_pools(
    pooled: DataFrame,
    num_pools: int,
    context_length: int,
    max_per_source: int,
    joins_pools: bool,
) -> DataFrame:
    """Pack each pool and, if ``joins_pools`` is set, recursively repack underfilled bins.

    Each round uses half as many pools, with ids following those of the previous round.
    """
    should_repack = joins_pools and num_pools > 1

    def pack(pool: pa.Table) -> pa.Table:
        packed = _pack_pool(pool, context_length, max_per_source)
        # Best fit can use more bins than the previous round; if so, keep the existing packing.
        if "bin" in pool.column_names and len(pool["bin"].unique()) < len(
            packed["bin"].unique()
        ):
            packed = pool.select(packed.column_names)
        return _mark_bins_for_repacking(
            packed, context_length, len(pool) / 2 if should_repack else 0
        )

    # Pools are small but slow to pack, so repartition explicitly to prevent partition coalescing.
    repartitioned = pooled.repartition(
        min(num_pools, get_shuffle_partitions(pooled.sparkSession)), "pool"
    )
    packed = materialize(
        repartitioned.groupBy("pool").applyInArrow(pack, PACKED_SCHEMA)
    )
    if not should_repack:
        return packed
    merged_ids = {"pool": expr("pool div 2"), "bin": expr("2 * bin + pool % 2")}
    to_repack = packed.filter("passed_on").withColumns(merged_ids)
    repacked = _pack_pools(
        to_repack, (num_pools + 1) // 2, context_length, max_per_source, joins_pools
    )
    renumbered = repacked.withColumn("pool", col("pool") + num_pools)
    return packed.filter("NOT passed_on").unionByName(renumbered)


def _mark_bins_for_repacking(
    packed: pa.Table, context_length: int, target_pieces: float
) -> pa.Table:
    """Flag underfilled bins, least-filled first, until they hold ``target_pieces`` pieces.

    Flagged bins are renumbered to come last. Bins that all contain the most frequent source may
    never merge, so selection alternates between bins with and without that source.
    """
    _, bin_indices, piece_counts = np.unique(
        packed["bin"].to_numpy(), return_inverse=True, return_counts=True
    )
    bin_tokens = np.bincount(bin_indices, packed["tokens"].to_numpy())
    sources = packed["source"].to_pylist()
    ((top_source, _),) = Counter(sources).most_common(1)
    has_top_source = (
        np.bincount(bin_indices, [source == top_source for source in sources]) > 0
    )
    fill_ranks = np.zeros(len(piece_counts))
    for mask in (has_top_source, ~has_top_source):
        fill_ranks[mask] = np.argsort(np.argsort(bin_tokens[mask], kind="stable"))
    repack_order = np.lexsort((bin_tokens, fill_ranks, bin_tokens == context_length))
    repack_mask = bin_tokens < context_length
    repack_mask[repack_order] &= (
        np.cumsum(piece_counts[repack_order]) - piece_counts[repack_order]
        < target_pieces
    )
    new_bin_ids = np.argsort(np.argsort(repack_mask, kind="stable"))
    renumbered = packed.set_column(
        packed.column_names.index("bin"), "bin", [new_bin_ids[bin_indices]]
    )
    return renumbered.append_column("passed_on", [repack_mask[bin_indices]])


def _pack_pool(pool: pa.Table, context_length: int, max_per_source: int) -> pa.Table:
    pool = pool.sort_by(
        [("tokens", "descending"), ("row", "ascending"), ("start", "ascending")]
    )
    sources = pool["source"].to_pylist()
    clusters = pool["cluster"].to_pylist()
    source_bits = _assign_conflict_bits(sources, first=0)
    cluster_bits = _assign_conflict_bits(clusters, first=len(source_bits))

    open_bins = OpenBins()
    num_bins = 0
    source_counts = Counter()
    assignments = []
    for size, source, cluster in zip(pool["tokens"].to_pylist(), sources, clusters):
        source_bit = source_bits.get(source, 0)
        cluster_bit = cluster_bits.get(cluster, 0)
        if not (best_bin := open_bins.take_tightest(size, source_bit | cluster_bit)):
            best_bin = Bin(num_bins, context_length)
            num_bins = num_bins + 1
        assignments.append((best_bin.number, context_length - best_bin.room))
        source_counts[best_bin.number, source] += 1
        at_source_limit = source_counts[best_bin.number, source] >= max_per_source
        conflict_mask = (
            best_bin.barred | cluster_bit | (source_bit if at_source_limit else 0)
        )
        if best_bin.room > size:
            open_bins.add(Bin(best_bin.number, best_bin.room - size, conflict_mask))

    bin_ids, offsets = np.array(assignments, np.int64).T
    pieces = pool.select([*PIECE_COLUMNS, "row", "cluster", "pool"])
    return pieces.append_column("bin", [bin_ids]).append_column("offset", [offsets])


def _assign_conflict_bits(values: list, first: int) -> dict:
    """Map each repeated non-null value to a unique bit flag, starting at bit ``first``."""
    counts = Counter(value for value in values if value is not None)
    repeated = [value for value, count in counts.items() if count > 1]
    return {value: 1 << bit for bit, value in enumerate(repeated, first)}
