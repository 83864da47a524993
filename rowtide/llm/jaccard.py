"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Uses rarest-first prefix filtering with the length, positional and suffix filters of Xiao, Wang, Lin
and Yu, "Efficient similarity joins for near duplicate detection", 2008. Pairs are never
materialized as rows. Identical sets are deduplicated first, and the distinct sets are grouped into
blocks of bounded size. A join on prefix tokens finds the candidate blocks for each set. Each
candidate pair is compared in exactly one tile, which returns a spanning forest and link counts.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    struct,
    when,
)

from rowtide.llm.batches import concat_ranges
from rowtide.llm.corpus import with_row_key, text_or_empty
from rowtide.llm.shingles import build_shingle_sets
from rowtide.operators.graph import connected_components
from rowtide.operators.skew import salted_join, broadcast_or_salted_join
from rowtide.workspace import materialize

# Block capacity is measured in "places" of this many shingles. Each set's size is rounded up.
SHINGLES_PER_PLACE = 1024
SUFFIX_PARTS = 8


def find_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    block_places: int = 256,
    bucket_shingles: int = 1_000_000,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``words``
    words forms a single shingle; null or blank text matches nothing. Texts are never truncated,
    and shingles are compared by 56-bit fingerprints.

    Returns one row per input row, with the original columns in the ``doc`` struct, ``n_shingles``,
    the number of similar rows as ``n_links``, the lowest ID in the connected component as
    ``component_id``, and a ``kept`` flag that is true only for that lowest-ID row. Duplicate rows
    link to each other, and null IDs sort last. Empty input returns no rows. ``block_places`` and
    ``bucket_shingles`` control task size and do not affect the result.
    """
    if not 0 < similarity <= 1:
        raise ValueError(
            f"The similarity must be above 0 and at most 1, not {similarity}"
        )
    threshold = Fraction(similarity).limit_denominator(10_000)
    keyed_docs = with_row_key(docs)
    texts = keyed_docs.select("row", text_or_empty("doc.text").alias("text"))
    # A set that contains a unique shingle cannot equal another set, so it is keyed by row.
    dedup_key_sql = (
        "if(length(shared) = 8 * size, unhex(sha2(shared, 256)), binary(string(row)))"
    )
    sets = build_shingle_sets(texts, words, threshold, bucket_shingles)
    sets = materialize(
        sets.withColumn("content", when(isnotnull("shared"), expr(dedup_key_sql)))
    )

    candidates = sets.filter("content IS NOT NULL").select("row", "content")
    num_candidates = candidates.count()
    agg_exprs = [F.min("row").alias("node"), count("*").alias("copies")]
    groups = candidates.groupBy("content").agg(*agg_exprs)
    members = broadcast_or_salted_join(
        candidates, groups, ["content"], ["row"], "inner", num_candidates
    ).drop("content")
    members = materialize(members, at_most=num_candidates)
    representatives = members.filter("row = node").select("row", "copies")
    distinct_sets = broadcast_or_salted_join(
        sets, representatives, ["row"], ["row"], "inner", num_candidates
    )

    forests = materialize(_join_in_tiles(distinct_sets, threshold, block_places))
    link_counts = forests.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(
        forests.filter("node <> root").drop("links").toDF("a", "b")
    )
    for node_attrs in (link_counts, components):
        members = broadcast_or_salted_join(
            members, node_attrs, ["node"], ["row"], at_most=num_candidates
        )
    members = members.selectExpr(
        "row",
        "coalesce(component, node) AS component",
        "zeroifnull(links) + copies - 1 AS n_links",
    )
    return _build_document_results(
        keyed_docs,
        sets.select("row", "size"),
        members.filter("n_links > 0"),
        num_candidates,
    )


def _build_document_results(
    keyed_docs: DataFrame, sizes: DataFrame, linked: DataFrame, max_linked: int
) -> DataFrame:
    doc_ids = keyed_docs.select("row", "doc.doc_id")
    linked = materialize(
        broadcast_or_salted_join(doc_ids, linked, ["row"], ["row"], "inner", max_linked)
    )
    representatives = linked.groupBy("component").agg(
        F.min(struct("row", "doc_id")).alias("first")
    )
    members = broadcast_or_salted_join(
        linked, representatives, ["component"], ["row"], "inner", max_linked
    )
    doc_attrs = broadcast_or_salted_join(
        sizes, members.drop("component", "doc_id"), ["row"], ["row"], at_most=max_linked
    )
    return broadcast_or_salted_join(keyed_docs, doc_attrs, ["row"], ["row"]).selectExpr(
        "doc",
        "zeroifnull(size) AS n_shingles",
        "if(first IS NULL, doc.doc_id, first.doc_id) AS component_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(first.row = row, true) AS kept",
    )


def _blocked_prefixes(sets: DataFrame, block_places: int) -> DataFrame:
    """Return a (``row``, ``block``, ``token``) posting for each occurrence of a shared prefix token.

    A set's blocking key is its prefix token with the highest load, which near duplicates usually
    share. Sets with the same key are hash-partitioned into enough parts to keep the blocks small.
    """
    weight = ceil(col("size") / SHINGLES_PER_PLACE).alias("places")
    postings = sets.select("row", weight, explode("prefix").alias("token"))
    token_stats = postings.groupBy("token").agg(
        expr("sum(places) AS load"), expr("count(*) AS sets")
    )
    shared_postings = salted_join(
        postings, token_stats.filter("sets > 1"), ["token"], ["row"], "inner"
    )
    keyed_prefixes = shared_postings.groupBy("row").agg(
        F.max(struct("load", "token")).alias("anchor"),
        collect_list("token").alias("tokens"),
    )
    part_sql = f"pmod(xxhash64(row), ceil(anchor.load / {block_places}))"
    block_sql = (
        f"named_struct('load', anchor.load, 'token', anchor.token, 'part', {part_sql})"
    )
    return keyed_prefixes.selectExpr(
        "row", f"{block_sql} AS block", "explode(tokens) AS token"
    )


def _join_in_tiles(
    sets: DataFrame, threshold: Fraction, block_places: int
) -> DataFrame:
    """Return each linked ``node`` per tile, with its spanning tree ``root`` and ``links`` count.

    In each pair of blocks, the one with the higher load is the build side (host) and the other is
    the probe side (guest). A tile joins a build block either to itself or to all of its probe
    blocks with a given part number. Only sets that share a prefix token with the other side are
    shuffled to the tile.
    """
    postings = materialize(_blocked_prefixes(sets, block_places))
    token_blocks = postings.selectExpr("token", "block AS other").distinct()
    assignments = salted_join(
        postings, token_blocks, ["token"], ["row"], "inner"
    ).selectExpr(
        "row",
        "greatest(block, other).token AS host_token",
        "greatest(block, other).part AS host_part",
        "if(block = other, -1, least(block, other).part) AS guest_part",
        "block >= other AS is_host",
        "block <= other AS is_guest",
    )
    tiles = assignments.distinct().join(
        sets.select("row", "size", "copies", "shared"), "row"
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, threshold)

    by_tile = tiles.groupBy("host_token", "host_part", "guest_part")
    return by_tile.applyInArrow(process_tile, "node bigint, root bigint, links bigint")


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    row_keys, sizes, copy_counts, is_build, is_probe = (
        tile[name].to_numpy()
        for name in ("row", "size", "copies", "is_host", "is_guest")
    )
    shared_tokens = [
        np.frombuffer(packed, np.int64) for packed in tile["shared"].to_pylist()
    ]
    index = PrefixIndex(shared_tokens, sizes, is_build, threshold)
    roots = row_keys.copy()
    link_counts = np.zeros(len(row_keys), np.int64)
    for probe in np.flatnonzero(is_probe):
        # Within a block, compare only against earlier sets so that each pair is counted once.
        matches = index.similar_to(
            probe, before=probe if is_build[probe] else len(row_keys)
        )
        if len(matches):
            link_counts[probe] += copy_counts[matches].sum()
            link_counts[matches] += copy_counts[probe]
            roots_to_merge = np.unique(np.append(roots[matches], roots[probe]))
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return pa.table({"node": row_keys, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


class PrefixIndex:
    """The sets in one tile, with an inverted index on the build side's prefixes."""

    def __init__(
        self,
        shared_tokens: list[np.ndarray],
        sizes: np.ndarray,
        is_build: np.ndarray,
        threshold: Fraction,
    ):
        self.sizes = sizes
        self.above = threshold.numerator
        self.below = threshold.denominator
        self.lengths = np.array([len(tokens) for tokens in shared_tokens])
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        self.prefixes = self.lengths + (-sizes * self.above // self.below) + 1

        vocabulary, self.tokens = np.unique(
            np.concatenate(shared_tokens), return_inverse=True
        )
        self.owners = np.repeat(np.arange(len(shared_tokens)), self.lengths)
        self.marks = np.zeros(len(vocabulary), bool)
        # Encode (set, token) in one sorted array so a single search can locate a token in many sets.
        self.by_owner = self.owners * len(vocabulary) + self.tokens
        postings = concat_ranges(self.starts[is_build], self.prefixes[is_build])
        self.postings = postings[np.argsort(self.tokens[postings])]
        self.posted_tokens = self.tokens[self.postings]

    def similar_to(self, probe: int, before: int) -> np.ndarray:
        """Return the indices, below ``before``, of build-side sets similar to the probe set."""
        probe_tokens = self.tokens[self.starts[probe] : self.ends[probe]]
        candidates, overlap, suffix_starts = self._prefix_matches(
            probe_tokens[: self.prefixes[probe]], before
        )
        if not len(candidates):
            return candidates
        probe_size = self.sizes[probe]
        sizes = self.sizes[candidates]
        required = (
            -(-(probe_size + sizes) * self.above // (self.above + self.below)) - overlap
        )
        probe_starts = np.searchsorted(
            probe_tokens, self.tokens[suffix_starts - 1], "right"
        )

        length_mask = (
            np.minimum(probe_size, sizes) * self.below
            >= np.maximum(probe_size, sizes) * self.above
        )
        position_mask = (
            np.minimum(
                len(probe_tokens) - probe_starts, self.ends[candidates] - suffix_starts
            )
            >= required
        )
        idx = np.flatnonzero(length_mask & position_mask)
        upper_bounds = self._suffix_bound(
            probe_tokens, probe_starts[idx], candidates[idx], suffix_starts[idx]
        )
        idx = idx[upper_bounds >= required[idx]]
        return candidates[
            idx[
                self._suffix_overlap(probe_tokens, candidates[idx], suffix_starts[idx])
                >= required[idx]
            ]
        ]

    def _prefix_matches(
        self, prefix: np.ndarray, before: int
    ) -> tuple[np.ndarray, ...]:
        """Return candidate sets, their prefix overlaps, and the offset after each one's last match."""
        starts, ends = (
            self.posted_tokens.searchsorted(prefix, side) for side in ("left", "right")
        )
        match_offsets = self.postings[concat_ranges(starts, ends - starts)]
        set_indices = self.owners[match_offsets]
        overlap = np.bincount(set_indices, minlength=len(self.sizes))
        last_match = np.zeros_like(overlap)
        np.maximum.at(last_match, set_indices, match_offsets)
        candidates = np.flatnonzero(overlap[:before])
        return candidates, overlap[candidates], last_match[candidates] + 1

    def _suffix_bound(
        self,
        probe_tokens: np.ndarray,
        probe_starts: np.ndarray,
        candidates: np.ndarray,
        suffix_starts: np.ndarray,
    ) -> np.ndarray:
        """Upper-bound the overlap by splitting both suffixes at pivots and summing the shorter parts."""
        probe_splits = np.arange(SUFFIX_PARTS + 1) * len(probe_tokens) // SUFFIX_PARTS
        pivots = np.concatenate(
            [[0], probe_tokens[probe_splits[1:-1]], [len(self.marks)]]
        )
        candidate_splits = np.searchsorted(
            self.by_owner, candidates[:, None] * len(self.marks) + pivots
        )
        part_lengths = np.diff(np.maximum(candidate_splits, suffix_starts[:, None]))
        return np.minimum(
            part_lengths, np.diff(np.maximum(probe_splits, probe_starts[:, None]))
        ).sum(axis=1)

    def _suffix_overlap(
        self,
        probe_tokens: np.ndarray,
        candidates: np.ndarray,
        suffix_starts: np.ndarray,
    ) -> np.ndarray:
        """Return the exact number of tokens each candidate's suffix shares with the probe set."""
        self.marks[probe_tokens] = True
        spans = zip(suffix_starts.tolist(), self.ends[candidates].tolist())
        overlap = [
            np.count_nonzero(self.marks[self.tokens[start:end]]) for start, end in spans
        ]
        self.marks[probe_tokens] = False
        return np.array(overlap, np.int64)
