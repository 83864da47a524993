import base64
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, lit

from rowtide.llm import queries
from rowtide.llm.corpus import with_storage_position
from rowtide.llm.packing import build_sequences, pack_sequences
from rowtide.llm.tokens import token_count, token_ids
from rowtide.workspace import materialize
from tests.helpers import to_multiset, evaluate
from tests.llm.samples import make_documents, make_edge_case_rows

# Synthetic BPE vocabulary: all single bytes plus two merges.
TOKENS = [*(bytes([byte]) for byte in range(256)), b"ab", b" ab"]


@pytest.fixture
def vocabulary(tmp_path):
    ranks_path = tmp_path / "tiny.tiktoken"
    ranks_path.write_text(
        "\n".join(
            f"{base64.b64encode(token).decode()} {rank}"
            for rank, token in enumerate(TOKENS)
        )
    )
    return str(ranks_path)


def sample_rows():
    """Return rows of varying text length, skewed so one source and one cluster each cover a third."""
    rng = random.Random(6)
    sources = ["hot"] * 3 + [*"abcde", None]
    clusters = ["hot"] * 20 + [*map(str, range(39)), None]
    return [
        (id, "x" * rng.randint(1, 130), rng.choice(clusters), rng.choice(sources))
        for id in range(400)
    ]


@pytest.mark.parametrize("per_source", [1, 2])
def test_packing_matches_best_fit_decreasing_with_conflicts(spark, per_source):
    rows, bins, expected = sample_rows(), [], []
    chunks = [
        (min(len(text) - start, 100), id, start, cluster, source)
        for id, text, cluster, source in rows
        for start in range(0, len(text), 100)
    ]
    for size, id, start, cluster, source in sorted(chunks, key=lambda chunk: -chunk[0]):
        candidate_bins = [
            bin
            for bin in bins
            if bin["used"] + size <= 100
            and not (cluster and bin["cluster", cluster])
            and not (source and bin["source", source] >= per_source)
        ]
        if not candidate_bins:
            bins.append(Counter(number=len(bins)))
        best_bin = max(candidate_bins or bins[-1:], key=lambda bin: bin["used"])
        expected.append((id, source, start, size, best_bin["number"], best_bin["used"]))
        best_bin.update({"used": size, ("cluster", cluster): 1, ("source", source): 1})
    packed_df = pack_sequences(
        make_documents(spark, rows), length("text"), col("lang"), 100, per_source
    )
    assert to_multiset(packed_df) == to_multiset(expected)


def test_multiple_pools_with_edge_case_rows_preserve_tokens_and_constraints(
    spark, without_broadcasts
):
    rows = sample_rows() + make_edge_case_rows()
    sequences = defaultdict(list)
    packed_df = pack_sequences(
        make_documents(spark, rows), length("text"), col("text"), 500, pool_pieces=100
    )
    for chunk in packed_df.orderBy("offset").collect():
        sequences[chunk.sequence].append(chunk)
    unassigned_ids = [chunk.doc_id for chunk in sequences.pop(None)]
    assert Counter(unassigned_ids) == Counter([100_000, 100_001, None])
    assert sorted(sequences) == list(range(len(sequences)))
    packed_tokens = Counter()
    expected_tokens = Counter()
    for chunks in sequences.values():
        ends = [chunk.offset + chunk.tokens for chunk in chunks]
        assert [chunk.offset for chunk in chunks] == [0, *ends[:-1]] and ends[-1] <= 500
        sources = [chunk.source for chunk in chunks if chunk.source]
        assert len(sources) == len(set(sources))
        for chunk in chunks:
            packed_tokens[chunk.doc_id] += chunk.tokens
    for id, text, *_ in rows:
        expected_tokens[id] += len(text or "")
    assert packed_tokens == expected_tokens


def test_partially_filled_sequences_are_merged_across_pools(spark):
    rows = [(id, "x" * 10, "en", f"site{id}") for id in range(200)]
    packed_df = pack_sequences(
        make_documents(spark, rows), length("text"), col("doc_id"), 100, pool_pieces=32
    )
    assert to_multiset(packed_df, "doc_id") == to_multiset([(id,) for id in range(200)])
    assert to_multiset(packed_df, "sequence", "offset") == to_multiset(
        [(n // 10, n % 10 * 10) for n in range(200)]
    )


@pytest.mark.parametrize("is_stored", [True, False])
def test_sequences_preserve_mix_order_across_pools(spark, is_stored):
    # The mix is in descending ID order, and its later files are larger, so Spark reads them first.
    rng = random.Random(7)
    rows = [
        (id, rng.randbytes(300 - id).hex(), "en", f"site{id % 5}") for id in range(299)
    ]
    mixed_df = make_documents(spark, rows).repartitionByRange(6, desc("doc_id"))
    mixed_df = mixed_df.sortWithinPartitions(desc("doc_id")).withColumn(
        "_metadata", lit("extra")
    )
    positioned_df = with_storage_position(
        materialize(mixed_df) if is_stored else mixed_df, "doc_id", "source", "text"
    )
    packed_df = pack_sequences(
        positioned_df,
        length("text"),
        col("text"),
        1_000,
        pool_pieces=50,
        order=col("place"),
    )
    pools = [
        (298 - chunk.doc_id) // 50 for chunk in packed_df.orderBy("sequence").collect()
    ]
    assert pools == [rank // 50 for rank in range(299)]


def test_tokens_are_counted_over_whole_texts(spark, vocabulary):
    expected_counts = {
        None: 0,
        "": 0,
        "ab ab": 2,
        " ab  é\n": 6,
        "ab" * 500_000: 500_000,
    }
    text = col("x")
    for count_col in (
        token_count(text, vocabulary),
        F.size(token_ids(text, vocabulary)),
    ):
        assert evaluate(spark, count_col, expected_counts, "string") == list(
            expected_counts.values()
        )


@pytest.mark.parametrize("order", [None, "doc_id"])
def test_texts_round_trip_through_sequences(spark, vocabulary, order):
    rows = sample_rows() + make_edge_case_rows()
    text = col("text")
    sequences_df = build_sequences(
        make_documents(spark, rows),
        token_ids(text, vocabulary),
        text,
        500,
        order=order and col(order),
    )
    decoded_chunks = []
    for _, ids, chunks in sequences_df.collect():
        assert 0 < len(ids) <= 500
        ends = [chunk.offset for chunk in chunks[1:]] + [len(ids)]
        for chunk, end in zip(chunks, ends):
            decoded = b"".join(TOKENS[id] for id in ids[chunk.offset : end])
            decoded_chunks.append((chunk.doc_id, chunk.start, decoded))
    texts = []
    for id, start, decoded in sorted(
        decoded_chunks, key=lambda chunk: (str(chunk[0]), chunk[1])
    ):
        texts.append((id, (texts.pop()[1] if start else b"") + decoded))
    assert Counter(texts) == Counter(
        (id, text.encode()) for id, text, *_ in rows if text
    )


def test_duplicates_differing_in_whitespace_never_share_a_sequence(spark, tmp_path):
    rows = [
        (1, "one text", "en", "a"),
        (2, " one\ntext ", "en", "b"),
        (3, "other", "en", "c"),
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = queries.sequence_packing(spark, str(tmp_path))
    assert to_multiset(packed_df, "doc_id", "sequence") == to_multiset(
        [(2, 0), (1, 1), (3, 0)]
    )
