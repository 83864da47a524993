"""Queries that run each operator on a full corpus table with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    avg,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    xxhash64,
)

from rowtide.llm.corpus import table, text_or_empty
from rowtide.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from rowtide.llm.hamming_search import find_nearest_codes, sign_code
from rowtide.llm.jaccard import find_near_duplicates
from rowtide.llm.language import identify_languages, train_language_model
from rowtide.llm.line_dedup import dedup_lines
from rowtide.llm.mixing import capped_weights, mix_sources
from rowtide.llm.packing import pack_sequences
from rowtide.llm.secret_scan import PATTERNS, scan_secrets
from rowtide.llm.sharding import assign_shards
from rowtide.llm.tokens import token_count
from rowtide.llm.toxicity import score_toxicity, train_toxicity_model
from rowtide.operators.skew import broadcast_or_salted_join


def _assign_fold(id_col: str, num_folds: int) -> Column:
    return crc32(col(id_col).cast("string").cast("binary")) % num_folds


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets, returning counts and a digest of pattern matches, and all spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return scan_secrets(table(spark, data_dir, "documents")).select(
        "doc.doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels for evaluation.

    The remaining labels provide the positive examples and the class prior. The full corpus is used
    as the unlabeled set.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    train_labels = table(spark, data_dir, "labels").filter(
        _assign_fold("doc_id", 4) != 2
    )
    (prior,) = train_labels.agg(avg((col("toxic") == 1).cast("int"))).first()
    toxic_ids = train_labels.filter("toxic = 1").select("doc_id")
    positives = broadcast_or_salted_join(
        docs, toxic_ids, ["doc_id"], ["doc_id"], "left_semi"
    )
    return score_toxicity(
        docs, train_toxicity_model(positives, docs, prior or 0.0)
    ).select(
        "doc.doc_id",
        (_assign_fold("doc.doc_id", 4) == 2).alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def sharding(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    checksum = crc32(text_or_empty().cast("binary"))
    docs = table(spark, data_dir, "documents").withColumn("text_crc32", checksum)
    return assign_shards(docs, shards=shards).select(
        "doc.doc_id",
        "size",
        "doc.text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents for evaluation."""
    docs = table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(_assign_fold("doc_id", 3) != 1))
    held_out = (_assign_fold("doc.doc_id", 3) == 1).alias("held_out")
    predictions = identify_languages(docs, model)
    return predictions.select("doc.doc_id", held_out, "lang_pred", "score", "rejected")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences, with no repeated source or text in any sequence.

    Texts that differ only in whitespace are treated as duplicates.
    """
    docs = table(spark, data_dir, "documents")
    text = col("text")
    return pack_sequences(
        docs, token_count(text), cluster=xxhash64(remove_whitespace(text))
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    digest = sha2(remove_whitespace(text_or_empty()), 256)
    docs = table(spark, data_dir, "documents").withColumn("text_sha256", digest)
    dedup_results = find_exact_duplicates(docs)
    return dedup_results.select(
        "doc.doc_id", "keep_id", "group_size", "kept", "doc.text_sha256"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and match count at Jaccard >= 0.9 on 3-word shingles."""
    components = find_near_duplicates(
        table(spark, data_dir, "documents"), words=3, similarity=0.9
    )
    return components.select("doc.doc_id", "n_shingles", "component_id", "n_links")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, and the removed line numbers."""
    deduplicated = dedup_lines(table(spark, data_dir, "documents"))
    return deduplicated.select("doc.doc_id", "text", "removed_lines")


def hamming_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the ``k`` nearest sign codes for each embedding whose id is divisible by 100."""
    vectors = table(spark, data_dir, "embeddings")
    num_bits = vectors.agg(F.max(array_size("embedding"))).first()[0] or 1
    codes = vectors.select("vec_id", sign_code(col("embedding"), num_bits)).toDF(
        "id", "code"
    )
    return find_nearest_codes(codes.filter("id % 100 = 0"), codes, num_bits, k)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in a mix, capping weights at twice the average source size."""
    docs = table(spark, data_dir, "documents")
    mixed = mix_sources(docs, capped_weights(docs))
    return mixed.select("doc.doc_id", "doc.source", *mixed.columns[1:])
