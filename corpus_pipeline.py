"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns and return no rows for empty input.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size

from rowtide.llm.corpus import table, with_storage_position
from rowtide.llm.jaccard import find_near_duplicates
from rowtide.llm.language import identify_languages, train_language_model
from rowtide.llm.line_dedup import dedup_lines
from rowtide.llm.mixing import capped_weights, mix_sources
from rowtide.llm.packing import pack_sequences
from rowtide.llm.tokens import token_count
from rowtide.memory import releasing_memory
from rowtide.workspace import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _stage(step: Stage) -> Stage:
    """Wrap a stage to release memory held by completed Spark jobs, as it may run hundreds."""

    @wraps(step)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        with releasing_memory(spark):
            return step(spark, docs, sf_dir)

    return wrapper


@_stage
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the language model and fill null ``lang`` with its prediction.

    The model is trained on documents that have a ``lang``. Documents whose text is null or has no
    letters are dropped, as are all documents if none has a ``lang``. Duplicate rows are kept or
    dropped together.
    """
    accepted_df = identify_languages(docs, train_language_model(docs)).filter(
        "NOT rejected"
    )
    doc_with_lang = col("doc").withField("lang", coalesce("doc.lang", "lang_pred"))
    return accepted_df.select(doc_with_lang.alias("doc")).select("doc.*")


@_stage
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and recompute ``n_chars``.

    Documents left blank by the removal, such as duplicate rows, are dropped.
    """
    deduped_df = dedup_lines(docs)
    retained_df = deduped_df.filter(
        (size("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    n_chars = length("text").cast("bigint")
    updated_doc = (
        col("doc").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return retained_df.select(updated_doc.alias("doc")).select("doc.*")


@_stage
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Documents are linked at 80% Jaccard similarity of five-word shingles. One copy of each duplicate
    row is kept, and documents without words are always kept.
    """
    return (
        find_near_duplicates(docs, words=5, similarity=0.8)
        .filter("kept")
        .select("doc.*")
    )


@_stage
def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave the sources, capping each source's weight at twice the average.

    Returns documents in interleaved order and drops those beyond a source's quota. Null is treated
    as a regular source, and duplicate rows count separately.
    """
    return (
        mix_sources(docs, capped_weights(docs))
        .filter("selected")
        .orderBy("slot")
        .select("doc.*")
    )


@_stage
def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences, with no duplicate source or text in a sequence.

    Sequences follow the storage order of the mixed documents, so training on a prefix of them also
    reflects the target weights. A document without tokens gets a row with no sequence.
    """
    mixed_df = with_storage_position(docs, "doc_id", "source", "text")
    text = col("text")
    return pack_sequences(
        mixed_df, tokens=token_count(text), cluster=text, order=col("place")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("sequence_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
