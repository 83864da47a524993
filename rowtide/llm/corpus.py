"""Corpus table schemas and helpers shared by all document operators."""

from string import ascii_lowercase

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from rowtide.sources import dataset
from rowtide.workspace import materialize

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``TABLES``, including any columns beyond its declared schema."""
    return spark.read.parquet(dataset.path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def normalize_text(text: Column, keep_digits: bool = False) -> Column:
    """Lowercase text and replace all but letters, marks and optionally digits with spaces."""
    allowed_classes = r"\p{L}\p{M}\p{N}" if keep_digits else r"\p{L}\p{M}"
    # Explicitly listed characters match by table lookup, skipping the Unicode category check.
    return regexp_replace(lower(text), f"[^ {ascii_lowercase}{allowed_classes}]", " ")


def with_row_key(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Nest each row in a ``doc`` struct and add a unique bigint key ``row`` in ID order.

    Nesting avoids name collisions with an operator's own columns. If the IDs are unique and
    non-null, they are used as the key. Otherwise surrogate keys are generated and materialized, so
    each row is a separate document and rows with null IDs sort last.
    """
    keyed_df = df.select(
        col(id_column).cast("bigint").alias("row"), struct("*").alias("doc")
    )
    if keyed_df.groupBy("row").count().filter("count > 1 OR row IS NULL").count() == 0:
        return keyed_df
    tiebreakers = {"content": xxhash64(to_json("doc")), "origin": spark_partition_id()}
    sorted_df = keyed_df.withColumns(tiebreakers).orderBy(
        asc_nulls_last("row"), *tiebreakers
    )
    return materialize(
        sorted_df.select(monotonically_increasing_id().alias("row"), "doc")
    )


def with_storage_position(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and add a sort key ``place`` that reflects the Parquet write order.

    Spark reads the largest files first, so the order is derived from file names. Rows not read
    directly from Parquet files fall back to their current partition order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        name_length = length(metadata.file_name).alias("digits")
        position = struct(
            name_length,
            metadata.file_name.alias("file"),
            metadata.row_index.alias("index"),
        )
        return df.select(*columns, position.alias("place"))
    except AnalysisException:
        return df.select(*columns, monotonically_increasing_id().alias("place"))


def draw(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53
