"""Readers and writers for document collections, JSON Lines, CSV and columnar formats."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

# CSV dialect: no header, quotes doubled, whitespace preserved and timestamps like 2026-01-02 03:04:05.
# Null is written as an empty field and an empty string as a pair of quotes.
CSV_DIALECT = {
    "escape": '"',
    # With the default value, the reader drops a NUL character next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
COLUMNAR_FORMATS = ("parquet", "orc")


def read_documents(
    spark: SparkSession,
    format: str,
    options: Mapping[str, str],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read an entire collection, inferring its nested schema unless one is given.

    Use ``mongodb`` with that connector's options, or a file format with a ``path`` option.
    """
    return spark.read.options(**options).load(format=format, schema=schema)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read trusted JSON Lines files, failing fast on a malformed line.

    For files of unknown quality, use ``read_lines`` and ``decode_json``.
    """
    return read_documents(spark, "json", {"path": path, "mode": "FAILFAST"}, schema)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON Lines to a new directory, including null fields."""
    writer = df.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    writer.json(path, ignoreNullFields=False)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single file path but accepts a glob that matches it.
    return reader.parquet(path[:-1] + "[t]" if path.endswith(".parquet") else path)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write rows to a new directory of CSV files that round-trip exactly through ``read_csv``."""
    df.write.options(**CSV_DIALECT).csv(path, sep=sep)


def read_csv(
    spark: SparkSession, path: str, schema: str, sep: str = ",", torn: str | None = None
) -> DataFrame:
    """Read headerless CSV files, distinguishing empty strings from nulls.

    A record that doesn't match the schema fails the read, unless ``torn`` names a corrupt record
    column to hold its raw text. That column is null for valid records.
    """
    # Spark also reads a quoted string that equals nullValue as null, so use a sentinel that
    # appears in no file. Empty unquoted fields are always read as null.
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex, sep=sep
    )
    if torn is None:
        return reader.csv(path, schema, mode="FAILFAST")
    return reader.csv(path, f"{schema}, {torn} string", columnNameOfCorruptRecord=torn)


def write_columnar(
    df: DataFrame, path: str, format: str = "parquet", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows to a new Parquet or ORC directory and read them back.

    There is no shuffle, so each task writes a file to every partition that it has rows for.
    """
    if format not in COLUMNAR_FORMATS:
        raise ValueError(
            f"The format must be one of {COLUMNAR_FORMATS}, not {format!r}"
        )
    df.write.save(path, format, partitionBy=list(partition_by))
    return df.sparkSession.read.load(path, format, df.schema).select(*df.columns)


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rebalance partitions to avoid writing small files. Large partitions are still split."""
    return df.hint("rebalance", *map(col, partition_by))
