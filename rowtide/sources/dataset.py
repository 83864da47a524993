"""Readers for a directory of marketplace tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from rowtide import schemas
from rowtide.sources import topics
from rowtide.sources.files import stream_parquet

_LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

TABLES = {
    "ads": schemas.AD_SCHEMA,
    "ad_replica": schemas.AD_SCHEMA,
    "ad_binlog": schemas.BINLOG,
    "change_topic": topics.RECORD_SCHEMA,
    "capture_list": "db_name string, table_name string",
    "consumer_offsets": schemas.CONSUMER_OFFSET_SCHEMA,
    "listing_events": schemas.LISTING_EVENT_SCHEMA,
    "listing_topic": topics.RECORD_SCHEMA,
    "listing_lines": f"{_LINE_SCHEMA}, received_at timestamp_ntz",
    "nested_docs": schemas.DOCUMENT_SCHEMA,
    "doc_export": _LINE_SCHEMA,
    "flat_rows": schemas.FLAT_ROW_SCHEMA,
    "snapshot_chunks": schemas.SNAPSHOT_CHUNK_SCHEMA,
    "snapshot_rows": f"chunk_no bigint, {schemas.AD_SCHEMA}",
}


def path(data_dir: str, name: str) -> str:
    """Return the path to a table's file or directory."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(path(data_dir, name))


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order requested."""
    return [table(spark, data_dir, name) for name in names]


def stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, with all existing data in a single micro-batch."""
    return stream_parquet(spark, path(data_dir, name), TABLES[name])


def topic(data_dir: str, name: str) -> topics.Topic:
    """Return a topic backed by a table of recorded messages."""
    return topics.Topic(path(data_dir, name))
