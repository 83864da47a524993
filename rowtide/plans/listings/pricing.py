"""Windowed pricing: deduplicate listings within each event-time window and add VAT."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    isnotnull,
    raise_error,
    struct,
    when,
    window,
)

from rowtide.functions.numbers import exact_sum, with_tax
from rowtide.functions.times import to_interval_string
from rowtide.operators.columns import add_price_with_tax, project_columns
from rowtide.operators.json_codec import decode_json
from rowtide.operators.windows import WATERMARK_DELAY, WINDOW_SIZE, window_distinct
from rowtide.schemas import LISTING_FIELDS, LISTING_COLUMNS, PRICED_LISTING_SCHEMA
from rowtide.sources.files import (
    rebalance_for_write,
    read_csv,
    stream_parquet,
    write_columnar,
)
from rowtide.sources.tables import Batch, Table
from rowtide.sources.topics import POSITION_COLUMNS, RECORD_COLUMNS, Topic, read_topic
from rowtide.streaming.event_time import deduplicate_closed_windows
from rowtide.streaming.runner import batch_sink, csv_sink, run_chained, write_csv_stream
from rowtide.workspace import cached

log = logging.getLogger(__name__)

EVENT_TIME_COLUMN = "timestamp_column"
PRICED_COLUMNS = [*LISTING_COLUMNS, "price_with_kdv", "window_start"]


def to_priced_output(windowed: DataFrame) -> DataFrame:
    """Add the price with VAT and select the output columns. Requires a ``window_start`` column."""
    return project_columns(add_price_with_tax(windowed), PRICED_COLUMNS)


def backfill(listings: DataFrame, size: timedelta = WINDOW_SIZE) -> DataFrame:
    """Deduplicate and price the listings in every window of a recorded stream, including late rows."""
    return to_priced_output(
        window_distinct(listings, EVENT_TIME_COLUMN, LISTING_COLUMNS, size)
    )


def price_closed_windows(
    listings: DataFrame,
    size: timedelta = WINDOW_SIZE,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Deduplicate and price a listing stream, emitting each window once the watermark closes it."""
    return to_priced_output(
        deduplicate_closed_windows(
            listings, EVENT_TIME_COLUMN, LISTING_COLUMNS, size, delay
        )
    )


def price_stream(
    listings: DataFrame, output: str, checkpoint: str, interval: timedelta | None = None
) -> None:
    """Price a stream of decoded listings and append its closed windows to a folder of CSV files."""
    write_csv_stream(
        price_closed_windows(listings), output, checkpoint, interval=interval
    )


def price_topic(
    spark: SparkSession,
    topic: Topic,
    output: str,
    quarantine: str,
    checkpoint: str,
    strict: bool = False,
    size: timedelta = WINDOW_SIZE,
    delay: timedelta = WATERMARK_DELAY,
    interval: timedelta | None = None,
    max_rows_per_file: int | None = None,
) -> None:
    """Price a JSON listing topic and append its closed windows to a folder of CSV files.

    Messages that are malformed or have no event time go to the ``quarantine`` folder with their
    ``reason``. With ``strict``, a malformed message fails the job instead.

    The topic is read and parsed once, by a query that writes valid listings to a Parquet staging
    table under the checkpoint folder. A second query reads that table and maintains window state.
    """
    decoded = decode_json(read_topic(spark, topic), LISTING_FIELDS)
    if strict:
        error_message = format_string(
            "%s in partition %d at offset %d", "status", *POSITION_COLUMNS
        )
        status_or_error = when(col("status") == "ok", "ok").otherwise(
            raise_error(error_message)
        )
        decoded = decoded.withColumn("status", status_or_error)
    validated = decoded.withColumn(
        "reason",
        expr(
            f"if(status = 'ok', if({EVENT_TIME_COLUMN} IS NULL, 'no_time', NULL), status)"
        ),
    )
    listing_schema = validated.select(*LISTING_FIELDS).schema
    staging = Table(spark, f"{checkpoint}/listings", listing_schema)
    rejected = Table(spark, quarantine)

    def route_batch(records: DataFrame, batch: Batch) -> None:
        with cached(records):
            rejected.append(
                records.filter("reason IS NOT NULL").select("record.*", "reason"), batch
            )
            staging.append(
                records.filter("reason IS NULL").select(*LISTING_FIELDS), batch
            )

    if not staging.latest().number:
        staging.note({"topic": topic.name})
    rejected_record = when(isnotnull("reason"), struct(*RECORD_COLUMNS)).alias("record")
    staged_listings = stream_parquet(
        spark, staging.folder.path, f"{listing_schema.toDDL()}, commit_no bigint"
    )
    decoding_sink = batch_sink(
        validated.select(*LISTING_FIELDS, "reason", rejected_record),
        route_batch,
        interval,
    )
    priced_listings = price_closed_windows(staged_listings, size, delay)
    pricing_sink = csv_sink(priced_listings, output, interval, max_rows_per_file)
    stages = {"decoding": decoding_sink, "pricing": pricing_sink}
    run_chained(spark, stages, checkpoint, live=interval is not None)


def read_priced(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pricing job's CSV output from ``folder``."""
    return read_csv(spark, folder, PRICED_LISTING_SCHEMA)


def compact_priced(
    spark: SparkSession, input_path: str, output_path: str, format: str = "parquet"
) -> tuple[DataFrame, int]:
    """Compact priced CSV files into a few large columnar files, skipping corrupt records.

    Returns the written rows and the number of records skipped.
    """
    with cached(
        read_csv(spark, input_path, PRICED_LISTING_SCHEMA, torn="torn")
    ) as records:
        valid_df = records.filter("torn IS NULL").drop("torn")
        compacted = write_columnar(rebalance_for_write(valid_df), output_path, format)
        corrupt_count = records.filter("torn IS NOT NULL").count()
    log.info("Left out %d torn records of %s", corrupt_count, input_path)
    return compacted, corrupt_count


def compute_window_totals(
    listings: DataFrame,
    size: timedelta = WINDOW_SIZE,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Compute the distinct listing count and net and gross totals per product and closed window.

    Only listings with both a price and a VAT rate contribute to the totals.
    """
    price, vat_rate = col("price"), col("kdv")
    return (
        deduplicate_closed_windows(
            listings, EVENT_TIME_COLUMN, LISTING_COLUMNS, size, delay
        )
        .groupBy(window("window", to_interval_string(size)), "window_start", "product")
        .agg(
            count("*").alias("listings"),
            exact_sum(when(isnotnull(vat_rate), price)).alias("net_total"),
            F.sum(with_tax(price, vat_rate)).alias("gross_total"),
        )
        .drop("window")
    )
