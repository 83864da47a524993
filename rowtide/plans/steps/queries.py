"""Queries that each run a single pipeline step against a directory of marketplace tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, spark_partition_id, year

from rowtide.functions import json_values, times
from rowtide.operators import (
    columns,
    constraints,
    envelopes,
    json_codec,
    merge,
    nested,
    ordered,
)
from rowtide.operators import windows as tumbling
from rowtide.operators.merge import Mode
from rowtide.plans.listings.pricing import EVENT_TIME_COLUMN
from rowtide.plans.replication import row_log
from rowtide.plans.replication.consumer import get_committed_offsets, offset_order
from rowtide.schemas import (
    AD_FIELDS,
    AD_KEY,
    FLAT_RULES,
    LISTING_SCHEMA,
    LISTING_COLUMNS,
    OFFER_FIELDS,
)
from rowtide.sources import dataset, files, topics
from rowtide.sources.lines import LINE_KEY
from rowtide.sources.topics import POSITION_COLUMNS
from rowtide.streaming import event_time, runner, write_policy
from rowtide.workspace import get_output_and_checkpoint_paths, new_run_folder_path

ROWS_PER_FILE = 2_000
NUM_WRITERS = 16


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing topic from the committed offsets of the ``archiver`` consumer group."""
    offsets = dataset.table(spark, data_dir, "consumer_offsets")
    starting_offsets = get_committed_offsets(offsets, "archiver", "listing_topic")
    records = topics.read_topic(
        spark, dataset.topic(data_dir, "listing_topic"), starting_offsets
    )
    return runner.write_parquet_stream(
        records, *get_output_and_checkpoint_paths(spark, "received")
    )


def write_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the listing events to a topic, then read them back and decode them."""
    topic = topics.Topic(new_run_folder_path(spark, "topics"), "listings")
    listings = dataset.table(spark, data_dir, "listing_events")
    messages = json_codec.encode_json(listings, LISTING_COLUMNS)
    topics.write_topic(
        messages.selectExpr("msg_value", "arrival_no AS position"), topic
    )
    listing = from_json(col("msg_value").cast("string"), LISTING_SCHEMA)
    decoded_df = topics.scan_topic(spark, topic).withColumn("listing", listing)
    return decoded_df.select("msg_offset", "listing.*")


def write_csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listing stream to semicolon-delimited CSV files and read it back."""
    output_path, checkpoint_path = get_output_and_checkpoint_paths(spark, "csv")
    listings = dataset.stream(spark, data_dir, "listing_events").select(
        *LISTING_COLUMNS
    )
    runner.write_csv_stream(listings, output_path, checkpoint_path, sep=";")
    return files.read_csv(spark, output_path, LISTING_SCHEMA, sep=";")


def write_columnar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ad table as ORC, partitioned by creation year, and read it back."""
    ads = dataset.table(spark, data_dir, "ads").withColumn("year", year("created_at"))
    return files.write_columnar(ads, new_run_folder_path(spark, "ads"), "orc", ["year"])


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the old and new price of each binlog row, pruning the other nested fields."""
    projection = {
        "log_pos": "log_pos",
        "old_price": "before_row.price",
        "new_price": "after_row.price",
    }
    return columns.project_columns(
        dataset.table(spark, data_dir, "ad_binlog"), projection
    )


def add_price_with_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the VAT-inclusive price to each listing event."""
    return columns.add_price_with_tax(dataset.table(spark, data_dir, "listing_events"))


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the binlog's after images into top-level columns."""
    binlog = dataset.table(spark, data_dir, "ad_binlog")
    return nested.flatten_struct(binlog.select("log_pos", "after_row"), "after_row")


def explode_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the documents into one row per array element, keeping each element as a struct."""
    return nested.explode_array(dataset.table(spark, data_dir, "nested_docs"), "c")


def conform_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened document rows that meet the flat table's constraints, cast to its types."""
    flat_df = nested.flatten_array(dataset.table(spark, data_dir, "nested_docs"), "c")
    valid_df, _ = constraints.conform_to_table(flat_df, FLAT_RULES)
    return valid_df


def assign_sequence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the listing ids with a gapless sequence in arrival order."""
    listings = dataset.table(spark, data_dir, "listing_events")
    return ordered.assign_sequence_ids(listings, ["arrival_no"])


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 ads with the lowest ids."""
    return columns.preview_rows(dataset.table(spark, data_dir, "ads"), order_by=AD_KEY)


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the listing files, returning its status and any valid fields."""
    lines = dataset.table(spark, data_dir, "listing_lines")
    decoded_df = json_codec.decode_json(lines, OFFER_FIELDS, "line_text")
    return decoded_df.select(*LINE_KEY, "status", *OFFER_FIELDS)


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each document in the collection to a JSON string."""
    messages = json_codec.encode_json(dataset.table(spark, data_dir, "nested_docs"))
    return messages.selectExpr("object_id", "string(msg_value) AS message")


def _read_after_field(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    parsed_df = envelopes.parse_envelopes(
        dataset.table(spark, data_dir, "change_topic")
    )
    return parsed_df.select(
        *POSITION_COLUMNS, envelopes.payload("after", name).alias(name)
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each change message's creation time, returning null for an unexpected format."""
    timestamp_str = json_values.string(col("created_at"))
    raw_df = _read_after_field(spark, data_dir, "created_at").withColumn(
        "created_at", timestamp_str
    )
    return columns.parse_timestamp(raw_df, "created_at")


def coerce_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each change message's price from a number or string to an integer."""
    return columns.coerce_int(_read_after_field(spark, data_dir, "price"), "price")


def stamp_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time assigned to each line of the listing files when it is published."""
    lines = dataset.table(spark, data_dir, "listing_lines")
    return columns.stamp_event_time(lines, clock="received_at").select(
        *LINE_KEY, EVENT_TIME_COLUMN
    )


def cdc_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap the replica's rows in snapshot envelopes, without serializing them."""
    return envelopes.cdc_snapshot(dataset.table(spark, data_dir, "ad_replica"), AD_KEY)


def cdc_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return envelopes for the net changes between the dump and the table at the end of the binlog."""
    ads, binlog = _read_ads_and_log(spark, data_dir)
    current_ads = merge.cdc_apply(ads, row_log.to_changes(binlog), AD_KEY, "log_pos")
    return envelopes.cdc_capture(ads, current_ads, AD_KEY)


def cdc_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a topic to each binlog row whose table is in the capture list."""
    binlog, capture_list = dataset.tables(spark, data_dir, "ad_binlog", "capture_list")
    return envelopes.cdc_route(binlog, capture_list).select(
        "log_pos", "topic", "op", "id"
    )


def cdc_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price feed from the change topic, parsing only declared fields and keeping decimals."""
    fields = {"id": json_values.integer, "price": json_values.number}
    records = dataset.table(spark, data_dir, "change_topic")
    return envelopes.cdc_unwrap(records, fields, AD_KEY).select(
        *POSITION_COLUMNS, "op", *fields
    )


def _validate_change_messages(
    spark: SparkSession, data_dir: str, mode: Mode
) -> DataFrame:
    records = dataset.table(spark, data_dir, "change_topic")
    return envelopes.cdc_screen(records, AD_FIELDS, AD_KEY, mode)


def cdc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each change message in literal mode."""
    return _validate_change_messages(spark, data_dir, Mode.LITERAL).select(
        *POSITION_COLUMNS, "verdict"
    )


def _read_ads_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    ads, binlog = dataset.tables(spark, data_dir, "ads", "ad_binlog")
    return ads, row_log.filter_by_table(binlog)


def cdc_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the binlog's inserts into the ad table dump."""
    ads, binlog = _read_ads_and_log(spark, data_dir)
    return merge.cdc_upsert(
        ads, row_log.to_changes(binlog.filter("op = 'c'")), AD_KEY, "log_pos"
    )


def cdc_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the binlog's updates to the ad table dump."""
    ads, binlog = _read_ads_and_log(spark, data_dir)
    return merge.cdc_update(
        ads, row_log.to_changes(binlog.filter("op = 'u'")), AD_KEY, "log_pos"
    )


def cdc_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the binlog's deletes to the ad table dump."""
    ads, binlog = _read_ads_and_log(spark, data_dir)
    return merge.cdc_delete(ads, binlog.filter("op = 'd'"), AD_KEY)


def _dry_run(spark: SparkSession, data_dir: str, mode: Mode) -> DataFrame:
    accepted_df = _validate_change_messages(spark, data_dir, mode).filter(
        "verdict = 'accepted'"
    )
    changes = accepted_df.select(
        "op", "before_id", *AD_FIELDS, offset_order().alias("seq")
    )
    replica = dataset.table(spark, data_dir, "ad_replica")
    return merge.cdc_apply(replica, changes, AD_KEY, "seq", mode)


def cdc_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run replication in mirror mode, returning the resulting replica without writing it."""
    return _dry_run(spark, data_dir, Mode.MIRROR)


def cdc_apply_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run replication in literal mode, returning the resulting replica without writing it."""
    return _dry_run(spark, data_dir, Mode.LITERAL)


def tumble_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start of each listing event's pricing window."""
    listings = dataset.table(spark, data_dir, "listing_events")
    return tumbling.with_window_start(
        listings.select("arrival_no", EVENT_TIME_COLUMN), EVENT_TIME_COLUMN
    )


def window_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ads listed in each pricing window."""
    return tumbling.window_distinct(
        dataset.table(spark, data_dir, "listing_events"), EVENT_TIME_COLUMN, ["id"]
    )


def drop_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the listing events that arrived before their window closed."""
    listings = dataset.table(spark, data_dir, "listing_events")
    return tumbling.drop_late_rows(listings, EVENT_TIME_COLUMN, "arrival_no")


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings in each pricing window closed by the watermark."""
    watermarked_df = event_time.with_event_time(
        dataset.stream(spark, data_dir, "listing_events"), EVENT_TIME_COLUMN
    )
    window = F.window(
        event_time.EVENT_TIME, times.to_interval_string(tumbling.WINDOW_SIZE)
    )
    counts = (
        tumbling.with_window_start(watermarked_df, EVENT_TIME_COLUMN)
        .groupBy(window, "window_start")
        .count()
    )
    output_df = counts.selectExpr("window_start", "count AS row_count")
    return runner.write_parquet_stream(
        output_df, *get_output_and_checkpoint_paths(spark, "counts")
    )


def run_checkpointed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the listing stream, then restart from the checkpoint without writing duplicates."""
    output_path, checkpoint_path = get_output_and_checkpoint_paths(spark, "copy")
    listings = dataset.stream(spark, data_dir, "listing_events")
    for _ in range(2):
        runner.run_checkpointed(
            spark, runner.parquet_sink(listings, output_path), checkpoint_path
        )
    return spark.read.schema(listings.schema).parquet(output_path)


def with_write_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the listing stream to files of at most ``ROWS_PER_FILE`` rows."""
    output_path, checkpoint_path = get_output_and_checkpoint_paths(spark, "copy")
    listings = dataset.stream(spark, data_dir, "listing_events")
    writer = listings.writeStream.format("parquet").option("path", output_path)
    rolling_writer = runner.with_write_policy(writer, max_rows_per_file=ROWS_PER_FILE)
    runner.run_checkpointed(spark, rolling_writer, checkpoint_path)
    return spark.read.schema(listings.schema).parquet(output_path)


def spread_for_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the skewed binlog for ``NUM_WRITERS`` writers and count the rows per partition."""
    repartitioned_df = write_policy.repartition_for_sink(
        dataset.table(spark, data_dir, "ad_binlog"), NUM_WRITERS
    )
    partition_ids = repartitioned_df.select(spark_partition_id().alias("writer_no"))
    return partition_ids.groupBy("writer_no").agg(count("*").alias("row_count"))
