"""Entry points for the listing jobs, which run on a directory of marketplace tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, input_file_name, isnotnull

from rowtide.functions import times
from rowtide.operators.batching import split_into_batches
from rowtide.plans.listings import (
    lateness,
    models,
    pricing,
    publishing,
    reports,
    streams,
)
from rowtide.plans.replication import row_log
from rowtide.schemas import LISTING_SCHEMA
from rowtide.sources import dataset
from rowtide.sources.tables import Table
from rowtide.sources.topics import Topic, scan_topic
from rowtide.streaming.runner import write_parquet_stream
from rowtide.streaming.write_policy import FlushPolicy, store_topic, write_rolling_files
from rowtide.workspace import (
    get_job_folder,
    get_output_and_checkpoint_paths,
    new_run_folder_path,
)

# Models are trained on the rows that arrived before this time.
TRAINING_CUTOFF = datetime(2026, 3, 15)
MAX_BATCH_ROWS = 50
MAX_BATCH_AGE = timedelta(hours=12)


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.table(spark, data_dir, "listing_events")


def _read_listing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.stream(spark, data_dir, "listing_events")


def _publish_files(spark: SparkSession, data_dir: str, folder: str) -> Topic:
    topic = Topic(f"{folder}/topics", "listings")
    quarantine = Table(spark, f"{folder}/set-aside")
    publishing.publish(
        dataset.table(spark, data_dir, "listing_lines"), topic, quarantine
    )
    return topic


def _run_pricing_job(spark: SparkSession, topic: Topic, folder: str) -> DataFrame:
    output = f"{folder}/priced"
    pricing.price_topic(
        spark, topic, output, f"{folder}/quarantine", f"{folder}/checkpoint"
    )
    return pricing.read_priced(spark, output)


def validate_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid lines in each listing file, and the invalid lines by error type.

    This allows a bad file to be rejected before any of it reaches the topic.
    """
    return publishing.validate(dataset.table(spark, data_dir, "listing_lines"))


def publish_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the listing files and return the published listings with their IDs and timestamps.

    The IDs form a gapless sequence, which lets consumers detect lost messages.
    """
    topic = _publish_files(spark, data_dir, new_run_folder_path(spark, "publishing"))
    listing = from_json(
        col("msg_value").cast("string"), f"{LISTING_SCHEMA}, timestamp_column string"
    )
    return scan_topic(spark, topic).select(listing.alias("listing")).select("listing.*")


def listing_counter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of sequence IDs that are missing from the listing topic.

    The producer assigns consecutive IDs, so each missing ID is a lost message.
    """
    return publishing.find_sequence_gaps(
        dataset.table(spark, data_dir, "listing_topic")
    )


def price_listings_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the priced, deduplicated listings of each closed window to CSV and read them back.

    This is the streaming pricing job. It uses two-minute event-time windows and a five-second
    watermark delay. Invalid messages are quarantined.
    """
    return _run_pricing_job(
        spark,
        dataset.topic(data_dir, "listing_topic"),
        get_job_folder(spark, "pricing"),
    )


def publish_and_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the listing files to a topic, run the pricing job on it and return the CSV output.

    This runs the listing pipeline end to end, with the two stages connected only by the topic.
    """
    folder = new_run_folder_path(spark, "publishing")
    return _run_pricing_job(spark, _publish_files(spark, data_dir, folder), folder)


def backfill_priced_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priced, deduplicated listings for every window of the recorded stream.

    This rebuilds the pricing output in one batch, including late rows that the streaming job drops.
    """
    return pricing.backfill(_read_listings(spark, data_dir))


def stream_window_vat_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the listing count and total value per product for each closed window.

    Listings are deduplicated within each window, as in the pricing output.
    """
    totals = pricing.compute_window_totals(_read_listing_stream(spark, data_dir))
    return write_parquet_stream(
        totals, *get_output_and_checkpoint_paths(spark, "totals")
    )


def drop_late_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each recorded listing as on time or late for its window.

    The watermark advances row by row, so the results don't depend on batch boundaries. Kept and
    dropped rows are stored in separate partitions.
    """
    table = lateness.partition_by_lateness(
        _read_listings(spark, data_dir), get_job_folder(spark, "verdicts")
    )
    return table.read().select("arrival_no", "window_start", "watermark_at", "verdict")


def late_row_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the priced rows missing from the streaming output to CSV and read them back.

    Appending these rows completes the streaming output without rewriting any of its files.
    """
    return lateness.write_corrections(
        _read_listings(spark, data_dir), new_run_folder_path(spark, "priced")
    )


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that each candidate watermark delay would drop.

    Use this to tune the delay: a longer one drops fewer rows but increases output latency.
    """
    return lateness.evaluate_watermark_delays(_read_listings(spark, data_dir))


def window_closing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pricing window's closing time and its latency from the window end.

    Output is emitted only when later listings advance the watermark, so this measures staleness.
    """
    return lateness.compute_window_closing_times(_read_listings(spark, data_dir))


def windows_held_by_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's closing time under per-partition watermarks, and the blocking partition.

    Only then can the window's output be considered complete. An idle partition blocks indefinitely.
    """
    return lateness.compute_window_completion_times(
        dataset.table(spark, data_dir, "listing_topic")
    )


def vat_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net value, VAT and gross value by day and product, with subtotals.

    Listings are deduplicated per window and late rows are included, so the totals match a backfill.
    """
    return reports.compute_vat_rollup(_read_listings(spark, data_dir))


def top_listings_per_day(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the highest-priced ads for each day and product.

    An ad appears at most once per ranking, regardless of how often it was listed.
    """
    return reports.get_top_priced_ads(_read_listings(spark, data_dir), places)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each product's gross price.

    Unlike the mean, quantiles are robust to price outliers.
    """
    return reports.estimate_price_quantiles(_read_listings(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows in which arrivals spiked relative to the preceding hour.

    They show how much spare capacity the pricing job needs, and when.
    """
    return reports.detect_traffic_spikes(_read_listings(spark, data_dir))


def archive_listings_columnar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stream as Parquet partitioned by event date, and summarize each partition.

    Downstream jobs can prune partitions by date. Archiving a date again overwrites its partition.
    """
    return reports.archive(
        _read_listings(spark, data_dir), get_job_folder(spark, "archive")
    )


def decode_listing_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listing topic into a typed table, with each message's parse status.

    No records are dropped, so the table also includes the messages that failed to parse.
    """
    topic = dataset.topic(data_dir, "listing_topic")
    return streams.ingest_topic(
        spark, topic, *get_output_and_checkpoint_paths(spark, "landed")
    )


def stream_relisting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each ad's listings and return the closed sessions.

    A session closes after 30 minutes of inactivity. Long sessions indicate automated relisting.
    """
    sessions = streams.sessionize_listings(_read_listing_stream(spark, data_dir))
    return write_parquet_stream(
        sessions, *get_output_and_checkpoint_paths(spark, "sessions")
    )


def stream_sliding_arrival_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arrival rate and delayed row count over a ten-minute sliding window.

    This is a scaling signal, so open windows are emitted immediately.
    """
    paths = get_output_and_checkpoint_paths(spark, "rates")
    return streams.track_arrival_rate(
        _read_listing_stream(spark, data_dir), *paths
    ).read()


def stream_drop_resent_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the listing stream, keeping the first occurrence of each listing.

    Delivery is at-least-once, and duplicates can arrive arbitrarily late.
    """
    paths = get_output_and_checkpoint_paths(spark, "first-copies")
    return streams.keep_first_copies(
        _read_listing_stream(spark, data_dir), *paths
    ).read()


def stream_latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's latest priced listing by event time.

    This is a lookup table of current offers, so a late row must not overwrite a newer one.
    """
    paths = get_output_and_checkpoint_paths(spark, "latest")
    return streams.keep_latest(_read_listing_stream(spark, data_dir), *paths).read()


def stream_enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each listing with its gross price and its ad's title, seller and price.

    This saves consumers a lookup. Listings with no matching ad are kept and flagged.
    """
    output, checkpoint = get_output_and_checkpoint_paths(spark, "enriched")
    target = Table(spark, output, streams.ENRICHED_SCHEMA)
    ads = dataset.table(spark, data_dir, "ads")
    streams.enrich(_read_listing_stream(spark, data_dir), ads, target, checkpoint)
    return target.read()


def stream_listing_next_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each listing to the first change to its ad within the following hour.

    This shows how soon sellers reprice or withdraw an ad after listing it.
    """
    log = row_log.filter_by_table(dataset.stream(spark, data_dir, "ad_binlog"))
    paths = get_output_and_checkpoint_paths(spark, "next-changes")
    return streams.match_next_changes(
        _read_listing_stream(spark, data_dir), log, *paths
    ).read()


def write_by_time_and_count(
    spark: SparkSession,
    data_dir: str,
    span: timedelta = timedelta(hours=1),
    max_rows: int = 0,
) -> DataFrame:
    """Write files that roll over every ``span`` or at ``max_rows``, and summarize each file.

    Low-traffic periods still get their own file, and peak periods don't produce oversized files.
    If ``max_rows`` is 0, the mean row count per ``span`` is used.
    """
    table = write_rolling_files(
        _read_listing_stream(spark, data_dir),
        *get_output_and_checkpoint_paths(spark, "rolling"),
        clock="arrived_at",
        order="arrival_no",
        span=span,
        max_rows=max_rows
        or reports.compute_mean_arrivals(_read_listings(spark, data_dir), span),
    )
    return (
        table.read()
        .groupBy(input_file_name().alias("file"), "span_start", "file_no")
        .agg(
            expr("count(*) AS row_count"),
            expr("min(arrival_no) AS first_arrival_no"),
            expr("max(arrival_no) AS last_arrival_no"),
        )
        .withColumnRenamed("span_start", "hour_start")
        .drop("file")
    )


def stream_adaptive_write_policy(
    spark: SparkSession,
    data_dir: str,
    interval: timedelta = FlushPolicy.interval,
    flush_rows: int = FlushPolicy.min_flush_rows,
) -> DataFrame:
    """Write the listing topic's backlog with an adaptive flush policy and summarize each flush.

    Flushes grow and use more writers during a spike, and shrink under backpressure from the sink.
    """
    topic = dataset.topic(data_dir, "listing_topic")
    policy = FlushPolicy(interval, flush_rows)
    table = store_topic(
        spark, topic, *get_output_and_checkpoint_paths(spark, "flushed"), policy
    )
    return (
        table.read()
        .withColumn("file", input_file_name())
        .groupBy("flush_no")
        .agg(
            expr("count(*) AS records"),
            expr("zeroifnull(sum(length(msg_value))) AS message_bytes"),
            expr("count(DISTINCT file) AS writers"),
            expr("min(broker_time) AS first_broker_time"),
            expr("max(broker_time) AS last_broker_time"),
        )
    )


def cut_count_or_time_batches(
    spark: SparkSession,
    data_dir: str,
    max_rows: int = MAX_BATCH_ROWS,
    max_age: timedelta = MAX_BATCH_AGE,
) -> DataFrame:
    """Split each product's listings into write batches bounded by ``max_rows`` and ``max_age``.

    This shows how full the batches would be under that policy, and which limit would close them.
    """
    listings = _read_listings(spark, data_dir)
    batches = split_into_batches(
        listings, ["product"], "arrival_no", "arrived_at", max_rows, max_age
    )
    return batches.withColumnsRenamed(
        {"first": "first_arrival_no", "last": "last_arrival_no"}
    )


def forecast_hourly_load(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast hourly arrivals for the day after the training cutoff.

    This allows capacity to be added ahead of the daily peak.
    """
    return models.forecast_hourly_load(_read_listings(spark, data_dir), cut)


def predict_listing_price(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the price of each listing after the training cutoff from its product and description.

    Predictions can be used to impute missing prices or flag implausible ones.
    """
    listings = _read_listings(spark, data_dir)
    is_training = col("arrived_at") < times.timestamp_literal(cut)
    predicted = models.predict_prices(
        listings.filter(is_training), listings.filter(~is_training)
    )
    return predicted.select("arrival_no", "predicted_price")


def fill_missing_product(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the product from the description for listings that lack one or follow the cutoff.

    Otherwise, per-product reports would put all listings with a null product in one group.
    """
    listings = _read_listings(spark, data_dir)
    is_training = (col("arrived_at") < times.timestamp_literal(cut)) & isnotnull(
        "product"
    )
    return models.predict_products(
        listings.filter(is_training), listings.filter(~is_training)
    )
