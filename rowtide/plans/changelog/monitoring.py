"""Health metrics for CDC and its topics: lag, outages, duplicates, schema drift and hot keys."""

from collections.abc import Iterable, Mapping
from datetime import timedelta
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    length,
    lit,
    sha2,
    spark_partition_id,
    struct,
    to_date,
    to_json,
    translate,
    unhex,
    when,
    zeroifnull,
)

from rowtide.functions import json_values, times
from rowtide.operators.envelopes import (
    TABLE_NAME_COLUMNS,
    cdc_screen,
    parse_envelopes,
    payload,
    source_integer,
)
from rowtide.operators.ordered import (
    count_before,
    group_sum,
    min_before,
    with_running_aggregates,
    sum_before,
)
from rowtide.operators.skew import salted_join
from rowtide.schemas import AD_FIELDS, AD_KEY
from rowtide.sources.topics import POSITION_COLUMNS
from rowtide.workspace import materialize

HOUR = timedelta(hours=1)
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14
SKETCH_MERGE_GROUPS = 1_000


def find_duplicate_messages(records: DataFrame) -> DataFrame:
    """Return records whose value is byte-identical to an earlier one in the same partition.

    Messages are compared by their SHA-256 digests, so payloads are read once and never shuffled.
    """
    digests = materialize(
        records.filter("length(msg_value) > 0").select(
            *POSITION_COLUMNS,
            unhex(sha2("msg_value", 256)).alias("digest"),
            times.epoch_millis(col("broker_time")).alias("stored_ms"),
        )
    )
    aggregates = {
        "earlier": count_before(),
        "original": min_before(struct("msg_offset", "stored_ms")),
    }
    return (
        with_running_aggregates(
            digests, ["partition_no", "digest"], ["msg_offset"], aggregates
        )
        .filter("earlier > 0")
        .selectExpr(
            *POSITION_COLUMNS,
            "original.msg_offset AS original_offset",
            "earlier + 1 AS copy_no",
            "stored_ms - original.stored_ms AS delay_ms",
        )
    )


def compute_capture_lag(records: DataFrame) -> DataFrame:
    """Compute the exact median, 99th percentile and maximum commit-to-topic lag per hour.

    Ranks come from cumulative counts of distinct lag values, which avoids holding a whole hour in
    memory. Lags that overflow 64 bits are clamped to the bigint range.
    """
    broker_time = col("broker_time")
    exact_lag = times.epoch_millis(broker_time).cast("decimal(20,0)") - source_integer(
        "ts_ms"
    )
    lags = parse_envelopes(records).select(
        "op",
        times.floor_time(broker_time, HOUR).alias("hour_start"),
        exact_lag.alias("lag"),
    )
    changes = lags.filter("op IN ('c', 'u', 'd') AND lag IS NOT NULL")
    clamped_lag = expr(f"bigint(greatest(least(lag, {2**63 - 1}), {-(2**63)})) AS lag")
    counts = materialize(changes.groupBy("hour_start", clamped_lag).count())
    aggregates = {
        "below": sum_before(col("count")),
        "messages": group_sum(col("count")),
    }
    return (
        with_running_aggregates(counts, ["hour_start"], ["lag"], aggregates)
        .groupBy("hour_start", "messages")
        .agg(
            expr("max(lag) FILTER (WHERE below * 2 < messages) AS median_lag_ms"),
            expr("max(lag) FILTER (WHERE below * 100 < messages * 99) AS p99_lag_ms"),
            expr("max(lag) AS max_lag_ms"),
        )
    )


def _record_sizes(topics: Mapping[str, DataFrame]) -> DataFrame:
    columns = [*POSITION_COLUMNS, "broker_time", length("msg_value").alias("bytes")]
    topic_dfs = [
        df.select(lit(name).alias("topic"), *columns) for name, df in topics.items()
    ]
    return reduce(DataFrame.union, topic_dfs)


def compute_partition_load(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each partition's volume, peak hourly record count, share of its topic and idle time.

    ``idle_seconds`` is relative to the topic's latest record. The window processes only one row per
    topic partition.
    """
    hour = times.floor_time(col("broker_time"), HOUR)
    topic_window = Window.partitionBy("topic")
    idle_time = F.max("last_record").over(topic_window) - col("last_record")
    return (
        _record_sizes(topics)
        .groupBy("topic", "partition_no", hour)
        .agg(
            expr("count(*) AS records"),
            expr("sum(bytes) AS bytes"),
            expr("max(broker_time) AS last_record"),
        )
        .groupBy("topic", "partition_no")
        .agg(
            expr("sum(records) AS records"),
            expr("zeroifnull(sum(bytes)) AS message_bytes"),
            expr("max(records) AS peak_hour_records"),
            expr("max(last_record) AS last_record"),
        )
        .withColumn("share", col("records") / F.sum("records").over(topic_window))
        .withColumn("idle_seconds", idle_time.cast("bigint"))
    )


def compute_consumer_lag(
    offsets: DataFrame, topics: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute each consumer group's lag for every partition of its topics.

    Committed offsets split a partition into a few offset ranges. Records are aggregated per range
    before the join to consumer groups, so they are scanned once regardless of the number of groups.
    """
    partition_keys = ["topic", "partition_no"]
    boundaries = offsets.groupBy(*partition_keys).agg(
        collect_set("next_offset").alias("stops")
    )
    offset_ranges = (
        salted_join(
            _record_sizes(topics), boundaries, partition_keys, spread_by=["msg_offset"]
        )
        .groupBy(
            *partition_keys,
            expr("size(filter(stops, stop -> stop <= msg_offset)) AS stretch"),
        )
        .agg(
            expr("min(msg_offset) AS first_offset"),
            expr("count(*) AS records"),
            expr("sum(bytes) AS bytes"),
            expr("min(broker_time) AS oldest"),
        )
    )
    unread_filter = "FILTER (WHERE next_offset IS NULL OR first_offset >= next_offset)"
    return (
        offset_ranges.join(offsets.select("group_name", "topic").distinct(), "topic")
        .join(offsets, ["group_name", *partition_keys], "full")
        .groupBy("group_name", *partition_keys, "next_offset")
        .agg(
            expr(f"zeroifnull(sum(records) {unread_filter}) AS unread_records"),
            expr(f"zeroifnull(sum(bytes) {unread_filter}) AS unread_bytes"),
            expr(f"min(oldest) {unread_filter} AS oldest_unread"),
        )
    )


def find_commit_gaps(
    log: DataFrame, longer_than: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find gaps between a database's commits that exceed ``longer_than``.

    Commits are grouped into time buckets of that length. No such gap fits within a bucket, so only
    its first and last commits are needed. The sort scales with the time span, not the log size.
    """
    time_bucket = times.floor_time(col("committed_at"), longer_than)
    bucket_bounds = log.groupBy("db_name", time_bucket).agg(
        F.min("committed_at").alias("first"), F.max("committed_at").alias("last")
    )
    gaps = bucket_bounds.select(
        "db_name",
        lag("last")
        .over(Window.partitionBy("db_name").orderBy("first"))
        .alias("silent_from"),
        col("first").alias("silent_until"),
    )
    duration = col("silent_until") - col("silent_from")
    long_gaps = gaps.filter(duration > lit(longer_than))
    return long_gaps.withColumn("silent_seconds", duration.cast("bigint"))


def compute_capture_coverage(log: DataFrame, capture_list: DataFrame) -> DataFrame:
    """Return the distinct change count and ``status`` of every table in the log or capture list.

    The status is ``captured``, ``never_logged``, ``not_listed``, or ``listed_in_other_case`` if an
    entry matches only when ASCII case is ignored.
    """
    logged = log.groupBy(*TABLE_NAME_COLUMNS).agg(
        count_distinct("log_pos").alias("changes"),
        F.max("committed_at").alias("last_commit"),
    )
    listed = capture_list.selectExpr(*TABLE_NAME_COLUMNS, "true AS listed").distinct()
    lowercase_names = [
        translate(name, ascii_uppercase, ascii_lowercase) for name in TABLE_NAME_COLUMNS
    ]
    status = (
        when(isnull("changes"), "never_logged")
        .when(col("listed"), "captured")
        .when(
            bool_or("listed").over(Window.partitionBy(*lowercase_names)),
            "listed_in_other_case",
        )
        .otherwise("not_listed")
    )
    return logged.join(listed, TABLE_NAME_COLUMNS, "full").select(
        *TABLE_NAME_COLUMNS,
        status.alias("status"),
        zeroifnull("changes").alias("changes"),
        "last_commit",
    )


def compute_rejection_rates(records: DataFrame) -> DataFrame:
    """Compute the hourly count and share of messages rejected for each ``reason``."""
    hour = times.floor_time(col("broker_time"), HOUR).alias("hour_start")
    hourly_total = F.sum("messages").over(Window.partitionBy("hour_start"))
    return (
        cdc_screen(records, AD_FIELDS, AD_KEY)
        .groupBy(hour, col("verdict").alias("reason"))
        .agg(count("*").alias("messages"))
        .withColumn("share", col("messages") / hourly_total)
        .filter("reason <> 'accepted'")
    )


def detect_schema_drift(records: DataFrame, known_fields: Iterable[str]) -> DataFrame:
    """Report when each after-image field and JSON type was seen, flagging the ``known_fields``."""
    fields = payload("after", as_type=json_values.OBJECT_MAP_TYPE)
    value = col("value")
    json_type = when(json_values.is_number(value), "number").otherwise(
        json_values.kind(value)
    )
    return (
        parse_envelopes(records)
        .select("broker_time", explode(fields).alias("field_name", "value"))
        .groupBy("field_name", json_type.alias("json_type"))
        .agg(
            count("*").alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn("in_replica", col("field_name").isin(*known_fields))
    )


def estimate_changed_keys(log: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative number of distinct changed ids for each table."""
    daily_sketches = log.groupBy(
        *TABLE_NAME_COLUMNS, to_date("committed_at").alias("commit_date")
    ).agg(hll_sketch_agg("id", SKETCH_LG_CONFIG_K).alias("sketch"))
    running = hll_union_agg("sketch").over(
        Window.partitionBy(*TABLE_NAME_COLUMNS).orderBy("commit_date")
    )
    return daily_sketches.select(
        *TABLE_NAME_COLUMNS,
        "commit_date",
        hll_sketch_estimate("sketch").alias("keys_that_day"),
        hll_sketch_estimate(running).alias("keys_so_far"),
    )


def find_hot_keys(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every key with at least ``share`` of the log's rows, and none below half that share.

    A single pass builds a frequent-items sketch per task. Only the sketches are shuffled, and they
    are merged in two stages so that no task receives them all. With m counters, the count error is
    at most 3.5 / m of the total row count, which here is under a fifth of ``share``.
    """
    key = struct(*TABLE_NAME_COLUMNS, "id")
    top_k = int(2 / share)
    num_counters = int(20 / share)
    merge_group = spark_partition_id() % SKETCH_MERGE_GROUPS
    sketches = (
        log.select(to_json(key).alias("key"), merge_group.alias("merger"))
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(key, {num_counters}) AS sketch"),
            expr("count(*) AS n"),
        )
    )
    # Spark can't combine zero sketches. Group by a constant so an empty log returns no rows instead.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        expr("sum(n) AS total"),
    )
    return (
        merged.selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total")
        .filter(col("count") >= col("total") * share * 0.75)
        .withColumn(
            "key", from_json("item", log.select(*TABLE_NAME_COLUMNS, "id").schema)
        )
        .selectExpr("key.*", "count AS estimated_rows")
    )
