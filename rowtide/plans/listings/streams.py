"""Tables maintained incrementally from the listing stream."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    zeroifnull,
)

from rowtide.functions import times
from rowtide.operators.columns import add_price_with_tax
from rowtide.operators.json_codec import decode_json
from rowtide.operators.merge import UPSERT, as_actions
from rowtide.operators.narrowing import prefilter_by_keys
from rowtide.operators.ordered import as_of_join
from rowtide.operators.skew import salted_join
from rowtide.operators.windows import WATERMARK_DELAY
from rowtide.plans.listings.pricing import EVENT_TIME_COLUMN
from rowtide.schemas import LISTING_SCHEMA, LISTING_FIELDS, LISTING_COLUMNS
from rowtide.sources.tables import AppendTarget, Batch, KeyedTable, Table
from rowtide.sources.topics import POSITION_COLUMNS, Topic, read_topic
from rowtide.streaming.event_time import aggregate_closed_sessions
from rowtide.streaming.runner import (
    batch_sink,
    run_batches,
    run_checkpointed,
    write_parquet_stream,
)
from rowtide.workspace import cached

ENRICHED_SCHEMA = (
    "arrival_no bigint, id bigint, price_with_kdv double, ad_found boolean, title string, "
    "seller string, ad_price int"
)
NEXT_CHANGE_SCHEMA = (
    "arrival_no bigint, id bigint, log_pos bigint, op string, committed_at timestamp_ntz, "
    "new_price int"
)
# Streaming state is bucketed by event time, so a batch can skip the buckets it doesn't need.
TIME_BUCKET_SIZE = timedelta(hours=6)
MILLISECOND = timedelta(milliseconds=1)
ARRIVAL_BUCKET_EXPR = "pmod(arrival_no div 10000000, 10000)"


def _time_bucket(time: Column) -> Column:
    return zeroifnull(times.epoch_millis(times.floor_time(time, TIME_BUCKET_SIZE)))


def ingest_topic(
    spark: SparkSession,
    topic: Topic,
    path: str,
    checkpoint: str,
    interval: timedelta | None = None,
) -> DataFrame:
    """Append every topic record to a typed table. Listing fields are null unless status is ``ok``."""
    decoded = decode_json(read_topic(spark, topic), LISTING_FIELDS)
    field_exprs = [
        f"if(status = 'ok', {name}, NULL) AS {name}" for name in LISTING_FIELDS
    ]
    records = decoded.selectExpr(*POSITION_COLUMNS, "status", *field_exprs)
    return write_parquet_stream(records, path, checkpoint, interval)


def sessionize_listings(
    listings: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group each ad's listings into sessions with an inactivity ``gap``, and emit closed sessions."""
    aggregates = [
        F.min(EVENT_TIME_COLUMN).alias("first_seen"),
        F.max(EVENT_TIME_COLUMN).alias("last_seen"),
        F.count("*").alias("listings"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    ]
    with_ids = listings.filter("id IS NOT NULL").select(
        "id", "price", EVENT_TIME_COLUMN
    )
    return aggregate_closed_sessions(
        with_ids, ["id"], EVENT_TIME_COLUMN, gap, aggregates
    )


def track_arrival_rate(
    listings: DataFrame,
    path: str,
    checkpoint: str,
    size: timedelta = timedelta(minutes=10),
    slide: timedelta = timedelta(minutes=2),
    interval: timedelta | None = None,
) -> KeyedTable:
    """Upsert the row count, arrival rate and delayed count of every sliding window, open or closed.

    No watermark is set, so no rows are dropped. State is two counts per window regardless of load.
    """
    window = F.window(
        "arrived_at", times.to_interval_string(size), times.to_interval_string(slide)
    )
    is_delayed = col("arrived_at") > col(EVENT_TIME_COLUMN) + lit(WATERMARK_DELAY)
    rates = (
        listings.groupBy(window)
        .agg(
            F.count("*").alias("row_count"), count_if(is_delayed).alias("delayed_rows")
        )
        .withColumn("rows_per_second", col("row_count") / size.total_seconds())
        .selectExpr(
            "window.start AS window_start",
            "row_count",
            "rows_per_second",
            "delayed_rows",
        )
    )
    table = KeyedTable(listings.sparkSession, path, ["window_start"], rates.schema)

    def upsert_batch(updates: DataFrame, _: Batch) -> None:
        # Counts only increase, so they serve as the merge sequence. A replayed batch is merged
        # again, because Spark commits its state only if the batch is computed.
        with cached(updates):
            table.merge(as_actions(updates, UPSERT, col("row_count")))

    writer = batch_sink(rates, upsert_batch, interval).outputMode("update")
    run_checkpointed(listings.sparkSession, writer, checkpoint)
    return table


def keep_first_copies(
    listings: DataFrame, path: str, checkpoint: str, interval: timedelta | None = None
) -> Table:
    """Append each listing's first occurrence to a table, dropping duplicates however late they are.

    The deduplication state stores a digest per listing. Duplicates have the same event time, so a
    batch accesses only the state for the time buckets that its own rows fall in.
    """
    spark = listings.sparkSession
    content_columns = [*LISTING_COLUMNS, EVENT_TIME_COLUMN]
    state_keys = ["stretch", "digest"]
    table = Table(
        spark,
        path,
        f"arrival_no bigint, {LISTING_SCHEMA}, {EVENT_TIME_COLUMN} timestamp_ntz",
    )
    state_schema = "stretch bigint, digest binary"
    state = KeyedTable(
        spark, f"{checkpoint}/seen", state_keys, state_schema, bucket="stretch"
    )
    hash_input = struct(*LISTING_COLUMNS, times.epoch_micros(col(EVENT_TIME_COLUMN)))
    key_exprs = {
        "stretch": _time_bucket(col(EVENT_TIME_COLUMN)),
        "digest": unhex(sha2(to_json(hash_input), 256)),
    }

    def append_unseen(rows: DataFrame, batch: Batch) -> None:
        deduplicated = rows.groupBy(*content_columns).agg(
            F.min("arrival_no").alias("arrival_no")
        )
        with cached(deduplicated.withColumns(key_exprs)) as keyed:
            unseen = keyed.join(state.read_for(keyed), state_keys, "left_anti")
            table.append(unseen.select("arrival_no", *content_columns), batch)
            state.merge(as_actions(keyed.select(*state_keys), UPSERT, lit(0)), batch)

    run_batches(
        listings.select("arrival_no", *content_columns),
        append_unseen,
        checkpoint,
        interval,
    )
    return table


def keep_latest(
    listings: DataFrame, path: str, checkpoint: str, interval: timedelta | None = None
) -> KeyedTable:
    """Upsert each ad's latest priced listing by event time. Late rows never overwrite newer ones."""
    priced = add_price_with_tax(
        listings.dropna(subset=["id", EVENT_TIME_COLUMN])
    ).select(
        "id",
        "arrival_no",
        "product",
        "description",
        "price",
        "kdv",
        "price_with_kdv",
        EVENT_TIME_COLUMN,
    )
    table = KeyedTable(listings.sparkSession, path, ["id"], priced.schema)
    upserts = as_actions(priced, UPSERT, struct(EVENT_TIME_COLUMN, "arrival_no"))
    run_batches(upserts, table.merge, checkpoint, interval)
    return table


def enrich(
    listings: DataFrame,
    ads: DataFrame,
    target: AppendTarget,
    checkpoint: str,
    interval: timedelta | None = None,
) -> None:
    """Append each listing's gross price and its ad's title, seller and price to a table."""
    ad_details = ads.selectExpr(
        "id", "true AS ad_found", "title", "seller", "price AS ad_price"
    )

    def enrich_batch(rows: DataFrame, batch: Batch) -> None:
        row_count = rows.count()
        listed_ads = prefilter_by_keys(ad_details, rows, ["id"], row_count)
        joined = salted_join(
            rows, listed_ads, ["id"], spread_by=["arrival_no"], size=row_count
        )
        enriched = joined.fillna({"ad_found": False}).select(
            *rows.columns, *ad_details.columns[1:]
        )
        target.append(enriched, batch)

    priced = add_price_with_tax(listings).select("arrival_no", "id", "price_with_kdv")
    run_batches(priced, enrich_batch, checkpoint, interval)


def _find_next_changes(
    events: DataFrame, row_count: int, tolerance: timedelta
) -> DataFrame:
    """Match each listing in ``events`` to its ad's next change within ``tolerance``."""
    listings = events.filter("arrival_no IS NOT NULL").select(
        "id", "time", "arrival_no"
    )
    changes = events.filter("arrival_no IS NULL").drop("arrival_no")
    return (
        as_of_join(
            listings,
            changes,
            ["id"],
            "time",
            "time",
            "log_pos",
            forward=True,
            size=row_count,
        )
        .filter(col("match.time") <= col("time") + lit(tolerance))
        .selectExpr(
            "arrival_no",
            "id",
            "match.log_pos",
            "match.op",
            "match.time AS committed_at",
            "match.price AS new_price",
        )
    )


def _find_join_candidates(
    state: KeyedTable, new_rows: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Read state rows that share a new row's ad ID, from time buckets within ``tolerance`` of it."""
    first, last = (
        _time_bucket(col("time") + lit(sign * tolerance)) for sign in (-1, 1)
    )
    buckets = explode(sequence(first, last, lit(TIME_BUCKET_SIZE // MILLISECOND)))
    return state.read_for(new_rows.select("id", buckets.alias("stretch"))).select(
        *new_rows.columns
    )


def match_next_changes(
    listings: DataFrame,
    log: DataFrame,
    path: str,
    checkpoint: str,
    tolerance: timedelta = timedelta(hours=1),
    allowed_lateness: timedelta = timedelta(days=7),
    interval: timedelta | None = None,
) -> KeyedTable:
    """Maintain a table that matches each listing to its ad's next change within ``tolerance``.

    A stream-stream join would pair each listing of a hot ad with every change in the time range.
    This keeps only the next change, and replaces it if an earlier one arrives. Rows from both
    streams are buffered in a narrow state table, bucketed by ``TIME_BUCKET_SIZE``. A batch reads
    only the buckets it can match, and a bucket is evicted once both streams are
    ``allowed_lateness`` past it.
    """
    spark = listings.sparkSession
    matches = KeyedTable(
        spark, path, ["arrival_no"], NEXT_CHANGE_SCHEMA, bucket=ARRIVAL_BUCKET_EXPR
    )
    listing_events = listings.dropna(subset=["id", EVENT_TIME_COLUMN]).selectExpr(
        "id", f"{EVENT_TIME_COLUMN} AS time", "arrival_no"
    )
    change_events = log.selectExpr(
        "id", "committed_at AS time", "log_pos", "op", "after_row.price"
    )
    all_events = listing_events.unionByName(change_events, allowMissingColumns=True)
    state_keys = ["stretch", "id", "arrival_no", "log_pos"]
    state = KeyedTable(spark, f"{checkpoint}/waiting", state_keys, bucket="stretch")
    reverse_commit_order = struct(
        -times.epoch_micros(col("committed_at")), bitwise_not("log_pos")
    )

    def upsert_matches(events: DataFrame, row_count: int, batch: Batch) -> None:
        matches.merge(
            as_actions(
                _find_next_changes(events, row_count, tolerance),
                UPSERT,
                reverse_commit_order,
            ),
            batch,
        )

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        source_stream = expr("nvl2(arrival_no, 'listings', 'log')")
        max_buckets = dict(state.latest().notes)
        row_count = 0
        with cached(rows.withColumn("stretch", _time_bucket(col("time")))) as bucketed:
            # This action populates the cache. Otherwise the join's parallel scans would race to do so.
            stream_stats = (
                bucketed.groupBy(source_stream)
                .agg(F.max("stretch"), F.count("*"))
                .collect()
            )
            for name, max_bucket, count in stream_stats:
                max_buckets[name] = max(max_bucket, max_buckets.get(name, max_bucket))
                row_count += count
            new_rows = bucketed.drop("stretch")
            if state.latest().number:
                with cached(
                    _find_join_candidates(state, new_rows, tolerance)
                ) as candidates:
                    upsert_matches(
                        new_rows.union(candidates),
                        row_count + candidates.count(),
                        batch,
                    )
            else:
                upsert_matches(new_rows, row_count, batch)
            state.merge(as_actions(bucketed, UPSERT, lit(0)), batch, max_buckets)
        if len(max_buckets) == 2:
            state.retire(
                min(max_buckets.values())
                - (allowed_lateness + tolerance + TIME_BUCKET_SIZE) // MILLISECOND
            )

    run_batches(all_events, process_batch, checkpoint, interval)
    return matches
