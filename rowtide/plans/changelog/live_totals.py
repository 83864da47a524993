"""Aggregate tables maintained incrementally from the change log stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    equal_null,
    expr,
    lit,
    shiftright,
    when,
    zeroifnull,
)

from rowtide.functions import times
from rowtide.operators.envelopes import TABLE_NAME_COLUMNS
from rowtide.operators.merge import DELETE, UPSERT, apply_actions, as_actions, live_rows
from rowtide.operators.narrowing import prefilter_by_keys
from rowtide.plans.replication import row_log
from rowtide.sources.tables import Batch, KeyedTable
from rowtide.streaming.runner import run_batches
from rowtide.workspace import cached, materialize

AD_STATE_SCHEMA = "id bigint, price int, seller string"
SELLER_TOTALS_SCHEMA = (
    "seller string, live_ads bigint, price_total bigint, top_price int"
)
HOUR_KEY = [*TABLE_NAME_COLUMNS, "hour_start"]
CHANGE_COUNTS_SCHEMA = (
    "db_name string, table_name string, hour_start timestamp_ntz, "
    "inserts bigint, updates bigint, deletes bigint, key_changes bigint, last_pos bigint"
)

_COUNT_CONDITIONS = {
    "inserts": "op = 'c'",
    "updates": "op = 'u'",
    "deletes": "op = 'd'",
    "key_changes": "old_id <> id",
}


def compute_seller_totals(ads: DataFrame) -> DataFrame:
    """Return the ad count, total price and maximum price for each seller."""
    return ads.groupBy("seller").agg(
        count("*").alias("live_ads"),
        zeroifnull(F.sum("price")).alias("price_total"),
        F.max("price").alias("top_price"),
    )


def _apply_seller_deltas(
    actions: DataFrame, ad_state: KeyedTable, totals: KeyedTable
) -> DataFrame:
    """Apply signed deltas to affected sellers' totals, flagging stale maximums as ``top_is_lost``."""
    stored = ad_state.stored_for(actions)
    before = live_rows(stored)
    after = live_rows(apply_actions(stored, actions, ad_state.keys))
    retraction_exprs = [
        "-live_ads AS live_ads",
        "-price_total AS price_total",
        "top_price AS gone",
    ]
    additions = compute_seller_totals(after).withColumnRenamed("top_price", "come")
    retractions = compute_seller_totals(before).selectExpr("seller", *retraction_exprs)
    deltas = materialize(retractions.unionByName(additions, allowMissingColumns=True))
    is_max_stale = "max(gone) = max(held) AND coalesce(max(come) < max(held), true)"
    previous_totals = totals.read_for(deltas).withColumnRenamed("top_price", "held")
    return (
        deltas.unionByName(previous_totals, allowMissingColumns=True)
        .groupBy("seller")
        .agg(
            F.sum("live_ads").alias("live_ads"),
            F.sum("price_total").alias("price_total"),
            expr("greatest(max(held), max(come)) AS top_price"),
            expr(f"({is_max_stale}) IS TRUE AS top_is_lost"),
        )
    )


def _recompute_top_prices(
    new_totals: DataFrame, actions: DataFrame, ad_state: KeyedTable
) -> DataFrame:
    """Recompute ``top_price`` from the ads of any sellers whose maximum is stale."""
    stale = new_totals.filter("top_is_lost")
    if stale.isEmpty():
        return new_totals
    # Include the changed ads regardless of seller: their sequence values determine which version wins.
    stored = prefilter_by_keys(ad_state.stored(), stale, ["seller"]).union(
        ad_state.stored_for(actions)
    )
    ads = live_rows(apply_actions(stored, actions, ad_state.keys))
    max_prices = ads.groupBy(col("seller").alias("name")).agg(
        F.max("price").alias("found")
    )
    joined = new_totals.join(max_prices, equal_null("seller", "name"), "left")
    return joined.withColumn("top_price", expr("if(top_is_lost, found, top_price)"))


def maintain_seller_totals(
    log: DataFrame,
    ad_state: KeyedTable,
    totals: KeyedTable,
    checkpoint: str,
    interval: timedelta | None = None,
) -> None:
    """Incrementally maintain per-seller ``totals`` of live ads from one table's change log stream.

    The result matches ``compute_seller_totals``. Before images can be wrong, so ``ad_state`` stores
    each ad's seller and price. Each batch retracts the old values of its ads and adds the new ones,
    reading only their buckets. Only a stale maximum price requires a rescan. Totals are committed
    first, so a replayed batch is never double-counted.
    """

    def process_batch(actions: DataFrame, batch: Batch) -> None:
        if not totals.latest().number:
            ad_state.merge(actions, batch)
            totals.replace(compute_seller_totals(ad_state.read()), batch)
        elif not totals.includes(batch):
            new_totals = materialize(_apply_seller_deltas(actions, ad_state, totals))
            with cached(
                _recompute_top_prices(new_totals, actions, ad_state)
            ) as recomputed:
                action = when(col("live_ads") == 0, DELETE).otherwise(UPSERT)
                current = recomputed.select(
                    "seller", "live_ads", "price_total", "top_price"
                )
                totals.merge(
                    as_actions(current, action, lit(totals.latest().number)), batch
                )
        ad_state.merge(actions, batch)

    run_batches(
        row_log.to_actions(log, ["price", "seller"]),
        process_batch,
        checkpoint,
        interval,
    )
    if not totals.latest().number:
        totals.replace(compute_seller_totals(ad_state.read()))


def maintain_change_counts(
    log: DataFrame,
    counts: KeyedTable,
    checkpoint: str,
    interval: timedelta | None = None,
) -> None:
    """Maintain hourly counts of each table's inserts, updates, deletes and key changes.

    Redelivered rows are deduplicated no matter how late they arrive. Each log position sets one bit
    in a 64-bit bitmap word per metric, and each batch recounts the set bits for the affected hours.
    """
    keys = [*HOUR_KEY, "word"]
    day_bucket = "zeroifnull(unix_date(date(hour_start)))"
    bitmaps = KeyedTable(
        log.sparkSession, f"{checkpoint}/words", keys, bucket=day_bucket
    )
    masks = [
        expr(f"if({condition}, shiftleft(1L, int(log_pos & 63)), 0) AS {name}")
        for name, condition in _COUNT_CONDITIONS.items()
    ]
    hour = times.floor_time(col("committed_at"), timedelta(hours=1)).alias("hour_start")
    word_index = shiftright("log_pos", 6).alias("word")
    last_pos = F.max("last_pos").alias("last_pos")

    def merge_bitmaps(df: DataFrame) -> DataFrame:
        bit_or_aggs = [bit_or(name).alias(name) for name in _COUNT_CONDITIONS]
        return df.groupBy(*HOUR_KEY, "word").agg(*bit_or_aggs, last_pos)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        existing = (
            bitmaps.read_for(batch_df) if bitmaps.latest().number else batch_df.limit(0)
        )
        updated = merge_bitmaps(batch_df.unionByName(existing))
        bitmaps.merge(as_actions(updated, UPSERT, lit(bitmaps.latest().number)), batch)
        bit_counts = [F.sum(bit_count(name)).alias(name) for name in _COUNT_CONDITIONS]
        hourly = (
            bitmaps.read_for(batch_df.select(*HOUR_KEY))
            .groupBy(*HOUR_KEY)
            .agg(*bit_counts, last_pos)
        )
        counts.merge(as_actions(hourly, UPSERT, lit(counts.latest().number)), batch)

    encoded = log.select(
        *TABLE_NAME_COLUMNS, hour, word_index, *masks, col("log_pos").alias("last_pos")
    )
    run_batches(encoded, process_batch, checkpoint, interval)
