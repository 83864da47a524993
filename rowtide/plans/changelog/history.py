"""Reconstruct a table's history from its initial snapshot and the row log."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lag, struct, to_date, zeroifnull

from rowtide.functions import times
from rowtide.operators.merge import ACTION, SEQ, UPSERT, cdc_apply
from rowtide.operators.ordered import (
    as_of_join,
    first_after,
    with_running_aggregates,
    sum_before,
)
from rowtide.operators.skew import broadcast_or_salted_join
from rowtide.plans.replication import row_log
from rowtide.schemas import AD_KEY, AD_VALUE_COLUMNS


def build_event_timeline(
    snapshot_df: DataFrame, log_df: DataFrame, value_cols: list[str] = AD_VALUE_COLUMNS
) -> DataFrame:
    """Return all upserts (``sets`` is true) and deletes for each id.

    Snapshot rows are upserts with a null log position and commit time.
    """
    actions_df = row_log.to_actions(
        log_df, value_cols, keep=["committed_at"]
    ).selectExpr(
        "id",
        *value_cols,
        f"{ACTION} = '{UPSERT}' AS sets",
        f"{SEQ} AS log_pos",
        "committed_at",
    )
    initial_df = snapshot_df.selectExpr("id", *value_cols, "true AS sets")
    return actions_df.unionByName(initial_df, allowMissingColumns=True)


def build_version_history(snapshot_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per version, valid until the id's next change."""
    events_df = build_event_timeline(snapshot_df, log_df)
    scans = {
        "earlier_versions": sum_before(col("sets").cast("int")),
        "closed_by": first_after(struct("log_pos", "committed_at")),
    }
    deduped_df = events_df.dropDuplicates(["id", "log_pos"])
    return (
        with_running_aggregates(deduped_df, AD_KEY, ["log_pos"], scans, like=events_df)
        .filter("sets")
        .selectExpr(
            "id",
            "earlier_versions + 1 AS version_no",
            *AD_VALUE_COLUMNS,
            "log_pos AS from_pos",
            "committed_at AS valid_from",
            "closed_by.log_pos AS to_pos",
            "closed_by.committed_at AS valid_to",
        )
    )


def restore_to_point_in_time(
    snapshot_df: DataFrame,
    full_log_df: DataFrame,
    cutoff: datetime,
    table: tuple[str, str] = row_log.ADS_TABLE,
) -> DataFrame:
    """Restore the table by applying only the transactions that were fully logged by ``cutoff``.

    Transactions can span tables, so this takes the log of all tables. Only the few transactions
    that straddle the cutoff need an anti join; a filter handles the rest.
    """
    within_cutoff = col("committed_at") <= times.timestamp_literal(cutoff)
    partial_txns_df = (
        full_log_df.groupBy("txn_id")
        .agg((bool_or(within_cutoff) & bool_or(~within_cutoff)).alias("straddles"))
        .filter("straddles")
    )
    candidates_df = row_log.filter_by_table(full_log_df, table).filter(within_cutoff)
    committed_df = broadcast_or_salted_join(
        candidates_df, partial_txns_df, ["txn_id"], ["log_pos"], "left_anti"
    )
    return cdc_apply(snapshot_df, row_log.to_changes(committed_df), AD_KEY, "log_pos")


def _daily_ad_deltas(events_df: DataFrame) -> DataFrame:
    """For each day an ad changed, emit its new state (``sign`` 1) and retract its old one (-1).

    Snapshot rows have a null day, which sorts first.
    """
    ad_window = Window.partitionBy("id").orderBy("day")
    return (
        events_df.groupBy("id", to_date("committed_at").alias("day"))
        .agg(F.max(struct("log_pos", "sets", "price", "seller")).alias("state"))
        .withColumn("state", F.max("state").over(ad_window))
        .withColumn("previous", lag("state").over(ad_window))
        .selectExpr("day", "stack(2, state, 1, previous, -1) AS (ad, sign)")
        .filter("ad.sets")
    )


def _daily_seller_deltas(ad_deltas_df: DataFrame) -> DataFrame:
    """Compute each seller's daily deltas to ``live_ads``, ``price_total`` and ``sellers``."""
    seller_delta_expr = (
        "if(seller IS NULL, 0, int(held > 0) - int(held - live_ads > 0))"
    )
    return (
        ad_deltas_df.groupBy("ad.seller", "day")
        .agg(
            expr("sum(sign) AS live_ads"),
            expr("sum(sign * bigint(ad.price)) AS price_total"),
        )
        .withColumn(
            "held", F.sum("live_ads").over(Window.partitionBy("seller").orderBy("day"))
        )
        .withColumn("sellers", expr(seller_delta_expr))
    )


def compute_daily_totals(
    snapshot_df: DataFrame,
    full_log_df: DataFrame,
    table: tuple[str, str] = row_log.ADS_TABLE,
) -> DataFrame:
    """Compute the end-of-day ad count, total price and seller count for each day the log spans.

    Uses a running sum of daily deltas instead of rebuilding the table for every day. Every window
    runs over rows that are already aggregated to one per day.
    """
    events_df = build_event_timeline(
        snapshot_df, row_log.filter_by_table(full_log_df, table), ["price", "seller"]
    )
    calendar_df = full_log_df.selectExpr(
        "sequence(date(min(committed_at)), date(max(committed_at))) AS days"
    ).selectExpr("explode(days) AS day")
    measures = ["live_ads", "price_total", "sellers"]
    deltas_df = (
        _daily_seller_deltas(_daily_ad_deltas(events_df))
        .unionByName(calendar_df, allowMissingColumns=True)
        .groupBy("day")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in measures])
    )
    running_totals = [
        F.sum(name).over(Window.orderBy("day")).alias(name) for name in measures
    ]
    return deltas_df.select(col("day").alias("snapshot_date"), *running_totals).filter(
        "day IS NOT NULL"
    )


def join_ads_as_of(
    listings_df: DataFrame, snapshot_df: DataFrame, log_df: DataFrame
) -> DataFrame:
    """Look up each listing's ad price and seller as of the listing's event time."""
    matched_df = as_of_join(
        listings_df.select("arrival_no", "id", "timestamp_column"),
        build_event_timeline(snapshot_df, log_df, ["price", "seller"]),
        AD_KEY,
        row_time="timestamp_column",
        event_time="committed_at",
        tie_break="log_pos",
    )
    return matched_df.selectExpr(
        "arrival_no",
        "id",
        "match.sets IS TRUE AS ad_found",
        "if(match.sets, match.price, NULL) AS ad_price",
        "if(match.sets, match.seller, NULL) AS seller",
    )


def compute_daily_price_ohlc(log_df: DataFrame) -> DataFrame:
    """Compute each ad's open, high, low and close price for each day its price changed."""
    price_changes_df = log_df.filter(
        "op = 'u' AND before_row.price <> after_row.price"
    ).selectExpr(
        "db_name",
        "table_name",
        "id",
        "date(committed_at) AS move_date",
        "log_pos",
        "before_row.price AS old",
        "after_row.price AS new",
    )
    return (
        price_changes_df.distinct()
        .groupBy("db_name", "table_name", "id", "move_date")
        .agg(
            expr("min_by(old, log_pos) AS opening_price"),
            expr("max_by(new, log_pos) AS closing_price"),
            expr("min(least(old, new)) AS low_price"),
            expr("max(greatest(old, new)) AS high_price"),
            expr("count(*) AS moves"),
            expr("count_if(new < old) AS cuts"),
        )
    )
