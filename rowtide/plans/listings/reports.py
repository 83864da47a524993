"""Batch reports over the recorded listing stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    percentile_approx,
    row_number,
    to_date,
    zeroifnull,
)

from rowtide.functions.numbers import exact_sum
from rowtide.operators.columns import add_price_with_tax
from rowtide.operators.windows import WINDOW_SIZE, with_window_start
from rowtide.plans.listings.pricing import EVENT_TIME_COLUMN, backfill
from rowtide.sources.files import rebalance_for_write
from rowtide.sources.tables import BucketedTable

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def compute_vat_rollup(listings: DataFrame) -> DataFrame:
    """Sum net value, VAT and gross value of priced listings by day and product, with subtotals."""
    product_totals = (
        backfill(listings.dropna(subset=["price", "kdv"]))
        .groupBy(to_date("window_start").alias("event_date"), "product")
        .agg(
            count("*").alias("listings"),
            exact_sum(col("price")).alias("net_total"),
            expr("sum(price * kdv) AS vat_total"),
            expr("sum(price_with_kdv) AS gross_total"),
        )
    )
    metric_columns = product_totals.columns[2:]
    grain = expr("decode(grouping_id(), 0, 'product', 1, 'day', 'total') AS grain")
    return (
        product_totals.rollup("event_date", "product")
        .agg(grain, *[F.sum(name).alias(name) for name in metric_columns])
        .select("grain", *product_totals.columns)
    )


def get_top_priced_ads(listings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` ads by gross price per day and product, breaking ties by lowest ID.

    Spark applies the limit on ``place`` in every task before the shuffle, so each task shuffles
    only a few rows even for a high-volume product.
    """
    ads = (
        add_price_with_tax(
            listings.dropna(subset=["id", EVENT_TIME_COLUMN, "price", "kdv"])
        )
        .groupBy(to_date(EVENT_TIME_COLUMN).alias("event_date"), "product", "id")
        .agg(F.max("price_with_kdv").alias("price_with_kdv"))
    )
    rank_window = Window.partitionBy("event_date", "product").orderBy(
        desc("price_with_kdv"), "id"
    )
    return (
        ads.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("event_date", "product", "place", "id", "price_with_kdv")
    )


def estimate_price_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 gross price of each product."""
    quantiles = percentile_approx("price_with_kdv", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        add_price_with_tax(listings.dropna(subset=["price", "kdv"]))
        .groupBy("product")
        .agg(count("*").alias("listings"), quantiles.alias("q"))
        .selectExpr("product", "listings", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def compute_mean_arrivals(listings: DataFrame, window_size: timedelta) -> int:
    """Return the mean row count per non-empty window, rounded up, or 1 if there are no rows."""
    counts = (
        with_window_start(listings, "arrived_at", window_size)
        .groupBy("window_start")
        .count()
    )
    mean_expr = "(sum(count) + count(*) - 1) DIV nullif(count(*), 0)"
    return counts.selectExpr(mean_expr).first()[0] or 1


def detect_traffic_spikes(
    listings: DataFrame,
    window_size: timedelta = WINDOW_SIZE,
    lookback: int = 30,
    factor: int = 3,
    min_rows: int = 10,
) -> DataFrame:
    """Find windows whose arrivals exceed ``factor`` times the mean of the prior ``lookback`` windows.

    Each window's count is exploded to the windows whose lookback includes it. This avoids a global
    sort and treats empty windows as 0. Only windows with a full lookback are evaluated.
    """
    counts = (
        with_window_start(listings, "arrived_at", window_size)
        .groupBy("window_start")
        .count()
    )
    first_eligible = counts.select(
        F.min("window_start") + lit(window_size * lookback)
    ).scalar()
    return (
        counts.withColumn("ahead", expr(f"explode(sequence(0, {lookback:d}))"))
        .groupBy(
            (col("window_start") + lit(window_size) * col("ahead")).alias(
                "window_start"
            )
        )
        .agg(
            expr("sum(if(ahead = 0, count, 0)) AS row_count"),
            expr("sum(if(ahead > 0, count, 0)) AS earlier"),
        )
        .filter(
            f"row_count >= {min_rows:d} AND row_count * {lookback:d} > earlier * {factor:d}"
        )
        .filter(col("window_start") >= first_eligible)
        .selectExpr("window_start", "row_count", f"earlier / {lookback:d} AS baseline")
    )


def archive(listings: DataFrame, path: str) -> DataFrame:
    """Write listings by event date, overwriting those partitions, and summarize each partition."""
    table = BucketedTable(listings.sparkSession, path, "event_date")
    dated = listings.withColumn("event_date", to_date(EVENT_TIME_COLUMN))
    table.overwrite(rebalance_for_write(dated, ["event_date"]))
    archived = table.read()
    return archived.groupBy("event_date").agg(
        expr("count(*) AS row_count"),
        expr("min(arrival_no) AS first_arrival_no"),
        expr("max(arrival_no) AS last_arrival_no"),
        exact_sum(zeroifnull("price")).alias("price_total"),
        expr("zeroifnull(sum(length(description))) AS description_chars"),
    )
