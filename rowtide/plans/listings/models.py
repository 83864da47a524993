"""Lightweight listing models for load forecasting, price prediction and product classification."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    ln,
    lower,
    median,
    monotonically_increasing_id,
    regexp_extract_all,
    rint,
    sequence,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from rowtide.functions import times
from rowtide.operators.skew import salted_join, broadcast_or_salted_join
from rowtide.session import get_core_count
from rowtide.workspace import cached, materialize

HOUR = timedelta(hours=1)

RIDGE_PENALTY = 1.0
# Sums of multiples of 1/65536 are exact in doubles, so the fit doesn't depend on row order.
LOG_PRICE_SCALE = 2**16


def _tokenize(text_column: str) -> Column:
    """Split the full text into distinct lowercase tokens, adding an empty token to every row."""
    tokens = regexp_extract_all(lower(text_column), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_union(array(lit("")), coalesce(tokens, array()))


def forecast_hourly_load(listings: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast hourly arrivals for the 24 hours starting at ``cutoff``, using the rows before it.

    Each forecast is the median count for that hour of the day, which is robust to occasional spikes
    and outages. Hours without rows count as 0.
    """
    start = times.timestamp_literal(cutoff)
    hour = times.floor_time(col("arrived_at"), HOUR).alias("hour_start")
    counts = listings.filter(col("arrived_at") < start).groupBy(hour).count()
    first_hour = coalesce(F.min("hour_start"), start)
    last_hour = start + lit(23 * HOUR)
    calendar = counts.select(sequence(first_hour, last_hour, lit(HOUR)).alias("hours"))
    is_past = col("hour_start") < start
    return (
        calendar.select(explode("hours").alias("hour_start"))
        .join(counts, "hour_start", "left")
        .groupBy(F.hour("hour_start").alias("hour_of_day"))
        .agg(
            F.max("hour_start").alias("hour_start"),
            zeroifnull(median(when(is_past, zeroifnull("count")))).alias(
                "forecast_rows"
            ),
        )
        .drop("hour_of_day")
    )


def _quantize(value: Column) -> Column:
    return rint(value * LOG_PRICE_SCALE) / LOG_PRICE_SCALE


def _hash_price_features() -> Column:
    """Return feature hashes for a listing's product and each token in its description."""
    product = concat(lit("product="), coalesce(lower(trim("product")), lit("")))
    terms = array_append(_tokenize("description"), product)
    return transform(terms, lambda term: xxhash64(term))


def _fit_ridge_weights(features: DataFrame, steps: int) -> DataFrame:
    """Fit a ``weight`` per ``term`` so that each example's summed weights approximate its ``label``.

    Uses the conjugate gradient method, preconditioned by each term's example count. Vectors are
    stored as DataFrame columns, so vocabulary size is unbounded. Each step joins ``features`` once.
    """

    def sum_column(df: DataFrame, value: Column) -> float:
        return float(df.agg(F.sum(value.cast("decimal(38,12)"))).first()[0])

    preconditioned = col("residual") / (col("examples") + RIDGE_PENALTY)
    residual = F.sum("label").alias("residual")
    term_stats = features.groupBy("term").agg(count("*").alias("examples"), residual)
    terms = materialize(
        term_stats.withColumns(
            {"weight": lit(0.0), "direction": _quantize(preconditioned)}
        )
    )
    term_count = terms.count()
    residual_norm_sq = sum_column(terms, preconditioned * col("residual"))
    for _ in range(steps):
        gram_product = (
            broadcast_or_salted_join(
                features, terms, ["term"], ["example"], "inner", term_count
            )
            .withColumn("shift", F.sum("direction").over(Window.partitionBy("example")))
            .groupBy("term")
            .agg(F.sum("shift").alias("shifts"))
        )
        terms = materialize(
            terms.drop("shifts").join(gram_product, "term"), at_most=term_count
        )
        hessian_product = col("shifts") + RIDGE_PENALTY * col("direction")
        if not residual_norm_sq or not (
            curvature := sum_column(terms, hessian_product * col("direction"))
        ):
            break
        step_size = residual_norm_sq / curvature
        terms = terms.withColumn("weight", col("weight") + step_size * col("direction"))
        terms = terms.withColumn(
            "residual", col("residual") - step_size * hessian_product
        )
        previous_norm_sq = residual_norm_sq
        residual_norm_sq = sum_column(terms, preconditioned * col("residual"))
        next_direction = preconditioned + residual_norm_sq / previous_norm_sq * col(
            "direction"
        )
        terms = terms.withColumn("direction", _quantize(next_direction))
    return terms.select("term", _quantize(col("weight")).alias("weight"))


def predict_prices(
    train_df: DataFrame, listings: DataFrame, steps: int = 10
) -> DataFrame:
    """Train on positive prices and return each listing's ``arrival_no`` and ``predicted_price``.

    Fits a ridge regression on log price in up to ``steps`` iterations. The product and every
    description token, however rare, each contribute a multiplicative factor to the price.
    """
    label = _quantize(ln("price")).alias("label")
    examples = train_df.filter("price > 0").select(
        _hash_price_features().alias("terms"), label
    )
    min_label, mean_label, max_label = examples.agg(
        F.min("label"), _quantize(avg("label")), F.max("label")
    ).first()
    if mean_label is None:
        return listings.select("arrival_no", lit(1.0).alias("predicted_price"))
    indexed = materialize(examples.withColumn("example", monotonically_increasing_id()))
    # Partition and sort by example once, so the per-example window sums can reuse that layout.
    repartitioned = indexed.repartition(
        get_core_count(train_df.sparkSession), "example"
    )
    centered_label = (col("label") - mean_label).alias("label")
    exploded = repartitioned.select(
        "example", centered_label, explode("terms").alias("term")
    )
    with cached(exploded.sortWithinPartitions("example")) as features:
        weights = _fit_ridge_weights(features, steps)

    listing_terms = listings.select(
        "arrival_no", explode(_hash_price_features()).alias("term")
    )
    clipped_log_price = least(
        greatest(F.sum("weight") + mean_label, lit(min_label)), lit(max_label)
    )
    weighted_terms = broadcast_or_salted_join(
        listing_terms, weights, ["term"], ["arrival_no"]
    )
    return weighted_terms.groupBy("arrival_no").agg(
        exp(clipped_log_price).alias("predicted_price")
    )


def predict_products(train_df: DataFrame, listings: DataFrame) -> DataFrame:
    """Classify listings by description and return their ``arrival_no`` and ``predicted_product``.

    Each token votes for the product it co-occurs with most often in training, weighted by the square
    of that product's share, so generic tokens contribute little. The empty token makes the most
    frequent product the fallback. The model is a DataFrame, so vocabulary size is unbounded.
    """
    word = explode(_tokenize("description")).alias("word")
    votes = (
        train_df.select("product", word)
        .groupBy("word", "product")
        .count()
        .groupBy("word")
        .agg(
            expr("min(struct(-count, product)).product AS product"),
            expr("bigint(1e9 * pow(max(count) / (sum(count) + 2), 2)) AS weight"),
        )
    )
    return (
        salted_join(
            listings.select("arrival_no", word),
            votes,
            ["word"],
            spread_by=["arrival_no"],
        )
        .groupBy("arrival_no", "product")
        .agg(F.sum("weight").alias("score"))
        .groupBy("arrival_no")
        .agg(expr("max(struct(score, product)).product AS predicted_product"))
    )
