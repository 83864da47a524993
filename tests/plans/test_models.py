"""Tests for model accuracy on held-out data and behaviour on edge cases."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import pytest

from rowtide.plans.listings import models, queries
from rowtide.plans.listings.queries import TRAINING_CUTOFF
from rowtide.sources import dataset
from tests.compare import data_dir
from tests.helpers import make_timestamp, to_multiset, make_df

OFFER_SCHEMA = "arrival_no bigint, product string, description string, price bigint"


@pytest.fixture(scope="module")
def past_and_future(spark):
    rows = dataset.table(spark, data_dir("sf0.1"), "listing_events").collect()
    train_rows = [row for row in rows if row.arrived_at < TRAINING_CUTOFF]
    return train_rows, [row for row in rows if row.arrived_at >= TRAINING_CUTOFF]


def test_forecast_beats_hourly_mean_baseline(spark, past_and_future):
    train_rows, test_rows = past_and_future
    actual = Counter(
        row.arrived_at.replace(minute=0, second=0, microsecond=0) for row in test_rows
    )
    train_hours = math.ceil(
        (TRAINING_CUTOFF - min(row.arrived_at for row in train_rows))
        / timedelta(hours=1)
    )
    forecast = dict(queries.forecast_hourly_load(spark, data_dir("sf0.1")).collect())
    assert sorted(forecast) == [
        TRAINING_CUTOFF + timedelta(hours=hour) for hour in range(24)
    ]
    mae = fmean(
        abs(predicted_count - actual[hour])
        for hour, predicted_count in forecast.items()
    )
    assert mae <= 0.6 * fmean(
        abs(len(train_rows) / train_hours - actual[hour]) for hour in forecast
    )


def test_price_predictions_beat_per_product_mean_baseline(spark, past_and_future):
    train_rows, test_rows = past_and_future
    log_prices = defaultdict(list)
    for row in train_rows:
        if (row.price or 0) > 0:
            for product in {row.product, None}:
                log_prices[product].append(math.log(row.price))
    log_means = {product: fmean(values) for product, values in log_prices.items()}
    predictions = dict(
        queries.predict_listing_price(spark, data_dir("sf0.1")).collect()
    )
    assert predictions.keys() == {row.arrival_no for row in test_rows}
    labelled_rows = [
        (row, math.log(row.price)) for row in test_rows if (row.price or 0) > 0
    ]
    mae = fmean(
        abs(math.log(predictions[row.arrival_no]) - log_price)
        for row, log_price in labelled_rows
    )
    baseline_mae = fmean(
        abs(log_means.get(row.product, log_means[None]) - log_price)
        for row, log_price in labelled_rows
    )
    assert mae <= 0.8 * baseline_mae


def test_product_classifier_meets_accuracy_threshold(spark, past_and_future):
    train_rows, test_rows = past_and_future
    predictions = dict(queries.fill_missing_product(spark, data_dir("sf0.1")).collect())
    inference_rows = [*test_rows, *(row for row in train_rows if row.product is None)]
    assert predictions.keys() == {row.arrival_no for row in inference_rows}
    assert set(predictions.values()) <= {row.product for row in train_rows} - {None}
    labelled_rows = [
        row for row in test_rows if row.product is not None and row.description
    ]
    assert (
        fmean(predictions[row.arrival_no] == row.product for row in labelled_rows)
        >= 0.65
    )


def test_forecast_ignores_single_spike_and_rows_after_cutoff(spark):
    counts = {
        make_timestamp("08:30", 9): 2,
        make_timestamp("08:00", 10): 50,
        make_timestamp("08:59", 11): 2,
        make_timestamp("09:00", 12): 99,
    }
    arrivals_df = make_df(
        spark, zip(Counter(counts).elements()), "arrived_at timestamp_ntz"
    )
    forecast_df = models.forecast_hourly_load(arrivals_df, make_timestamp("00:00", 12))
    assert forecast_df.count() == 24
    assert to_multiset(forecast_df.filter("forecast_rows > 0")) == to_multiset(
        [(make_timestamp("08:00", 12), 2.0)]
    )


def test_predictions_handle_edge_case_text_and_are_independent_of_partitioning(
    spark, odd_dir
):
    listings_df = dataset.table(spark, odd_dir, "listing_events")
    labelled_df = listings_df.filter("product IS NOT NULL")
    price_results, product_results = set(), set()
    for train_df in (labelled_df, labelled_df.repartition(3)):
        predictions_df = models.predict_prices(train_df, listings_df)
        price_results.add(
            frozenset(to_multiset(predictions_df, "arrival_no", "predicted_price"))
        )
        product_results.add(
            frozenset(to_multiset(models.predict_products(train_df, listings_df)))
        )
    assert len(price_results) == len(product_results) == 1
    assert all(0 < price < math.inf for _, price in price_results.pop())
    assert all(product is not None for _, product in product_results.pop())


@pytest.mark.parametrize(
    "training",
    [[], [(1, None, None, 100)], [(1, "Bike", "red", 100), (2, "Car", "blue", 100)]],
    ids=["no rows", "one row", "one price"],
)
def test_predicted_prices_are_positive_with_minimal_training_data(spark, training):
    listings_df = make_df(spark, [(9, "Boat", "unheard of")], OFFER_SCHEMA)
    (row,) = models.predict_prices(
        make_df(spark, training, OFFER_SCHEMA), listings_df
    ).collect()
    assert row.predicted_price == pytest.approx(100 if training else 1, rel=0.01)


def test_price_model_learns_rare_token_in_large_vocabulary(spark):
    common_rows = [(i, "Bike", f"word{i % 3_000}", 100) for i in range(12_000)]
    train_df = make_df(
        spark, common_rows + [(0, "Bike", "golden", 10_000)] * 3, OFFER_SCHEMA
    )
    test_df = make_df(
        spark, [(1, "Bike", "golden"), (2, "Bike", "word7")], OFFER_SCHEMA
    )
    predictions = dict(models.predict_prices(train_df, test_df, steps=4).collect())
    assert predictions[1] > 2_000 and predictions[2] == pytest.approx(100, rel=0.05)
