import random
from datetime import timedelta

import pytest

from rowtide.operators.batching import split_into_batches
from tests.brute_force import compute_reference_batches
from tests.helpers import make_timestamp, to_multiset, make_df

MAX_AGE = timedelta(minutes=30)


@pytest.mark.parametrize("max_rows", [1, 4, 70])
@pytest.mark.parametrize("size", [12, 500])
def test_batches_match_sequential_reference(spark, max_rows, size):
    rng = random.Random(max_rows)
    timestamp = make_timestamp("00:00")
    rows = []
    for i in range(size):
        # Timestamps mostly repeat, but sometimes go backwards or fall exactly on the MAX_AGE boundary.
        timestamp += timedelta(minutes=rng.choices([0, -10, 10, 30], [40, 1, 2, 1])[0])
        rows.append(
            (rng.choice(["hot", "hot", "hot", None, str(i % 7)]), i * 2, timestamp)
        )
    unordered_df = make_df(
        spark, rng.sample(rows, size), "key string, no int, clock timestamp_ntz"
    )
    batches_df = split_into_batches(
        unordered_df, ["key"], "no", "clock", max_rows, MAX_AGE
    )
    assert to_multiset(batches_df) == to_multiset(
        compute_reference_batches(rows, max_rows, MAX_AGE)
    )
