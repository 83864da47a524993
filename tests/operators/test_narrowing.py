import pytest

from rowtide.operators import narrowing
from tests.helpers import to_multiset, make_df, get_physical_plan

KEYS = [("a",), ("b",), ("",), (None,)]


@pytest.fixture
def table(spark):
    return make_df(spark, KEYS, "key string")


def test_prefilter_with_small_key_set_avoids_shuffle(spark, table):
    keys_df = make_df(spark, [("a",), ("a",), (None,), ("unknown",)], "key string")
    filtered_df = narrowing.prefilter_by_keys(table, keys_df, ["key"])
    assert to_multiset(filtered_df) == to_multiset([("a",), (None,)])
    assert "hashpartitioning" not in get_physical_plan(filtered_df)


def test_prefilter_is_skipped_when_keys_exceed_broadcast_limit(table, monkeypatch):
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_KEYS", 1)
    assert narrowing.prefilter_by_keys(table, table.limit(2), ["key"]) is table


def test_prefilter_rejects_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="same types"):
        narrowing.prefilter_by_keys(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )
