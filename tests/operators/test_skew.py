import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from rowtide.operators.skew import (
    BLOCK,
    split_skewed_groups,
    salted_join,
    broadcast_or_salted_join,
)
from tests.helpers import to_multiset, configured, get_physical_plan

ROW_COUNT = 30_000
SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where one hot key and the null key each account for a third of the rows."""
    range_df = spark.range(0, ROW_COUNT, numPartitions=30)
    return range_df.selectExpr("decode(id % 3, 0, 1, 1, NULL, id) AS key", "id AS no")


def test_skewed_groups_are_split_into_small_contiguous_blocks(skewed):
    blocked_df = split_skewed_groups(skewed, ["key"], ["no"]).assign(skewed)
    block_stats_df = blocked_df.groupBy("key", BLOCK).agg(
        F.min("no"), F.max("no"), count("*").alias("size")
    )
    assert block_stats_df.agg(F.max("size")).first()[0] < ROW_COUNT / 8
    hot_key_blocks = sorted(block_stats_df.filter("key = 1").collect())
    assert all(
        prev[3] < curr[2] for prev, curr in zip(hot_key_blocks, hot_key_blocks[1:])
    )
    assert to_multiset(
        blocked_df.filter("key > 1").select(BLOCK).distinct()
    ) == to_multiset([(0,)])


def test_uniform_and_small_inputs_are_not_split(spark):
    assert split_skewed_groups(spark.range(ROW_COUNT), ["id"], ["id"]) is None
    assert split_skewed_groups(spark.range(3), [], ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS value")
    assert to_multiset(
        salted_join(skewed, lookup_df, ["key"], ["no"], how)
    ) == to_multiset(skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize("spread_by", ["no", "key"], ids=["distinct rows", "copies"])
def test_salted_join_avoids_partition_skew(spark, skewed, spread_by):
    lookup_df = spark.range(ROW_COUNT).selectExpr("id AS key", "-id AS value")
    with configured(spark, SHUFFLE_JOIN_SETTINGS):
        partition_ids_df = salted_join(skewed, lookup_df, ["key"], [spread_by]).select(
            spark_partition_id()
        )
        assert max(to_multiset(partition_ids_df).values()) < ROW_COUNT / 8


@pytest.mark.parametrize("bound", [100, 99])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, skewed, monkeypatch, bound
):
    monkeypatch.setattr("rowtide.operators.skew.MAX_BROADCAST_ROWS", bound)
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS value")
    with configured(spark, SHUFFLE_JOIN_SETTINGS):
        joined_df = broadcast_or_salted_join(skewed, lookup_df, ["key"], ["no"])
        assert ("Broadcast" in get_physical_plan(joined_df)) == (bound == 100)
        assert to_multiset(joined_df) == to_multiset(
            skewed.join(lookup_df, "key", "left")
        )


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark, skewed):
    with pytest.raises(ValueError, match="full join"):
        salted_join(skewed, skewed, ["key"], ["no"], "full")
    with pytest.raises(ValueError, match="same types"):
        salted_join(
            skewed, spark.range(1).selectExpr("int(id) AS key"), ["key"], ["no"]
        )
