"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql.functions import expr

from rowtide.plans.catalog import all_queries
from rowtide.plans.changelog import audit, history
from rowtide.plans.replication import row_log
from rowtide.sources import dataset
from tests.helpers import configured, get_physical_plan

# Maximum number of shuffles allowed for each job.
SHUFFLE_COUNTS = {
    "conform_to_table": 0,
    "check_flat_row_limits": 0,
    "unwrap_change_messages": 0,
    "cdc_screen": 0,
    "cdc_route": 0,
    "backfill_priced_windows": 1,
    "column_change_audit": 1,
    "literal_mode_drift": 1,
    "change_field_drift": 1,
    "document_size_profile": 1,
    "cdc_apply": 2,
    "diff_tables_to_changes": 2,
    "diff_document_elements": 2,
}


@pytest.fixture
def plan_of(spark, odd_dir):
    """Yield a function that returns a job's physical plan with automatic broadcast joins disabled."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda name: get_physical_plan(all_queries()[name](spark, odd_dir))


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_jobs_stay_within_shuffle_limit_and_avoid_expensive_operators(plan_of, name):
    plan = plan_of(name)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        <= SHUFFLE_COUNTS[name]
    )
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_scan_uses_predicate_pushdown_and_nested_column_pruning(plan_of):
    plan = plan_of("literal_mode_drift")
    assert "EqualTo(db_name,market), EqualTo(table_name,ads)" in plan
    assert (
        "after_row:struct<price:int,seller:string>" in plan and "before_row" not in plan
    )


def test_changes_are_partially_aggregated_before_shuffle(plan_of):
    assert "partial_max_by" in plan_of("cdc_apply")


def test_top_listings_apply_partial_window_group_limit_before_shuffle(plan_of):
    assert "row_number(), 3, Partial" in plan_of("top_listings_per_day")


def test_windows_are_partitioned_by_block_for_skewed_key(spark, odd_dir):
    ads_df, log_df, listings_df = dataset.tables(
        spark, odd_dir, "ads", "ad_binlog", "listing_events"
    )
    log_df = row_log.filter_by_table(log_df).withColumn(
        "id", expr("if(log_pos % 3 = 0, 42, id)")
    )
    listings_df = listings_df.withColumn("id", expr("if(arrival_no % 9 = 0, 42, id)"))
    as_of_df = history.join_ads_as_of(listings_df, ads_df, log_df)
    versions_df = history.build_version_history(ads_df, log_df)
    for result_df in (
        as_of_df,
        versions_df,
        audit.find_before_image_mismatches(log_df),
    ):
        window_specs = re.findall(
            r"windowspecdefinition\(([^(]*)", get_physical_plan(result_df)
        )
        assert window_specs and all("_block" in spec for spec in window_specs)
