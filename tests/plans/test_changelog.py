"""Tests for changelog jobs with no SQL equivalent and for streaming totals across micro-batches."""

from collections import defaultdict

import pytest

from rowtide.plans.changelog import expected_sql as sql
from rowtide.plans.changelog import live_totals, monitoring, queries, transactions
from rowtide.plans.replication import row_log
from rowtide.schemas import AD_KEY, BINLOG
from rowtide.sources import dataset
from rowtide.sources.tables import KeyedTable
from rowtide.sources.topics import RECORD_SCHEMA
from tests import brute_force
from tests.compare import assert_matches_sql
from tests.helpers import (
    Inbox,
    make_timestamp,
    to_multiset,
    crashing_after,
    make_envelope,
    make_df,
    records,
)


def make_binlog_row(pos, op, id, after=None, before=None, old_id=None, txn=1):
    return (
        pos,
        txn,
        make_timestamp("12:00"),
        "market",
        "ads",
        op,
        id,
        old_id,
        before,
        after,
    )


@pytest.fixture
def log(spark, tmp_path):
    return Inbox(spark, tmp_path / "log", BINLOG)


@pytest.fixture
def holdings(spark, tmp_path):
    return KeyedTable(
        spark, f"{tmp_path}/holdings", AD_KEY, live_totals.AD_STATE_SCHEMA
    )


@pytest.fixture
def totals(spark, tmp_path):
    return KeyedTable(
        spark, f"{tmp_path}/totals", ["seller"], live_totals.SELLER_TOTALS_SCHEMA
    )


def test_seller_totals_are_updated_after_every_batch(tmp_path, log, holdings, totals):
    def process_batch(*rows):
        stream_df = log.deliver(rows).stream()
        live_totals.maintain_seller_totals(
            stream_df, holdings, totals, f"{tmp_path}/checkpoint"
        )
        return to_multiset(totals.read())

    expensive_ad = {"seller": "A", "price": 9}
    cheap_ad = {"seller": "A", "price": 2}
    assert process_batch(
        make_binlog_row(1, "c", 1, expensive_ad), make_binlog_row(2, "c", 2, cheap_ad)
    ) == to_multiset([("A", 2, 11, 9)])
    seller_change = make_binlog_row(3, "u", 1, {}, before={"seller": "wrong"})
    assert process_batch(seller_change) == to_multiset(
        [("A", 1, 2, 2), (None, 1, 0, None)]
    )
    assert process_batch(make_binlog_row(4, "d", 1)) == to_multiset([("A", 1, 2, 2)])


def test_seller_totals_are_correct_after_crash_and_out_of_order_batches(
    spark, tmp_path, odd_dir, log, holdings, totals
):
    binlog_df = dataset.table(spark, odd_dir, "ad_binlog")
    holdings.start_from(dataset.path(odd_dir, "ads"))

    def process_batches(*batch_indices):
        stream_df = row_log.filter_by_table(
            log.deliver_in_pieces(binlog_df, "log_pos", batch_indices).stream()
        )
        live_totals.maintain_seller_totals(
            stream_df, holdings, totals, f"{tmp_path}/checkpoint"
        )

    process_batches(0)
    with crashing_after(holdings, "merge"):
        process_batches(2)
    process_batches(1, 0)
    assert_matches_sql(totals.read(), odd_dir, sql.SELLER_TOTALS)


def test_change_counts_deduplicate_rows_across_batches(spark, tmp_path, odd_dir, log):
    log.deliver_in_pieces(
        dataset.table(spark, odd_dir, "ad_binlog"), "log_pos", [1, 0, 2, 1]
    )
    path = f"{tmp_path}/counts"
    counts_table = KeyedTable(
        spark, path, live_totals.HOUR_KEY, live_totals.CHANGE_COUNTS_SCHEMA
    )
    with crashing_after(counts_table, "merge"):
        live_totals.maintain_change_counts(
            log.stream(), counts_table, f"{tmp_path}/checkpoint"
        )
    live_totals.maintain_change_counts(
        log.stream(), counts_table, f"{tmp_path}/checkpoint"
    )
    assert_matches_sql(counts_table.read(), odd_dir, sql.HOURLY_CHANGE_COUNTS)


def test_compensating_changes_restore_pre_transaction_state(spark):
    old, new = {"price": 1}, {"price": 2}
    rows = [
        make_binlog_row(1, "u", 1, new, before=old),
        make_binlog_row(2, "u", 3, old, before=old, old_id=2),
        make_binlog_row(3, "c", 4, new),
        make_binlog_row(4, "d", 4, before=new),
        make_binlog_row(5, "d", 1, before=new, txn=2),
    ]
    changes_df = transactions.build_compensating_changes(
        make_df(spark, rows, BINLOG), make_df(spark, [(1,)], "txn_id bigint")
    )
    assert to_multiset(
        changes_df, "id", "undo_op", "price", "changed_since"
    ) == to_multiset([(1, "u", 1, True), (2, "c", 1, False), (3, "d", None, False)])


def test_conflict_groups_match_brute_force_connected_components(spark, tables_dir):
    rows = (
        dataset.table(spark, tables_dir, "ad_binlog").orderBy("committed_at").collect()
    )
    commit_dates = {row.txn_id: row.committed_at.date() for row in rows}
    edges = [
        (row.txn_id, (commit_dates[row.txn_id], row.db_name, row.table_name, id))
        for row in rows
        for id in {row.id, row.old_id} - {None}
    ]
    groups = [
        nodes & commit_dates.keys()
        for nodes in brute_force.find_connected_components(edges)
    ]
    assert to_multiset(
        queries.transaction_conflict_groups(spark, tables_dir)
    ) == to_multiset(
        (txn, commit_dates[txn], min(group), len(group))
        for group in groups
        for txn in group
    )


def test_changed_keys_are_estimated_within_five_percent(spark, tables_dir):
    ids_by_table = defaultdict(lambda: defaultdict(set))
    for row in dataset.table(spark, tables_dir, "ad_binlog").collect():
        ids_by_table[row.db_name, row.table_name][row.committed_at.date()].add(row.id)
    estimates = queries.approx_changed_keys(spark, tables_dir).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (*key, day) for key in ids_by_table for day in ids_by_table[key]
    )
    for db_name, table_name, date, daily_estimate, cumulative_estimate in estimates:
        ids_by_date = ids_by_table[db_name, table_name]
        cumulative_ids = set().union(
            *(ids for day, ids in ids_by_date.items() if day <= date)
        )
        assert daily_estimate == pytest.approx(len(ids_by_date[date]), rel=0.05, abs=2)
        assert cumulative_estimate == pytest.approx(
            len(cumulative_ids), rel=0.05, abs=2
        )


def assert_hot_keys(binlog_df):
    counts = to_multiset(binlog_df, "db_name", "table_name", "id")
    total_rows = binlog_df.count()
    estimates = {
        row[:3]: row.estimated_rows
        for row in monitoring.find_hot_keys(binlog_df).collect()
    }
    assert {
        key for key, count in counts.items() if count >= total_rows / 100
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert counts[key] >= total_rows / 200 >= abs(estimate - counts[key])


def test_find_hot_keys_returns_only_frequent_keys(spark, tables_dir):
    assert_hot_keys(dataset.table(spark, tables_dir, "ad_binlog"))


def test_hot_key_at_threshold_is_found_when_cardinality_far_exceeds_counters(spark):
    key_expr = "if(id < 1000, -1, if(id % 99 = 0, -2, if(id % 211 = 0, -3, id)))"
    df = spark.range(0, 100_000, numPartitions=3)
    assert_hot_keys(
        df.selectExpr("'market' AS db_name", "'ads' AS table_name", f"{key_expr} AS id")
    )


def test_empty_log_has_no_hot_keys(spark, odd_dir):
    assert_hot_keys(dataset.table(spark, odd_dir, "ad_binlog").filter("op = 'none'"))


def test_capture_lag_is_clamped_on_bigint_overflow(spark):
    messages = records([make_envelope("c", source={"ts_ms": -(2**63)})])
    lag_df = monitoring.compute_capture_lag(make_df(spark, messages, RECORD_SCHEMA))
    assert to_multiset(lag_df, "messages", "max_lag_ms") == to_multiset(
        [(1, 2**63 - 1)]
    )
