"""Tests for listing jobs across batches, restarts and crashes, and jobs with no SQL equivalent."""

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from rowtide.operators.windows import drop_late_rows
from rowtide.plans.listings import expected_sql as sql
from rowtide.plans.listings import lateness, pricing, queries, reports, streams
from rowtide.plans.replication import row_log
from rowtide.plans.steps import queries as steps
from rowtide.schemas import LISTING_EVENT_SCHEMA, BINLOG
from rowtide.sources import dataset
from rowtide.sources.storage import Folder
from rowtide.sources.tables import KeyedTable, Table, open_table
from rowtide.sources.topics import RECORD_SCHEMA, Topic
from rowtide.streaming import runner
from tests.brute_force import compute_reference_batches
from tests.compare import assert_matches_sql, data_dir
from tests.helpers import (
    Inbox,
    make_timestamp,
    to_multiset,
    crashing_after,
    records,
    get_input_row_counts,
)


def listing(listing_id, time_of_day, **overrides):
    defaults = {
        "product": "Bike",
        "description": "red, used",
        "price": 18_000,
        "kdv": 0.18,
    }
    event_time = time_of_day and f"2026-03-09 {time_of_day}"
    return json.dumps(
        {"id": listing_id, **defaults, "timestamp_column": event_time, **overrides}
    ).encode()


@pytest.fixture
def recorded(spark, odd_dir):
    return dataset.table(spark, odd_dir, "listing_events")


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "listings", LISTING_EVENT_SCHEMA)


@pytest.fixture
def folders(tmp_path):
    return f"{tmp_path}/output", f"{tmp_path}/checkpoint"


@pytest.fixture
def price(spark, tmp_path, folders):
    """Publish messages to a topic, run the pricing job and return all CSV output lines, sorted."""
    topic = Inbox(spark, tmp_path / "topic", RECORD_SCHEMA)

    def run_pricing(*messages, start_offset=0, **options):
        source = Topic(topic.deliver(records(messages, start_offset)).path)
        pricing.price_topic(
            spark, source, folders[0], f"{tmp_path}/bad", folders[1], **options
        )
        files = (tmp_path / "output").glob("*.csv")
        return sorted(line for file in files for line in file.read_text().splitlines())

    return run_pricing


def test_pricing_writes_closed_windows_once_and_quarantines_invalid_messages(
    spark, tmp_path, price
):
    # The second through fourth messages are intentionally invalid.
    invalid_messages = [
        b'{"id": 2',
        listing(3, "09:00:00", price="9"),
        listing(4, None),
    ]
    assert price(listing(1, "07:29:49"), *invalid_messages) == []
    expected_lines = ['1,Bike,"red, used",18000,0.18,21240.0,2026-03-09 07:28:00']
    assert (
        price(listing(1, "07:28:00.500"), listing(5, "07:30:05"), start_offset=4)
        == expected_lines
    )
    assert price() == expected_lines
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/bad"), "msg_offset", "msg_value", "reason"
    ) == to_multiset(
        zip([1, 2, 3], invalid_messages, ["bad_json", "bad_field", "no_time"])
    )


def test_only_one_query_reads_the_topic(tmp_path, price):
    price(listing(1, "07:29:49"), listing(2, None))
    source_logs = [
        file.read_text() for file in tmp_path.glob("checkpoint/*/sources/0/0")
    ]
    assert (
        len(source_logs) == 2
        and sum(f"{tmp_path}/topic" in source_log for source_log in source_logs) == 1
    )


def test_strict_pricing_fails_with_partition_and_offset_of_malformed_message(price):
    # The second message is synthetic and intentionally truncated.
    with pytest.raises(
        StreamingQueryException, match="bad_json in partition 0 at offset 1"
    ):
        price(listing(1, "07:29:49"), b"{", strict=True)


def test_compaction_skips_and_counts_malformed_records(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    valid_line = '1,"",,5,0.2,6.0,2026-03-09 07:28:00\n'
    # Synthetic records that are intentionally truncated or do not match the schema.
    for i, malformed_line in enumerate(
        ["7,cut", valid_line[:-4], valid_line.replace("5", "x"), valid_line[:-1] + ",8"]
    ):
        (tmp_path / "csv" / f"{i}.csv").write_text(valid_line + malformed_line)
    compacted_df, skipped_count = pricing.compact_priced(
        spark, f"{tmp_path}/csv", f"{tmp_path}/table"
    )
    assert to_multiset(compacted_df) == to_multiset(
        [(1, "", None, 5, 0.2, 6.0, make_timestamp("07:28"))] * 4
    )
    assert skipped_count == 4 and len(compacted_df.inputFiles()) == 1


def test_live_output_plus_corrections_equals_backfill(recorded):
    live_df = pricing.backfill(
        drop_late_rows(recorded, pricing.EVENT_TIME_COLUMN, "arrival_no")
    )
    corrections_df = lateness.compute_corrections(recorded).drop("first_arrival_no")
    assert to_multiset(live_df) + to_multiset(corrections_df) == to_multiset(
        pricing.backfill(recorded)
    )


def test_listings_are_partitioned_by_lateness(tmp_path, recorded):
    lateness.partition_by_lateness(recorded, str(tmp_path))
    partition_dirs = {file.parent.name for file in tmp_path.rglob("*.parquet")}
    assert partition_dirs == {"verdict=kept", "verdict=late", "verdict=no_time"}


def test_archive_is_idempotent(tmp_path, odd_dir, recorded):
    reports.archive(recorded, f"{tmp_path}/archive")
    summary_df = reports.archive(recorded, f"{tmp_path}/archive")
    assert_matches_sql(summary_df, odd_dir, sql.ARCHIVE_SUMMARY)


@pytest.mark.parametrize(
    ("job", "pieces", "expected"),
    [
        (streams.track_arrival_rate, [2, 0, 1], sql.SLIDING_RATES),
        (streams.keep_first_copies, [0, 1, 0, 2], sql.DEDUPLICATED_LISTINGS),
        (streams.keep_latest, [2, 0, 1, 0], sql.LATEST_LISTINGS),
    ],
    ids=["arrival rate", "first copies", "latest listings"],
)
def test_output_is_unaffected_by_batching_and_crash(
    odd_dir, recorded, inbox, folders, job, pieces, expected
):
    inbox.deliver_in_pieces(recorded, "arrival_no", pieces)
    with crashing_after(Folder, "publish"):
        job(inbox.stream(), *folders)
    assert_matches_sql(job(inbox.stream(), *folders).read(), odd_dir, expected)


def test_enrichment_writes_no_duplicates_after_crash(
    spark, odd_dir, recorded, inbox, folders
):
    inbox.deliver_in_pieces(recorded, "arrival_no", range(3))
    ads_df = dataset.table(spark, odd_dir, "ads")
    target = Table(spark, folders[0])
    with crashing_after(target, "append"):
        streams.enrich(inbox.stream(), ads_df, target, folders[1])
    streams.enrich(inbox.stream(), ads_df, target, folders[1])
    assert_matches_sql(target.read(), odd_dir, sql.ENRICHED_LISTINGS)


def test_stream_join_preserves_state_across_restarts(
    spark, tmp_path, odd_dir, recorded, inbox, folders
):
    changes_df = dataset.table(spark, odd_dir, "ad_binlog")
    log = Inbox(spark, tmp_path / "l", BINLOG)

    def run_join(listing_chunks, log_chunks):
        listing_stream = inbox.deliver_in_pieces(
            recorded, "arrival_no", listing_chunks
        ).stream()
        log_stream = log.deliver_in_pieces(changes_df, "log_pos", log_chunks).stream()
        return streams.match_next_changes(
            listing_stream, row_log.filter_by_table(log_stream), *folders
        )

    run_join([0], [2])
    with crashing_after(KeyedTable, "merge"):
        run_join([2], [])
    assert_matches_sql(run_join([1], [1, 0]).read(), odd_dir, sql.NEXT_CHANGES)


def test_stream_join_evicts_state_after_both_streams_advance(
    spark, tmp_path, inbox, folders
):
    log = Inbox(spark, tmp_path / "log", BINLOG)
    inbox.deliver(
        [
            (day, make_timestamp("12:00"), 7, *[None] * 4, make_timestamp("12:00", day))
            for day in (1, 12, 25)
        ]
    )
    log.deliver([(1, 1, make_timestamp("12:30", 12), "market", "ads", "d", 7)])
    matches = streams.match_next_changes(inbox.stream(), log.stream(), *folders)
    state_df = open_table(spark, f"{folders[1]}/waiting").read()
    assert to_multiset(matches.read(), "arrival_no") == to_multiset([(12,)])
    assert to_multiset(state_df, "arrival_no") == to_multiset([(12,), (25,), (None,)])


def test_stream_join_reads_each_input_batch_once(
    spark, tmp_path, inbox, folders, caplog
):
    log = Inbox(spark, tmp_path / "log", BINLOG)
    for listing_ids, changed_ids in [
        (range(30), range(20)),
        (range(30, 35), range(20, 35)),
    ]:
        inbox.deliver(
            [
                (
                    ad_id,
                    make_timestamp("12:00"),
                    ad_id,
                    *[None] * 4,
                    make_timestamp("12:00"),
                )
                for ad_id in listing_ids
            ]
        )
        log.deliver(
            [
                (ad_id, 1, make_timestamp("12:30"), "market", "ads", "d", ad_id)
                for ad_id in changed_ids
            ]
        )
    with caplog.at_level("INFO", logger=runner.log.name):
        matches = streams.match_next_changes(inbox.stream(), log.stream(), *folders)
    assert get_input_row_counts(caplog.text) == [50, 20]
    assert to_multiset(matches.read(), "arrival_no", "log_pos") == to_multiset(
        (ad_id, ad_id) for ad_id in range(35)
    )


def test_stream_join_handles_nulls_duplicates_and_empty_batches(
    spark, tmp_path, inbox, folders
):
    listing_cases = [
        (1, 7, make_timestamp("12:00")),
        (2, 7, make_timestamp("12:00")),
        (3, None, make_timestamp("12:00")),
        (4, 7, None),
    ]
    change_cases = [
        (5, 7, make_timestamp("13:00")),
        (5, 7, make_timestamp("13:00")),
        (6, None, make_timestamp("12:10")),
        (7, 7, None),
    ]
    listings = [
        (arrival_no, make_timestamp("12:00"), ad_id, *[None] * 4, ts)
        for arrival_no, ad_id, ts in listing_cases
    ]
    changes = [
        (log_pos, 1, ts, "market", "ads", "d", ad_id)
        for log_pos, ad_id, ts in change_cases
    ]
    inbox.deliver([], listings, [], [], listings)
    log = Inbox(spark, tmp_path / "log", BINLOG).deliver([], [], [], changes)
    matches = streams.match_next_changes(inbox.stream(), log.stream(), *folders)
    assert to_multiset(matches.read()) == to_multiset(
        (arrival_no, 7, 5, "d", make_timestamp("13:00"), None) for arrival_no in (1, 2)
    )


def test_write_batches_match_reference_implementation(spark, tables_dir):
    listings_df = dataset.table(spark, tables_dir, "listing_events")
    rows = listings_df.select("product", "arrival_no", "arrived_at").collect()
    expected = compute_reference_batches(
        rows, queries.MAX_BATCH_ROWS, queries.MAX_BATCH_AGE
    )
    assert to_multiset(
        queries.cut_count_or_time_batches(spark, tables_dir)
    ) == to_multiset(expected)


def test_price_quantiles_are_observed_values_within_rank_tolerance(spark, tables_dir):
    gross_prices = defaultdict(list)
    for row in dataset.table(spark, tables_dir, "listing_events").collect():
        if row.price is not None and row.kdv is not None:
            gross_prices[row.product].append(row.price * (1 + row.kdv))
    estimates = queries.approx_price_quantiles(spark, tables_dir).collect()
    assert to_multiset(row[:2] for row in estimates) == to_multiset(
        (key, len(gross_prices[key])) for key in gross_prices
    )
    for product, row_count, *quantiles in estimates:
        sorted_prices = sorted(gross_prices[product])
        tolerance = 0.005 * row_count + 1
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(sorted_prices)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(sorted_prices, value) + 1
            max_rank = bisect_right(sorted_prices, value)
            assert (
                min_rank - tolerance <= probability * row_count <= max_rank + tolerance
            )


def test_adaptive_flushes_cover_entire_topic(spark, tables_dir):
    flushes_df = queries.stream_adaptive_write_policy(spark, tables_dir)
    topic_df = dataset.table(spark, tables_dir, "listing_topic")
    totals_df = flushes_df.selectExpr("sum(records)", "sum(message_bytes)")
    assert to_multiset(totals_df) == to_multiset(
        topic_df.selectExpr("count(*)", "sum(length(msg_value))")
    )


def test_adaptive_flushes_start_at_configured_size_and_grow(spark):
    flushes_df = queries.stream_adaptive_write_policy(
        spark, data_dir("sf0.01"), flush_rows=100
    )
    assert [row.records for row in flushes_df.orderBy("flush_no").take(2)] == [100, 800]


def test_write_policy_rolls_over_files_at_row_limit(spark):
    file_row_counts = to_multiset(
        steps.with_write_policy(spark, data_dir("sf0.01")), "_metadata.file_path"
    ).values()
    assert len(file_row_counts) > 1 and max(file_row_counts) == steps.ROWS_PER_FILE


def test_skewed_log_is_repartitioned_evenly(spark, tables_dir):
    partition_sizes = [
        row.row_count for row in steps.spread_for_sink(spark, tables_dir).collect()
    ]
    assert sum(partition_sizes) == dataset.table(spark, tables_dir, "ad_binlog").count()
    assert (
        len(partition_sizes) == steps.NUM_WRITERS
        and max(partition_sizes) - min(partition_sizes) <= 2
    )
