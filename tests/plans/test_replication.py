"""Tests for replication across batches, restarts and crashes."""

import itertools
import json
import threading
import time
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from rowtide.functions.json_values import integer, number, string
from rowtide.operators.merge import Mode
from rowtide.plans.replication import capture, queries, replicas, row_log, topic_upkeep
from rowtide.plans.replication import expected_sql as sql
from rowtide.plans.replication.consumer import (
    ChangeConsumer,
    ConsumerGroup,
    open_offsets_table,
    replicate_topic,
)
from rowtide.plans.replication.widening import WideningConsumer
from rowtide.plans.sql_fragments import AD_EVENTS_CTES
from rowtide.schemas import AD_SCHEMA, AD_KEY, BINLOG, SNAPSHOT_CHUNK_SCHEMA
from rowtide.sources import dataset
from rowtide.sources.jdbc import JdbcTable
from rowtide.sources.tables import KeyedTable, Table
from rowtide.sources.topics import (
    RECORD_SCHEMA,
    RECORD_COLUMNS,
    Producer,
    Topic,
    scan_topic,
    write_topic,
)
from rowtide.streaming import runner
from rowtide.workspace import JOB_FOLDER_SETTING
from tests import database
from tests.compare import assert_matches_sql, run_sql
from tests.helpers import (
    Inbox,
    make_ad,
    make_timestamp,
    to_multiset,
    configured,
    crashing_after,
    make_envelope,
    make_df,
    get_physical_plan,
    plans_run_by,
    records,
    get_input_row_counts,
)

# Indices of a stream's three chunks, delivered out of order with one duplicate.
OUT_OF_ORDER_INDICES = [2, 0, 1, 0]


@pytest.fixture
def replica(spark, tmp_path):
    return KeyedTable(spark, f"{tmp_path}/replica", AD_KEY, AD_SCHEMA)


@pytest.fixture
def quarantine(spark, tmp_path):
    return Table(spark, f"{tmp_path}/quarantine")


@pytest.fixture
def messages(spark, tmp_path):
    return Inbox(spark, tmp_path / "messages", RECORD_SCHEMA)


@pytest.fixture
def log(spark, tmp_path, odd_dir):
    log_df = dataset.table(spark, odd_dir, "ad_binlog")
    return Inbox(spark, tmp_path / "log", BINLOG).deliver_in_pieces(
        log_df, "log_pos", OUT_OF_ORDER_INDICES
    )


@pytest.mark.parametrize("mode", Mode)
def test_replica_and_quarantine_are_unaffected_by_batching_and_crashes(
    spark, tmp_path, odd_dir, messages, replica, quarantine, mode
):
    topic_df = dataset.table(spark, odd_dir, "change_topic")
    messages.deliver_in_pieces(topic_df, "msg_offset", [1, 2, 0])
    replica.start_from(dataset.path(odd_dir, "ad_replica"))

    def run_replication():
        source = Topic(messages.path, batch_limit=1)
        replicate_topic(
            spark, source, replica, quarantine, f"{tmp_path}/checkpoint", mode
        )

    with crashing_after(quarantine, "append"):
        run_replication()
    with crashing_after(replica, "merge"):
        run_replication()
    run_replication()
    expected = sql.MIRRORED_REPLICA if mode is Mode.MIRROR else sql.LITERAL_REPLICA
    assert_matches_sql(replica.read(), odd_dir, expected)
    single_batch_quarantine = Table(spark, f"{tmp_path}/at-once")
    topic_upkeep.validate_records(topic_df, single_batch_quarantine, mode)
    assert to_multiset(quarantine.read()) == to_multiset(single_batch_quarantine.read())
    assert to_multiset(quarantine.read(), *RECORD_COLUMNS) < to_multiset(topic_df)


def test_replicates_topic_to_jdbc_table(spark, tmp_path, messages, quarantine):
    url = database.create(
        spark,
        "CREATE TABLE ads (id BIGINT PRIMARY KEY, title VARCHAR(255), description CLOB, "
        "price INT, seller VARCHAR(255), created_at TIMESTAMP)",
    )
    batches = (
        records(
            [
                make_envelope("c", after=make_ad(1)),
                make_envelope("r", after=make_ad(2)),
                None,
            ]
        ),
        records(
            [
                make_envelope("u", make_ad(1), make_ad(3, "7", title=None)),
                make_envelope("d", make_ad(2)),
            ],
            first=3,
        ),
    )
    target = JdbcTable(spark, url, "ads", AD_KEY)
    checkpoint = f"{tmp_path}/checkpoint"
    with pytest.raises(ValueError, match="in no order"):
        replicate_topic(
            spark, Topic(messages.path, batch_limit=1), target, quarantine, checkpoint
        )
    for batch in batches:
        replicate_topic(
            spark, Topic(messages.deliver(batch).path), target, quarantine, checkpoint
        )
    stored_df = target.read().withColumn("created_at", col("created_at").cast("string"))
    assert to_multiset(stored_df) == to_multiset(
        [(3, None, None, 7, "Shop", "2026-01-02 03:04:05")]
    )


def test_offsets_are_committed_only_after_changes_are_merged(
    spark, tmp_path, messages, replica, quarantine
):
    offsets = open_offsets_table(spark, f"{tmp_path}/offsets")
    offsets.replace(
        make_df(spark, [("writer", "ads", 0, 1)], dataset.TABLES["consumer_offsets"])
    )
    group = ConsumerGroup(offsets, "writer", "ads")
    inserts = [make_envelope("c", after=make_ad(ad_id)) for ad_id in range(3)]
    messages.deliver(records(inserts[:2]) + records([inserts[2], None], partition=1))

    def run_replication(checkpoint_name):
        checkpoint_dir = f"{tmp_path}/{checkpoint_name}"
        replicate_topic(
            spark,
            Topic(messages.path),
            replica,
            quarantine,
            checkpoint_dir,
            group=group,
        )

    with crashing_after(replica, "merge"):
        run_replication("first")
    assert group.committed() == {0: 1}
    for checkpoint_name in ("first", "successor"):
        run_replication(checkpoint_name)
        assert group.committed() == {0: 2, 1: 2}
        assert to_multiset(replica.read(), "id") == to_multiset([(1,), (2,)])
        assert quarantine.read().count() == 1


def test_restarts_between_files_with_interleaved_offsets_lose_no_changes(
    spark, tmp_path, odd_dir, messages, replica, quarantine
):
    topic_rows = (
        dataset.table(spark, odd_dir, "change_topic").orderBy("msg_offset").collect()
    )
    batches = [topic_rows[i::3] for i in range(3)]
    source = Topic(messages.deliver(*batches).path, batch_limit=1)
    offsets = open_offsets_table(spark, f"{tmp_path}/offsets")
    offsets.start_from(dataset.path(odd_dir, "consumer_offsets"))
    group = ConsumerGroup(offsets, "replica_writer", "change_topic")
    replica.start_from(dataset.path(odd_dir, "ad_replica"))
    start_offsets = group.committed()
    for num_processed in (1, 2, 3):
        previous_version = offsets.latest().number
        with crashing_after(
            offsets, "merge", when=lambda: offsets.latest().number > previous_version
        ):
            replicate_topic(
                spark, source, replica, quarantine, f"{tmp_path}/c", group=group
            )
        committed_offsets = group.committed()
        for partition, offset, *_ in itertools.chain(*batches[num_processed:]):
            assert (
                not start_offsets.get(partition, 0)
                <= offset
                < committed_offsets.get(partition, 0)
            )
    assert all(
        offset < committed_offsets[partition] for partition, offset, *_ in topic_rows
    )
    assert_matches_sql(replica.read(), odd_dir, sql.REPLICA_FROM_OFFSETS)


def test_schema_evolution_adds_columns_and_widens_types(
    spark, tmp_path, messages, replica, quarantine
):
    fields_per_batch = [
        {},
        {"zone": 3, "PRICE": True},
        {"zone": 2.5, "tags": ["a"]},
        {"zone": "east"},
    ]
    for ad_id, fields in enumerate(fields_per_batch):
        messages.deliver(
            records([make_envelope("c", after=make_ad(ad_id, **fields))], first=ad_id)
        )
        consumer = WideningConsumer(replica, quarantine)
        consumer.run(spark, Topic(messages.path), f"{tmp_path}/checkpoint")
    assert to_multiset(
        replica.read(), "id", "price", "PRICE_2", "zone", "tags"
    ) == to_multiset(
        [
            (0, 100, None, None, None),
            (1, 100, True, "3.0", None),
            (2, 100, None, "2.5", '["a"]'),
            (3, 100, None, "east", None),
        ]
    )


def test_capture_publishes_exactly_once_despite_duplicates_and_crash(
    spark, tmp_path, odd_dir, log
):
    broker = Topic(f"{tmp_path}/broker")
    capture_list_df = dataset.table(spark, odd_dir, "capture_list")
    with crashing_after(Producer, "send"):
        capture.publish_log(
            log.stream(), capture_list_df, broker, f"{tmp_path}/checkpoint"
        )
    capture.publish_log(log.stream(), capture_list_df, broker, f"{tmp_path}/checkpoint")
    log_pos_expr = (
        "bigint(get_json_object(string(msg_value), '$.payload.source.pos')) AS log_pos"
    )
    published_df = scan_topic(spark, broker).selectExpr(log_pos_expr, "topic")
    assert_matches_sql(
        published_df, odd_dir, f"SELECT log_pos, topic FROM ({sql.PUBLISHED_CHANGES})"
    )
    assert not list((tmp_path / "checkpoint").rglob("*.parquet"))


def test_messages_with_same_key_go_to_one_partition_in_log_order(
    spark, tmp_path, odd_dir
):
    log_df, capture_list_df = dataset.tables(
        spark, odd_dir, "ad_binlog", "capture_list"
    )
    log = Inbox(spark, tmp_path / "log", BINLOG).deliver_in_pieces(
        log_df, "log_pos", range(3)
    )
    broker = Topic(f"{tmp_path}/broker")
    history_by_key = defaultdict(list)
    capture.publish_log(log.stream(), capture_list_df, broker, f"{tmp_path}/checkpoint")
    for record in scan_topic(spark, broker).orderBy("msg_offset").collect():
        log_pos = json.loads(record.msg_value)["payload"]["source"]["pos"]
        history_by_key[record.topic, record.msg_key].append(
            (log_pos, record.partition_no)
        )
    for history in history_by_key.values():
        assert (
            history == sorted(history)
            and len({partition for _, partition in history}) == 1
        )


def test_capture_and_consumer_resume_after_crash(
    spark, tmp_path, odd_dir, log, replica, quarantine
):
    ads_df = dataset.table(spark, odd_dir, "ads")
    topic = Topic(f"{tmp_path}/broker", "ads")

    def run_pipeline():
        checkpoint = f"{tmp_path}/checkpoint"
        capture.capture_and_replicate(
            ads_df, log.stream(), topic, replica, quarantine, checkpoint
        )

    for crash_point in [
        (capture, "publish_snapshot"),
        (capture, "_unpublished"),
        (replica, "merge"),
    ]:
        with crashing_after(*crash_point):
            run_pipeline()
    run_pipeline()
    assert_matches_sql(replica.read(), odd_dir, sql.REPLICA_OVER_TOPIC)
    is_snapshot = "get_json_object(string(msg_value), '$.payload.op') = 'r'"
    assert scan_topic(spark, topic).filter(is_snapshot).count() == ads_df.count()
    assert quarantine.read().isEmpty()


def test_capture_scans_batch_only_for_bounds_ranges_and_messages(
    spark, tmp_path, replica, quarantine, caplog
):
    deletes = [
        (i, 1, make_timestamp("12:00"), "market", "ads", "d", i) for i in range(20)
    ]
    log = Inbox(spark, tmp_path / "log", BINLOG).deliver(deletes)
    capture_args = (
        make_df(spark, [(1,), (99,)], AD_SCHEMA),
        log.stream(),
        Topic(f"{tmp_path}/broker", "ads"),
    )
    with caplog.at_level("INFO", logger=runner.log.name):
        capture.capture_and_replicate(
            *capture_args, replica, quarantine, f"{tmp_path}/checkpoint"
        )
    assert get_input_row_counts(caplog.text, "capture") == [3 * len(deletes)]
    assert to_multiset(replica.read(), "id") == to_multiset([(99,)])


def test_batches_start_at_topic_end_offset_despite_duplicates_nulls_and_empty_batches(
    spark, tmp_path, replica, quarantine
):
    def make_insert(log_pos, after_image):
        return (
            log_pos,
            1,
            make_timestamp("12:00"),
            "market",
            "ads",
            "c",
            log_pos,
            None,
            None,
            after_image,
        )

    log = Inbox(spark, tmp_path / "log", BINLOG)
    topic = Topic(f"{tmp_path}/broker", "ads")
    for positions in ([0, 0, 10], [], [10], [0, 5, 6], [11]):
        log.deliver([make_insert(log_pos, {"title": None}) for log_pos in positions])
    log.deliver([make_insert(12, None)])
    capture_args = make_df(spark, [], AD_SCHEMA), log.stream(), topic
    capture.capture_and_replicate(
        *capture_args, replica, quarantine, f"{tmp_path}/checkpoint"
    )
    log_pos_expr = "bigint(get_json_object(string(msg_value), '$.payload.source.pos'))"
    expected_offsets = {0: 0, 10: 10, 5: 11, 6: 12, 11: 13}
    assert to_multiset(
        scan_topic(spark, topic).selectExpr(log_pos_expr, "msg_offset")
    ) == to_multiset(expected_offsets.items())
    assert to_multiset(replica.read()) == to_multiset(
        (ad_id, *[None] * 5) for ad_id in expected_offsets
    )


def test_continuous_replication_tails_log_until_stopped(
    spark, tmp_path, replica, quarantine
):
    log = Inbox(spark, tmp_path / "log", BINLOG)
    capture_args = (
        make_df(spark, [(1, "Bike")], AD_SCHEMA),
        log.stream(),
        Topic(f"{tmp_path}/broker", "ads"),
    )
    job_thread = threading.Thread(
        target=capture.capture_and_replicate,
        args=(*capture_args, replica, quarantine, f"{tmp_path}/checkpoint"),
        kwargs={"interval": timedelta(milliseconds=200)},
    )

    def wait_for_ids(expected_ids):
        deadline = time.monotonic() + 120
        while to_multiset(replica.read(), "id") != to_multiset(expected_ids):
            assert job_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.2)

    job_thread.start()
    try:
        wait_for_ids([(1,)])
        log.deliver(
            [
                (
                    10,
                    1,
                    make_timestamp("12:00"),
                    "market",
                    "ads",
                    "u",
                    2,
                    1,
                    None,
                    {"title": "Moved"},
                )
            ]
        )
        wait_for_ids([(2,)])
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        job_thread.join()


def test_each_captured_table_gets_separate_replica(spark, tmp_path, odd_dir, log):
    ads_df, capture_list_df = dataset.tables(spark, odd_dir, "ads", "capture_list")
    replica_set = replicas.ReplicaSet(spark, f"{tmp_path}/replicas")
    for _ in range(2):
        replica_set.start_from({row_log.ADS_TABLE: ads_df}, capture_list_df)
        replica_set.follow(log.stream(), capture_list_df, f"{tmp_path}/checkpoint")
    assert_matches_sql(replica_set.read(), odd_dir, sql.CAPTURED_REPLICAS)
    single_table_sql = f"SELECT * FROM ({sql.CAPTURED_REPLICAS}) WHERE db_name = 'a/b'"
    assert_matches_sql(replica_set.read(("a/b", "c=d %")), odd_dir, single_table_sql)


def test_soft_deletes_are_independent_of_batching_and_order(
    spark, tmp_path, odd_dir, log
):
    target = KeyedTable(spark, f"{tmp_path}/copy", AD_KEY, replicas.SOFT_DELETE_SCHEMA)
    target.start_from(dataset.path(odd_dir, "ads"))
    stream = row_log.filter_by_table(log.stream())
    with crashing_after(target, "merge"):
        replicas.replicate_with_soft_deletes(stream, target, f"{tmp_path}/checkpoint")
    replicas.replicate_with_soft_deletes(stream, target, f"{tmp_path}/checkpoint")
    assert_matches_sql(
        replicas.read_with_soft_deletes(target), odd_dir, sql.SOFT_DELETED_REPLICA
    )


def test_incremental_and_replayed_batches_yield_same_table_and_log_position(
    spark, odd_dir, replica
):
    log_df = row_log.filter_by_table(dataset.table(spark, odd_dir, "ad_binlog"))
    replica.start_from(dataset.path(odd_dir, "ads"))
    for batch_filter in ("log_pos < 4000", "log_pos >= 4000", "log_pos < 5000"):
        replicas.apply_log_batch(replica, log_df.filter(batch_filter))
    assert_matches_sql(
        replica.read(seq_as="last_pos"), odd_dir, sql.BOOTSTRAPPED_REPLICA
    )
    assert replica.latest().notes["log_pos"] == log_df.agg(F.max("log_pos")).first()[0]


def test_net_changes_from_growing_log_are_committed_once(spark, odd_dir, replica):
    log_df = row_log.filter_by_table(dataset.table(spark, odd_dir, "ad_binlog"))
    replica.start_from(dataset.path(odd_dir, "ads"))
    for log_prefix_df in (log_df.filter("log_pos < 4000"), log_df):
        replicas.merge_net_changes(replica, log_prefix_df)
    last_commit = replica.latest()
    assert replicas.merge_net_changes(replica, log_df).isEmpty()
    assert replica.latest() == last_commit
    expected = f"SELECT * EXCLUDE (last_pos) FROM ({sql.BOOTSTRAPPED_REPLICA})"
    assert_matches_sql(replica.read(), odd_dir, expected)


def test_upsert_dump_is_idempotent(spark, odd_dir, replica):
    ads_df = dataset.table(spark, odd_dir, "ads")
    replicas.upsert_dump(
        replica.start_from(dataset.path(odd_dir, "ad_replica")), ads_df
    )
    rows_before = to_multiset(replica.read())
    assert set(to_multiset(replicas.upsert_dump(replica, ads_df), "outcome")) == {
        ("unchanged",),
        ("kept",),
    }
    assert to_multiset(replica.read()) == rows_before


def test_compaction_is_idempotent(spark, odd_dir):
    compacted_df = topic_upkeep.compact(dataset.table(spark, odd_dir, "change_topic"))
    assert to_multiset(topic_upkeep.compact(compacted_df)) == to_multiset(compacted_df)


def test_repaired_messages_are_replicated_unless_superseded(
    spark, tmp_path, replica, quarantine
):
    images = [
        make_ad(1, "12.50", title='"kept"'),
        make_ad(2, created_at=0),
        make_ad(3, "1.5"),
        make_ad(3),
        make_ad(4, "x"),
    ]
    topic_rows = [
        (
            0,
            offset,
            bytes([image["id"]]),
            make_envelope("c", after=image),
            make_timestamp("12:00"),
        )
        for offset, image in enumerate(images)
    ]
    retry_topic = Topic(f"{tmp_path}/broker", "retry")
    topic_upkeep.repair(make_df(spark, topic_rows, RECORD_SCHEMA), retry_topic)
    replicate_topic(spark, retry_topic, replica, quarantine, f"{tmp_path}/checkpoint")
    stored_df = replica.read().select("id", "title", "price", year("created_at"))
    assert to_multiset(stored_df) == to_multiset(
        [(1, '"kept"', 12, 2026), (2, "Bike", 100, 1970)]
    )


def test_topic_repartitioning_preserves_records_and_key_affinity(spark, tables_dir):
    repartitioned_df = queries.widen_change_topic(spark, tables_dir)
    expected = "SELECT partition_no, msg_offset, msg_key, msg_value FROM change_topic"
    assert_matches_sql(
        repartitioned_df.drop("new_partition", "new_offset"), tables_dir, expected
    )
    end_offsets, partition_by_key = Counter(), {}
    for record in repartitioned_df.orderBy("msg_offset", "partition_no").collect():
        assert record.new_offset == end_offsets[record.new_partition]
        end_offsets[record.new_partition] += 1
        if record.msg_key is not None:
            assert (
                partition_by_key.setdefault(record.msg_key, record.new_partition)
                == record.new_partition
            )
    assert set(end_offsets) <= set(range(24))
    assert (
        max(Counter(partition_by_key.values()).values())
        <= 1.5 * len(partition_by_key) / 24 + 20
    )


def test_schema_evolving_replica_matches_mirror_and_includes_all_new_fields(
    spark, tables_dir
):
    evolved_df = queries.replicate_with_new_columns(spark, tables_dir)
    assert_matches_sql(
        evolved_df.select(evolved_df.columns[:6]), tables_dir, sql.MIRRORED_REPLICA
    )
    assert (
        len(evolved_df.columns) == 6 + run_sql(tables_dir, sql.NEW_FIELDS).num_rows > 6
    )


def test_consumer_replicates_table_with_custom_fields(
    spark, tmp_path, messages, quarantine
):
    order = {"order_no": 1, "buyer": "Shop", "total": 9.5}
    messages.deliver(
        records(
            [
                make_envelope("c", after=order),
                make_envelope("u", order, {"order_no": 2}),
            ]
        )
    )
    orders = KeyedTable(spark, f"{tmp_path}/orders", keys=["order_no"])
    fields = {"order_no": integer, "buyer": string, "total": number}
    consumer = ChangeConsumer(orders, quarantine, fields=fields)
    consumer.run(spark, Topic(messages.path), f"{tmp_path}/checkpoint")
    assert to_multiset(orders.read()) == to_multiset([(2, None, None)])


def test_schema_evolution_preserves_many_new_fields_and_large_integer_precision(
    spark, tmp_path, messages, replica, quarantine
):
    new_fields = {f"field{i}": i for i in range(1_001)}
    images = [make_ad(1, serial=2**53 + 1, **new_fields), make_ad(2, serial=1.5)]
    messages.deliver(records([make_envelope("c", after=image) for image in images]))
    WideningConsumer(replica, quarantine).run(
        spark, Topic(messages.path), f"{tmp_path}/checkpoint"
    )
    first_row, second_row = (row.asDict() for row in sorted(replica.read().collect()))
    assert new_fields.items() <= first_row.items()
    assert (first_row["serial"], second_row["serial"]) == ("9007199254740993", "1.5")


def test_repair_preserves_other_envelope_fields(spark, tmp_path):
    timestamp_strings = [
        "2026-01-02 03:04:05",
        "2026-01-02T03:04:05.678Z",
        "2026-01-02 03:04:05.678",
    ]
    envelopes = [
        {"schema": {"v": 1}, "payload": {"op": "c", "after": make_ad(1, created_at=ts)}}
        for ts in timestamp_strings
    ]
    retry_topic = Topic(f"{tmp_path}/broker", "retry")
    topic_upkeep.repair(
        make_df(
            spark,
            records(json.dumps(envelope).encode() for envelope in envelopes),
            RECORD_SCHEMA,
        ),
        retry_topic,
    )
    expected = {"schema": {"v": 1}, "payload": {"op": "c", "after": make_ad(1)}}
    repaired_envelopes = [
        json.loads(row.msg_value) for row in scan_topic(spark, retry_topic).collect()
    ]
    assert repaired_envelopes == [expected] * 2


def test_topic_append_preserves_key_affinity_and_contiguous_offsets(spark, tables_dir):
    end_offsets = defaultdict(int)
    partition_by_key = {}
    existing_df = dataset.table(spark, tables_dir, "change_topic").orderBy(
        "msg_offset", "partition_no"
    )
    for partition, offset, key, *_ in existing_df.collect():
        end_offsets[partition], partition_by_key[key] = offset + 1, partition
    original_partition_by_key = dict(partition_by_key)
    partitions = set(end_offsets)
    appended_df = queries.continue_change_topic(spark, tables_dir)
    for row in appended_df.orderBy("log_pos").collect():
        key = b'{"payload":{"id":%d}}' % row.key_id
        assert row.former_partition == original_partition_by_key.get(key)
        assert row.partition_no == partition_by_key.setdefault(key, row.partition_no)
        assert row.msg_offset == end_offsets[row.partition_no]
        end_offsets[row.partition_no] += 1
    assert set(end_offsets) == partitions
    expected = f"WITH {AD_EVENTS_CTES} SELECT log_pos, id AS key_id, op FROM ad_log"
    assert_matches_sql(
        appended_df.select("log_pos", "key_id", "op"), tables_dir, expected
    )


def test_topic_append_avoids_counts_and_rereading_message_values(spark, odd_dir):
    with plans_run_by(spark, "count") as count_plans, plans_run_by(
        spark, "collect"
    ) as collect_plans:
        queries.continue_change_topic(spark, odd_dir)
    assert not count_plans
    assert collect_plans and not any("msg_value" in plan for plan in collect_plans)


def test_topic_append_handles_nulls_duplicates_and_empty_batches(spark, tmp_path):
    topic = Topic(str(tmp_path), "ads")
    schema = "position bigint, msg_key binary, msg_value binary"
    existing_df = make_df(spark, [(3, 9, b"a", b"old")], RECORD_SCHEMA).withColumn(
        "position", col("msg_offset")
    )
    write_topic(existing_df, topic)
    for batch in (
        [],
        [(1, b"a", b"x"), (1, b"a", b"x"), (2, None, b""), (3, b"b", None)],
        [],
    ):
        topic_upkeep.publish_to_existing_topic(make_df(spark, batch, schema), topic)
    key_value_pairs = [
        (b"a", b"old"),
        (b"a", b"x"),
        (b"a", b"x"),
        (None, b""),
        (b"b", None),
    ]
    expected = [(3, offset, *pair) for offset, pair in enumerate(key_value_pairs, 9)]
    assert to_multiset(scan_topic(spark, topic), *RECORD_COLUMNS[:4]) == to_multiset(
        expected
    )


def test_subsequent_runs_append_to_topic_and_still_salt_hot_key(spark, tmp_path):
    Inbox(spark, tmp_path / "change_topic.parquet", RECORD_SCHEMA).deliver([])
    log = Inbox(spark, tmp_path / "ad_binlog.parquet", BINLOG)
    with configured(spark, {JOB_FOLDER_SETTING: f"{tmp_path}/work"}):
        for row_count in (0, 200, 201):
            log.deliver(
                [
                    (i, 1, make_timestamp("12:00"), "market", "ads", "d", 7)
                    for i in range(row_count)
                ]
            )
            appended_df = queries.continue_change_topic(spark, str(tmp_path))
            assert to_multiset(appended_df) == to_multiset(
                (i, 7, "d", None, 0, i) for i in range(row_count)
            )
    assert "_salt" in get_physical_plan(appended_df)
