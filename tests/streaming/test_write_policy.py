import itertools
from datetime import timedelta

import pytest
from pyspark.sql.functions import (
    count,
    count_distinct,
    input_file_name,
    spark_partition_id,
)

from rowtide.sources.tables import Batch, Table
from rowtide.sources.topics import RECORD_SCHEMA, Topic
from rowtide.streaming.write_policy import (
    AdaptiveWriter,
    FlushPolicy,
    repartition_for_sink,
    store_topic,
    write_rolling_files,
)
from tests.helpers import (
    Inbox,
    make_timestamp,
    to_multiset,
    crashing_after,
    make_df,
    records,
)

SCHEMA = "no int, time timestamp_ntz"
POLICY = FlushPolicy(
    interval=timedelta(seconds=10),
    first_flush_rows=100,
    min_flush_rows=50,
    max_growth=4,
    rows_per_writer=150,
)


@pytest.fixture
def surge(spark):
    rows = [(i, make_timestamp("12:00") + timedelta(seconds=i)) for i in range(999)]
    return make_df(spark, [*rows, (999, None)], SCHEMA)


def get_flush_stats(table):
    by_flush = table.read().withColumn("file", input_file_name()).groupBy("flush_no")
    stats = by_flush.agg(count("*"), count_distinct("file")).collect()
    return [(row_count, file_count) for _, row_count, file_count in sorted(stats)]


def test_repartition_for_sink_balances_rows_or_colocates_keys(spark):
    df = spark.range(0, 1000, numPartitions=1).selectExpr("id % 2 AS key")
    assert set(
        to_multiset(repartition_for_sink(df, 8).select(spark_partition_id())).values()
    ) == {125}
    assert (
        len(
            to_multiset(
                repartition_for_sink(df, 8, ["key"]).select("key", spark_partition_id())
            )
        )
        == 2
    )


def test_files_roll_by_time_window_and_row_count_and_on_restart(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "in", SCHEMA)
    first_batch = [
        (3, make_timestamp("10:00")),
        (1, make_timestamp("10:59:59")),
        (2, make_timestamp("10:30")),
        (4, make_timestamp("11:00")),
    ]
    for rows in (first_batch, [(5, make_timestamp("10:45"))]):
        stream = inbox.deliver(rows).stream()
        paths = (f"{tmp_path}/out", f"{tmp_path}/c")
        table = write_rolling_files(
            stream, *paths, "time", "no", timedelta(hours=1), max_rows=2
        )
    ten_am = make_timestamp("10:00")
    eleven_am = make_timestamp("11:00")
    assert to_multiset(table.read(), "no", "span_start", "file_no") == to_multiset(
        [
            (1, ten_am, 1),
            (2, ten_am, 1),
            (3, ten_am, 2),
            (4, eleven_am, 1),
            (5, ten_am, 3),
        ]
    )
    assert len(table.read().inputFiles()) == 4


def test_flush_policy_adapts_to_sink_throughput():
    assert POLICY.next_flush_rows(planned=100, written=100, seconds=0) == 400
    assert POLICY.next_flush_rows(planned=100, written=100, seconds=5) == 200
    assert POLICY.next_flush_rows(planned=400, written=3, seconds=1) == 400
    assert POLICY.next_flush_rows(planned=400, written=400, seconds=40) == 100
    assert POLICY.next_flush_rows(planned=400, written=400, seconds=4000) == 50
    assert [
        POLICY.writers(row_count, cores=4) for row_count in (0, 151, 9000, 10**7)
    ] == [1, 2, 4, 10]


def test_kafka_source_triggers_on_count_or_delay_and_file_source_on_interval():
    kafka_topic, poll_interval = POLICY.paced(
        Topic("kafka://broker.invalid:9092", "listings")
    )
    assert kafka_topic.options == {
        "minOffsetsPerTrigger": "100",
        "maxTriggerDelay": "10000ms",
    }
    assert poll_interval < POLICY.interval
    assert POLICY.paced(Topic("folder")) == (Topic("folder"), POLICY.interval)


def test_flush_size_and_parallelism_scale_with_sink_throughput(spark, tmp_path, surge):
    # Start and end times of each flush: the first is fast, the second takes twice the interval.
    clock_readings = itertools.chain([0, 1, 0, 20], itertools.cycle([0, 10]))
    table = Table(spark, f"{tmp_path}/out")
    AdaptiveWriter(table, ["time"], POLICY, lambda: next(clock_readings)).write(
        surge, Batch("query", 0)
    )
    assert get_flush_stats(table) == [(100, 1), (400, 3), (200, 2), (200, 2), (100, 1)]


def test_interrupted_batch_resumes_without_duplicates(spark, tmp_path, surge):
    table = Table(spark, f"{tmp_path}/out")
    with crashing_after(table, "append"):
        AdaptiveWriter(table, ["time"], POLICY).write(surge, Batch("query", 0))
    for _ in range(2):
        AdaptiveWriter(table, ["time"], FlushPolicy()).write(surge, Batch("query", 0))
    assert to_multiset(table.read(), "no", "time") == to_multiset(surge)


def test_flush_has_planned_size_regardless_of_backlog(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/out")
    with crashing_after(table, "append"):
        AdaptiveWriter(table, ["id"], POLICY).write(
            spark.range(500_000), Batch("query", 0)
        )
    assert to_multiset(table.read(), "id") == to_multiset(zip(range(100)))


def test_batch_size_grows_with_fast_sink_and_shrinks_with_slow_sink(
    spark, tmp_path, monkeypatch
):
    files = [records([b"x"] * 50, first=50 * i) for i in range(12)]
    topic = Topic(Inbox(spark, tmp_path / "topic", RECORD_SCHEMA).deliver(*files).path)
    batch_sizes = []
    original_write = AdaptiveWriter.write

    def write_and_count(writer, df, batch):
        batch_sizes[batch.number :] = [original_write(writer, df, batch)]
        return batch_sizes[-1]

    monkeypatch.setattr(AdaptiveWriter, "write", write_and_count)
    # Start and end times of each flush: the first two are fast, the rest take four intervals each.
    clock_readings = itertools.chain([0, 0, 0, 0], itertools.cycle([0, 40]))
    table = store_topic(
        spark,
        topic,
        f"{tmp_path}/out",
        f"{tmp_path}/c",
        POLICY,
        stopwatch=lambda: next(clock_readings),
    )
    assert batch_sizes[:6] == [50, 50, 200, 200, 50, 50]
    assert to_multiset(table.read(), "msg_offset") == to_multiset(
        zip(range(50 * len(files)))
    )
