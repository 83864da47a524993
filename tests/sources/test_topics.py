import json

import pytest
from pyspark.sql.functions import col, expr, lit

from rowtide.sources import topics
from rowtide.sources.tables import Batch
from rowtide.sources.topics import Topic
from rowtide.streaming.runner import write_parquet_stream
from tests.helpers import (
    make_timestamp,
    to_multiset,
    make_df,
    get_physical_plan,
    plans_run_by,
)


def messages(spark, positions, key="NULL"):
    df = make_df(spark, [(position,) for position in positions], "position bigint")
    value_expr = "binary(string(position)) AS msg_value"
    return df.selectExpr("position", value_expr, f"binary(string({key})) AS msg_key")


def collect_values_by_offset(records_df):
    return [int(row.msg_value) for row in records_df.orderBy("msg_offset").collect()]


def test_write_topic_appends_in_order_and_skips_replayed_batches(spark, tmp_path):
    topic = Topic(str(tmp_path), "ads")
    for batch_number, positions in [
        (0, [9, 5]),
        (0, [9, 5]),
        (1, []),
        (2, [3, 1]),
        (3, [50]),
    ]:
        topics.write_topic(
            messages(spark, positions, key="1"), topic, Batch("sender", batch_number)
        )
    stored_df = topics.scan_topic(spark, topic)
    assert collect_values_by_offset(stored_df) == [5, 9, 1, 3, 50]
    assert len(to_multiset(stored_df, "partition_no")) == 1


def test_explicit_offsets_need_no_extra_pass_and_later_messages_get_higher_offsets(
    spark, tmp_path
):
    topic = Topic(str(tmp_path), "ads")
    for position in (1, 2):
        topics.write_topic(messages(spark, [position]), topic)
    with plans_run_by(spark, "collect") as collect_plans:
        for positions in ([70], [], [40]):
            with_offsets_df = messages(spark, positions).withColumn(
                "msg_offset", col("position")
            )
            topics.write_topic(with_offsets_df, topic)
    assert not collect_plans and len(list(tmp_path.glob("commit_no=*"))) == 4
    for position in (3, 4):
        topics.write_topic(messages(spark, [position]), topic)
    assert collect_values_by_offset(topics.scan_topic(spark, topic)) == [
        1,
        2,
        40,
        70,
        3,
        4,
    ]


def test_keyless_messages_are_distributed_across_all_partitions(spark, tmp_path):
    topic = Topic(str(tmp_path), "listings", partitions=3)
    topics.write_topic(messages(spark, range(0, 900, 3)), topic)
    partition_counts = to_multiset(topics.scan_topic(spark, topic), "partition_no")
    assert (
        set(partition_counts) == {(0,), (1,), (2,)}
        and min(partition_counts.values()) > 70
    )


def test_offset_range_filter_is_pushed_down_to_scan(spark, tmp_path):
    topic = Topic(str(tmp_path), "ads", partitions=3)
    partitioned_df = messages(spark, range(12)).withColumn(
        "partition_no", expr("int(position % 3)")
    )
    topics.write_topic(partitioned_df, topic)
    stored_df = topics.scan_topic(spark, topic)
    filtered_df = stored_df.filter(topics.between_offsets({0: 3, 2: 0}, {0: 9, 1: 5}))
    assert collect_values_by_offset(filtered_df) == [1, 3, 4, 6]
    assert (
        "LessThan(msg_offset,9)),GreaterThanOrEqual(msg_offset,3)"
        in get_physical_plan(filtered_df)
    )
    assert stored_df.filter(topics.between_offsets({0: 3}, {})).isEmpty()


def test_subscriber_reads_only_its_topic_from_starting_offsets(spark, tmp_path):
    topic, other_topic = (
        Topic(f"{tmp_path}/broker", name, partitions=1) for name in ("ours", "other")
    )
    topics.write_topic(messages(spark, range(5)), topic)
    topics.write_topic(messages(spark, range(90, 95)), other_topic)
    stream = topics.read_topic(spark, topic, start={0: 3, 7: 99})
    received_df = write_parquet_stream(
        stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    )
    assert collect_values_by_offset(received_df) == [3, 4]


def test_kafka_read_options_cover_all_partitions_and_set_parallelism():
    topic = Topic(
        "kafka://one.invalid:9092,two.invalid:9092", "ads", 3, 500, {"kafka.x": "y"}
    )
    options = topics.kafka_read_options(topic, tasks=64, start={1: 40})
    assert json.loads(options.pop("startingOffsets")) == {
        "ads": {"0": -2, "1": 40, "2": -2}
    }
    assert options == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "kafka.x": "y",
        "subscribe": "ads",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "500",
    }
    with pytest.raises(ValueError, match="name"):
        topics.kafka_read_options(Topic("kafka://one.invalid:9092"), tasks=1)


def test_to_kafka_orders_rows_by_position(spark):
    routing_columns = {"topic": lit("ads"), "partition_no": lit(2)}
    kafka_df = topics.to_kafka(messages(spark, [3, 1, 2]).withColumns(routing_columns))
    assert kafka_df.columns == ["topic", "partition", "key", "value"]
    assert [row.value for row in kafka_df.collect()] == [b"1", b"2", b"3"]


def test_partitioning_is_left_to_kafka_and_unordered_writes_avoid_shuffle(spark):
    keyed_df = messages(spark, [3, 1, 2], key="7").withColumn("topic", lit("ads"))
    assert topics.to_kafka(keyed_df).collect() == [
        ("ads", b"7", b"%d" % position) for position in (1, 2, 3)
    ]
    assert "Exchange" not in get_physical_plan(topics.to_kafka(keyed_df, ordered=False))
    assert "Exchange" not in get_physical_plan(
        topics.to_kafka(keyed_df.drop("msg_key"))
    )
    topic_without_partition_count = Topic("kafka://one.invalid:9092", "ads")
    assert (
        topics.kafka_read_options(topic_without_partition_count, 1, {1: 40})[
            "startingOffsets"
        ]
        == "earliest"
    )


def test_from_kafka_returns_records_with_utc_timestamps(spark):
    kafka_df = spark.sql(
        "SELECT binary('k') AS key, binary('v') AS value, 'ads' AS topic, 2 AS partition, "
        "7L AS offset, TIMESTAMP '2026-03-09 12:00:00Z' AS timestamp, 0 AS timestampType"
    )
    assert to_multiset(topics.from_kafka(kafka_df)) == to_multiset(
        [(2, 7, b"k", b"v", make_timestamp("12:00"), "ads")]
    )
