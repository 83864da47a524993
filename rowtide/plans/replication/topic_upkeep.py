"""Change topic maintenance: validation, repair, compaction, repartitioning and appending."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    expr,
    get,
    isnotnull,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    struct,
    substring_index,
    timestamp_millis,
    to_variant_object,
    try_parse_json,
    when,
)

from rowtide.functions import json_values, numbers, times
from rowtide.operators.columns import compute_once
from rowtide.operators.envelopes import cdc_screen, parse_envelopes, payload
from rowtide.operators.json_codec import json_bytes
from rowtide.operators.merge import Mode, latest_per_key
from rowtide.operators.ordered import assign_sequence_ids
from rowtide.operators.skew import salted_join
from rowtide.schemas import AD_FIELDS, AD_KEY
from rowtide.sources.tables import AppendTarget
from rowtide.sources.topics import (
    POSITION_COLUMNS,
    RECORD_COLUMNS,
    Topic,
    assign_partition,
    scan_topic,
    write_topic,
)
from rowtide.workspace import materialize

# Unambiguous timestamp formats that consumers reject, such as 2026-01-02T03:04:05.678Z and
# 2026-01-02 03:04:05.
_REPAIRABLE_TIME = (
    rf"{times.DATE_PATTERN}(T{times.TIME_PATTERN}\.\d+Z| {times.TIME_PATTERN})"
)
# Epoch millisecond bounds for the years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def validate_records(
    records: DataFrame, quarantine: AppendTarget, mode: Mode = Mode.MIRROR
) -> DataFrame:
    """Return each record's position and ``verdict``, and quarantine rejected records in full."""
    validated = materialize(
        cdc_screen(records, AD_FIELDS, AD_KEY, mode).selectExpr(
            *POSITION_COLUMNS,
            "verdict",
            "if(verdict = 'accepted', NULL, struct(msg_key, msg_value, broker_time)) AS rejected",
        )
    )
    rejected = validated.filter("verdict <> 'accepted'")
    quarantine.append(
        rejected.selectExpr(*POSITION_COLUMNS, "rejected.*", "verdict AS reason")
    )
    return validated.drop("rejected")


def _repair_price(value: Column) -> Column:
    text = json_values.string(value)
    return when(
        text.rlike(numbers.DECIMAL_PATTERN),
        substring_index(text, ".", 1).try_cast("int"),
    )


def _repair_timestamp(value: Column) -> Column:
    millis = json_values.integer(value)
    from_millis = when(
        millis.between(*_EPOCH_MILLIS_RANGE),
        times.from_instant(timestamp_millis(millis)),
    )
    from_string = times.parse_time(json_values.string(value), _REPAIRABLE_TIME)
    return times.clock_text(coalesce(from_millis, from_string)).cast("timestamp_ntz")


def _replace_json_fields(json_object: Column, **replacements: Column) -> Column:
    """Return the JSON object with the given fields added or replaced."""
    unchanged_fields = map_filter(
        json_values.object_as_map(json_object),
        lambda name, _: ~name.isin(*replacements),
    )
    map_args = [
        arg for name, value in replacements.items() for arg in (lit(name), value)
    ]
    return to_variant_object(map_concat(unchanged_fields, create_map(*map_args)))


def _repair_records(records: DataFrame) -> DataFrame:
    """Repair and return the records whose only error is their price or timestamp format."""
    raw_fields = payload(
        "after", as_type=json_values.object_schema(["id", "price", "created_at"])
    )
    raw_price = col("written.price")
    raw_timestamp = col("written.created_at")
    parsed = compute_once(parse_envelopes(records), "written", raw_fields)
    repaired_fields = struct(
        _repair_price(raw_price).alias("price"),
        _repair_timestamp(raw_timestamp).alias("time"),
    )
    typed_columns = {
        "id": json_values.integer(col("written.id")),
        "price": coalesce("mended.price", json_values.truncated_int(raw_price)),
        "created_at": coalesce("mended.time", json_values.iso_time(raw_timestamp)),
    }
    after = _replace_json_fields(
        payload("after"),
        price=col("price").cast("variant"),
        created_at=times.iso_text(col("created_at")).cast("variant"),
    )
    envelope = try_parse_json(col("msg_value").cast("string"))
    message = json_bytes(
        _replace_json_fields(
            envelope, payload=_replace_json_fields(payload(), after=after)
        )
    )
    return (
        compute_once(parsed, "mended", repaired_fields)
        .filter("mended.price IS NOT NULL OR mended.time IS NOT NULL")
        .withColumns(typed_columns)
        .filter("op IN ('c', 'u', 'r') AND id IS NOT NULL")
        .filter(isnotnull("price") | json_values.is_absent(raw_price))
        .filter(isnotnull("created_at") | json_values.is_absent(raw_timestamp))
        .select(
            *POSITION_COLUMNS, "msg_key", message.alias("msg_value"), *typed_columns
        )
    )


def repair(records: DataFrame, retry_topic: Topic) -> DataFrame:
    """Repair the messages whose only error is their price or timestamp format.

    Returns each message's ``id`` and repaired values. A message is ``superseded`` if its key has a
    later record, which a replay would overwrite. The rest are published to the retry topic in their
    original order.
    """
    repaired = materialize(_repair_records(records))
    join_keys = ["partition_no", "msg_key"]
    latest_offsets = records.groupBy(*join_keys).agg(
        F.max("msg_offset").alias("newest")
    )
    flagged = salted_join(
        repaired, latest_offsets, join_keys, spread_by=["msg_offset"]
    ).withColumn("superseded", expr("coalesce(newest > msg_offset, false)"))
    retries = flagged.filter("NOT superseded")
    write_topic(
        retries.selectExpr(*join_keys, "msg_value", "msg_offset AS position"),
        retry_topic,
    )
    return flagged.select(*POSITION_COLUMNS, "id", "price", "created_at", "superseded")


def compact(records: DataFrame) -> DataFrame:
    """Keep the latest record per key unless it is a tombstone, plus all records with a null key."""
    keyed = records.filter("msg_key IS NOT NULL")
    latest = latest_per_key(keyed, ["partition_no", "msg_key"], "msg_offset")
    compacted = latest.filter("msg_value IS NOT NULL").unionByName(
        records.filter("msg_key IS NULL")
    )
    return compacted.select(*RECORD_COLUMNS)


def copy_to(records: DataFrame, topic: Topic) -> None:
    """Copy all records to a topic with a different partition count, preserving per-key ordering.

    New offsets are contiguous and ordered by old offset, then old partition. The headers
    ``old_partition`` and ``old_offset`` let consumers translate their positions.
    """
    new_partition = assign_partition(
        col("msg_key"), struct(*POSITION_COLUMNS), topic.partitions
    )
    reassigned = records.select(
        col("partition_no").alias("old_partition"),
        col("msg_offset").alias("old_offset"),
        new_partition.alias("partition_no"),
        "msg_key",
        "msg_value",
    )
    order_by = ["old_offset", "old_partition"]
    write_topic(
        assign_sequence_ids(
            reassigned, order_by, out="position", within=["partition_no"]
        ),
        topic,
    )


def with_previous_partition(
    messages: DataFrame,
    records: DataFrame,
    salt_column: str,
    message_count: int | None = None,
    sample_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``former_partition``, the partition of the latest record with each message's key, if any.

    ``message_count`` and ``sample_source`` avoid extra passes over the messages. See ``size`` and
    ``like`` in ``salted_join``.
    """
    latest_partition = expr(
        "max(struct(msg_offset, partition_no)).partition_no AS former_partition"
    )
    key_partitions = records.groupBy("msg_key").agg(latest_partition)
    return salted_join(
        messages,
        key_partitions,
        ["msg_key"],
        [salt_column],
        size=message_count,
        like=sample_source,
    )


def publish_to_existing_topic(messages: DataFrame, topic: Topic) -> int:
    """Append messages to a topic written by another producer whose partitioner is unknown.

    Existing keys stay in their partitions, and new keys are distributed across the non-empty
    partitions. Each partition's offsets continue from its end offset without gaps.
    Returns the number of messages published.
    """
    records = scan_topic(messages.sparkSession, topic)
    observation = Observation()
    messages = materialize(messages.observe(observation, count("*").alias("size")))
    message_count = observation.get["size"]
    end_offsets = dict(
        records.groupBy("partition_no").agg(F.max("msg_offset") + 1).collect()
    ) or {0: 0}
    fallback_partition = get(
        lit(sorted(end_offsets)),
        assign_partition(col("msg_key"), col("position"), len(end_offsets)),
    )
    enriched = with_previous_partition(messages, records, "position", message_count)
    target_partition = coalesce("former_partition", fallback_partition).alias(
        "partition_no"
    )
    assigned = materialize(enriched.select(*messages.columns, target_partition))
    sequenced = assign_sequence_ids(
        assigned,
        ["position"],
        out="msg_offset",
        within=["partition_no"],
        size=message_count,
    )
    end_offset = map_from_arrays(
        lit(list(end_offsets)), lit(list(end_offsets.values()))
    )[col("partition_no")]
    write_topic(
        sequenced.withColumn("msg_offset", col("msg_offset") + end_offset), topic
    )
    return message_count
