"""Build CDC envelopes from tables and convert them to and from JSON messages.

An envelope has the key columns, an ``op`` and the full row images ``before`` and ``after``. On a
topic, the envelope and its key are each wrapped in the ``payload`` field of a separate JSON object.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    try_variant_get,
    when,
)
from pyspark.sql.types import TimestampNTZType

from rowtide.functions import json_values, times
from rowtide.functions.json_values import Fields
from rowtide.operators.columns import compute_once
from rowtide.operators.json_codec import json_bytes, parse_enclosed
from rowtide.operators.merge import Mode, compare_tables

TABLE_NAME_COLUMNS = ["db_name", "table_name"]
MAX_BROADCAST_TABLES = 100_000


def cdc_snapshot(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert a table's initial snapshot to ``r`` (read) envelopes."""
    before = lit(None).cast(df.schema)
    after = struct(*df.columns)
    return df.select(
        *keys, lit("r").alias("op"), before.alias("before"), after.alias("after")
    )


def cdc_capture(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Diff two snapshots of a keyed table into ``c``, ``u`` and ``d`` envelopes."""
    image_cols = ("before", "after")
    images = {
        name: when(isnotnull(name), struct(*keys, f"{name}.*")) for name in image_cols
    }
    return compare_tables(old, new, keys).filter("op IS NOT NULL").withColumns(images)


def cdc_route(
    changes_df: DataFrame, include_df: DataFrame, prefix: str = "mysql"
) -> DataFrame:
    """Filter changes to the tables in ``include_df`` and add ``topic`` as ``prefix.db.table``."""
    tables_df = include_df.select(*TABLE_NAME_COLUMNS)
    if tables_df.count() <= MAX_BROADCAST_TABLES:
        tables_df = broadcast(tables_df)
    topic = concat_ws(".", lit(prefix), *TABLE_NAME_COLUMNS)
    return changes_df.join(tables_df, TABLE_NAME_COLUMNS, "left_semi").withColumn(
        "topic", topic
    )


def cdc_encode(
    changes_df: DataFrame, keys: Sequence[str], source: Mapping[str, Column]
) -> DataFrame:
    """Serialize changes to ``msg_key`` and ``msg_value``, with ``source`` as the source metadata.

    Timestamps in the row images are serialized as second-precision strings.
    """

    def format_image(image_col: str) -> Column:
        image = col(image_col)
        for field in changes_df.schema[image_col].dataType:
            if isinstance(field.dataType, TimestampNTZType):
                image = image.withField(
                    field.name, times.iso_text(col(image_col)[field.name])
                )
        return image.alias(image_col)

    def encode_message(*fields: Column | str) -> Column:
        return json_bytes(struct(struct(*fields).alias("payload")))

    source_struct = struct(
        *[value.alias(name) for name, value in source.items()]
    ).alias("source")
    value = encode_message(
        format_image("before"), format_image("after"), source_struct, "op"
    )
    return changes_df.withColumns(
        {"msg_key": encode_message(*keys), "msg_value": value}
    )


def parse_envelopes(df: DataFrame) -> DataFrame:
    """Parse each ``msg_value`` once and add its ``op``, without validating the envelope."""
    parsed_df = parse_enclosed(df, "msg_value", "_message").withColumn(
        "op", payload("op")
    )
    return parsed_df.withColumn("op", json_values.string(col("op")))


def payload(*names: str, as_type: str = "variant") -> Column:
    """Extract a parsed envelope's payload, or the nested field at the path given by ``names``.

    Use the most specific path possible, because Spark copies the extracted value.
    """
    return try_variant_get("_message", ".".join(["$[0].payload", *names]), as_type)


def source_integer(name: str) -> Column:
    """Extract an integer field, such as ``pos`` or ``ts_ms``, of a parsed envelope's ``source``."""
    return json_values.integer(payload("source", name))


def _typed(df: DataFrame, fields: Fields, keys: Sequence[str]) -> DataFrame:
    """Parse envelopes and add the previous key, typed fields and raw after image (``_new``)."""
    images = {
        "_old": payload("before", as_type=json_values.object_schema(keys)),
        "_new": payload("after", as_type=json_values.object_schema(fields)),
    }
    before, after = map(col, images)
    before_keys = {
        f"before_{key}": json_values.read(before[key], fields[key]) for key in keys
    }
    after_cols = {
        name: json_values.read(after[name], shape) for name, shape in fields.items()
    }
    return (
        parse_envelopes(df)
        .withColumns(images)
        .withColumns(before_keys | after_cols)
        .drop("_old")
    )


def cdc_unwrap(df: DataFrame, fields: Fields, keys: Sequence[str]) -> DataFrame:
    """Convert each record that has a payload to a typed change event.

    Adds ``op``, the previous key and the fields of ``after``. A missing or invalid value becomes
    null without affecting the other columns.
    """
    has_payload = isnotnull(payload("op")) | json_values.is_non_empty_object(payload())
    return _typed(df, fields, keys).filter(has_payload).drop("_message", "_new")


def _is_valid_change(fields: Fields, keys: Sequence[str], mode: Mode) -> Column:
    def all_not_null(names: Sequence[str]) -> Column:
        return reduce(and_, map(isnotnull, names), lit(True))

    def get_fields_by_reader(reader: json_values.Reader) -> list[str]:
        return [name for name, shape in fields.items() if shape is reader]

    after = col("_new")
    type_checks = [
        json_values.matches_shape(after[name], col(name), shape)
        for name, shape in fields.items()
    ]
    is_valid_image = reduce(and_, type_checks, all_not_null(keys))
    if mode is Mode.MIRROR:
        is_valid_delete = all_not_null(keys) | all_not_null(
            [f"before_{key}" for key in keys]
        )
    else:
        is_valid_delete = all_not_null(
            [*keys, *get_fields_by_reader(json_values.iso_time)]
        )
        is_valid_image &= is_valid_delete & all_not_null(
            get_fields_by_reader(json_values.truncated_int)
        )
    op = col("op")
    return when(op == "d", is_valid_delete).when(op.isin("c", "u", "r"), is_valid_image)


def cdc_screen(
    df: DataFrame, fields: Fields, keys: Sequence[str], mode: Mode = Mode.MIRROR
) -> DataFrame:
    """Parse and validate every record, setting ``verdict`` to ``accepted`` or the first error.

    The errors are ``tombstone``, ``bad_json``, ``no_payload``, ``unknown_op``, ``no_after`` and
    ``bad_value``. In mirror mode, a delete needs only a key, in either image. Literal mode converts
    without null checks, so it also rejects null timestamps and, except in deletes, null numbers.
    """
    mode = Mode(mode)
    needs_after = expr("op <> 'd'") if mode is Mode.MIRROR else lit(True)
    verdict = (
        when(_is_valid_change(fields, keys, mode), "accepted")
        .when(isnull("msg_value"), "tombstone")
        .when(
            ~json_values.is_object(try_variant_get("_message", "$[0]", "variant")),
            "bad_json",
        )
        .when(~json_values.is_non_empty_object(payload()), "no_payload")
        .when(expr("op IS NULL OR op NOT IN ('c', 'u', 'd', 'r')"), "unknown_op")
        .when(
            needs_after & ~json_values.is_non_empty_object(payload("after")), "no_after"
        )
        .otherwise("bad_value")
    )
    return compute_once(_typed(df, fields, keys), "verdict", verdict).drop("_new")
