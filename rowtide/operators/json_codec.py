"""Serialize and deserialize rows as JSON messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    try_variant_get,
    when,
)

from rowtide.functions import json_values
from rowtide.functions.json_values import Fields
from rowtide.operators.columns import compute_once


def parse_enclosed(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Parse a string or binary column into a variant array with the value at ``$[0]``.

    The result is null unless the input is exactly one UTF-8 JSON value. Spark's parser ignores
    trailing content, so the input is wrapped in an array with its checksum as a sentinel. The
    checksum parses as the second element only if the entire input parsed as the first.
    """
    text = f"string(`{column}`)"
    checksum = f"string(crc32(`{column}`))"
    wrapped = f"'[' || {text} || ',' || {checksum} || ']'"
    parsed = expr(f"if(is_valid_utf8({text}), try_parse_json({wrapped}), NULL)")
    validated = expr(
        f"if(to_json(try_variant_get(`{output_col}`, '$[1]')) = {checksum}, `{output_col}`, NULL)"
    )
    return compute_once(df.withColumn(output_col, parsed), output_col, validated)


def parse_json(
    df: DataFrame, column: str, output_col: str, as_type: str = "variant"
) -> DataFrame:
    """Parse a string or binary column as one UTF-8 JSON value of ``as_type``; null on failure."""
    wrapped_df = parse_enclosed(df, column, output_col)
    return compute_once(
        wrapped_df, output_col, try_variant_get(output_col, "$[0]", as_type)
    )


def decode_json(df: DataFrame, fields: Fields, column: str = "msg_value") -> DataFrame:
    """Extract the declared fields from a column of JSON objects and add a ``status`` column.

    The status is ``no_value`` (null), ``bad_json`` (not a UTF-8 JSON object), ``bad_field`` (a
    field doesn't match its declared schema) or ``ok``. Missing or invalid fields become null.
    Names are case-sensitive and undeclared fields are ignored.
    """
    parsed_df = parse_json(df, column, "_json", json_values.object_schema(fields))
    typed_cols, all_fields_valid = {}, lit(True)
    for name, shape in fields.items():
        value = col(f"_json.`{name}`")
        typed_cols[name] = json_values.read(value, shape)
        all_fields_valid &= json_values.matches_shape(value, col(f"`{name}`"), shape)
    status = (
        when(isnull(column), "no_value")
        .when(isnull("_json"), "bad_json")
        .when(all_fields_valid, "ok")
        .otherwise("bad_field")
    )
    return compute_once(parsed_df.withColumns(typed_cols), "status", status).drop(
        "_json"
    )


def json_bytes(value: Column) -> Column:
    """Serialize a struct or map to UTF-8 JSON bytes, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"}).cast("binary")


def encode_json(
    df: DataFrame, columns: Sequence[str] | None = None, output_col: str = "msg_value"
) -> DataFrame:
    """Serialize the given columns (all by default) to a UTF-8 JSON object in ``output_col``."""
    return df.withColumn(output_col, json_bytes(struct(*(columns or df.columns))))
