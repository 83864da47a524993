"""Strict JSON parsing using Spark's ``VARIANT`` type.

``from_json`` coerces numbers to strings, accepts single quotes and can't distinguish a type
mismatch from a missing field. The readers here distinguish those cases. A *reader* takes a variant
and returns a typed value, or null on a type mismatch. A *shape* is a reader, a mapping from field
names to shapes (an object) or a list containing one shape (an array).
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    btrim,
    coalesce,
    forall,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    try_variant_get,
    when,
    zip_with,
)

from rowtide.functions import times
from rowtide.functions.numbers import parse_int

Reader = Callable[[Column], Column]
Shape = Reader | Mapping[str, "Shape"] | list["Shape"]
Fields = Mapping[str, Shape]

OBJECT_MAP_TYPE = "map<string,variant>"


def object_schema(names: Iterable[str]) -> str:
    """Build a DDL struct type that selects only the named fields of an object, as variants."""
    return "struct<" + ",".join(f"`{name}`:variant" for name in names) + ">"


def get_field(value: Column, name: str) -> Column:
    """Return a field of an object, or null if it is missing or ``value`` is not an object."""
    if not name or '"' in name:
        return object_as_map(value)[name]
    return try_variant_get(value, f'$["{name}"]', "variant")


def object_as_map(value: Column) -> Column:
    """Return an object's fields as a map, or null if ``value`` is not an object."""
    return try_variant_get(value, "$", OBJECT_MAP_TYPE)


def is_non_empty_object(value: Column) -> Column:
    """Check whether ``value`` is an object with at least one field."""
    return coalesce(size(object_as_map(value)) > 0, lit(False))


def elements(value: Column) -> Column:
    """Return an array's elements, or null if ``value`` is not an array."""
    return try_variant_get(value, "$", "array<variant>")


def is_object(value: Column) -> Column:
    """Check whether ``value`` is an object, without reading its fields."""
    return isnotnull(try_variant_get(value, "$", "struct<>"))


def is_array(value: Column) -> Column:
    """Check whether ``value`` is an array, without copying its elements."""
    return isnotnull(try_variant_get(value, "$", "array<struct<>>"))


def is_absent(value: Column) -> Column:
    """Check whether ``value`` is missing or a JSON null."""
    return isnull(value) | is_variant_null(value)


def is_number(value: Column) -> Column:
    """Check whether ``value`` is a JSON number."""
    return substring_index(schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def _cast_via_json(value: Column, data_type: str) -> Column:
    # Serializing a number to JSON and parsing it back is much faster than variant_get's cast.
    return to_json(value).try_cast(data_type)


def _is_plain_integer(value: Column) -> Column:
    return schema_of_variant(value) == "BIGINT"


def _is_other_whole_number(value: Column) -> Column:
    """Check whether ``value`` is a whole number in a notation such as ``12.0`` or ``1e3``."""
    variant_type = schema_of_variant(value)
    as_double = _cast_via_json(value, "double")
    is_whole_double = (as_double % 1 == 0) & (as_double < 2.0**63)
    return when(variant_type == "DOUBLE", is_whole_double).otherwise(
        variant_type.endswith(",0)")
    )


def kind(value: Column) -> Column:
    """Return the JSON type name of ``value``.

    One of ``object``, ``array``, ``string``, ``boolean``, ``null``, ``integer`` or ``fraction``.
    An integer is a whole number that fits in 64 bits. Any other number is a fraction.
    """
    variant_type = schema_of_variant(value)
    return (
        when(is_absent(value), "null")
        .when(is_object(value), "object")
        .when(is_array(value), "array")
        .when(variant_type == "STRING", "string")
        .when(isnotnull(integer(value)), "integer")
        .when(variant_type == "BOOLEAN", "boolean")
        .otherwise("fraction")
    )


def string(value: Column) -> Column:
    """Read a JSON string with its escape sequences decoded."""
    return when(
        schema_of_variant(value) == "STRING", try_variant_get(value, "$", "string")
    )


def boolean(value: Column) -> Column:
    """Read a JSON boolean."""
    return when(
        schema_of_variant(value) == "BOOLEAN", try_variant_get(value, "$", "boolean")
    )


def integer(value: Column) -> Column:
    """Read a whole number that fits in 64 bits."""
    plain_int = when(_is_plain_integer(value), _cast_via_json(value, "bigint"))
    return plain_int.when(
        _is_other_whole_number(value), try_variant_get(value, "$", "bigint")
    )


def number(value: Column) -> Column:
    """Read any JSON number as a double."""
    return when(is_number(value), _cast_via_json(value, "double"))


def exact_number(value: Column) -> Column:
    """Read a JSON number as a double, or return null if that would lose precision."""

    def significant_digits(text: Column) -> Column:
        return btrim(regexp_replace(text, "E.*|[-.]", ""), lit("0"))

    as_double = number(value)
    return when(
        significant_digits(as_double.cast("string"))
        == significant_digits(to_json(value)),
        as_double,
    )


def any_text(value: Column) -> Column:
    """Read a string unchanged and any other value as its JSON text."""
    return try_variant_get(value, "$", "string")


def truncated_int(value: Column) -> Column:
    """Read a number truncated toward zero, or an integer string, if the result fits in 32 bits."""
    return (
        when(_is_plain_integer(value), _cast_via_json(value, "int"))
        .when(is_number(value), try_variant_get(value, "$", "bigint").try_cast("int"))
        .otherwise(parse_int(string(value)))
    )


def iso_time(value: Column) -> Column:
    """Read a time written exactly like ``2026-01-02T03:04:05Z``."""
    return times.parse_time(any_text(value), times.ISO_TIMESTAMP_PATTERN)


def clock_time(value: Column) -> Column:
    """Read a time written like ``2026-01-02 03:04:05``, milliseconds optional."""
    return times.parse_time(any_text(value), times.SQL_TIMESTAMP_PATTERN)


def read(value: Column, shape: Shape) -> Column:
    """Read a value according to ``shape``. Only the parts that don't match become null."""
    if isinstance(shape, Mapping):
        fields = [
            read(get_field(value, name), field_shape).alias(name)
            for name, field_shape in shape.items()
        ]
        return when(is_object(value), struct(*fields))
    if isinstance(shape, list):
        return transform(elements(value), lambda element: read(element, shape[0]))
    return shape(value)


def _has_no_nulls(parsed: Column, shape: Shape) -> Column:
    all_non_null = isnotnull(parsed)
    if isinstance(shape, Mapping):
        for name, field_shape in shape.items():
            all_non_null &= _has_no_nulls(parsed[name], field_shape)
    elif isinstance(shape, list):
        all_non_null &= forall(parsed, lambda element: _has_no_nulls(element, shape[0]))
    return all_non_null


def matches_shape(value: Column, parsed: Column, shape: Shape) -> Column:
    """Check whether every null in ``parsed = read(value, shape)`` was null or missing in the input."""
    is_valid = isnotnull(parsed)
    if isinstance(shape, Mapping):
        for name, field_shape in shape.items():
            is_valid &= matches_shape(get_field(value, name), parsed[name], field_shape)
    elif isinstance(shape, list):
        # Extracting the elements again is expensive, and only needed if the result contains a null.
        element_matches = zip_with(
            elements(value),
            parsed,
            lambda raw, typed: matches_shape(raw, typed, shape[0]),
        )
        is_valid &= _has_no_nulls(parsed, shape) | ~array_contains(
            element_matches, False
        )
    return is_valid | is_absent(value)
