"""Validate rows against a relational table's column constraints before writing them."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    isnull,
    length,
    lit,
    nullif,
    octet_length,
    raise_error,
    struct,
    when,
)

# Bit widths of the signed integer types narrower than bigint.
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}


@dataclass(frozen=True)
class ColumnRule:
    """Type and constraints of a target column. ``default`` is cast to ``type`` to fill nulls."""

    name: str
    type: str
    required: bool = False
    max_chars: int | None = None
    max_bytes: int | None = None
    default: str | None = None


class _ConstraintCheck(NamedTuple):
    column: str
    reason: str
    broken: Column
    measured: Column


def _build_checks(rules: Sequence[ColumnRule]) -> Iterator[_ConstraintCheck]:
    for rule in rules:
        value = col(rule.name)
        if rule.required:
            yield _ConstraintCheck(rule.name, "null", isnull(value), lit(None))
        if rule.type in INTEGER_BITS:
            bound = 2 ** (INTEGER_BITS[rule.type] - 1)
            yield _ConstraintCheck(
                rule.name, "out_of_range", ~value.between(-bound, bound - 1), value
            )
        for length_fn, limit in (
            (length, rule.max_chars),
            (octet_length, rule.max_bytes),
        ):
            if limit is not None:
                yield _ConstraintCheck(
                    rule.name, "too_long", length_fn(value) > limit, length_fn(value)
                )


def _with_defaults(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    filled_cols = {}
    for rule in rules:
        default_value = lit(rule.default).cast(rule.type)
        if rule.name not in df.columns:
            filled_cols[rule.name] = default_value
        elif rule.default is not None:
            filled_cols[rule.name] = coalesce(rule.name, default_value)
    return df.withColumns(filled_cols)


def mark_violations(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Fill in defaults and add ``violations``, such as ``title_null,seller_too_long``, or null."""
    labels = [
        when(check.broken, f"{check.column}_{check.reason}")
        for check in _build_checks(rules)
    ]
    violations = nullif(concat_ws(",", *labels), lit(""))
    return _with_defaults(df, rules).withColumn("violations", violations)


def list_violations(
    df: DataFrame, rules: Sequence[ColumnRule], keep: Sequence[str]
) -> DataFrame:
    """Return one row per violation with ``keep``, ``column_name``, ``reason`` and ``measured``."""
    violations, has_violation = [], lit(False)
    for check in _build_checks(rules):
        violation = struct(
            lit(check.column).alias("column_name"),
            lit(check.reason).alias("reason"),
            check.measured.try_cast("bigint").alias("measured"),
        )
        violations.append(when(check.broken, violation))
        has_violation |= check.broken
    invalid_df = _with_defaults(df, rules).filter(has_violation)
    return invalid_df.select(*keep, inline(array_compact(array(*violations))))


def conform_to_table(
    df: DataFrame, rules: Sequence[ColumnRule], strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid rows, cast to the target schema, and rejected rows.

    Rejected rows keep all their columns and gain ``violations``. Values never truncate or overflow.
    With ``strict``, evaluating the valid DataFrame raises an error on the first invalid row.
    """
    checked_df = mark_violations(df, rules)
    is_valid = isnull("violations")
    if strict:
        error = raise_error(concat(lit("A row does not fit the table: "), "violations"))
        is_valid = when(is_valid, True).otherwise(error)
    columns = [col(rule.name).cast(rule.type) for rule in rules]
    return checked_df.filter(is_valid).select(*columns), checked_df.filter(
        "violations IS NOT NULL"
    )
