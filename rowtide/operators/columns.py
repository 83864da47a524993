"""Row-level column transformations. None of them triggers a shuffle."""

import itertools
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, current_timestamp, explode
from pyspark.sql.types import StringType, VariantType

from rowtide.functions import json_values, numbers, times


def project_columns(
    df: DataFrame, columns: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Select columns in order, given names or a mapping of alias to (nested) source column."""
    if isinstance(columns, Mapping):
        return df.select(*[col(source).alias(name) for name, source in columns.items()])
    return df.select(*columns)


def unique_column_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Sanitize ``base_name`` so that it needs no quoting and is unique, ignoring case."""
    sanitized = re.sub(r"\W", "", base_name) or "field"
    existing_lower = {name.lower() for name in existing_names}
    candidates = itertools.chain(
        [sanitized], (f"{sanitized}_{i}" for i in itertools.count(2))
    )
    return next(name for name in candidates if name.lower() not in existing_lower)


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters from re-evaluating it.

    Predicate pushdown inlines a projected expression into every filter, which would parse a message
    once per condition. Generator output is not inlined, so ``explode`` acts as a barrier.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def add_price_with_tax(
    df: DataFrame,
    price_col: str = "price",
    rate_col: str = "kdv",
    output_col: str = "price_with_kdv",
) -> DataFrame:
    """Add the unrounded price including VAT, or null if the price or rate is null."""
    return df.withColumn(output_col, numbers.with_tax(col(price_col), col(rate_col)))


def parse_timestamp(
    df: DataFrame, column: str, pattern: str = times.ISO_TIMESTAMP_PATTERN
) -> DataFrame:
    """Parse a string column as a timestamp without time zone. Invalid values become null."""
    return df.withColumn(column, times.parse_time(col(column), pattern))


def stamp_event_time(
    df: DataFrame, output_col: str = "timestamp_column", clock: str | None = None
) -> DataFrame:
    """Add a second-precision timestamp string from the ``clock`` column or the current UTC time."""
    event_time = col(clock) if clock else times.from_instant(current_timestamp())
    return df.withColumn(output_col, times.clock_text(event_time))


def coerce_int(df: DataFrame, column: str) -> DataFrame:
    """Cast numbers (truncated toward zero) and integer strings to int. Other values become null."""
    source_type = df.schema[column].dataType
    value = col(column)
    if isinstance(source_type, VariantType):
        return df.withColumn(column, json_values.truncated_int(value))
    if isinstance(source_type, StringType):
        return df.withColumn(column, numbers.parse_int(value))
    return df.withColumn(column, value.try_cast("int"))


def preview_rows(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` by ``order_by`` without a full sort."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
