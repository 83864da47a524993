"""Flatten nested arrays and structs, and rebuild them from flat rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    flatten,
    posexplode,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType


def explode_array(
    df: DataFrame, column: str, position_col: str | None = None
) -> DataFrame:
    """Explode an array column, keeping its name. Rows with a null or empty array are dropped.

    If given, ``position_col`` is added with each element's 1-based position.
    """
    if position_col is None:
        return df.withColumn(column, explode(column))
    other_cols = [name for name in df.columns if name != column]
    exploded_df = df.select(*other_cols, posexplode(column).alias(position_col, column))
    return exploded_df.withColumn(position_col, col(position_col) + 1)


def flatten_struct(df: DataFrame, column: str, sep: str = "_") -> DataFrame:
    """Replace a struct column with its fields, named ``<column><sep><field>``."""
    field_names = df.schema[column].dataType.fieldNames()
    flat_cols = {f"{column}{sep}{name}": col(column)[name] for name in field_names}
    return df.withColumns(flat_cols).drop(column)


def flatten_array(
    df: DataFrame, column: str, position_col: str | None = None
) -> DataFrame:
    """Explode an array and flatten struct elements, including null structs, into columns."""
    exploded_df = explode_array(df, column, position_col)
    is_struct = isinstance(exploded_df.schema[column].dataType, StructType)
    return flatten_struct(exploded_df, column) if is_struct else exploded_df


def nest_rows(
    df: DataFrame, keys: Sequence[str], column: str, sep: str = "_"
) -> DataFrame:
    """Reverse ``flatten_array``: group by ``keys`` and collect the elements into a sorted array.

    Duplicate elements are counted before the shuffle and expanded afterwards, so each group holds
    only its distinct elements until the final array is built.
    """
    prefix = column + sep
    flat_cols = [name for name in df.columns if name.startswith(prefix)]
    element = struct(
        *[col(name).alias(name.removeprefix(prefix)) for name in flat_cols]
    )
    counts_df = df.groupBy(*keys, *flat_cols).agg(
        count("*").cast("int").alias("copies")
    )
    runs = sort_array(collect_list(struct(element.alias("element"), "copies")))
    repeated = transform(runs, lambda run: array_repeat(run["element"], run["copies"]))
    return counts_df.groupBy(*keys).agg(flatten(repeated).alias(column))
