"""Helpers for comparing query results with DuckDB results on the same tables."""

import math
import os
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.sources import dataset


def data_dir(scale_factor: str) -> str:
    """Return the test data directory for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in ``tables_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in dataset.TABLES:
            path = dataset.path(tables_dir, name)
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql).arrow())


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_normalize_type(data_type.value_type)}>"
    if pa.types.is_struct(data_type):
        return f"struct<{', '.join(f'{field.name}: {_normalize_type(field.type)}' for field in data_type)}>"
    return str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple[Any, ...]]:
    def exact_values_first(row: tuple[Any, ...]) -> tuple[str, list[float]]:
        exact_values = [0.0 if isinstance(value, float) else value for value in row]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=exact_values_first
    )


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a tolerance because sums of doubles may differ in their last digits.
    """
    assert [
        (column.name, _normalize_type(column.type)) for column in actual.schema
    ] == [
        (column.name, _normalize_type(column.type)) for column in expected.schema
    ], f"{actual.schema} differs from {expected.schema}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


def assert_matches_sql(result_df: DataFrame, tables_dir: str, sql: str) -> None:
    """Assert that the DuckDB query returns at least one row and matches ``result_df``."""
    expected = run_sql(tables_dir, sql)
    assert expected.num_rows > 0
    assert_same_table(result_df.toArrow(), expected)
