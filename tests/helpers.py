"""Helpers for building test inputs and inspecting results."""

import json
import os
import re
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path
from typing import Any
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.sources.files import stream_parquet


def make_timestamp(time_of_day: str, day: int = 9) -> datetime:
    """Build a timestamp on the given day of March 2026."""
    return datetime.fromisoformat(f"2026-03-{day:02d} {time_of_day}")


def _to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing values with nulls."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def evaluate(
    spark: SparkSession, expr: Column, values: Iterable[Any], data_type: str
) -> list[Any]:
    """Evaluate an expression over column ``x`` for each value, preserving input order."""
    indexed_df = make_df(spark, enumerate(values), f"no int, x {data_type}")
    return [value for _, value in sorted(indexed_df.select("no", expr).collect())]


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return rows as a multiset for unordered comparison, optionally selecting DataFrame columns."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def plans_run_by(spark: SparkSession, action: str) -> Iterator[list[str]]:
    """Capture the physical plan each time the block calls a DataFrame action, such as ``count``."""
    df_class, plans = type(spark.range(0)), []
    original = getattr(df_class, action)

    def record_plan_and_run(df: DataFrame) -> Any:
        plans.append(get_physical_plan(df))
        return original(df)

    with patch.object(df_class, action, record_plan_and_run):
        yield plans


def get_input_row_counts(log_text: str, query_name: str = "query") -> list[int]:
    """Parse each micro-batch's input row count from a streaming log. Counts include rescans."""
    return [
        int(count)
        for count in re.findall(rf"{query_name}: batch \d+ read (\d+) rows", log_text)
    ]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Inbox:
    """A Parquet source directory for streaming tests. Each file becomes one micro-batch."""

    def __init__(self, spark: SparkSession, source_dir: Path, schema: str):
        source_dir.mkdir(parents=True)
        self.spark = spark
        self.path = str(source_dir)
        self.schema = schema
        self._stamp = int(time.time()) - 1000

    def deliver(self, *batches: Iterable[tuple]) -> "Inbox":
        for rows in batches:
            self._stamp += 1
            temp_path, final_path = (
                f"{self.path}/{prefix}{self._stamp}.parquet" for prefix in (".", "")
            )
            pq.write_table(_to_arrow_table(rows, self.schema), temp_path)
            os.utime(temp_path, (self._stamp, self._stamp))
            os.rename(temp_path, final_path)
        return self

    def deliver_in_pieces(
        self, df: DataFrame, sort_column: str, chunk_order: Iterable[int]
    ) -> "Inbox":
        """Sort the rows, split them into three chunks and write the chunks in ``chunk_order``."""
        sorted_rows = df.orderBy(sort_column).collect()
        chunk_size = len(sorted_rows) // 3 + 1
        return self.deliver(
            *[sorted_rows[index * chunk_size :][:chunk_size] for index in chunk_order]
        )

    def stream(self) -> DataFrame:
        return stream_parquet(self.spark, self.path, self.schema, files_per_batch=1)


class Crash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def crashing_after(
    owner: object, method: str, when: Callable[[], bool] = lambda: True
) -> Iterator[None]:
    """Inject a crash into the block's job right after ``method`` completes, if ``when()`` is true."""
    original = getattr(owner, method)

    def call_then_crash(*args: Any, **kwargs: Any) -> None:
        original(*args, **kwargs)
        if when():
            raise Crash(method)

    setattr(owner, method, call_then_crash)
    try:
        yield
    except Exception as error:
        if not isinstance(error, Crash) and "Crash" not in str(error):
            raise
    else:
        raise AssertionError(f"The job never called {method}")
    finally:
        setattr(owner, method, original)


def make_ad(id: Any, price: Any = 100, **fields: Any) -> dict[str, Any]:
    """Build an ad record for a CDC event."""
    defaults = {"title": "Bike", "seller": "Shop", "created_at": "2026-01-02T03:04:05Z"}
    return {"id": id, "price": price, **defaults, **fields}


def make_envelope(
    op: Any, before: Any = None, after: Any = None, **payload: Any
) -> bytes:
    """Build a JSON-encoded CDC event envelope."""
    return json.dumps(
        {"payload": {"op": op, "before": before, "after": after, **payload}}
    ).encode()


def records(
    values: Iterable[bytes | None], first: int = 0, partition: int = 0
) -> list[tuple]:
    """Wrap messages as null-key records in one partition, with consecutive offsets from ``first``."""
    return [
        (partition, offset, None, value, make_timestamp("12:00"))
        for offset, value in enumerate(values, first)
    ]
