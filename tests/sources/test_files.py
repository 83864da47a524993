import itertools
import os
from datetime import UTC

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from rowtide.sources import files
from rowtide.sources.lines import read_lines
from tests.helpers import make_timestamp, to_multiset, configured, make_df
from tests.odd_tables import TEXTS


@pytest.mark.parametrize("sep", [",", ";"])
def test_csv_round_trip_preserves_text_and_distinguishes_empty_from_null(
    spark, tmp_path, sep
):
    schema = "first string, amount double, time timestamp_ntz, last string"
    texts = [*TEXTS, *map("".join, itertools.product('"\\,;\n\r \0a', repeat=3))]
    rows = [
        (text, 55000.00000000001, make_timestamp("02:30", day=8), text)
        for text in texts
    ] + [(None,) * 4]
    files.write_csv(make_df(spark, rows, schema), f"{tmp_path}/csv", sep)
    assert to_multiset(
        files.read_csv(spark, f"{tmp_path}/csv", schema, sep)
    ) == to_multiset(rows)


def test_read_csv_fails_on_malformed_record_without_corrupt_record_column(
    spark, tmp_path
):
    # The second record is synthetic and intentionally truncated.
    (tmp_path / "part.csv").write_text("1,2\n3\n")
    permissive_df = files.read_csv(spark, str(tmp_path), "a int, b int", torn="torn")
    assert to_multiset(permissive_df) == to_multiset([(1, 2, None), (3, None, "3")])
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        files.read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_json_lines_round_trip_preserves_text_and_microseconds(spark, tmp_path):
    schema = "text string, time timestamp_ntz"
    rows = [(text, make_timestamp("02:30:00.000001", day=8)) for text in TEXTS]
    files.write_json_lines(make_df(spark, rows, schema), f"{tmp_path}/json")
    assert to_multiset(
        files.read_json_lines(spark, f"{tmp_path}/json", schema)
    ) == to_multiset(rows)


def test_read_documents_infers_nested_schema_by_default(spark, tmp_path):
    (tmp_path / "export.json").write_text(
        '{"a": 1, "c": []}\n{"c": [{"c1": "x", "c2": 2}]}\n'
    )
    documents_df = files.read_documents(spark, "json", {"path": str(tmp_path)})
    assert documents_df.dtypes == [
        ("a", "bigint"),
        ("c", "array<struct<c1:string,c2:bigint>>"),
    ]


@pytest.mark.parametrize("format", files.COLUMNAR_FORMATS)
def test_columnar_output_is_partitioned_and_round_trips(spark, tmp_path, format):
    rows = [(1, "a"), (2, ""), (None, None)]
    df = make_df(spark, rows, "day int, value string")
    assert to_multiset(
        files.write_columnar(df, f"{tmp_path}/table", format, ["day"])
    ) == to_multiset(rows)
    assert len(list(tmp_path.glob(f"table/day=*/*.{format}"))) == 3


def test_write_columnar_rejects_existing_directory_and_unsupported_format(
    spark, tmp_path
):
    df = spark.range(1).selectExpr("id", "1 AS day")
    for partition_by in ([], ["day"]):
        with pytest.raises(AnalysisException, match="already exists"):
            files.write_columnar(df, str(tmp_path), partition_by=partition_by)
    with pytest.raises(ValueError, match="format"):
        files.write_columnar(spark.range(1), f"{tmp_path}/new", "csv")


def test_lines_are_numbered_per_file_across_input_splits(spark, tmp_path):
    lines_by_file = {
        "long": [f"line {i}" if i % 9 else "" for i in range(400)],
        "short": ["ş"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
        os.utime(
            tmp_path / name,
            (0, make_timestamp("12:00").replace(tzinfo=UTC).timestamp()),
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = to_multiset(read_lines(spark, str(tmp_path)))
    assert actual == to_multiset(
        (f"file:{tmp_path}/{name}", line_no, text, make_timestamp("12:00"))
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    )
