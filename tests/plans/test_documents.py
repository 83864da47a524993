"""Tests for the side outputs and rerun behavior of the document jobs."""

import json
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size

from rowtide.plans.documents import expected_sql as sql
from rowtide.plans.documents import exports, loading, queries
from rowtide.schemas import DOCUMENT_SCHEMA, FLAT_ROW_SCHEMA
from rowtide.sources import dataset
from rowtide.sources.tables import KeyedTable, Table
from tests.compare import assert_matches_sql, data_dir
from tests.helpers import Inbox, to_multiset, crashing_after, make_df

POSITION_COLUMN_PATTERN = re.compile(r"_no(_\d+)?$")


@pytest.fixture
def documents(spark, odd_dir):
    return dataset.table(spark, odd_dir, "nested_docs")


@pytest.fixture
def flat(spark, tmp_path, odd_dir):
    return Table(spark, f"{tmp_path}/flat", FLAT_ROW_SCHEMA).start_from(
        dataset.path(odd_dir, "flat_rows")
    )


@pytest.fixture
def aside(spark, tmp_path):
    return Table(spark, f"{tmp_path}/aside")


def test_every_element_is_appended_or_rejected_with_reason(documents, flat, aside):
    initial_count = flat.read().count()
    element_count = documents.agg(F.sum(array_size("c"))).first()[0]
    for run in (1, 2):
        loading.flatten_collection(documents, flat, aside)
        assert (
            flat.read().count() + aside.read().count()
            == initial_count + run * element_count
        )
    assert {("a_out_of_range",), ("c_c1_too_long",)} < set(
        to_multiset(aside.read(), "violations")
    )


def test_no_rows_are_missing_after_backfill(documents, flat, odd_dir, monkeypatch):
    monkeypatch.setattr(loading, "MAX_COPIES_PER_TASK", 3)
    missing_df = loading.missing_rows(documents, flat.read())
    assert_matches_sql(missing_df, odd_dir, sql.MISSING_FLAT_ROWS)
    flat.append(missing_df)
    assert loading.missing_rows(documents, flat.read()).isEmpty()


def test_streamed_exports_are_loaded_exactly_once_after_crash(
    spark, tmp_path, odd_dir, flat, aside
):
    inbox = Inbox(spark, tmp_path / "lines", dataset.TABLES["doc_export"])
    inbox.deliver_in_pieces(
        dataset.table(spark, odd_dir, "doc_export"), "line_no", range(3)
    )
    targets = flat, Table(spark, f"{tmp_path}/refused"), aside
    with crashing_after(flat, "append"):
        exports.load_exports(inbox.stream(), *targets, f"{tmp_path}/checkpoint")
    exports.load_exports(inbox.stream(), *targets, f"{tmp_path}/checkpoint")
    assert_matches_sql(flat.read(), odd_dir, sql.FLAT_TABLE_WITH_EXPORT)
    assert set(to_multiset(aside.read(), "file_name", "line_no").values()) == {1}


def test_older_export_does_not_overwrite_newer_export(spark, tmp_path, aside):
    def make_export_df(file_name, *texts):
        lines = [(file_name, line_no, text) for line_no, text in enumerate(texts, 1)]
        return make_df(spark, lines, dataset.TABLES["doc_export"])

    def make_document_json(a):
        return json.dumps({"_id": {"$oid": "x"}, "a": a})

    collection = KeyedTable(
        spark, f"{tmp_path}/collection", ["object_id"], DOCUMENT_SCHEMA
    )
    # The last three lines are deliberately invalid.
    exports.merge_export(
        make_export_df("b", make_document_json(2), make_document_json("3"), "{}", "{"),
        collection,
        aside,
    )
    exports.merge_export(make_export_df("a", make_document_json(1)), collection, aside)
    assert to_multiset(collection.read()) == to_multiset([("x", 2, None, None)])
    assert to_multiset(aside.read(), "file_name", "line_no", "reason") == to_multiset(
        [("b", 2, "bad_field"), ("b", 3, "no_id"), ("b", 4, "bad_json")]
    )


def test_collection_can_be_rebuilt_from_parent_and_child_tables(
    spark, tmp_path, documents
):
    parent_table, child_table = (
        Table(spark, f"{tmp_path}/{name}") for name in ("parents", "children")
    )
    loading.normalize(documents, parent_table, child_table)
    rebuilt = {
        object_id: (object_id, a, b, None if size is None else [None] * size)
        for object_id, a, b, size in parent_table.read().collect()
    }
    for object_id, element_no, c1, c2, is_null in child_table.read().collect():
        rebuilt[object_id][3][element_no - 1] = None if is_null else (c1, c2)
    assert rebuilt == {row.object_id: tuple(row) for row in documents.collect()}


def test_preview_includes_nested_and_flat_schemas(documents):
    nested_schema, flat_schema = loading.preview(documents)[0].split("Flat")
    assert "c: array" in nested_schema and "c_c1: string" in flat_schema


def test_rows_are_written_once_and_balanced_across_writers(spark, tables_dir):
    written_df = queries.spread_rows_for_sink(spark, tables_dir)
    assert_matches_sql(written_df.drop("writer_no"), tables_dir, sql.FLAT_ROWS)
    rows_per_writer = to_multiset(written_df, "writer_no")
    assert (
        set(rows_per_writer) == {(writer_no,) for writer_no in range(16)}
        and len(written_df.inputFiles()) == 16
    )
    assert max(rows_per_writer.values()) - min(rows_per_writer.values()) <= 2


def test_flatten_with_inferred_schema_preserves_all_values(spark):
    def extract_scalars(value):
        if isinstance(value, dict | list):
            return set().union(
                *map(
                    extract_scalars,
                    value.values() if isinstance(value, dict) else value,
                )
            )
        return {value} - {None}

    input_dir = data_dir("sf0.01")
    expected = {}
    actual = {}
    for file_name, line_no, text in dataset.table(
        spark, input_dir, "doc_export"
    ).collect():
        try:
            if isinstance(document := json.loads(text), dict):
                expected[file_name, line_no] = extract_scalars(document)
        except ValueError:
            continue
    for row in queries.flatten_inferred_documents(spark, input_dir).collect():
        values = [
            value
            for name, value in row.asDict().items()
            if not POSITION_COLUMN_PATTERN.search(name)
        ]
        actual.setdefault(row[:2], set()).update(extract_scalars(values[1:]))
    assert actual == expected
