import random
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from rowtide.operators.merge import DELETE, UPDATE, UPSERT, as_actions
from rowtide.sources.storage import Folder
from rowtide.sources.tables import Batch, BucketedTable, KeyedTable, Table, open_table
from tests.helpers import to_multiset, make_df

ROW_SCHEMA = "id bigint, value int"


def make_actions(spark, *changes, row=ROW_SCHEMA):
    """Build a DataFrame of merge actions from ``(kind, seq, *row_values)`` tuples."""
    df = make_df(spark, changes, f"kind string, seq int, {row}")
    return as_actions(df, col("kind"), col("seq")).drop("kind", "seq")


def get_bucket_names(files):
    return {Path(file).parent.name for file in files}


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/table", ROW_SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, f"{tmp_path}/table", ["id"], ROW_SCHEMA)


def test_new_table_reads_as_empty_only_if_schema_is_known(spark, table):
    assert table.read().isEmpty() and table.read().columns == ["id", "value"]
    with pytest.raises(FileNotFoundError):
        Table(spark, table.folder.path).read()


def test_batch_commits_are_idempotent_per_writer(spark, table):
    batch_ids = [Batch("a", 1), Batch("a", 1), Batch("a", 0), Batch("b", 0), None, None]
    for row_id, batch_id in enumerate(batch_ids):
        table.append(make_df(spark, [(row_id, 0)], ROW_SCHEMA), batch_id)
    assert to_multiset(table.read(), "id") == to_multiset([(0,), (3,), (4,), (5,)])
    assert to_multiset(table.read(since=2), "id") == to_multiset([(4,), (5,)])


def test_append_avoids_listing_commits_and_empty_append_leaves_no_files(
    spark, tmp_path, table, monkeypatch
):
    for listing_method in ("matches", "last_match"):
        monkeypatch.delattr(Folder, listing_method)
    for batch_number, rows in enumerate([[(1, 1)], [], [(2, 2)], [(3, 3)]]):
        table.append(make_df(spark, rows, ROW_SCHEMA), Batch("stream", batch_number))
    assert table.latest().number == 3 and not list(
        (tmp_path / "table/_staging").iterdir()
    )
    assert (
        len(
            {
                commit_file.stat().st_size
                for commit_file in tmp_path.rglob("_commit.json")
            }
        )
        == 1
    )


def test_append_rejects_column_type_change(spark, table):
    table.append(make_df(spark, [(1, 1)], ROW_SCHEMA))
    with pytest.raises(ValueError, match="other types"):
        table.append(make_df(spark, [(1, "one")], "id bigint, value string"))


def test_failed_write_commits_nothing(spark, table):
    failing_df = spark.range(0, 40, numPartitions=4).selectExpr(
        "id", "if(id = 39, raise_error('lost'), 0) AS value"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.append(failing_df, Batch("a", 0))
    table.append(make_df(spark, [(1, 1)], ROW_SCHEMA), Batch("a", 0))
    assert to_multiset(table.read()) == to_multiset([(1, 1)])


def test_task_retry_does_not_duplicate_rows(spark, table):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        assert TaskContext.get().attemptNumber() > 0

    df = spark.range(0, 40, numPartitions=2)
    table.append(df.mapInArrow(fail_at_end_of_first_attempt, df.schema))
    assert to_multiset(table.read()) == to_multiset(df)


def test_conflicting_commit_from_concurrent_writer_is_rejected(
    spark, table, monkeypatch
):
    stale_commit = table.latest()
    table.append(make_df(spark, [(1, 1)], ROW_SCHEMA))
    concurrent_writer = Table(spark, table.folder.path)
    monkeypatch.setattr(concurrent_writer, "latest", lambda: stale_commit)
    with pytest.raises(FileExistsError):
        concurrent_writer.append(make_df(spark, [(2, 2)], ROW_SCHEMA))
    assert to_multiset(table.read()) == to_multiset([(1, 1)])


def test_replace_preserves_seed_dump_and_earlier_snapshot(spark, tmp_path, table):
    make_df(spark, [(1, 1)], ROW_SCHEMA).write.parquet(f"{tmp_path}/dump")
    snapshot_df = table.start_from(f"{tmp_path}/dump").read()
    table.replace(snapshot_df.withColumn("value", col("value") + 1))
    assert to_multiset(table.start_from(f"{tmp_path}/dump").read()) == to_multiset(
        [(1, 2)]
    )
    assert (
        to_multiset(snapshot_df)
        == to_multiset(spark.read.parquet(f"{tmp_path}/dump"))
        == to_multiset([(1, 1)])
    )


def test_overwrite_replaces_only_partitions_present_in_input(spark, tmp_path):
    archive = BucketedTable(spark, str(tmp_path), "day")
    schema = "day int, value string"
    initial_rows = [(1, "kept"), (2, "old"), (None, "old")]
    archive.overwrite(make_df(spark, initial_rows, schema))
    snapshot_df = archive.read()
    archive.overwrite(make_df(spark, [(2, "new"), (None, "new")], schema))
    assert to_multiset(archive.read()) == to_multiset(
        [(1, "kept"), (2, "new"), (None, "new")]
    )
    assert to_multiset(snapshot_df) == to_multiset(initial_rows)


def test_merge_handles_duplicate_and_out_of_order_batches(spark, keyed):
    rng, expected = random.Random(4), {}
    kinds = [UPSERT, UPSERT, UPDATE, DELETE]
    changes = [(rng.choice(kinds), seq, rng.randrange(25), seq) for seq in range(80)]
    for kind, _, row_id, value in changes:
        if kind == DELETE:
            expected.pop(row_id, None)
        elif kind == UPSERT or row_id in expected:
            expected[row_id] = value
    for start in (60, 0, 40, 0, 20):
        keyed.merge(make_actions(spark, *changes[start : start + 20]))
    assert to_multiset(keyed.read()) == to_multiset(expected.items())


def test_merge_reads_and_rewrites_only_affected_buckets(spark, tmp_path):
    keyed = KeyedTable(spark, str(tmp_path), ["id"], bucket="id div 10000")
    keyed.replace(spark.range(50_000).selectExpr("id", "hash(id) AS value"))
    files_before = set(keyed.read().inputFiles())
    keyed.merge(
        make_actions(spark, (UPDATE, 1, 0, 5), (DELETE, 2, 1), (UPDATE, 3, -1, 5))
    )
    assert get_bucket_names(files_before ^ set(keyed.read().inputFiles())) == {
        "_bucket=0"
    }
    assert get_bucket_names(
        keyed.read_for(spark.range(30_000, 30_002)).inputFiles()
    ) == {"_bucket=3"}
    assert to_multiset(keyed.read(seq_as="seq").filter("id < 2")) == to_multiset(
        [(0, 5, 1)]
    )
    assert keyed.read().count() == 49_999


def test_merge_matches_null_keys(spark, keyed):
    keyed.replace(
        spark.range(50_000).selectExpr("nullif(id, 0) AS id", "hash(id) AS value")
    )
    keyed.merge(make_actions(spark, (UPSERT, 1, None, 5)))
    assert to_multiset(keyed.read().filter("id IS NULL")) == to_multiset([(None, 5)])


def test_merge_preserves_target_only_columns_until_row_is_deleted(spark, keyed):
    keyed.replace(
        make_df(
            spark,
            [(row_id, 0, "own") for row_id in range(4)],
            f"{ROW_SCHEMA}, note string",
        )
    )
    first_batch = [(UPSERT, 1, 0, 1), (DELETE, 2, 1), (UPSERT, 3, 1, 1), (DELETE, 4, 2)]
    for changes in (
        first_batch,
        [(UPDATE, 5, 0, 2), (UPSERT, 6, 2, 2), (UPSERT, 7, 9, 2)],
        first_batch,
    ):
        keyed.merge(make_actions(spark, *changes))
    expected = [(0, 2, "own"), (1, 1, None), (2, 2, None), (3, 0, "own"), (9, 2, None)]
    assert to_multiset(keyed.read()) == to_multiset(expected)


def test_merge_supports_new_columns_and_type_widening(spark, keyed):
    keyed.merge(make_actions(spark, (UPSERT, 1, 1, 10)))
    keyed.merge(
        make_actions(spark, (UPSERT, 2, 2, 20, 7), row=f"{ROW_SCHEMA}, extra int")
    )
    keyed.merge(
        make_actions(spark, (UPSERT, 3, 3, 30, "x"), row=f"{ROW_SCHEMA}, extra string")
    )
    assert to_multiset(keyed.read()) == to_multiset(
        [(1, 10, None), (2, 20, "7"), (3, 30, "x")]
    )


def test_table_persists_key_columns_and_rejects_mismatched_keys(spark, keyed):
    for seq in range(2):
        keyed.merge(make_actions(spark, (UPSERT, seq, 1, seq)))
    assert to_multiset(open_table(spark, keyed.folder.path).read()) == to_multiset(
        [(1, 1)]
    )
    with pytest.raises(ValueError, match="has the keys"):
        KeyedTable(spark, keyed.folder.path, ["value"]).merge(make_actions(spark))


def test_seed_dump_is_recorded_as_absolute_path(table):
    assert table.start_from("dumps/ads").latest().seed == f"file:{Path.cwd()}/dumps/ads"
