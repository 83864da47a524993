import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from rowtide.operators.merge import Mode
from rowtide.sources.jdbc import JdbcTable, append_jdbc, cdc_merge_jdbc, read_jdbc
from rowtide.sources.tables import Batch
from tests import database
from tests.helpers import to_multiset, make_df

ROW_SCHEMA = "id bigint, title string"
CHANGE_SCHEMA = f"seq int, op string, {ROW_SCHEMA}"
INITIAL_ROWS = [(1, "one"), (2, "two"), (3, "three")]


@pytest.fixture
def url(spark):
    return database.create(
        spark,
        "CREATE TABLE ads (id BIGINT PRIMARY KEY, title VARCHAR(5))",
        # Spark binds null strings as CLOB on Derby, which VARCHAR columns do not accept directly.
        "CREATE TABLE heap (id BIGINT, title CLOB)",
        f"INSERT INTO ads VALUES {', '.join(map(repr, INITIAL_ROWS))}",
    )


def count_staging_tables(spark, url):
    return (
        read_jdbc(spark, url, "SYS.SYSTABLES")
        .filter("TABLENAME LIKE '%STAGE%'")
        .count()
    )


def test_read_splits_table_into_range_partitions(spark, url):
    df = read_jdbc(spark, url, "ads", split_by="id", partitions=2)
    assert to_multiset(df) == to_multiset(INITIAL_ROWS)
    assert len(to_multiset(df.selectExpr("spark_partition_id()"))) == 2
    assert read_jdbc(spark, url, "heap", split_by="id").isEmpty()


def test_append_preserves_duplicates_and_nulls_and_is_not_idempotent(spark, url):
    rows = [(1, "ş"), (1, "ş"), (None, None), (2, "")]
    for _ in range(2):
        append_jdbc(make_df(spark, rows, ROW_SCHEMA), url, "heap")
    assert to_multiset(read_jdbc(spark, url, "heap")) == to_multiset(rows * 2)
    assert count_staging_tables(spark, url) == 0


def test_rows_staged_by_retried_task_are_deduplicated(spark, url, monkeypatch):
    original_save = DataFrameWriter.save

    def save_with_duplicate_append(writer, **options):
        for _ in range(2 if options.get("mode") == "append" else 1):
            original_save(writer, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save_with_duplicate_append)
    JdbcTable(spark, url, "heap").append(
        make_df(spark, [(1, "a"), (1, "a")], ROW_SCHEMA), Batch("load", 0)
    )
    assert to_multiset(read_jdbc(spark, url, "heap")) == to_multiset(
        [(1, "a"), (1, "a")]
    )
    cdc_merge_jdbc(
        make_df(spark, [(1, "u", 1, "a"), (2, "c", 4, "b")], CHANGE_SCHEMA),
        url,
        "ads",
        ["id"],
        "seq",
    )
    assert to_multiset(read_jdbc(spark, url, "ads")) == to_multiset(
        [(1, "a"), *INITIAL_ROWS[1:], (4, "b")]
    )


def test_merge_updates_in_place_preserving_other_columns_and_child_rows(spark):
    url = database.create(
        spark,
        "CREATE TABLE ads (id BIGINT PRIMARY KEY, title VARCHAR(5), views INT)",
        "CREATE TABLE bids (ad BIGINT REFERENCES ads ON DELETE CASCADE)",
        "INSERT INTO ads VALUES (1, 'one', 7), (2, 'two', 7)",
        "INSERT INTO bids VALUES 1, 2",
    )
    changes_df = make_df(
        spark, [(1, "u", 1, "new"), (2, "d", 2), (3, "c", 2, "again")], CHANGE_SCHEMA
    )
    cdc_merge_jdbc(changes_df, url, "ads", ["id"], "seq")
    assert to_multiset(read_jdbc(spark, url, "ads")) == to_multiset(
        [(1, "new", 7), (2, "again", None)]
    )
    assert to_multiset(read_jdbc(spark, url, "bids")) == to_multiset([(1,)])


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (Mode.MIRROR, [(1, None), (3, "back"), (4, "new"), (5, "stray")]),
        (Mode.LITERAL, [(1, None), (4, "new")]),
    ],
)
def test_merge_of_mixed_changes_respects_apply_mode(spark, url, mode, expected):
    changes = [
        ("u", 1),
        ("d", 2),
        ("d", 3),
        ("u", 3, "back"),
        ("c", 4, "new"),
        ("u", 5, "stray"),
    ]
    changes_df = make_df(
        spark, [(seq, *change) for seq, change in enumerate(changes)], CHANGE_SCHEMA
    )
    cdc_merge_jdbc(changes_df, url, "ads", ["id"], "seq", mode)
    assert to_multiset(JdbcTable(spark, url, "ads", ["id"]).read()) == to_multiset(
        expected
    )


def test_replayed_batch_does_not_overwrite_later_batch(spark, url):
    for batch_number, title in [(0, "old"), (1, "new"), (0, "old")]:
        changes_df = make_df(spark, [(batch_number, "u", 1, title)], CHANGE_SCHEMA)
        cdc_merge_jdbc(
            changes_df, url, "ads", ["id"], "seq", batch=Batch("consumer", batch_number)
        )
    assert to_multiset(read_jdbc(spark, url, "ads").filter("id = 1")) == to_multiset(
        [(1, "new")]
    )


def test_failed_batch_is_fully_rolled_back_and_can_be_retried(spark, url):
    def merge(*changes):
        cdc_merge_jdbc(
            make_df(spark, changes, CHANGE_SCHEMA),
            url,
            "ads",
            ["id"],
            "seq",
            batch=Batch("c", 0),
        )

    with pytest.raises(Py4JJavaError, match="truncation"):
        merge((1, "d", 1), (2, "c", 4, "too long"))
    assert to_multiset(read_jdbc(spark, url, "ads")) == to_multiset(INITIAL_ROWS)
    assert count_staging_tables(spark, url) == 0
    merge((1, "d", 1))
    assert to_multiset(read_jdbc(spark, url, "ads")) == to_multiset(INITIAL_ROWS[1:])
