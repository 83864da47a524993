"""Load a document collection into relational tables and audit the load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, spark_partition_id

from rowtide.operators.columns import preview_rows, project_columns
from rowtide.operators.constraints import conform_to_table, list_violations
from rowtide.operators.nested import explode_array, flatten_array, flatten_struct
from rowtide.schemas import FLAT_COLUMNS, FLAT_RULES
from rowtide.session import get_core_count
from rowtide.sources.tables import AppendTarget, Batch, Table
from rowtide.streaming.write_policy import repartition_for_sink

ELEMENT_KEY = ["object_id", "element_no"]
MAX_COPIES_PER_TASK = 10_000


def flat_rows(documents: DataFrame) -> DataFrame:
    """Explode ``c`` into rows with the document ID, 1-based position and four flat columns."""
    return project_columns(
        flatten_array(documents, "c", "element_no"), ELEMENT_KEY + FLAT_COLUMNS
    )


def flatten_collection(
    documents: DataFrame,
    target: AppendTarget,
    refused: AppendTarget,
    batch: Batch | None = None,
) -> None:
    """Flatten a collection and append it to a table with no primary key, without a shuffle.

    Rows that violate the column constraints go to ``refused`` with their ``violations``. Reruns
    are idempotent only when given the same ``batch``.
    """
    valid_df, invalid_df = conform_to_table(flat_rows(documents), FLAT_RULES)
    refused.append(invalid_df, batch)
    target.append(valid_df, batch)


def find_limit_violations(documents: DataFrame) -> DataFrame:
    """Return every flattened value that violates the target's column constraints."""
    return list_violations(flat_rows(documents), FLAT_RULES, keep=ELEMENT_KEY)


def preview(documents: DataFrame, n: int = 20) -> tuple[str, DataFrame]:
    """Return the nested and flat schemas as text, along with the first ``n`` flat rows."""
    # The first n documents with non-empty arrays are enough to produce the first n rows.
    first_documents = preview_rows(documents.filter("size(c) > 0"), n, ["object_id"])
    rows = preview_rows(flat_rows(first_documents), n, ELEMENT_KEY)
    return (
        f"Nested {documents.schema.treeString()}Flat {rows.schema.treeString()}",
        rows,
    )


def profile_array_sizes(documents: DataFrame) -> DataFrame:
    """Count documents, flat rows and text bytes per power-of-two bucket of array length."""
    length = "array_size(c)"
    size_class = (
        f"if({length} = 0, 0, shiftleft(1, length(bin({length})) - 1)) AS size_class"
    )
    text_bytes = (
        "aggregate(c, 0L, (total, item) -> total + zeroifnull(octet_length(item.c1)))"
    )
    return documents.groupBy(expr(size_class)).agg(
        expr("count(*) AS documents"),
        expr(f"zeroifnull(sum({length})) AS flat_row_count"),
        expr(
            f"zeroifnull(sum({length} - array_size(array_compact(c)))) AS null_elements"
        ),
        expr(f"zeroifnull(sum({text_bytes})) AS text_bytes"),
    )


def write_balanced(documents: DataFrame, path: str, writers: int = 16) -> Table:
    """Balance the flat rows across ``writers`` tasks and write them partitioned by ``writer_no``."""
    table = Table(documents.sparkSession, path, partition_by=["writer_no"])
    repartitioned = repartition_for_sink(flat_rows(documents), writers)
    table.replace(repartitioned.withColumn("writer_no", spark_partition_id()))
    return table


def normalize(documents: DataFrame, parents: Table, children: Table) -> None:
    """Losslessly normalize the collection into a parent table and a child table."""
    parents.replace(
        documents.selectExpr("object_id", "a", "b", "array_size(c) AS element_count")
    )
    elements = explode_array(documents.select("object_id", "c"), "c", "element_no")
    flattened = flatten_struct(elements.withColumn("element_is_null", isnull("c")), "c")
    children.replace(flattened.select(*ELEMENT_KEY, "c_c1", "c_c2", "element_is_null"))


def _count_expected_and_stored(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct flat row in ``expected`` and in ``stored``."""
    combined = expected.selectExpr(*FLAT_COLUMNS, "true AS is_expected").union(
        stored.selectExpr(*FLAT_COLUMNS, "false")
    )
    return combined.groupBy(*FLAT_COLUMNS).agg(
        expr("count_if(is_expected) AS expected"),
        expr("count_if(NOT is_expected) AS stored"),
    )


def _repeat_rows(row_counts: DataFrame, copies_expr: str) -> DataFrame:
    """Replicate each flat row ``copies_expr`` times, splitting large counts across tasks."""
    to_repeat = row_counts.selectExpr(*FLAT_COLUMNS, f"{copies_expr} AS copies").filter(
        "copies > 0"
    )
    chunk_offsets = expr(f"explode(sequence(0L, copies - 1, {MAX_COPIES_PER_TASK}L))")
    chunks = to_repeat.withColumn("lot", chunk_offsets)
    extra_chunks = chunks.filter("lot > 0").repartition(
        get_core_count(row_counts.sparkSession), *chunks.columns
    )
    copy = expr(
        f"explode(array_repeat(0, int(least(copies - lot, {MAX_COPIES_PER_TASK}))))"
    )
    return (
        chunks.filter("lot = 0")
        .union(extra_chunks)
        .withColumn("copy", copy)
        .select(*FLAT_COLUMNS)
    )


def missing_rows(documents: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the valid flat rows missing after an interrupted load, preserving duplicates.

    Equivalent to ``exceptAll``, but avoids generating all copies of a very frequent row in one task.
    """
    valid_df, _ = conform_to_table(flat_rows(documents), FLAT_RULES)
    return _repeat_rows(
        _count_expected_and_stored(valid_df, stored), "expected - stored"
    )


def drop_surplus_duplicates(documents: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the flat table with each row's occurrences capped at its count in the collection.

    Orphan rows with no source document are kept, because their correct count is unknown.
    """
    valid_df, _ = conform_to_table(flat_rows(documents), FLAT_RULES)
    return _repeat_rows(
        _count_expected_and_stored(valid_df, stored),
        "least(stored, nullif(expected, 0))",
    )


def reconcile(documents: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the flat table's missing, duplicate and orphan rows for each ``b``."""
    return (
        _count_expected_and_stored(flat_rows(documents), stored)
        .groupBy("b")
        .agg(
            expr("sum(expected) AS expected_rows"),
            expr("sum(stored) AS stored_rows"),
            expr("sum(greatest(expected - stored, 0)) AS missing_rows"),
            expr(
                "sum(if(expected > 0, greatest(stored - expected, 0), 0)) AS duplicate_rows"
            ),
            expr("sum(if(expected = 0, stored, 0)) AS orphan_rows"),
        )
    )
