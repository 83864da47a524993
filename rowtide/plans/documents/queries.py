"""Document jobs that run against a directory of marketplace tables."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rowtide.operators import inference
from rowtide.operators.nested import nest_rows
from rowtide.plans.documents import exports, loading
from rowtide.schemas import DOCUMENT_SCHEMA, DOCUMENT_BODY_SCHEMA, FLAT_ROW_SCHEMA
from rowtide.sources import dataset, files
from rowtide.sources.lines import LINE_KEY
from rowtide.sources.tables import KeyedTable, Table
from rowtide.workspace import get_job_folder, new_run_folder_path

log = logging.getLogger(__name__)


def _read_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    options = {"path": dataset.path(data_dir, "nested_docs")}
    return files.read_documents(spark, "parquet", options, DOCUMENT_SCHEMA)


def _read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.table(spark, data_dir, "doc_export")


def _create_flat_table(spark: SparkSession, data_dir: str) -> Table:
    table = Table(spark, get_job_folder(spark, "flat"), FLAT_ROW_SCHEMA)
    return table.start_from(dataset.path(data_dir, "flat_rows"))


def _create_quarantine_table(spark: SparkSession) -> Table:
    return Table(spark, get_job_folder(spark, "set-aside"))


def flatten_documents_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the collection to the flat table, one row per array element, and return the table.

    This is the standard load for SQL users. Rows that violate the column constraints are
    quarantined with a reason instead of being truncated or failing the load.
    """
    target = _create_flat_table(spark, data_dir)
    loading.flatten_collection(
        _read_collection(spark, data_dir), target, _create_quarantine_table(spark)
    )
    return target.read()


def load_missing_flat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted load of the flat table and return the appended rows.

    The table has no primary key, so a full reload would duplicate the existing rows.
    """
    target = _create_flat_table(spark, data_dir)
    previous_commit_no = target.latest().number
    target.append(
        loading.missing_rows(_read_collection(spark, data_dir), target.read())
    )
    return target.read(since=previous_commit_no)


def drop_surplus_flat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the duplicates introduced by repeated loads and return the flat table.

    ``DISTINCT`` would be wrong here, because identical elements produce legitimate duplicates.
    """
    target = _create_flat_table(spark, data_dir)
    target.replace(
        loading.drop_surplus_duplicates(
            _read_collection(spark, data_dir), target.read()
        )
    )
    return target.read()


def reconcile_flat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the flat table against the collection for each ``b``.

    Missing, duplicate and orphan rows have different causes, so they are counted separately.
    """
    stored = dataset.table(spark, data_dir, "flat_rows")
    return loading.reconcile(_read_collection(spark, data_dir), stored)


def check_flat_row_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collection's values that violate the flat table's column constraints.

    Run this before a load to find out which columns need widening.
    """
    return loading.find_limit_violations(_read_collection(spark, data_dir))


def preview_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collection's first 20 flat rows and log its nested and flat schemas.

    Use this for a quick look at what a load would write.
    """
    schemas, rows = loading.preview(_read_collection(spark, data_dir))
    log.info(schemas)
    return rows


def document_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of array lengths in the collection.

    Load size is driven by long arrays rather than by the document count.
    """
    return loading.profile_array_sizes(_read_collection(spark, data_dir))


def spread_rows_for_sink(
    spark: SparkSession, data_dir: str, writers: int = 16
) -> DataFrame:
    """Write the flat rows in ``writers`` parallel tasks and return each with its writer number.

    Rows are repartitioned after flattening, so a very large array doesn't cause write skew.
    """
    documents = _read_collection(spark, data_dir)
    return loading.write_balanced(
        documents, get_job_folder(spark, "spread"), writers
    ).read()


def normalize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the collection into parent and child tables and return their left join.

    Unlike the flat table, these tables preserve empty documents and element order.
    """
    parents, children = (
        Table(spark, get_job_folder(spark, name)) for name in ("parents", "children")
    )
    loading.normalize(_read_collection(spark, data_dir), parents, children)
    joined = parents.read().join(children.read(), "object_id", "left")
    return joined.select(
        *loading.ELEMENT_KEY,
        "a",
        "b",
        "element_count",
        "c_c1",
        "c_c2",
        "element_is_null"
    )


def nest_flat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the flat rows into documents, export them as JSON Lines and read them back.

    This is the reverse of flattening, used to seed a collection from a relational table.
    """
    export_path = new_run_folder_path(spark, "export")
    documents = nest_rows(dataset.table(spark, data_dir, "flat_rows"), ["a", "b"], "c")
    files.write_json_lines(documents, export_path)
    return files.read_json_lines(spark, export_path, DOCUMENT_BODY_SCHEMA)


def flatten_export_to_columnar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the export to partitioned Parquet and read the rows back.

    Use this for collections that are too large for a relational database.
    """
    lines = _read_export(spark, data_dir)
    return exports.flatten_export(
        lines, new_run_folder_path(spark, "flat"), _create_quarantine_table(spark)
    )


def stream_exports_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export into the flat table, one row per array element, and return the table.

    New exports are ingested incrementally, and a restart appends no duplicates.
    """
    target = _create_flat_table(spark, data_dir)
    rejected = Table(spark, get_job_folder(spark, "refused"))
    lines = dataset.stream(spark, data_dir, "doc_export")
    exports.load_exports(
        lines,
        target,
        rejected,
        _create_quarantine_table(spark),
        get_job_folder(spark, "checkpoint"),
    )
    return target.read()


def upsert_exported_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the collection and return each document with its merge outcome.

    A document may have been exported several times. Its latest version replaces it entirely.
    """
    collection = KeyedTable(
        spark, get_job_folder(spark, "collection"), ["object_id"], DOCUMENT_SCHEMA
    )
    collection.start_from(dataset.path(data_dir, "nested_docs"))
    existing_ids = collection.read().selectExpr("object_id", "true AS was_known")
    exports.merge_export(
        _read_export(spark, data_dir), collection, _create_quarantine_table(spark)
    )
    outcome = "if(line IS NULL, 'kept', if(was_known, 'replaced', 'inserted'))"
    merged = collection.read(seq_as="line").join(existing_ids, "object_id", "left")
    return merged.withColumn("outcome", expr(outcome)).drop("line", "was_known")


def diff_document_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the export against the collection and return element inserts, updates and deletes.

    A rewritten document usually changes few elements, and a child table needs only those.
    """
    return exports.diff_elements(
        _read_collection(spark, data_dir), _read_export(spark, data_dir)
    )


def sync_child_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export's element changes into the collection's child table and return the table.

    This keeps the relational copy up to date without a full reload.
    """
    documents = _read_collection(spark, data_dir)
    children = KeyedTable(spark, get_job_folder(spark, "children"), loading.ELEMENT_KEY)
    children.replace(loading.flat_rows(documents).drop("a", "b"))
    exports.sync_children(documents, _read_export(spark, data_dir), children)
    return children.read()


def infer_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field path in the export with its observed types and their frequencies.

    All lines are scanned, so even a field or type that occurs only once is detected.
    """
    return inference.profile_paths(_read_export(spark, data_dir), "line_text")


def flatten_inferred_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively flatten the export using a schema inferred from all of its lines.

    This makes a collection queryable from SQL without a declared schema.
    """
    return inference.flatten_inferred(
        _read_export(spark, data_dir), "line_text", keep=LINE_KEY
    )


def flatten_chosen_array(
    spark: SparkSession, data_dir: str, arrays: str = "c,tags"
) -> DataFrame:
    """Flatten each of the export's ``arrays`` into a table and return the unpivoted element values.

    Works on any array field without a declared schema. A field with mixed types becomes a
    variant column, so no value is lost.
    """
    lines, results = _read_export(spark, data_dir), []
    shape = inference.infer_shape(lines, "line_text")
    for array_field in arrays.split(","):
        target = Table(spark, new_run_folder_path(spark, "flat"))
        exports.flatten_array_field(lines, array_field, target, shape=shape)
        unpivoted = exports.unpivot_elements(target.read())
        results.append(unpivoted.select(lit(array_field).alias("array_column"), "*"))
    return reduce(DataFrame.union, results)
