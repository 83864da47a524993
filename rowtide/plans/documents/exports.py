"""Flatten, load and merge a collection's JSON Lines exports.

Export rows have ``file_name``, ``line_no`` and ``line_text``. File names sort in chronological order.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    expr,
    isnotnull,
    lit,
    pmod,
    struct,
    to_variant_object,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from rowtide.functions import json_values
from rowtide.operators.inference import (
    ELEMENT_NAME,
    InferredShape,
    explode_inferred,
    infer_shape,
)
from rowtide.operators.json_codec import decode_json
from rowtide.operators.merge import (
    UPSERT,
    as_actions,
    latest_per_key,
    changes_to_actions,
)
from rowtide.operators.nested import flatten_array
from rowtide.plans.documents.loading import ELEMENT_KEY, flatten_collection
from rowtide.schemas import DOCUMENT_FIELDS, FLAT_COLUMNS
from rowtide.sources.files import write_columnar
from rowtide.sources.lines import LINE_KEY, usable_lines
from rowtide.sources.tables import AppendTarget, Batch, KeyedTable
from rowtide.streaming.runner import run_batches


def _identity(value: Column) -> Column:
    return value


def _decode_documents(lines: DataFrame) -> DataFrame:
    """Decode JSON lines, adding a ``status`` and extracting the ``object_id`` where present."""
    decoded = decode_json(lines, {"_id": _identity, **DOCUMENT_FIELDS}, "line_text")
    object_id = json_values.string(json_values.get_field(col("_id"), "$oid"))
    return decoded.withColumn("object_id", object_id).drop("_id")


def _decode_versions(lines: DataFrame) -> DataFrame:
    """Decode JSON lines, marking otherwise valid documents without an ``object_id`` as ``no_id``."""
    status = expr("if(status = 'ok' AND object_id IS NULL, 'no_id', status)")
    return _decode_documents(lines).withColumn("status", status)


def _select_valid_versions(versions: DataFrame) -> DataFrame:
    return versions.filter("status = 'ok'").select(
        "object_id", *DOCUMENT_FIELDS, struct(*LINE_KEY).alias("line")
    )


def flatten_export(
    lines: DataFrame,
    path: str,
    quarantine: AppendTarget,
    format: str = "parquet",
    num_buckets: int = 8,
) -> DataFrame:
    """Flatten an export into a new columnar dataset without a shuffle and return the written rows.

    The output is partitioned by ``b_bucket``, which is ``b`` modulo ``num_buckets``.
    """
    with usable_lines(
        decode_json(lines, DOCUMENT_FIELDS, "line_text"), quarantine
    ) as documents:
        flat_df = flatten_array(documents, "c").select(*LINE_KEY, *FLAT_COLUMNS)
        bucketed = flat_df.withColumn("b_bucket", pmod("b", lit(num_buckets)))
        return write_columnar(bucketed, path, format, ["b_bucket"]).drop("b_bucket")


def flatten_array_field(
    lines: DataFrame,
    array_field: str,
    target: AppendTarget,
    batch: Batch | None = None,
    shape: InferredShape | None = None,
) -> None:
    """Append one row per element of ``array_field``, inferring the schema from all lines by default."""
    shape = shape or infer_shape(lines, "line_text")
    target.append(
        explode_inferred(lines, "line_text", array_field, LINE_KEY, shape), batch
    )


def unpivot_elements(flat_df: DataFrame) -> DataFrame:
    """Unpivot the element columns from ``flatten_array_field`` into ``column_name`` and ``value``.

    Strings, integers and booleans are cast to string, and other types become null. An element with
    no values produces a single row with both columns null.
    """
    cells = [
        struct(lit(field.metadata[ELEMENT_NAME]), _as_variant(field).alias("json"))
        for field in flat_df.schema
        if ELEMENT_NAME in field.metadata
    ]
    cell_array = array(*cells).cast("array<struct<name string, json variant>>")
    cell = explode_outer(F.filter(cell_array, lambda x: isnotnull(x["json"]))).alias(
        "cell"
    )
    decoders = (json_values.string, json_values.integer, json_values.boolean)
    value = coalesce(*[decode(col("cell.json")).cast("string") for decode in decoders])
    return flat_df.select(*LINE_KEY, "element_no", cell).select(
        *LINE_KEY,
        "element_no",
        col("cell.name").alias("column_name"),
        value.alias("value")
    )


def _as_variant(field: StructField) -> Column:
    is_nested = isinstance(field.dataType, (ArrayType, StructType))
    return (
        to_variant_object(field.name) if is_nested else col(field.name).cast("variant")
    )


def load_exports(
    lines: DataFrame,
    target: AppendTarget,
    rejects: AppendTarget,
    quarantine: AppendTarget,
    checkpoint: str,
    interval: timedelta | None = None,
) -> None:
    """Stream export lines into the flat table, appending each row exactly once.

    Invalid lines go to ``quarantine``, and rows that exceed the table's column limits go to ``rejects``.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with usable_lines(batch_df, quarantine, batch) as documents:
            flatten_collection(documents, target, rejects, batch)

    run_batches(_decode_documents(lines), process_batch, checkpoint, interval)


def merge_export(
    lines: DataFrame, collection: KeyedTable, quarantine: AppendTarget
) -> None:
    """Upsert the latest version of each exported document into a collection."""
    with usable_lines(_decode_versions(lines), quarantine) as versions:
        collection.merge(
            as_actions(_select_valid_versions(versions), UPSERT, col("line")).drop(
                "line"
            )
        )


def diff_elements(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the changes an export makes to a child table keyed by document and array position.

    Documents are joined before their arrays are exploded, so element rows are never shuffled.
    """
    exported = _select_valid_versions(_decode_versions(lines)).selectExpr(
        "object_id", "c AS new", "line"
    )
    document_pairs = latest_per_key(exported, ["object_id"], "line").join(
        documents.selectExpr("object_id", "c AS old"), "object_id", "left"
    )
    element_pairs = document_pairs.selectExpr(
        "object_id", "coalesce(old, array()) AS old", "coalesce(new, array()) AS new"
    ).selectExpr(
        "object_id",
        "size(old) AS old_size",
        "size(new) AS new_size",
        "posexplode(arrays_zip(old, new)) AS (at, pair)",
    )
    return element_pairs.selectExpr(
        "object_id",
        "at + 1 AS element_no",
        """CASE WHEN at >= old_size THEN 'c' WHEN at >= new_size THEN 'd'
                WHEN (pair.old.c1, pair.old.c2) <> (pair.new.c1, pair.new.c2) THEN 'u' END AS op""",
        "pair.old.c1 AS before_c1",
        "pair.old.c2 AS before_c2",
        "pair.new.c1 AS after_c1",
        "pair.new.c2 AS after_c2",
    ).filter("op IS NOT NULL")


def sync_children(
    documents: DataFrame, lines: DataFrame, child_table: KeyedTable
) -> None:
    """Sync the child table of ``documents`` with an export, writing only the changed elements."""
    changes = diff_elements(documents, lines).selectExpr(
        *ELEMENT_KEY, "op", "after_c1 AS c_c1", "after_c2 AS c_c2"
    )
    sequenced_changes = changes.withColumn("load_no", lit(child_table.latest().number))
    child_table.merge(changes_to_actions(sequenced_changes, ELEMENT_KEY, "load_no"))
