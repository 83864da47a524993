"""Filter and transform the database's row-based change log (binlog).

A log row has a unique ``log_pos``, the table name, an ``op``, the row's ``id``, its ``old_id`` if
the key changed, and the images ``before_row`` and ``after_row``. Rows may be delivered twice.
An insert or update with an after image upserts its id and, if the key changed, deletes the old id.
A delete removes its id. Any other row is a no-op.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from rowtide.operators.merge import changes_to_actions
from rowtide.schemas import AD_KEY, AD_VALUE_COLUMNS

ADS_TABLE = ("market", "ads")

HAS_EFFECT = "op = 'd' OR (op IN ('c', 'u') AND after_row IS NOT NULL)"


def filter_by_table(log: DataFrame, table: tuple[str, str] = ADS_TABLE) -> DataFrame:
    """Filter the log to one database and table. Names are case-sensitive."""
    return log.filter((col("db_name") == table[0]) & (col("table_name") == table[1]))


def to_changes(
    log: DataFrame,
    value_columns: Sequence[str] = AD_VALUE_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert log rows to changes with ``value_columns`` from the after image, dropping no-ops."""
    return log.filter(HAS_EFFECT).selectExpr(
        "if(op = 'c' AND old_id <> id, 'u', op) AS op",
        "id",
        "if(op = 'd', id, old_id) AS before_id",
        *[f"after_row.`{name}`" for name in value_columns],
        "log_pos",
        *keep,
    )


def to_actions(
    log: DataFrame,
    value_columns: Sequence[str] = AD_VALUE_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert log rows to upsert and delete actions, sequenced by ``log_pos``."""
    return changes_to_actions(to_changes(log, value_columns, keep), AD_KEY, "log_pos")


def to_key_transitions(log: DataFrame) -> DataFrame:
    """Explode each log row into one row per affected ``id``.

    ``found`` and ``left_behind`` are that id's before and after images. A key change affects two
    ids: the row for the old id has ``starts`` set and a null after image.
    """
    affected_id_expr = (
        "explode(if(old_id <> id, array(old_id, id), array(id))) AS visited"
    )
    return log.selectExpr("*", affected_id_expr).selectExpr(
        "log_pos",
        "txn_id",
        "db_name",
        "table_name",
        "visited AS id",
        "visited = coalesce(old_id, id) AS starts",
        "if(visited = coalesce(old_id, id), before_row, NULL) AS found",
        "if(visited = id, after_row, NULL) AS left_behind",
    )


def to_envelopes(log: DataFrame) -> DataFrame:
    """Add ``before`` and ``after`` columns holding the logged row images with their keys."""
    return log.selectExpr(
        "*",
        "if(before_row IS NULL, NULL, struct(coalesce(old_id, id) AS id, before_row.*)) AS before",
        "if(after_row IS NULL, NULL, struct(id, after_row.*)) AS after",
    )


def make_self_contained(log: DataFrame) -> DataFrame:
    """Normalize the log so that each envelope fully describes its change.

    Consumers read the key to delete from the before image of a ``d`` or ``u``. A delete or key
    change without that image therefore gets one with null fields, and an insert that changes a key
    becomes an update.
    """
    image_schema = log.schema["before_row"].dataType
    empty_image = struct(
        *[lit(None).cast(field.dataType).alias(field.name) for field in image_schema]
    )
    deletes_key = expr("op = 'd' OR old_id <> id")
    return log.filter(HAS_EFFECT).withColumns(
        {
            "op": expr("if(op = 'c' AND old_id <> id, 'u', op)"),
            "old_id": expr("if(op = 'd', NULL, old_id)"),
            "before_row": coalesce("before_row", when(deletes_key, empty_image)),
        }
    )
