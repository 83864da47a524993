"""Merge CDC changes into keyed tables.

A *change* is a row image with an ``op`` (``c``, ``u``, ``d`` or ``r``), a sequence value and,
optionally, the previous key in ``before_<key>`` columns. Changes are converted to single-key
*actions*, which are compacted to one per key. Compaction is associative and commutative, so it
supports partial aggregation before the shuffle and is independent of batch boundaries.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    struct,
    when,
)

# An update overwrites a row only if it exists.
UPSERT = "upsert"
UPDATE = "update"
DELETE = "delete"

# Action metadata: the action type, the sequence value of its row image, and the sequence value of
# the upsert or delete that determined whether the row exists. Null sequence values sort first.
ACTION = "_action"
SEQ = "_seq"
DECIDED = "_decided"
METADATA_COLUMNS = (ACTION, SEQ, DECIDED)


class Mode(StrEnum):
    """How a consumer applies changes.

    ``mirror`` keeps the replica in sync with its source. ``literal`` uses only the after image,
    like a consumer that runs one SQL statement per message: updates never insert, and snapshot
    rows, key changes and deletes without an after image are ignored.
    """

    MIRROR = "mirror"
    LITERAL = "literal"


def _value_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [
        name for name in df.columns if name not in keys and name not in METADATA_COLUMNS
    ]


def as_actions(df: DataFrame, action: str | Column, seq: Column) -> DataFrame:
    """Add action metadata columns. ``action`` is a constant action type or a column of types."""
    actions_df = df.withColumns({ACTION: lit(action), SEQ: seq})
    return actions_df.withColumn(
        DECIDED, F.expr(f"if({ACTION} <> '{UPDATE}', {SEQ}, NULL)")
    )


def changes_to_actions(
    changes_df: DataFrame, keys: Sequence[str], seq_col: str, mode: Mode = Mode.MIRROR
) -> DataFrame:
    """Convert changes to actions. In mirror mode, a key change emits a delete and an upsert."""
    before_keys = [f"before_{key}" for key in keys]
    value_cols = [
        name
        for name in changes_df.columns
        if name not in {*keys, *before_keys, "op", seq_col}
    ]
    if Mode(mode) is Mode.LITERAL:
        action = F.expr(
            f"decode(op, 'c', '{UPSERT}', 'u', '{UPDATE}', 'd', '{DELETE}')"
        )
        actions_df = as_actions(
            changes_df.filter("op IN ('c', 'u', 'd')"), action, col(seq_col)
        )
        return actions_df.select(*keys, *value_cols, *METADATA_COLUMNS)

    before_keys = before_keys if set(before_keys) <= set(changes_df.columns) else keys
    new_key = struct(*keys)
    old_key = when(
        F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in before_keys)),
        struct(*[col(name).alias(key) for name, key in zip(before_keys, keys)]),
    ).otherwise(new_key)
    upsert = struct(new_key.alias("key"), lit(UPSERT).alias("action"))
    delete = struct(old_key.alias("key"), lit(DELETE).alias("action"))
    row_actions = (
        when(F.expr("op = 'd'"), array(delete))
        .when(F.expr("op = 'u'") & (old_key != new_key), array(delete, upsert))
        .when(F.expr("op IN ('c', 'r', 'u')"), array(upsert))
    )
    exploded_df = changes_df.withColumn("_step", explode(row_actions))
    actions_df = as_actions(exploded_df, col("_step.action"), col(seq_col))
    return actions_df.select("_step.key.*", *value_cols, *METADATA_COLUMNS)


def compact_actions(
    actions_df: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compact actions to one per key, also computing any aggregates in ``extra_aggs``.

    The row image comes from the latest action. The latest upsert or delete determines whether the
    row exists, so an update after a delete doesn't restore the row.
    """
    latest = max_by(struct(*_value_columns(actions_df, keys), SEQ), struct(SEQ))
    decision = F.expr(
        f"max(struct({DECIDED}, {ACTION})) FILTER (WHERE {ACTION} <> '{UPDATE}')"
    )
    aggs = {"_last": latest, "_decision": decision, **extra_aggs}
    compacted_df = actions_df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    action = coalesce(f"_decision.{ACTION}", lit(UPDATE)).alias(ACTION)
    return compacted_df.select(
        *keys, "_last.*", action, f"_decision.{DECIDED}", *extra_aggs
    )


def apply_actions(
    target_df: DataFrame, actions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge actions into the target, treating target rows without action metadata as upserts.

    Columns that exist only in the target keep their values until the row is deleted.
    """
    target_only_cols = [
        name
        for name in _value_columns(target_df, keys)
        if name not in actions_df.columns
    ]
    combined_df = target_df.unionByName(actions_df, allowMissingColumns=True).fillna(
        {ACTION: UPSERT}
    )
    if not target_only_cols:
        return compact_actions(combined_df, keys)
    has_target_values = F.expr(
        " OR ".join(f"`{name}` IS NOT NULL" for name in target_only_cols)
    )
    target_values = max_by(
        struct(struct(SEQ).alias("_since"), *target_only_cols),
        when(has_target_values, True),
    )
    last_delete_seq = F.expr(f"max(struct({SEQ})) FILTER (WHERE {ACTION} = '{DELETE}')")
    should_retain = F.expr("_deleted IS NULL OR _deleted < _held._since")
    retained_cols = {
        name: when(should_retain, col("_held")[name]) for name in target_only_cols
    }
    compacted_df = compact_actions(
        combined_df, keys, _held=target_values, _deleted=last_delete_seq
    )
    return compacted_df.withColumns(retained_cols).drop("_held", "_deleted")


def live_rows(compacted_df: DataFrame) -> DataFrame:
    """Return the rows that exist after compaction, without the metadata columns."""
    if ACTION not in compacted_df.columns:
        return compacted_df
    return compacted_df.filter(f"{ACTION} IS NULL OR {ACTION} = '{UPSERT}'").drop(
        *METADATA_COLUMNS
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], seq_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``seq_col``."""
    latest = max_by(struct(*_value_columns(df, keys)), struct(seq_col))
    return df.groupBy(*keys).agg(latest.alias("_row")).select(*keys, "_row.*")


def cdc_upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    seq_col: str | None = None,
) -> DataFrame:
    """Upsert source rows into the target. Without ``seq_col``, source keys must be unique."""
    latest_df = latest_per_key(source_df, keys, seq_col) if seq_col else source_df
    return cdc_delete(target_df, latest_df, keys).unionByName(
        latest_df.select(*target_df.columns)
    )


def cdc_update(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str], seq_col: str
) -> DataFrame:
    """Overwrite matched rows with the latest source row, including nulls. Ignore unmatched keys."""
    image = struct(*_value_columns(target_df, keys))
    updates_df = latest_per_key(source_df, keys, seq_col).select(
        *keys, image.alias("_new")
    )
    return (
        target_df.join(updates_df, list(keys), "left")
        .select(*keys, coalesce("_new", image).alias("_row"))
        .select(*keys, "_row.*")
        .select(*target_df.columns)
    )


def cdc_delete(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete target rows whose keys appear in ``source_df``."""
    delete_keys_df = source_df.select(*keys).distinct()
    return target_df.join(delete_keys_df, list(keys), "left_anti").select(
        *target_df.columns
    )


def cdc_apply(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    seq_col: str,
    mode: Mode = Mode.MIRROR,
) -> DataFrame:
    """Apply mixed changes to the target in ``seq_col`` order, with one aggregation and one join."""
    image = struct(*_value_columns(target_df, keys))
    compacted_df = compact_actions(
        changes_to_actions(changes_df, keys, seq_col, mode), keys
    )
    merged_row = F.expr(f"""CASE WHEN {ACTION} IS NULL THEN _old
                 WHEN {ACTION} = '{UPSERT}' THEN _new
                 WHEN {ACTION} = '{UPDATE}' AND _old IS NOT NULL THEN _new END""")
    return (
        target_df.select(*keys, image.alias("_old"))
        .join(
            compacted_df.select(*keys, ACTION, image.alias("_new")), list(keys), "full"
        )
        .withColumn("_row", merged_row)
        .filter("_row IS NOT NULL")
        .select(*keys, "_row.*")
        .select(*target_df.columns)
    )


def compare_tables(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff two tables, returning ``op``, ``before`` and ``after`` for every key in either one.

    The op is ``c`` for an inserted key, ``d`` for a deleted key, ``u`` if any value differs and
    null if the row is unchanged. Value comparison is null-safe.
    """
    image = struct(*_value_columns(old_df, keys))
    op = """CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd'
                 WHEN before <> after THEN 'u' END"""
    return (
        old_df.select(*keys, image.alias("before"))
        .join(new_df.select(*keys, image.alias("after")), list(keys), "full")
        .select(*keys, F.expr(op).alias("op"), "before", "after")
    )
