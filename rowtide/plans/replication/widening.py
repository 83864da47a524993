"""CDC replication with schema evolution for sources that add columns."""

from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    col,
    explode,
    isnotnull,
    map_filter,
    struct,
    transform_values,
)

from rowtide.functions import json_values
from rowtide.operators.columns import compute_once, unique_column_name
from rowtide.operators.envelopes import payload
from rowtide.operators.merge import METADATA_COLUMNS, SEQ, changes_to_actions
from rowtide.plans.replication.consumer import ChangeConsumer
from rowtide.sources.tables import Batch, KeyedTable

_PARSERS_BY_TYPE = {
    "boolean": json_values.boolean,
    "bigint": json_values.integer,
    "double": json_values.exact_number,
    "string": json_values.any_text,
}


def _infer_compatible_types(changes: DataFrame) -> dict[str, list[str]]:
    """Map each undeclared field to the types compatible with all its values, narrowest first."""
    value = col("value")
    # Safe to collect: one row per field, so the result is no larger than the replica's schema.
    field_rows = (
        changes.filter("op <> 'd'")
        .select(explode("after"))
        .filter(~json_values.is_absent(value))
        .groupBy("key")
        .agg(
            *[
                bool_and(isnotnull(parser(value)))
                for parser in _PARSERS_BY_TYPE.values()
            ]
        )
        .orderBy("key")
        .collect()
    )
    return {
        name: list(compress(_PARSERS_BY_TYPE, type_mask))
        for name, *type_mask in field_rows
    }


class WideningConsumer(ChangeConsumer):
    """Change consumer that adds a replica column for each new field in the after images.

    A column is added on the field's first non-null value and is null in previously written rows.
    Its type is widened when later values require it: from ``bigint`` to ``double`` if no precision
    is lost, and otherwise to ``string``. Added columns are recorded in each commit's metadata.
    """

    target: KeyedTable

    def _change_columns(self) -> list[Column]:
        after = payload("after", as_type=json_values.OBJECT_MAP_TYPE)
        undeclared_fields = map_filter(after, lambda name, _: ~name.isin(*self.fields))
        return [*super()._change_columns(), undeclared_fields.alias("after")]

    def _merge(self, changes: DataFrame, batch: Batch) -> None:
        added_columns = dict(self.target.latest().notes.get("added_columns", {}))
        used_names = [
            *changes.columns,
            *METADATA_COLUMNS,
            *(column for column, _ in added_columns.values()),
        ]
        for name, types in _infer_compatible_types(changes).items():
            column, previous_types = added_columns.get(name) or (
                unique_column_name(name, used_names),
                types,
            )
            added_columns[name] = column, [
                dtype for dtype in types if dtype in previous_types
            ]
            used_names.append(column)

        def parse_fields_as(column_type: str) -> Column:
            return transform_values(
                "after", lambda _, value: _PARSERS_BY_TYPE[column_type](value)
            )

        # Fields of the same type share one parser, so each new column adds little to the query plan.
        parsed_by_type = struct(
            *[parse_fields_as(dtype).alias(dtype) for dtype in _PARSERS_BY_TYPE]
        )
        typed_df = compute_once(changes, "after", parsed_by_type)
        after = col("after")
        column_exprs = {
            column: after[types[0]][name]
            for name, (column, types) in added_columns.items()
        }
        evolved_df = typed_df.withColumns(column_exprs).drop("after")
        actions = changes_to_actions(evolved_df, self.target.keys, SEQ, self.mode)
        self.target.merge(actions, batch, notes={"added_columns": added_columns})
