"""Schema inference and flattening for schemaless JSON documents."""

import itertools
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode_outer,
    expr,
    flatten,
    isnull,
    lit,
    map_entries,
    named_struct,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    when,
)

from rowtide.functions import json_values
from rowtide.functions.json_values import Reader
from rowtide.operators.columns import compute_once, unique_column_name
from rowtide.operators.json_codec import parse_json

# Column metadata key for the original name of a column derived from an array element.
ELEMENT_NAME = "element_name"
MAX_COMPILED_VALUES = 500

# A "wide" number cannot be represented exactly as either a bigint or a double.
SCALAR_READERS = {
    "string": json_values.string,
    "boolean": json_values.boolean,
    "integer": json_values.integer,
    "fraction": json_values.number,
    "wide": json_values.any_text,
}

# Regexes for any JSON token and for common literals, each literal mapped to its placeholder.
_ANY_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[\w.+-]++|[^"\w.+-]++'
_VALUE_PLACEHOLDERS = {
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})++"': '""',
    r"-?[1-9]\d{0,17}+": "0",
    r"-?(?:0|[1-9]\d{0,8}+)\.\d{0,5}[1-9]": "0.5",
}


def _normalize_json_values(text: Column) -> Column:
    """Replace JSON values with placeholders, preserving field names, types and syntax errors."""
    for pattern, placeholder in _VALUE_PLACEHOLDERS.items():
        value = rf"{pattern}(?=\s*+[,\]}}])"
        prefix_and_value = rf"\G((?:(?!{value})(?:{_ANY_TOKEN}))*+){value}"
        text = regexp_replace(text, prefix_and_value, rf"$1\{placeholder}")
    return text


def _storage_kind(value: Column) -> Column:
    """Return a value's JSON type, distinguishing ``wide`` numbers from other fractions."""
    is_wide = isnull(json_values.integer(value)) & isnull(
        json_values.exact_number(value)
    )
    is_scalar = ~json_values.is_object(value) & ~json_values.is_array(value)
    wide_case = when(is_scalar & json_values.is_number(value) & is_wide, "wide")
    return wide_case.otherwise(json_values.kind(value))


def _list_typed_paths(
    document: Column, max_depth: Column, spell: Reader, kind: Reader
) -> Column:
    """List ``<type> <path>`` for every value in a document, using breadth-first traversal."""

    def make_node(path: Column, value: Column) -> Column:
        return named_struct(lit("path"), path, lit("value"), value)

    def get_field_nodes(prefix: Column, value: Column) -> Column:
        return transform(
            map_entries(json_values.object_as_map(value)),
            lambda entry: make_node(
                concat(prefix, spell(entry["key"])), entry["value"]
            ),
        )

    def get_children(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        items = transform(
            json_values.elements(value),
            lambda item: make_node(concat(path, lit("[]")), item),
        )
        return coalesce(
            items, get_field_nodes(concat(path, lit(".")), value), F.array()
        )

    def format_label(node: Column) -> Column:
        return concat_ws(" ", kind(node["value"]), node["path"])

    def make_state(level: Column, seen: Column) -> Column:
        return struct(level.alias("level"), seen.alias("seen"))

    def visit_level(acc: Column, _: Column) -> Column:
        level = acc["level"]
        seen = concat(acc["seen"], transform(level, format_label))
        next_state = make_state(flatten(transform(level, get_children)), seen)
        return when(size(level) > 0, next_state).otherwise(acc)

    initial_state = make_state(
        get_field_nodes(lit(""), document), F.array().cast("array<string>")
    )
    return aggregate(sequence(lit(1), max_depth), initial_state, visit_level)["seen"]


def profile_paths(
    df: DataFrame,
    column: str,
    spell: Reader = lambda name: name,
    kind: Reader = json_values.kind,
) -> DataFrame:
    """Count ``occurrences`` and ``documents`` for each ``path`` and ``json_type``.

    Paths look like ``c[].c1``, with field names encoded by ``spell``. Rows that aren't JSON objects
    are skipped. Most documents differ only in their values, so they are normalized and grouped by
    structure first, and each distinct structure is parsed and fully traversed only once.
    """
    structures_df = df.groupBy(
        _normalize_json_values(col(column)).alias("outline")
    ).count()
    objects_df = parse_json(structures_df, "outline", "_json").filter(
        json_values.is_object(col("_json"))
    )
    max_depth = regexp_count("outline", lit(r"[\[{]"))
    paths_df = compute_once(
        objects_df, "seen", _list_typed_paths(col("_json"), max_depth, spell, kind)
    )
    occurrences_df = paths_df.selectExpr(
        "count",
        "size(seen) AS all_seen",
        "posexplode(concat(seen, array_distinct(seen))) AS (at, label)",
    )
    counts_df = occurrences_df.groupBy("label").agg(
        expr("sum(count) FILTER (WHERE at < all_seen) AS occurrences"),
        expr("sum(count) FILTER (WHERE at >= all_seen) AS documents"),
    )
    return counts_df.selectExpr(
        "substr(label, instr(label, ' ') + 1) AS path",
        "substring_index(label, ' ', 1) AS json_type",
        "occurrences",
        "documents",
    )


@dataclass
class InferredShape:
    """Inferred schema at one JSON path: observed scalar types, object fields and array items."""

    scalars: Counter[str] = field(default_factory=Counter)
    fields: dict[str, "InferredShape"] = field(default_factory=dict)
    items: "InferredShape | None" = None
    # Container types (object, array) observed at this path, including empty ones.
    containers: set[str] = field(default_factory=set)

    def absorb(self, other: "InferredShape") -> None:
        """Recursively merge another shape's scalar counts, fields and items into this one."""
        self.scalars += other.scalars
        for name, field_shape in other.fields.items():
            self.fields.setdefault(name, InferredShape()).absorb(field_shape)
        if other.items:
            self.items = self.items or InferredShape()
            self.items.absorb(other.items)

    def lossless(self) -> json_values.Shape:
        """Return a lossless read schema: the only observed type, falling back to variant."""
        types = {*self.scalars, *self.containers}
        safe_names = {
            name.lower() for name in self.fields if re.fullmatch(r"[\w$]+", name)
        }
        if types == {"object"} and 0 < len(self.fields) == len(safe_names):
            return {
                name: field_shape.lossless()
                for name, field_shape in self.fields.items()
            }
        if types == {"array"} and self.items:
            return [self.items.lossless()]
        if len(types) == 1 and types <= SCALAR_READERS.keys() - {"wide"}:
            return SCALAR_READERS[types.pop()]
        return lambda value: when(~json_values.is_absent(value), value)


def infer_shape(df: DataFrame, column: str) -> InferredShape:
    """Infer the schema of a JSON string column, with the most frequent fields first."""
    profile_df = profile_paths(df, column, spell=F.hex, kind=_storage_kind)
    # There is one row per path and type, so the collected result is bounded by the schema size.
    path_stats = profile_df.orderBy(desc("documents"), "path", "json_type").collect()
    root = InferredShape()
    for path, json_type, occurrences, _ in path_stats:
        node = root
        for segment in path.split("."):
            name = bytes.fromhex(segment.rstrip("[]")).decode()
            node = node.fields.setdefault(name, InferredShape())
            for _ in range(segment.count("[]")):
                node.items = node.items or InferredShape()
                node = node.items
        if json_type in SCALAR_READERS:
            node.scalars[json_type] += occurrences
        elif json_type != "null":
            node.containers.add(json_type)
    return root


def explode_inferred(
    df: DataFrame,
    column: str,
    array_field: str,
    keep: Sequence[str],
    shape: InferredShape,
) -> DataFrame:
    """Explode ``array_field`` to one row per element, skipping documents where it isn't an array.

    Each row has ``keep``, ``element_no`` and the document's other fields. Object elements expand to
    ``<array_field>_<field>`` columns and other elements go in ``<array_field>``. Deeper values stay
    nested. Column names are sanitized and made unique; element columns store their original name
    under the ``ELEMENT_NAME`` metadata key.
    """
    item_shape = shape.fields.get(array_field, InferredShape()).items or InferredShape()
    document = col("_json")
    element = col("_element")
    parent_fields = [
        (name, json_values.get_field(document, name), field_shape)
        for name, field_shape in shape.fields.items()
        if name != array_field
    ]
    element_fields = [
        (f"{array_field}_{name}", json_values.get_field(element, name), field_shape)
        for name, field_shape in item_shape.fields.items()
    ]
    if item_shape.scalars or "array" in item_shape.containers:
        non_object_shape = replace(
            item_shape, fields={}, containers=item_shape.containers - {"object"}
        )
        element_fields.append(
            (
                array_field,
                when(~json_values.is_object(element), element),
                non_object_shape,
            )
        )

    names, columns = [*keep, "element_no"], []
    for index, (name, value, field_shape) in enumerate(parent_fields + element_fields):
        names.append(unique_column_name(name, names))
        metadata = {ELEMENT_NAME: name} if index >= len(parent_fields) else {}
        columns.append(
            json_values.read(value, field_shape.lossless()).alias(
                names[-1], metadata=metadata
            )
        )
    elements = posexplode(
        json_values.elements(json_values.get_field(document, array_field))
    )
    parsed_df = parse_json(df, column, "_json")
    exploded_df = parsed_df.select(*keep, document, elements.alias("_at", "_element"))
    return exploded_df.select(*keep, (col("_at") + 1).alias("element_no"), *columns)


_PathNode = tuple[tuple[str, ...], Column, InferredShape]


def _scalars_and_arrays(place: _PathNode) -> Iterator[_PathNode]:
    """Yield a node and its descendants, without descending into arrays."""
    path, value, shape = place
    yield place
    if not shape.items:
        for name, field_shape in shape.fields.items():
            yield from _scalars_and_arrays(
                ((*path, name), json_values.get_field(value, name), field_shape)
            )


def flatten_inferred(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """Flatten JSON objects of unknown schema to typed columns, retaining the ``keep`` columns.

    Nested names are joined by underscores. If a path has several scalar types, the most frequent
    uses the base name and the others get a suffix, as in ``a_string``. Numbers that fit neither a
    bigint nor a double are kept as strings, and a field with no values becomes an all-null column.
    Arrays are exploded, with the position in ``<name>_no`` (``<name>_no_2`` for a nested array).
    A non-array value at an array path is treated as a single-element array. Arrays at the same
    depth are zipped to avoid a Cartesian product. Every document produces at least one row.
    """
    names = list(keep)

    def reserve_name(*path: str) -> str:
        names.append(
            unique_column_name("_".join(path), [*names, "_found", "_typed", "_items"])
        )
        return names[-1]

    flat_df = parse_json(df, column, "_json").filter(
        json_values.is_object(col("_json"))
    )
    level: list[_PathNode] = [((), col("_json"), infer_shape(df, column))]
    while level:
        columns = [col(name) for name in names]
        arrays: list[_PathNode] = []
        nodes = list(itertools.chain(*map(_scalars_and_arrays, level)))
        flat_df = compute_once(
            flat_df, "_found", _build_large_array([value for _, value, _ in nodes])
        )
        # Paths of the same type share one reader expression to keep the query plan small.
        indexes_by_type: dict[str, list[int]] = {}
        for index, (path, _, shape) in enumerate(nodes):
            if shape.items:
                shape.items.absorb(InferredShape(shape.scalars, shape.fields))
                arrays.append(
                    (path, _enumerate_elements(col("_found")[index]), shape.items)
                )
                continue
            if path and not shape.scalars and not shape.fields:
                columns.append(lit(None).cast("string").alias(reserve_name(*path)))
            for rank, (json_type, _) in enumerate(shape.scalars.most_common()):
                name = reserve_name(*path, json_type) if rank else reserve_name(*path)
                indexes = indexes_by_type.setdefault(json_type, [])
                columns.append(
                    expr(f"_typed.`{json_type}`[{len(indexes)}] AS `{name}`")
                )
                indexes.append(index)
        flat_df = compute_once(
            flat_df,
            "_typed",
            struct(*itertools.starmap(_read_scalars, indexes_by_type.items())),
        )
        level = []
        if arrays:
            zipped = arrays_zip(*[items for _, items, _ in arrays])
            columns.append(explode_outer(zipped).alias("_items"))
        flat_df = flat_df.select(*columns)
        for index, (path, _, shape) in enumerate(arrays):
            item = col("_items")[str(index)]
            flat_df = flat_df.withColumn(reserve_name(*path, "no"), item["no"])
            level.append((path, item["value"], shape))
    return flat_df


def _build_large_array(values: list[Column]) -> Column:
    """Build an array column, bypassing code generation when it has many elements.

    Spark compiles an array into one method, which takes gigabytes of memory for thousands of
    values. The input of a higher-order function isn't compiled, hence the identity ``transform``.
    """
    array = F.array(*values)
    return (
        array
        if len(values) <= MAX_COMPILED_VALUES
        else transform(array, lambda value: value)
    )


def _read_scalars(json_type: str, indexes: list[int]) -> Column:
    """Read the ``_found`` values at ``indexes`` as ``json_type``. Other types become null."""

    def read_scalar(index: Column) -> Column:
        value = col("_found")[index]
        return when(_storage_kind(value) == json_type, SCALAR_READERS[json_type](value))

    return transform(expr(f"array({', '.join(map(str, indexes))})"), read_scalar).alias(
        json_type
    )


def _enumerate_elements(value: Column) -> Column:
    wrapped = when(json_values.is_absent(value), F.array()).otherwise(F.array(value))
    return transform(
        coalesce(json_values.elements(value), wrapped),
        lambda item, index: struct((index + 1).alias("no"), item.alias("value")),
    )
