from rowtide.operators.nested import flatten_array, flatten_struct, nest_rows
from rowtide.schemas import DOCUMENT_BODY_SCHEMA, FLAT_COLUMNS, FLAT_ROW_SCHEMA
from tests.helpers import to_multiset, make_df


def test_flatten_array_emits_one_row_per_element_and_drops_empty_arrays(spark):
    element = {"c1": "x", "c2": 5}
    documents_df = make_df(
        spark,
        [(1, 2, [element, None, element]), (3, 4, []), (5, 6, None)],
        DOCUMENT_BODY_SCHEMA,
    )
    assert to_multiset(
        flatten_array(documents_df, "c", "no"), "no", *FLAT_COLUMNS
    ) == to_multiset([(1, 1, 2, "x", 5), (2, 1, 2, None, None), (3, 1, 2, "x", 5)])


def test_flatten_struct_uses_separator_in_column_names(spark):
    df = make_df(spark, [(1, {"x": 2, "y": 3})], "id int, s struct<x int, y int>")
    assert flatten_struct(df, "s", "__").first().asDict() == {
        "id": 1,
        "s__x": 2,
        "s__y": 3,
    }


def test_nest_rows_sorts_by_code_point_with_nulls_first_and_keeps_duplicates(spark):
    elements = [
        (None, None),
        (None, 1),
        ("B", 2),
        ("a", 1),
        ("a", 1),
        ("￮", 0),
        ("😀", 0),
    ]
    rows = [(None, 1, *element) for element in reversed(elements)] + [(1, 1, "z", 0)]
    documents_df = nest_rows(make_df(spark, rows, FLAT_ROW_SCHEMA), ["a", "b"], "c")
    assert documents_df.filter("a IS NULL").first().c == elements
    assert to_multiset(flatten_array(documents_df, "c")) == to_multiset(rows)
