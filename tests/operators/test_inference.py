import json
import random
from collections import Counter

from rowtide.operators import inference
from tests.helpers import to_multiset, make_df

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}

# Keys and string values that resemble JSON syntax must not break structure inference.
TEXTS = ["a", "A", "", "1", "a.b", '":1,"', "\\", ":5}", "ş\n", '","']
SCALARS = [*TEXTS, None, True, 0, -7, 2**70, 3.0, -0.25, 1e30, 1e-30]


def random_object(rng, depth):
    return {
        name: random_value(rng, depth) for name in rng.sample(TEXTS, rng.randrange(4))
    }


def random_value(rng, depth):
    if not depth or rng.random() < 0.5:
        return rng.choice(SCALARS)
    items = [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return rng.choice([items, random_object(rng, depth - 1)])


def walk_json_paths(value, path=None):
    if path is not None:
        type_name = JSON_TYPE_NAMES.get(type(value))
        yield path, type_name or (
            "fraction" if value % 1 or value > 2**63 else "integer"
        )
    if isinstance(value, dict):
        for name, child in value.items():
            yield from walk_json_paths(
                child, name if path is None else f"{path}.{name}"
            )
    elif isinstance(value, list):
        for item in value:
            yield from walk_json_paths(item, f"{path}[]")


def make_lines_df(spark, texts):
    return make_df(spark, enumerate(texts), "line int, text string")


def collect_flattened_rows(spark, *documents):
    flat_df = inference.flatten_inferred(
        make_lines_df(spark, map(json.dumps, documents)), "text", ["line"]
    )
    sparse_rows = [
        {k: v for k, v in row.asDict().items() if v is not None}
        for row in flat_df.collect()
    ]
    return sorted(sparse_rows, key=lambda row: row["line"])


def test_profile_paths_matches_recursive_traversal(spark):
    rng = random.Random(5)
    documents = [random_object(rng, depth=4) for _ in range(2000)]
    paths_per_doc = [list(walk_json_paths(document)) for document in documents]
    occurrences = Counter(typed_path for paths in paths_per_doc for typed_path in paths)
    doc_counts = Counter(
        typed_path for paths in paths_per_doc for typed_path in set(paths)
    )
    profile_df = inference.profile_paths(
        make_lines_df(spark, map(json.dumps, documents)), "text"
    )
    assert to_multiset(profile_df) == to_multiset(
        (*typed_path, n, doc_counts[typed_path])
        for typed_path, n in occurrences.items()
    )


def test_profile_paths_skips_malformed_json(spark):
    # Synthetic lines that are deliberately malformed.
    malformed_lines = [
        '{"a": 01}',
        '{"a": 1.}',
        '{"a": "\\x"}',
        '{"a": "\t"}',
        '{"a": 1 2}',
        '{"a": "',
    ]
    assert inference.profile_paths(
        make_lines_df(spark, [*malformed_lines, "[1]"]), "text"
    ).isEmpty()


def test_profile_paths_handles_large_and_deeply_nested_documents(spark):
    deep_json = '{"a":' * 40 + "1" + "}" * 40
    large_json = json.dumps({"text": 'x"' * 200_000, "items": [1] * 5000, "last": True})
    profile = to_multiset(
        inference.profile_paths(make_lines_df(spark, [deep_json, large_json]), "text")
    )
    expected = [(".".join("a" * 40), "integer", 1, 1), ("items[]", "integer", 5000, 1)]
    assert {*expected, ("last", "boolean", 1, 1)} <= set(profile)


def test_flattens_nested_fields_and_explodes_arrays_at_any_depth(spark):
    document = {"m": {"x": {"y": 1.5}}, "c": [{"tags": ["p", "q"]}, {"n": 2}]}
    assert collect_flattened_rows(spark, document, {}) == [
        {"line": 0, "m_x_y": 1.5, "c_no": 1, "c_tags_no": 1, "c_tags": "p"},
        {"line": 0, "m_x_y": 1.5, "c_no": 1, "c_tags_no": 2, "c_tags": "q"},
        {"line": 0, "m_x_y": 1.5, "c_no": 2, "c_n": 2},
        {"line": 1},
    ]


def test_zips_sibling_arrays_and_treats_scalar_as_single_element(spark):
    assert collect_flattened_rows(spark, {"p": [1, 2], "q": [True]}, {"p": 3}) == [
        {"line": 0, "p_no": 1, "p": 1, "q_no": 1, "q": True},
        {"line": 0, "p_no": 2, "p": 2},
        {"line": 1, "p_no": 1, "p": 3},
    ]


def test_name_collisions_and_minority_types_get_separate_columns(spark):
    assert collect_flattened_rows(
        spark, {"a": 1, "line": 7}, {"a": 2, "A": 3}, {"a": "x"}
    ) == [
        {"line": 0, "a": 1, "line_2": 7},
        {"line": 1, "a": 2, "A_2": 3},
        {"line": 2, "a_string": "x"},
    ]


def test_high_precision_numbers_and_all_null_fields_get_columns(spark):
    documents = [{"n": 1, "gone": None}, {"n": 2}, {"n": 2**63 + 1}, {"n": 1e30}]
    lines_df = make_lines_df(
        spark, [*map(json.dumps, documents), '{"n": 0.12345678901234567891}']
    )
    flat_df = inference.flatten_inferred(lines_df, "text", [])
    assert to_multiset(flat_df, "n", "n_wide", "n_fraction", "gone") == to_multiset(
        [
            (1, None, None, None),
            (2, None, None, None),
            (None, "9223372036854775809", None, None),
            (None, None, 1e30, None),
            (None, "0.12345678901234567891", None, None),
        ]
    )


def test_flatten_preserves_all_fields_in_document_with_thousands_of_paths(spark):
    wide_document = {f"field{i}": i for i in range(5_001)}
    assert collect_flattened_rows(spark, wide_document) == [
        {"line": 0, **wide_document}
    ]
