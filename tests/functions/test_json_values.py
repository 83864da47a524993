from datetime import datetime

import pytest
from pyspark.sql.functions import create_map, lit, parse_json, to_variant_object

from rowtide.functions import json_values
from tests.helpers import evaluate

PARSE_CASES = {
    json_values.integer: {
        "12": 12,
        "12.0": 12,
        "1e3": 1000,
        "-9223372036854775808": -(2**63),
        "9007199254740993": 2**53 + 1,
        "9223372036854775808": None,
        "12.5": None,
        '"12"': None,
        "true": None,
        "[12]": None,
    },
    json_values.number: {
        "0.18": 0.18,
        "20": 20.0,
        "1e-7": 1e-7,
        '"0.18"': None,
        "false": None,
    },
    json_values.string: {'""': "", r'"ş\n\"x\" "': 'ş\n"x" ', "12": None, "{}": None},
    json_values.boolean: {"true": True, "false": False, "1": None, '"true"': None},
    json_values.any_text: {'"x"': "x", "1.5": "1.5", '{"a": [1]}': '{"a":[1]}'},
    json_values.truncated_int: {
        "12.7": 12,
        "-12.7": -12,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "1e30": None,
        '"-007"': -7,
        '"12.50"': None,
        '" 12"': None,
        '"+12"': None,
        "true": None,
    },
    json_values.iso_time: {
        '"2026-03-08T02:30:00Z"': datetime(2026, 3, 8, 2, 30),
        '"2026-03-08T02:30:00.5Z"': None,
        '"2026-02-30T02:30:00Z"': None,
        '"2026-3-8T02:30:00Z"': None,
        r'"2026-03-08T02:30:00Z\n"': None,
        "1772937000000": None,
    },
    json_values.clock_time: {
        '"2026-03-08 02:30:00"': datetime(2026, 3, 8, 2, 30),
        '"2026-03-08 02:30:00.250"': datetime(2026, 3, 8, 2, 30, 0, 250_000),
        '"2026-03-08 24:00:00"': None,
        '"2026-03-08"': None,
    },
}


@pytest.mark.parametrize("reader", PARSE_CASES, ids=lambda reader: reader.__name__)
def test_reader_parses_valid_values_and_returns_null_otherwise(spark, reader):
    cases = PARSE_CASES[reader] | {"null": None}
    assert evaluate(spark, reader(parse_json("x")), cases, "string") == list(
        cases.values()
    )


def test_kind_identifies_every_json_type(spark):
    json_strings = [
        "{}",
        "[]",
        '"1"',
        "false",
        "null",
        "1",
        "1e2",
        str(2**63 - 1),
        str(2**63),
        "0.5",
    ]
    expected = [
        "object",
        "array",
        "string",
        "boolean",
        "null",
        *["integer"] * 3,
        *["fraction"] * 2,
    ]
    assert (
        evaluate(spark, json_values.kind(parse_json("x")), json_strings, "string")
        == expected
    )


@pytest.mark.parametrize("name", ["a", "$oid", "a.b", "a b", 'q"', "", "[0]"])
def test_get_field_supports_arbitrary_field_names(spark, name):
    document = to_variant_object(create_map(lit(name), "x", lit("A"), lit(0)))
    value = json_values.integer(json_values.get_field(document, name))
    assert evaluate(spark, value, [5], "int") == [5]


def test_matches_shape_rejects_only_type_mismatches(spark):
    shape = [{"n": json_values.integer}]
    value = parse_json("x")
    is_valid = json_values.matches_shape(value, json_values.read(value, shape), shape)
    valid = ["null", "[]", '[null, {}, {"n": null}, {"n": 1, "other": 2}]']
    invalid = ["{}", "[1]", '[{"n": 1}, {"n": "1"}]']
    assert (
        evaluate(spark, is_valid, valid + invalid, "string") == [True] * 3 + [False] * 3
    )
