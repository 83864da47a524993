import pytest
from pyspark.errors import PySparkException

from rowtide.operators.constraints import ColumnRule, conform_to_table, list_violations
from tests.helpers import to_multiset, make_df

RULES = [
    ColumnRule("n", "int", required=True),
    ColumnRule("chars", "string", max_chars=2),
    ColumnRule("bytes", "string", max_bytes=2),
    ColumnRule("absent", "int", default="9"),
]
ROWS = [(1, -(2**31), "😀😀", "é"), (2, 2**31, None, None), (3, None, "ab ", "éé")]


@pytest.fixture
def rows(spark):
    return make_df(spark, ROWS, "no int, n bigint, chars string, bytes string")


def test_conform_to_table_casts_or_rejects_rows_without_truncating(rows):
    valid_df, rejected_df = conform_to_table(rows, RULES)
    assert valid_df.dtypes == [(rule.name, rule.type) for rule in RULES]
    assert to_multiset(valid_df) == to_multiset([(-(2**31), "😀😀", "é", 9)])
    assert to_multiset(rejected_df, "no", "n", "violations") == to_multiset(
        [
            (2, 2**31, "n_out_of_range"),
            (3, None, "n_null,chars_too_long,bytes_too_long"),
        ]
    )


def test_strict_mode_raises_with_violated_rule(rows):
    valid_df, _ = conform_to_table(rows.filter("no < 3"), RULES, strict=True)
    with pytest.raises(PySparkException, match="n_out_of_range"):
        valid_df.collect()


def test_list_violations_reports_measured_values(rows):
    assert to_multiset(list_violations(rows, RULES, keep=["no"])) == to_multiset(
        [
            (2, "n", "out_of_range", 2**31),
            (3, "n", "null", None),
            (3, "chars", "too_long", 3),
            (3, "bytes", "too_long", 4),
        ]
    )
