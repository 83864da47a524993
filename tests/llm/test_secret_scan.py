"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql.functions import col

from rowtide.llm.__main__ import main
from rowtide.llm.secret_scan import find_spans, redact, scan_secrets
from tests.helpers import to_multiset
from tests.llm.samples import make_documents, make_edge_case_rows

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def lex_spans(text):
    spans = find_spans(text, min_score=0.5)
    return [
        (kind, text[start:end], target)
        for kind, start, end, target, _ in spans
        if target
    ]


@pytest.mark.parametrize(
    ("text", "target"),
    [
        ('dbPass = "n0t#real!"', "dbPass"),
        ("export SIGNING_KEY=n0t#real!", "SIGNING_KEY"),
        ('{"user": "ann", "pwd": "n0t#real!"}', "pwd"),
        ("db:\n  passphrase: n0t#real!", "passphrase"),
        ('settings["auth"] = b"n0t#real!"', "auth"),
        ("'credential' => 'n0t#real!',", "credential"),
        ("privateKey := `n0t#real!`", "privateKey"),
        ('master_key: str = "n0t#real!"', "master_key"),
        ('#define WIFI_PASS "n0t#real!"', "WIFI_PASS"),
        ("<pwd>n0t#real!</pwd>", "pwd"),
        ("connect(host='h', pwd='n0t#real!')", "pwd"),
        ("run --db-pass=n0t#real! now", "db-pass"),
    ],
)
def test_detects_secret_literal_in_each_syntax(text, target):
    assert lex_spans(text) == [("literal", "n0t#real!", target)]


def test_constants_propagate_through_aliases_concatenation_and_interpolation():
    text = 'a = "stale-1"\na = "Zx9"\nb = a\nc = b + "-k2" \nnote = "other-1"\npwd = "${c}q7"'
    assert lex_spans(text) == [
        ("propagated", "Zx9", "pwd"),
        ("propagated", "-k2", "pwd"),
        ("literal", "q7", "pwd"),
    ]


@pytest.mark.parametrize(
    "text",
    [
        'title = "n0t#real!"',
        'pwd_hint = "n0t#real!"',
        'pwd = "changeme"',
        'pwd = "${FROM_VAULT}"',
        "pwd = $FROM_VAULT",
        'pwd = os.environ["DB_PWD"]',
        "pwd = read_Pwd2()",
        'if pwd == "n0t#real!": pass',
        "The key: patience, and nothing else.",
    ],
)
def test_benign_assignments_are_not_flagged(text):
    assert lex_spans(text) == []


@pytest.mark.parametrize(
    "piece", ["a=", "a='", "a = a + a\n", "a", "x: ", "<a>", "a=b+", "a=b("]
)
def test_adversarial_input_is_scanned_in_linear_time(piece):
    start_time = time.process_time()
    find_spans('a = "x1"\n' + piece * 50_000 + "(", min_score=0.5)
    assert time.process_time() - start_time < 10


def test_overlapping_spans_are_redacted_once(spark):
    docs_df = make_documents(
        spark,
        [(1, 'é token = "0123456789abcdef01234567" x\npwd="n0t#real!"'), (2, "ok")],
    )
    redacted_df = scan_secrets(docs_df).select(
        redact(col("doc.text"), col("spans"), "*")
    )
    assert to_multiset(redacted_df) == to_multiset([('é *" x\npwd="*"',), ("ok",)])


def test_pattern_scan_matches_full_text_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    names = ["Token", "to\N{KELVIN SIGN}en", "api_key"]
    parts = [*names, "=", " : ", '"', "AKIA", "Q" * 8, "a1" * 6, " ", "\U0001f600"]
    rows = [(id, "".join(rng.choices(parts, k=60))) for id in range(300)]
    rows += [*make_edge_case_rows(), (-1, "x " * 300_000 + "secret=at-the-end")]

    def build_expected_row(id, text):
        matches_by_kind = {
            "assign": [
                match
                for match in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
                if len(match[2]) >= 6
            ],
            "access": [
                match
                for match in re.finditer("AKIA[A-Z0-9]+", text)
                if len(match[0]) >= 20
            ],
            "hex": [
                match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
            ],
        }
        spans = sorted(
            (*match.span(), kind)
            for kind, matches in matches_by_kind.items()
            for match in matches
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        return (
            id,
            *map(len, matches_by_kind.values()),
            hashlib.sha256(serialized.encode()).hexdigest(),
        )

    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [build_expected_row(id, text or "") for id, text, *_ in rows]
    assert all(sum(counts) > 20 for counts in list(zip(*expected))[1:4])
    main(["secret_scan", "--data", str(tmp_path), "--output", f"{tmp_path}/found"])
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/found").drop("spans")
    ) == to_multiset(expected)
