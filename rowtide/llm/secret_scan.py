"""Detect credentials in text, source code and configuration.

Three regexes match the common formats. A lexer covers what they miss: it parses assignments,
propagates constants between them, and scores each literal by the variable names it flows into.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    concat,
    greatest,
    lit,
    make_valid_utf8,
    struct,
    substr,
    when,
)

from rowtide.llm.corpus import text_or_empty

# Span kind -> (regex, capture group to length-check, minimum length).
PATTERNS = {
    "assign": (
        r"(?ai)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f][0-9a-f]{23,}", 0, 24),
}
KINDS = [*PATTERNS, "literal", "propagated"]
SPAN_SCHEMA = (
    "struct<kind: string, start: int, end: int, target: string, score: double>"
)

# Confidence that a variable holds a credential, keyed by the last one or two words of its name.
SENSITIVE_SUFFIXES = {
    **dict.fromkeys(["password", "passwd", "passphrase", "secret"], 1.0),
    **dict.fromkeys(["credential", "credentials"], 1.0),
    **dict.fromkeys(
        ["apikey", "accesskey", "secretkey", "privatekey", "signingkey"], 1.0
    ),
    **dict.fromkeys(
        ["token", "pwd", "authorization", "encryptionkey", "masterkey"], 0.9
    ),
    **dict.fromkeys(["pass", "auth", "salt", "cookie", "dsn"], 0.7),
    "key": 0.5,
}
# Placeholder values that are not real credentials.
PLACEHOLDER = re.compile(
    r"(?i)[x*.]+|<[^<>]*>|\{\{[^{}]*\}\}|(change_?me|example|dummy|redacted|todo|your[_ -]).*"
)
MIN_SECRET_LENGTH = 6

_QUOTED = r"""(?P<quote>"{3}|'{3}|["'`])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)"""
_NAME = r"[A-Za-z_][\w.-]*+"
_TYPE = (
    r"[ \t]*+:[ \t]*+&?(?i:str|string|bytes|final)(?:\[\w+\])?|[ \t]++string|\[\d*\]"
)
_TARGET = re.compile(
    rf"""(?<![\w.-])(?:
        \#define[ \t]++(?P<macro>{_NAME})[ \t]++
      | <(?P<element>{_NAME})>(?=[^<\n]++</)
      | -{{0,2}}(?P<name>{_NAME})["']?\]?
        (?:(?:{_TYPE})[ \t]*+= | [ \t]*+(?:=> | := | =(?!=) | :(?![:/])))[ \t]*+
    )""",
    re.VERBOSE,
)
_BARE = r"""(?P<bare>(?:\$\{\w+\}|[^\s"'`,;<>()\[\]{}&])++)"""
_TERM = re.compile(f"[bfru]{{0,2}}{_QUOTED}|{_BARE}")
_MARKER = re.compile("[=:>#]")
_CONCAT_OPERATOR = re.compile(r"""[ \t]*+(?:\+|\|\||\.[ \t])\s*+|[ \t]*+(?=["'])""")
_VARIABLE = re.compile(r"\$?\{(\w+)\}|\$([A-Za-z_]\w*)")
_CHARACTER_CLASSES = [
    re.compile(pattern) for pattern in ("[a-z]", "[A-Z]", r"\d", r"[^\w\s.]")
]


@dataclass
class Assignment:
    """A parsed assignment, with the literals and earlier constants that make up its value."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["Assignment"] = field(default_factory=list)
    length: int = 0
    classes: set[int] = field(default_factory=set)
    is_quoted: bool = False
    is_phrase: bool = False
    # (score, name) of the highest-scoring variable that this value flows into.
    reached: tuple[float, str] = (0.0, "")

    def add_literal(self, text: str, start: int, end: int, is_quoted: bool) -> None:
        value = text[start:end]
        if value and not PLACEHOLDER.fullmatch(value):
            self.literals.append((start, end))
            self.length += len(value)
            self.classes |= {
                i for i, regex in enumerate(_CHARACTER_CLASSES) if regex.search(value)
            }
            self.is_quoted |= is_quoted
            self.is_phrase |= value.count(" ") > 1

    def add_constant(self, source: "Assignment") -> None:
        self.sources.append(source)
        self.length += min(source.length, MIN_SECRET_LENGTH)
        self.classes |= source.classes
        self.is_quoted |= source.is_quoted
        self.is_phrase |= source.is_phrase

    def score(self) -> float:
        """Return the name's sensitivity times how closely the value resembles a credential."""
        if self.length < MIN_SECRET_LENGTH:
            return 0.0
        words = [
            word.lower()
            for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", self.name)
        ]
        sensitivity = max(
            SENSITIVE_SUFFIXES.get("".join(words[-n:]), 0.0) for n in (1, 2)
        )
        value_score = (
            0.3 * len(self.classes) + 0.3 * self.is_quoted - 0.45 * self.is_phrase
        )
        return round(sensitivity * min(max(value_score, 0.0), 1.0), 3)


def scan_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Scan every document for credentials.

    Returns one row per input row, with the original columns in a ``doc`` struct and its ``spans``
    sorted by start offset and then by ``KINDS``. Offsets are zero-based, end-exclusive and measured
    in code points. A ``literal`` span is assigned directly to a sensitive ``target``, while a
    ``propagated`` span reaches it through other variables; both must score at least ``min_score``.
    Regex matches have a null target and a score of 1.

    Null text is treated as empty and has no spans. Texts are scanned in linear time without
    truncation. Rows are scanned independently, including duplicates. Empty input returns no rows.
    """

    @arrow_udf(f"array<{SPAN_SCHEMA}>")
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        field_types = [pa.string(), pa.int32(), pa.int32(), pa.string(), pa.float64()]
        span_type = pa.struct(
            zip(["kind", "start", "end", "target", "score"], field_types)
        )
        return pa.array(
            [find_spans(text.as_py(), min_score) for text in texts], pa.list_(span_type)
        )

    spans = find_spans_udf(make_valid_utf8(text_or_empty()))
    return docs.select(struct("*").alias("doc"), spans.alias("spans"))


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace ``spans`` in the text with ``mask``, merging overlapping spans into one mask."""

    def mask_span(acc: Column, span: Column) -> Column:
        before = substr(text, acc.end + 1, span.start - acc.end)
        segment = when(span.start >= acc.end, concat(before, lit(mask))).otherwise("")
        end = greatest(acc.end, span.end)
        return struct(concat(acc.text, segment).alias("text"), end.alias("end"))

    def append_remainder(acc: Column) -> Column:
        return concat(acc.text, substr(text, acc.end + 1))

    initial = struct(lit("").alias("text"), lit(0).alias("end"))
    return aggregate(spans, initial, mask_span, append_remainder)


def find_spans(
    text: str, min_score: float
) -> list[tuple[str, int, int, str | None, float]]:
    """Return the credential spans in one text as ``(kind, start, end, target, score)`` tuples."""
    spans = [
        (kind, *match.span(), None, 1.0)
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    # Values only flow forwards, so a single reverse pass propagates every score to its sources.
    for assignment in reversed(list(_parse_assignments(text))):
        direct_score = assignment.score()
        is_direct = direct_score >= assignment.reached[0]
        score, target = (
            (direct_score, assignment.name) if is_direct else assignment.reached
        )
        for source in assignment.sources:
            source.reached = max(source.reached, (score, target))
        if score >= min_score:
            kind = "literal" if is_direct else "propagated"
            spans += [
                (kind, start, end, target, score) for start, end in assignment.literals
            ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments in source order, resolving each name to its most recent value."""
    constants: dict[str, Assignment] = {}
    position = 0
    while marker := _MARKER.search(text, position):
        # Most text is prose, so only parse lines that could contain an assignment.
        position = max(position, text.rfind("\n", position, marker.start()) + 1)
        line_end = text.find("\n", marker.start()) % (len(text) + 1)
        while target := _TARGET.search(text, position, line_end):
            assignment = Assignment(target[target.lastgroup])
            position = _read_value(text, target.end(), assignment, constants)
            constants[assignment.name] = assignment
            yield assignment
        position = max(position, line_end)


def _read_value(
    text: str, position: int, assignment: Assignment, constants: dict[str, Assignment]
) -> int:
    """Parse concatenated terms up to any call or subscript, and return the end offset."""
    while term := _TERM.match(text, position):
        is_quoted = term["bare"] is None
        start, end = term.span("quoted" if is_quoted else "bare")
        if not is_quoted and text.startswith(("(", "["), end):
            return end
        if term["bare"] in constants:
            assignment.add_constant(constants[term["bare"]])
        else:
            for variable in _VARIABLE.finditer(text, start, end):
                source = constants.get(variable[variable.lastindex])
                if source or variable[1] or variable.span() == (start, end):
                    assignment.add_literal(text, start, variable.start(), is_quoted)
                    start = variable.end()
                if source:
                    assignment.add_constant(source)
            assignment.add_literal(text, start, end, is_quoted)
        if not (concat_match := _CONCAT_OPERATOR.match(text, term.end())):
            return term.end()
        position = concat_match.end()
    return position
