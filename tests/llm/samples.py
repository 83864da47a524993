"""Small synthetic corpora for tests."""

import os
import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rowtide.llm.corpus import TABLES
from tests import brute_force
from tests.compare import assert_same_table
from tests.helpers import make_df

# Extra columns whose names collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = [
    *[
        "row",
        "doc",
        "size",
        "score",
        "count",
        "group",
        "kept",
        "slot",
        "tokens",
        "length",
    ],
    *[
        "line",
        "words",
        "weight",
        "draw",
        "turn",
        "spans",
        "best",
        "_block",
        "_salt",
        "a.b",
    ],
]


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words of three to nine letters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of a word list with random substitutions, deletions and insertions."""
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        num_deleted, num_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        edited[position : position + num_deleted] = words(rng, num_inserted)
    return edited


def make_edge_case_rows(first_id: int = 100_000) -> list[tuple]:
    """Build rows with nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    rng = random.Random(9)
    typical_text, long_text = (" ".join(words(rng, count)) for count in (30, 25_000))
    rows = [
        (0, None, "en", "web"),
        (1, "", "en", "web"),
        (2, " \t\r\n\x0b\x0c", None, None),
        (3, "?! 12 ...", "en", "web"),
        (4, long_text, "en", "books"),
        (5, long_text + " end", "en", "books"),
        (6, typical_text, "en", None),
        (6, typical_text, "en", None),
        (7, "Çağ \U0001f600 ÉTÉ x", None, "web"),
        (7, "another text", "en", "web"),
    ]
    null_id_rows = [(None, typical_text, "en", "web"), (None, None, None, None)]
    return [(first_id + doc_id, *rest) for doc_id, *rest in rows] + null_id_rows


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame that also includes ``CONFLICTING_COLUMNS``."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return make_df(spark, rows, TABLES["documents"]).withColumns(extra_columns)


def sort_by_id(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by ID, nulls last."""
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


def get_component_min_ids(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node in ``range(num_nodes)`` to the minimum ID in its connected component."""
    components = brute_force.find_connected_components(
        [*edges, *((node, node) for node in range(num_nodes))]
    )
    return {node: min(component) for component in components for node in component}


def assert_matches_sql(result_df: DataFrame, corpus_dir: str, sql: str) -> None:
    """Assert that the DuckDB query on the corpus returns at least one row and matches ``result_df``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(
                os.path.join(corpus_dir, f"{name}.parquet")
            ).create_view(name)
        expected = pa.table(connection.sql(sql).arrow())
    assert expected.num_rows > 0
    assert_same_table(result_df.toArrow(), expected)
