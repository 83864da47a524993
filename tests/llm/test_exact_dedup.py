import random
import re
from collections import defaultdict

from pyspark.sql.functions import col

from rowtide.llm import expected_sql, queries
from rowtide.llm.exact_dedup import find_exact_duplicates, assign_text_ids
from tests.compare import data_dir
from tests.helpers import to_multiset, make_df
from tests.llm.samples import (
    assert_matches_sql,
    make_documents,
    sort_by_id,
    make_edge_case_rows,
)


def test_text_ids_map_one_to_one_to_texts_despite_bucket_collisions(spark, monkeypatch):
    monkeypatch.setattr("rowtide.llm.exact_dedup.BUCKETS", 1)
    rng = random.Random(7)
    texts = ["".join(rng.choices("aé\0", k=rng.randrange(10))) for _ in range(600)]
    texts += ["hot copy"] * 300
    texts_df = make_df(spark, enumerate(texts), "row bigint, text string")
    text_ids_df = assign_text_ids(texts_df, col("text"), block_bytes=2)
    assignments = {
        (texts[row_id], level, text_id)
        for row_id, level, text_id in text_ids_df.collect()
    }
    assert text_ids_df.count() == len(texts)
    assert (
        len(assignments)
        == len(set(texts))
        == len({(level, text_id) for _, level, text_id in assignments})
    )
    assert all(text_id < 0 for text, _, text_id in assignments if text == "hot copy")


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(
    spark, without_broadcasts
):
    rows = [
        (1, "a b"),
        (2, "a\tb\n"),
        (3, " a\rb"),
        (4, "a b"),
        (5, "A b"),
        *make_edge_case_rows(),
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in sorted(
        sort_by_id(rows), key=lambda row: -len(row[1] or "")
    ):
        ids_by_text[re.sub("[ \t-\r]", "", text or "")].append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in ids_by_text.values()
        for rank, doc_id in enumerate(ids)
    ]
    result_df = find_exact_duplicates(make_documents(spark, rows), block_bytes=50_000)
    assert to_multiset(
        result_df, "doc.doc_id", "keep_id", "group_size", "kept"
    ) == to_multiset(expected)


def test_query_matches_reference_sql(spark):
    corpus_dir = data_dir("sf0.01")
    assert_matches_sql(
        queries.exact_dedup(spark, corpus_dir),
        corpus_dir,
        expected_sql.KEPT_OF_EQUAL_TEXTS,
    )
