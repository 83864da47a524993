import random
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest

from rowtide.llm import expected_sql, queries
from rowtide.llm.jaccard import PrefixIndex, find_near_duplicates
from tests.compare import data_dir
from tests.helpers import to_multiset
from tests.llm import samples


def is_similar(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * len(left | right)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_prefix_index_finds_all_similar_pairs(threshold):
    rng = random.Random(8)
    base_sets = [set(rng.sample(range(60), size)) for size in (1, 3, 10, 20, 40)]
    token_sets = [
        base ^ set(rng.sample(range(60), rng.randrange(4))) or {0}
        for base in base_sets * 40
    ]
    sizes = np.array([len(tokens) for tokens in token_sets])
    index = PrefixIndex(
        [np.array(sorted(tokens)) for tokens in token_sets], sizes, sizes > 0, threshold
    )
    for probe, tokens in enumerate(token_sets):
        expected = [
            candidate
            for candidate in range(probe)
            if is_similar(tokens, token_sets[candidate], threshold)
        ]
        assert index.similar_to(probe, before=probe).tolist() == expected


def test_edge_counts_and_components_match_brute_force(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr("rowtide.llm.shingles.FAN_OUT", 16)
    rng = random.Random(9)
    base = samples.words(rng, 80)
    edit_chain = [samples.words(rng, 60)]
    while len(edit_chain) < 20:
        edit_chain.append(samples.apply_random_edits(rng, edit_chain[-1], 1))
    near_duplicates = [
        samples.apply_random_edits(rng, base, rng.randrange(4)) for _ in range(90)
    ]
    shared_prefix_docs = [base[:30] + samples.words(rng, 30) for _ in range(40)]
    short_docs = [
        ["One"],
        ["one"],
        ["É"],
        ["é"],
        ["one", "two"],
        base[:11],
        base[:13],
        base[:14],
    ]
    texts = [
        " ".join(words)
        for words in [*edit_chain, *near_duplicates, *shared_prefix_docs, *short_docs]
    ]
    rng.shuffle(texts)
    rows = samples.sort_by_id([*enumerate(texts), *samples.make_edge_case_rows()])

    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words}

    shingle_sets = [get_shingles(text) for _, text, *_ in rows]
    edges = [
        (a, b)
        for a, b in permutations(range(len(rows)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b], Fraction(4, 5))
    ]
    min_ids = samples.get_component_min_ids(len(rows), edges)
    expected = [
        (
            row[0],
            len(shingle_sets[i]),
            rows[min_ids[i]][0],
            sum(a == i for a, _ in edges),
            min_ids[i] == i,
        )
        for i, row in enumerate(rows)
    ]
    # Tiny blocks and buckets let the near-duplicate cluster exercise the same code paths as a
    # group with billions of rows.
    result_df = find_near_duplicates(
        samples.make_documents(spark, rows), 4, 0.8, block_places=8, bucket_shingles=800
    )
    columns = ["doc.doc_id", "n_shingles", "component_id", "n_links", "kept"]
    assert to_multiset(result_df, *columns) == to_multiset(expected)


def test_query_matches_reference_sql(spark):
    corpus_dir = data_dir("sf0.01")
    samples.assert_matches_sql(
        queries.jaccard_join(spark, corpus_dir),
        corpus_dir,
        expected_sql.SHINGLE_COMPONENTS,
    )
