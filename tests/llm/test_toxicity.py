"""Tests for toxicity scoring. The toxic terms in this file are made-up words."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg

from rowtide.llm import queries
from rowtide.llm.corpus import table
from rowtide.llm.toxicity import (
    TermCounts,
    fit_non_negative_risk,
    score_toxicity,
    train_toxicity_model,
)
from tests.compare import data_dir
from tests.helpers import to_multiset
from tests.llm.samples import make_documents, make_edge_case_rows, words


def test_detects_unlabelled_toxic_texts_without_negative_examples(spark):
    rng = random.Random(2)
    vocabulary = words(rng, 500)

    def make_text(is_toxic):
        toxic_terms = [
            rng.choice(["zorvx", "quixz"]) + rng.choice(vocabulary) for _ in range(3)
        ]
        return " ".join(rng.choices(vocabulary, k=80) + toxic_terms * is_toxic)

    positive_df = make_documents(spark, [(id, make_text(True)) for id in range(80)])
    rows = [(id, make_text(id % 5 == 0)) for id in range(500)]
    unlabelled_df = make_documents(spark, rows + make_edge_case_rows())
    model, repartitioned_model = (
        train_toxicity_model(positive_df, df, 0.2, max_confirmed=60, max_unlabelled=400)
        for df in (unlabelled_df, unlabelled_df.repartition(3))
    )
    assert model.weights == pytest.approx(repartitioned_model.weights)
    toxic_suffix_row = (-5, " ".join(vocabulary * 200) + " ZORVXing, quixzed!")
    scored_df = score_toxicity(
        make_documents(spark, [*rows, *make_edge_case_rows(), toxic_suffix_row]), model
    )
    assert to_multiset(scored_df.filter("score >= 0.3"), "doc.doc_id") == to_multiset(
        (id,) for id in range(-5, 500, 5)
    )
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == 501 + len(
        make_edge_case_rows()
    )


def test_estimated_negative_class_risk_stays_non_negative():
    # Each positive example has a unique term, so an unconstrained risk estimator would overfit.
    counts = TermCounts(np.arange(50), np.arange(50), np.ones(50))
    is_positive = np.arange(500) < 50
    weights, bias = fit_non_negative_risk(counts, 50, is_positive, prior=0.4, dropout=0)
    scores = 1 / (1 + np.exp(-counts.times(weights, 500) - bias))
    assert scores[~is_positive].mean() - 0.4 * scores[is_positive].mean() > -0.05


def test_scores_equal_prior_without_positive_examples(spark):
    docs_df = make_documents(spark, make_edge_case_rows())
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(make_documents(spark, []), docs_df, 0.1)
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [0.1] * len(make_edge_case_rows())
    )


def test_predicts_held_out_labels(spark):
    data_path = data_dir("sf0.1")
    held_out_df = queries.toxicity(spark, data_path).filter("held_out")
    labelled_df = held_out_df.join(table(spark, data_path, "labels"), "doc_id")
    positive_rates = dict(labelled_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.02
