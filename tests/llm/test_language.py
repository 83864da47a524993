import random

import pytest
from pyspark.sql.functions import avg, col

from rowtide.llm import queries
from rowtide.llm.corpus import table
from rowtide.llm.language import identify_languages, train_language_model
from tests.compare import data_dir
from tests.helpers import to_multiset
from tests.llm.samples import make_documents, make_edge_case_rows, words

# Synthetic languages with overlapping alphabets.
ALPHABETS = {
    "en": "abcdefghijklmnop",
    "xx": "cdefghijklmnopqr",
    "yy": "efghijklmnopqrsé",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    languages = rng.choices(list(ALPHABETS), [8, 1, 1], k=400)
    rows = [
        (doc_id, " ".join(words(rng, 200, ALPHABETS[lang])), lang)
        for doc_id, lang in enumerate(languages)
    ]
    return train_language_model(
        make_documents(spark, rows + make_edge_case_rows()), max_texts=120
    )


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    cyrillic_text = " ".join(words(random.Random(1), 200, "абвгдежзиклмнопрстуф"))
    predictions_df = identify_languages(
        make_documents(spark, [(-1, cyrillic_text), *make_edge_case_rows(0)]), model
    )
    undetermined_df = predictions_df.filter(
        "lang_pred = 'und' AND score = 0 AND rejected"
    )
    assert to_multiset(undetermined_df, "doc.doc_id") == to_multiset(
        [(0,), (1,), (2,), (3,), (None,)]
    )
    rejection_flags = to_multiset(
        predictions_df.filter("doc.doc_id IN (-1, 4, 6)"), "doc.doc_id", "rejected"
    )
    assert rejection_flags == to_multiset(
        [(-1, True), (4, False), (6, False), (6, False)]
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rng = random.Random(4)
    text = " ".join(
        words(rng, 15_000, ALPHABETS["en"]) + words(rng, 90_000, ALPHABETS["yy"])
    )
    (prediction,) = identify_languages(
        make_documents(spark, [(1, text.upper())]), model
    ).collect()
    assert prediction.lang_pred == "yy"


def test_confidence_scores_are_calibrated(spark, model):
    rng = random.Random(5)
    languages = rng.choices(list(ALPHABETS), k=3_000)
    rows = [
        (0, " ".join(words(rng, rng.randint(1, 4), ALPHABETS[lang])), lang)
        for lang in languages
    ]
    predictions_df = identify_languages(make_documents(spark, rows), model)
    accuracy = avg((col("lang_pred") == col("doc.lang")).cast("int"))
    accepted, rejected = sorted(
        predictions_df.groupBy("rejected").agg(avg("score"), accuracy).collect()
    )
    assert accepted[2] > 0.85 > rejected[2]
    assert (
        abs(accepted[1] - accepted[2]) < 0.1 and abs(rejected[1] - rejected[2]) < 0.15
    )


def test_held_out_documents_are_correctly_classified_and_accepted(spark):
    corpus_dir = data_dir("sf0.01")
    held_out_df = queries.language_id(spark, corpus_dir).filter("held_out")
    predictions_df = held_out_df.join(table(spark, corpus_dir, "documents"), "doc_id")
    assert (
        predictions_df.selectExpr(
            "avg(int(lang = lang_pred AND NOT rejected))"
        ).first()[0]
        > 0.99
    )
