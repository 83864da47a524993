"""A toxicity classifier trained on confirmed toxic texts and unlabelled texts (PU learning).

The unlabelled texts contain a known fraction of toxic ones, the class prior. Subtracting the
prior-weighted loss on confirmed texts from the unlabelled loss estimates the risk on clean texts
without negative labels. Training reverses the gradient whenever that estimate drops below zero,
which indicates overfitting (Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with
non-negative risk estimator", 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    log,
    struct,
    try_divide,
    zeroifnull,
)

from rowtide.llm import batches
from rowtide.llm.corpus import draw, normalize_text, text_or_empty
from rowtide.workspace import materialize

# Word prefixes of these lengths are also used as terms, so that inflected forms share weights.
STEM_LENGTHS = (4, 5, 6)
MIN_CONFIRMED_TEXTS = 2


class TermCounts(NamedTuple):
    """A sparse document-term count matrix in coordinate (COO) format."""

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray

    def strengths(self) -> np.ndarray:
        return np.log1p(self.count)

    def times(self, weights: np.ndarray, num_texts: int) -> np.ndarray:
        return np.bincount(self.text, self.strengths() * weights[self.term], num_texts)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over hashed ``terms``, which are sorted in ascending order."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score lowest."""

        @arrow_udf("double")
        def probabilities(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), self.bias)
            for chunk in batches.iter_text_slices(texts):
                counts = _count_terms(texts[chunk], self.terms)[1]
                logits[chunk] += counts.times(self.weights, len(texts[chunk]))
            return pa.array(_sigmoid(logits))

        return probabilities(normalize_text(coalesce(text, lit(""))))


def train_toxicity_model(
    confirmed: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_confirmed: int = 4_000,
    max_unlabelled: int = 20_000,
    min_llr: float = 20.0,
) -> ToxicityModel:
    """Train on the ``text`` of confirmed toxic rows and unlabelled rows with class prior ``prior``.

    Training uses at most ``max_confirmed`` and ``max_unlabelled`` untruncated texts, sampled by id
    hash. A term is selected as a feature if it is more frequent in the confirmed texts, with a
    log-likelihood ratio statistic of at least ``min_llr``. Null text is treated as empty, rows are
    not deduplicated and other columns are ignored. If either input is empty, or the prior is 0 or
    1, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The prior is a share, so it can't be {prior}")
    examples = materialize(
        _sample_texts(confirmed, max_confirmed, True).union(
            _sample_texts(unlabelled, max_unlabelled, False)
        )
    )
    label_counts = dict(examples.groupBy("is_confirmed").count().collect())
    if len(label_counts) < 2 or prior in (0, 1):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), _logit(prior))

    terms = _select_informative_terms(examples, min_llr)
    is_confirmed, counts = _collect_counts(examples, terms)
    weights, bias = fit_non_negative_risk(counts, len(terms), is_confirmed, prior)
    return ToxicityModel(terms[weights > 0], weights[weights > 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's columns in a ``doc`` struct, with a toxicity ``score`` from 0 to 1.

    Texts are never truncated, and null or empty texts get the model's lowest score. Rows are scored
    independently, including duplicates. Empty input returns no rows.
    """
    return docs.select(
        struct("*").alias("doc"), model.score(col("text")).alias("score")
    )


def fit_non_negative_risk(
    counts: TermCounts,
    num_terms: int,
    is_confirmed: np.ndarray,
    prior: float,
    num_steps: int = 400,
    learning_rate: float = 0.05,
    l1_penalty: float = 0.1,
    dropout: float = 0.6,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to minimise the sigmoid loss, using Adam-style gradient descent.

    Weights are kept non-negative so that benign words can't offset toxic ones. Each step drops a
    ``dropout`` fraction of the terms, so that a few terms are enough to detect a toxic text.
    """
    num_texts = len(is_confirmed)
    features = counts.strengths()
    toxic_coef = prior * is_confirmed / is_confirmed.sum()
    clean_coef = ~is_confirmed / (~is_confirmed).sum() - toxic_coef
    params = np.append(np.zeros(num_terms), _logit(prior))
    rng = np.random.default_rng(0)
    momentum = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, num_steps + 1):
        masked = features * (rng.random(len(features)) >= dropout)
        logits = (
            np.bincount(counts.text, masked * params[counts.term], num_texts)
            + params[-1]
        )
        probs = _sigmoid(logits)
        is_risk_negative = clean_coef @ probs < 0
        logit_grads = (
            (-clean_coef if is_risk_negative else clean_coef - toxic_coef)
            * probs
            * (1 - probs)
        )
        weight_grads = np.bincount(
            counts.term, logit_grads[counts.text] * masked, num_terms
        )
        if is_risk_negative:
            # The correction may only reduce weights, or too high a prior would flag benign terms.
            weight_grads = np.maximum(weight_grads, 0)
        gradient = np.append(weight_grads + l1_penalty / num_texts, logit_grads.sum())
        momentum += 0.1 * (gradient - momentum)
        second_moment += 0.01 * (gradient**2 - second_moment)
        params -= (
            learning_rate
            * momentum
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    # There is no dropout at inference time, so scale the weights to partially compensate.
    return params[:-1] * np.sqrt(1 - dropout), float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logit(probability: float) -> float:
    return float(np.log(max(probability, 1e-12) / max(1 - probability, 1e-12)))


def _sample_texts(df: DataFrame, max_rows: int, is_confirmed: bool) -> DataFrame:
    """Sample up to ``max_rows`` normalized texts, sorting only hashes to avoid shuffling text."""
    hashed = df.select(
        text_or_empty().alias("text"), draw("doc_id", lit(is_confirmed)).alias("draw")
    )
    cutoff = hashed.select("draw").orderBy("draw").offset(max_rows).first()
    sampled = hashed.filter(col("draw") < cutoff.draw) if cutoff else hashed
    words = normalize_text(col("text")).alias("words")
    return sampled.select("draw", words, lit(is_confirmed).alias("is_confirmed"))


def _count_terms(
    texts: pa.Array, terms: np.ndarray | None = None
) -> tuple[np.ndarray, TermCounts]:
    """Return ``terms`` (by default, all terms that occur) and their counts per text."""
    words = batches.split_words(texts)
    hashes = [batches.hash_strings(words.vocabulary).view(np.int64)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.vocabulary, 0, length).dictionary_encode()
        stem_hashes = batches.hash_strings(stems.dictionary, length).view(np.int64)
        hashes.append(stem_hashes[stems.indices.to_numpy()])
    terms = np.unique(np.concatenate(hashes)) if terms is None else terms

    flat_indices = []
    for vocab_hashes in hashes:
        matches = np.flatnonzero(np.isin(vocab_hashes, terms)[words.entry])
        term_indices = np.searchsorted(terms, vocab_hashes)[words.entry[matches]]
        flat_indices.append(words.text[matches] * len(terms) + term_indices)
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return terms, TermCounts(*np.divmod(unique_indices, max(len(terms), 1)), counts)


def _select_informative_terms(examples: DataFrame, min_llr: float) -> np.ndarray:
    """Select terms that are significantly overrepresented in confirmed texts, using a G-test."""

    def sum_by_term(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for chunk in batches.iter_text_slices(batch["words"]):
                terms, counts = _count_terms(batch["words"][chunk])
                confirmed = batch["is_confirmed"][chunk].to_numpy(zero_copy_only=False)[
                    counts.text
                ]
                log_tf = counts.strengths() / np.log(2)
                metrics = (confirmed, log_tf * confirmed, log_tf)
                sums = [
                    np.bincount(counts.term, metric).astype(float) for metric in metrics
                ]
                yield pa.record_batch(
                    [terms, *sums], ["term", "texts", "toxic", "uses"]
                )

    partial_sums = examples.mapInArrow(
        sum_by_term, "term bigint, texts double, toxic double, uses double"
    )
    sums = partial_sums.groupBy("term").sum("texts", "toxic", "uses")
    totals = materialize(sums.toDF(*partial_sums.columns))
    (base_rate,) = totals.agg(
        expr("zeroifnull(try_divide(sum(toxic), sum(uses)))")
    ).first()
    toxic = col("toxic")
    unlabelled = col("uses") - col("toxic")

    def llr_component(observed: Column, rate: float) -> Column:
        return zeroifnull(2 * observed * log(try_divide(observed, col("uses") * rate)))

    llr = llr_component(toxic, base_rate) + llr_component(unlabelled, 1 - base_rate)
    candidates = totals.filter(f"texts >= {MIN_CONFIRMED_TEXTS}").filter(
        toxic > col("uses") * base_rate
    )
    return np.sort(candidates.filter(llr >= min_llr).toArrow()["term"].to_numpy())


def _collect_counts(
    examples: DataFrame, terms: np.ndarray
) -> tuple[np.ndarray, TermCounts]:
    """Collect the ``is_confirmed`` labels and term counts to the driver in deterministic order."""

    def vectorize(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for chunk in batches.iter_text_slices(batch["words"]):
                counts = _count_terms(batch["words"][chunk], terms)[1]
                offsets = np.searchsorted(
                    counts.text, np.arange(chunk.stop - chunk.start + 1)
                )
                lists = [
                    pa.ListArray.from_arrays(offsets, values) for values in counts[1:]
                ]
                yield pa.record_batch(
                    [*batch[chunk].select(names[:2]).columns, *lists], names
                )

    names = ["is_confirmed", "draw", "terms", "counts"]
    schema = (
        "is_confirmed boolean, draw double, terms array<bigint>, counts array<bigint>"
    )
    table = examples.mapInArrow(vectorize, schema).toArrow().sort_by("draw")
    flattened = [
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "counts")
    ]
    text_indices = pc.list_parent_indices(table["terms"]).to_numpy()
    return table["is_confirmed"].to_numpy(), TermCounts(text_indices, *flattened)
