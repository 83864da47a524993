"""Language identification using averaged hashed-subword embeddings and a linear softmax classifier.

The model follows Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text
classification", 2017. Confidence is calibrated on held-out texts as a function of text length, so
a confidence threshold rejects texts that are short, mixed-language or in an unknown script.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, broadcast, col, row_number, struct, when

from rowtide.llm.batches import mix_bits
from rowtide.llm.corpus import draw, with_row_key, normalize_text
from rowtide.operators.columns import compute_once
from rowtide.operators.skew import broadcast_or_salted_join
from rowtide.workspace import materialize

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 17
DIMENSIONS = 16
# Long texts are processed in chunks of this many characters.
CHUNK_SIZE = 2**16
# Hold out one in this many labelled texts for confidence calibration.
CALIBRATION_ONE_IN = 5
PREDICTION_SCHEMA = "struct<lang: string, confidence: double>"

# A text's distinct subword buckets and their counts.
SubwordBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier with its calibration parameters.

    Logits are scaled by ``sharpness`` for long texts, and by half that at ``half_length`` subwords.
    """

    languages: list[str]
    embeddings: np.ndarray
    softmax: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0

    def predict(self, text: Column) -> Column:
        """Predict the most likely ``lang`` of the full text, with its ``confidence``."""

        @arrow_udf(PREDICTION_SCHEMA)
        def predict_batch(texts: pa.Array) -> pa.Array:
            arrow_type = pa.struct(
                [("lang", pa.string()), ("confidence", pa.float64())]
            )
            return pa.array(
                [self._predict_one(text.as_py()) for text in texts], arrow_type
            )

        return predict_batch(_normalize_if_has_letter(text))

    def _predict_one(self, text: str | None) -> tuple[str, float]:
        if text is None or not self.languages:
            return UNDETERMINED, 0.0
        embedding_sum = np.zeros(DIMENSIONS)
        num_subwords = 0
        for buckets in _hash_subwords(text):
            embedding_sum += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            num_subwords += len(buckets)
        probs = _softmax(
            embedding_sum
            @ self.softmax
            * self.sharpness
            / (num_subwords + self.half_length)
        )
        return self.languages[probs.argmax()], float(probs.max())


def train_language_model(
    docs: DataFrame, max_texts: int = 4_000, steps: int = 1_200, seed: int = 0
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and a ``text`` that contains a letter.

    Uses at most ``max_texts`` full texts, sampled by ID hash and balanced across languages. Rows
    are not deduplicated. If no rows qualify, the returned model has no languages.
    """
    labelled = with_row_key(docs.select("doc_id", "text", "lang")).filter(
        "doc.lang IS NOT NULL"
    )
    labelled = labelled.filter(_has_letter(col("doc.text")))
    sample = broadcast(
        _sample_round_robin(labelled.select("row", "doc.lang"), max_texts)
    )
    bag = _bag_of_subwords(_normalize_if_has_letter(col("doc.text"))).alias("bag")
    features = labelled.join(sample, "row").select("lang", "turn", bag)
    examples = features.select("lang", "turn", "bag.*").toArrow()
    if not examples.num_rows:
        return LanguageModel([], np.empty((0, DIMENSIONS)), np.empty((DIMENSIONS, 0)))

    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    arrow_bags = zip(examples["buckets"], examples["counts"])
    bags = [
        (buckets.values.to_numpy(), counts.values.to_numpy())
        for buckets, counts in arrow_bags
    ]
    ranks = examples["turn"].to_numpy()
    order = np.lexsort([labels, ranks])
    is_holdout = ranks[order] % CALIBRATION_ONE_IN == 0
    train_idx = order[~is_holdout]
    calibration_idx = order[is_holdout] if is_holdout.any() else train_idx
    rng = np.random.default_rng(seed)
    embeddings, weights = _fit_sgd(
        [bags[i] for i in train_idx], labels[train_idx], steps, rng
    )
    calibration = _calibrate(
        [bags[i] for i in calibration_idx],
        labels[calibration_idx],
        embeddings,
        weights,
        rng,
    )
    return LanguageModel(languages.tolist(), embeddings, weights, *calibration)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.65
) -> DataFrame:
    """Predict the language of each document and flag low-confidence predictions as rejected.

    Returns one row per input row, with the original columns in the ``doc`` struct, ``lang_pred``,
    the calibrated probability ``score``, and a ``rejected`` flag. Ties are broken by language name.
    Text that is null or has no letters gets ``und`` with a score of 0, as does all text if the
    model has no languages. Texts are never truncated. Rows are scored independently, including
    duplicates. Empty input returns no rows.
    """
    nested_docs = docs.select(struct("*").alias("doc"))
    return compute_once(nested_docs, "best", model.predict(col("doc.text"))).select(
        "doc",
        col("best.lang").alias("lang_pred"),
        col("best.confidence").alias("score"),
        (col("best.confidence") < min_confidence).alias("rejected"),
    )


def _sample_round_robin(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows round-robin by ``lang``; ``turn`` is the per-language rank."""
    labels = materialize(labels)
    with_counts = broadcast_or_salted_join(
        labels, labels.groupBy("lang").count(), ["lang"], ["row"]
    )
    # Downsample each language to more rows than it can need, but few enough for one task to sort.
    downsampled = with_counts.filter(
        draw("row") * col("count") < 2 * max_rows + 100
    ).drop("count")
    rank = row_number().over(Window.partitionBy("lang").orderBy(draw("row"), "row"))
    return downsampled.withColumn("turn", rank).orderBy("turn", "lang").limit(max_rows)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalize_if_has_letter(text: Column) -> Column:
    return when(_has_letter(text), normalize_text(text))


def _hash_subwords(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each word's character n-grams, including both word boundaries."""
    padded = f" {text}" + " " * MAX_SUBWORD_LENGTH
    for start in range(0, len(text) + 1, CHUNK_SIZE):
        chunk = padded[start : start + CHUNK_SIZE + MAX_SUBWORD_LENGTH - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        is_non_space = code_points != ord(" ")
        num_positions = len(code_points) - MAX_SUBWORD_LENGTH + 1
        hashes = np.zeros(num_positions, np.uint64)
        subword_hashes = []
        for offset in range(MAX_SUBWORD_LENGTH):
            hashes = mix_bits(hashes + code_points[offset : offset + num_positions])
            if offset < 2:
                is_subword = (
                    is_non_space[:num_positions]
                    | is_non_space[offset : offset + num_positions]
                )
            else:
                is_subword = (
                    is_subword & is_non_space[offset - 1 : offset - 1 + num_positions]
                )
            subword_hashes.append(hashes[is_subword])
        yield (np.concatenate(subword_hashes) >> np.uint64(64 - BUCKET_BITS)).view(
            np.int64
        )


def _bag_of_subwords(normalized_text: Column) -> Column:
    """Return a text's subword ``buckets`` and ``counts``, bounded in size for any text length."""

    @arrow_udf("struct<buckets: array<int>, counts: array<int>>")
    def featurize_batch(texts: pa.Array) -> pa.Array:
        def count_subwords(text: str) -> SubwordBag:
            counts = sum(
                np.bincount(hashes, minlength=2**BUCKET_BITS)
                for hashes in _hash_subwords(text)
            )
            buckets = np.flatnonzero(counts > 0)
            return buckets.astype(np.int32), counts[buckets].astype(np.int32)

        arrow_type = pa.struct(
            [(name, pa.list_(pa.int32())) for name in ("buckets", "counts")]
        )
        return pa.array([count_subwords(text.as_py()) for text in texts], arrow_type)

    return featurize_batch(normalized_text)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_sgd(
    bags: list[SubwordBag],
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
    batch_size: int = 32,
    subwords_per_text: int = 32,
    learning_rate: float = 2.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and softmax weights with mini-batch SGD, sampling subwords from each text."""
    cumulative_counts = [np.cumsum(counts, dtype=np.uint32) for _, counts in bags]

    def sample_subwords(text_idx: int) -> np.ndarray:
        positions = rng.integers(
            cumulative_counts[text_idx][-1], size=subwords_per_text, dtype=np.uint32
        )
        return bags[text_idx][0][
            cumulative_counts[text_idx].searchsorted(positions, "right")
        ]

    class_counts = np.bincount(labels)
    batches = rng.choice(
        len(bags), (steps, batch_size), p=1 / class_counts[labels] / len(class_counts)
    )

    # Subwords not seen in training keep a zero embedding, so they do not favour any language.
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, len(class_counts))).astype(
        np.float32
    )
    for step, batch in enumerate(batches):
        buckets = np.array([sample_subwords(text_idx) for text_idx in batch])
        mean_embeddings = embeddings[buckets].mean(axis=1)
        errors = _softmax(mean_embeddings @ weights)
        errors[np.arange(batch_size), labels[batch]] -= 1
        errors *= learning_rate * (1 - step / steps)
        np.subtract.at(
            embeddings, buckets, (errors @ weights.T)[:, None] / subwords_per_text
        )
        weights -= mean_embeddings.T @ errors / batch_size
    return embeddings, weights


def _calibrate(
    bags: list[SubwordBag],
    labels: np.ndarray,
    embeddings: np.ndarray,
    weights: np.ndarray,
    rng: np.random.Generator,
) -> tuple[float, float]:
    """Grid-search sharpness and half length to minimize log loss on full and subsampled texts."""
    logit_sums, lengths, true_labels = [], [], []
    for (buckets, counts), label in zip(bags, labels):
        for sample_counts in (
            counts,
            *rng.multinomial([4, 16, 64, 256], counts / counts.sum()),
        ):
            logit_sums.append(sample_counts @ embeddings[buckets] @ weights)
            lengths.append([sample_counts.sum()])
            true_labels.append(label)
    # Add-one label smoothing prevents a perfectly classified sample from implying 100% confidence.
    num_classes = weights.shape[1]
    targets = (np.eye(num_classes)[true_labels] * len(true_labels) + 1) / (
        len(true_labels) + num_classes
    )
    logit_sums, lengths = np.array(logit_sums), np.array(lengths)

    def log_loss(params: tuple[float, float]) -> float:
        probs = _softmax(logit_sums * params[0] / (lengths + params[1]))
        return -(targets * np.log(probs + 1e-300)).sum()

    sharpness_grid = np.geomspace(0.25, 16, 25)
    half_length_grid = np.geomspace(1, 1024, 21)
    return min(
        product(sharpness_grid.tolist(), half_length_grid.tolist()), key=log_loss
    )
