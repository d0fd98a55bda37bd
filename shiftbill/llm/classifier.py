"""Document quality classifier: logistic regression over hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbill.frames import materialize_as_table
from shiftbill.functions.sql import columns, alias_exprs
from shiftbill.llm.arrays import changes, expand_counts, ngram_hashes, mix64
from shiftbill.llm.texts import flatten_bytes, split_batches, split_words, select_texts

# Character classes for word shape features; any other character is treated as a lowercase letter.
_SHAPE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    string.punctuation,
)
_BYTE_CLASSES = np.array(
    [
        next((i for i, chars in enumerate(_SHAPE_CLASSES, 1) if chr(byte) in chars), 0)
        for byte in range(256)
    ],
    np.uint64,
)
_INTERCEPT = 0


class TrainingConfig(NamedTuple):
    """Training hyperparameters.

    Attributes:
        max_examples: Maximum number of labelled documents to train on, sampled by a hash of ``doc_id``. Updates run
            sequentially in a single task, so this bounds that task's work regardless of corpus size.
        epochs: Number of times each example is used. All epochs are shuffled into a single sequence.
        max_ngram: Maximum n-gram length, in words.
        hash_bits: The model has ``2 ** hash_bits`` weights, which bounds the data collected and broadcast.
        alpha, beta: The per-weight learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
        l1, l2: L1 and L2 regularization strengths.
    """

    max_examples: int = 10_000
    epochs: int = 3
    max_ngram: int = 2
    hash_bits: int = 20
    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.01


class QualityModel(NamedTuple):
    """A trained model: one weight per hash bucket, and the maximum n-gram length used in training."""

    weights: np.ndarray
    max_ngram: int


def _extract_features(
    texts: pa.Array, max_ngram: int, hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as row index, hash bucket and value arrays (COO format), sorted by row.

    N-grams are built from both words and word shapes, which generalize to unseen words. A shape encodes the classes
    of the first and last characters, and whether the word repeats the previous one. Each value is the square root
    of the term frequency, so feature vectors have roughly the same norm regardless of text length.
    """
    words = split_words(*flatten_bytes(texts))
    word_hashes, (rows, _) = words.hashes(), expand_counts(words.counts())
    first_class = _BYTE_CLASSES[words.data[words.starts]]
    last_class = _BYTE_CLASSES[words.data[words.ends - 1]]
    shape_hashes = mix64(
        first_class << 16 | last_class << 8 | (changes(word_hashes) | changes(rows))
    )
    feature_keys = [np.arange(len(texts)) << hash_bits | _INTERCEPT]
    for length in range(1, max_ngram + 1):
        ngram_end_rows = rows[length - 1 :]
        within_text = rows[: len(ngram_end_rows)] == ngram_end_rows
        for token_hashes in (word_hashes, shape_hashes):
            buckets = (ngram_hashes(token_hashes, length) >> (64 - hash_bits)).view(
                np.int64
            )
            feature_keys.append((ngram_end_rows << hash_bits | buckets)[within_text])
    feature_keys, counts = np.unique(np.concatenate(feature_keys), return_counts=True)
    rows = feature_keys >> hash_bits
    buckets = feature_keys & ((1 << hash_bits) - 1)
    return (
        rows,
        buckets,
        np.where(
            buckets == _INTERCEPT,
            1.0,
            np.sqrt(counts / np.maximum(words.counts(), 1)[rows]),
        ),
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


class FtrlOptimizer:
    """Follow-the-regularized-leader optimizer. Derives each bucket's weight in closed form from two accumulators."""

    def __init__(self, config: TrainingConfig):
        self.training = config
        self.gradients = np.zeros(1 << config.hash_bits)
        self.squares = np.zeros(1 << config.hash_bits)

    def weights(self, buckets: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the weights that minimize the regularized loss so far; exactly 0 where ``abs(gradients) <= l1``."""
        config = self.training
        gradients = self.gradients[buckets]
        denominator = (
            config.beta + np.sqrt(self.squares[buckets])
        ) / config.alpha + config.l2
        return (np.clip(gradients, -config.l1, config.l1) - gradients) / denominator

    def learn(self, buckets: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the accumulators with one example, given as distinct buckets and their feature values."""
        weights = self.weights(buckets)
        old_squares = self.squares[buckets]
        gradient = (_sigmoid(np.sum(weights * values)) - label) * values
        new_squares = old_squares + gradient**2
        self.gradients[buckets] += (
            gradient
            - (np.sqrt(new_squares) - np.sqrt(old_squares))
            / self.training.alpha
            * weights
        )
        self.squares[buckets] = new_squares


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on the documents whose ``quality`` in ``labels`` is 0 or 1.

    Other label values and labels with no matching document are ignored. Rows are deduplicated, and conflicting
    labels resolve to 0. With no training examples, all weights are 0 and every document scores 0.5.
    """
    labelled_df = materialize_as_table(
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*alias_exprs(label="min(quality)"))
        .join(docs.select("doc_id"), "doc_id", "semi"),
        "labelled-ids",
    )
    # Only the smallest keys can be sampled, so pre-filter to avoid shuffling and sorting the rest.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / (1 << 53)
    candidates_df = labelled_df.filter(
        sample_key * labelled_df.count() < 2 * config.max_examples + 100
    )
    sample_df = candidates_df.orderBy(sample_key, "doc_id").limit(config.max_examples)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = FtrlOptimizer(config)
        for batch in split_batches(batches):
            rows, buckets, values = _extract_features(
                batch["text"], config.max_ngram, config.hash_bits
            )
            row_bounds = pairwise(np.searchsorted(rows, np.arange(len(batch) + 1)))
            for label, (start, end) in zip(
                batch["label"].to_pylist(), row_bounds, strict=True
            ):
                optimizer.learn(buckets[start:end], values[start:end], label)
        weights = optimizer.weights()
        yield pa.record_batch(
            {"bucket": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    sparse_weights = (
        select_texts(docs, "binary")
        .join(F.broadcast(sample_df), "doc_id")
        .distinct()
        .repartition(1)
        .withColumns(columns(epoch=f"explode(sequence(1, {config.epochs}))"))
        .sortWithinPartitions(F.xxhash64("epoch", "doc_id"), "doc_id", "text")
        .select("text", "label")
        .mapInArrow(fit, "bucket bigint, weight double")
        .toArrow()
    )
    weights = np.zeros(1 << config.hash_bits)
    weights[sparse_weights["bucket"].to_numpy()] = sparse_weights["weight"].to_numpy()
    return QualityModel(weights, config.max_ngram)


def score(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Return ``doc_id``, ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Scores come from a sparse dot product over the text alone, so identical texts score the same, every row is
    scored regardless of its ``doc_id``, and no shuffle is needed. Null or empty text is scored by the intercept.
    Text is never truncated, other columns are ignored, and empty input produces empty output.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    max_ngram = model.max_ngram
    hash_bits = len(model.weights).bit_length() - 1

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, buckets, values = _extract_features(
                batch["text"], max_ngram, hash_bits
            )
            margins = np.bincount(rows, broadcast_weights.value[buckets] * values)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": _sigmoid(margins)}
            )

    scores_df = select_texts(docs, "binary").mapInArrow(
        predict, "doc_id bigint, score double"
    )
    return scores_df.withColumns(columns(predicted=f"int(score >= {threshold}D)"))


def classify(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    threshold: float = 0.3,
) -> DataFrame:
    """Train on an 80% split by ``doc_id`` hash and score every row. ``held_out`` flags the 20% holdout set.

    Rows with a null ``doc_id`` cannot be matched to a label, so they count as held out.
    """
    held_out_expr = "coalesce(crc32(string(doc_id)) % 5 = 0, true)"
    model = train(docs, labels.filter(f"NOT {held_out_expr}"), config)
    return score(docs, model, threshold).selectExpr(
        "doc_id", f"{held_out_expr} AS held_out", "score", "predicted"
    )
