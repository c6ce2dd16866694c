"""A fastText-style text classifier on averaged embeddings of hashed words and character n-grams.

See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typetrail.llm.arrays import (
    to_code_points,
    hash_words,
    hash_ngrams,
    split_words,
    segment_sums,
    slice_texts_by_bytes,
)
from typetrail.llm.corpus import sample_labelled_docs
from typetrail.shipping import distribute_package

BUCKET_BITS = 19
SHORTEST_NGRAM, LONGEST_NGRAM = 2, 4
# Averaging divides the gradient among thousands of features, so embeddings use a larger step size than the softmax.
_EMBEDDING_STEP, _SOFTMAX_STEP = 100, 0.01


@dataclass(frozen=True)
class QualityModel:
    """An embedding per feature hash bucket, plus a softmax layer over the labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5_000,
    max_bytes: int = 16 * 2**20,
    dimensions: int = 8,
    epochs: int = 8,
    min_steps: int = 10_000,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Train the classifier by stochastic gradient descent on ``labels`` (``doc_id``, ``label`` of 0 or 1).

    Uses a seeded sample of at most ``max_rows`` untruncated texts totalling at most ``max_bytes``; see
    ``sample_labelled_docs`` for label edge cases. Small samples are trained beyond ``epochs`` until ``min_steps``
    updates have been made. With no labels, the model scores every text 0.5.
    """
    sample = sample_labelled_docs(docs, labels, max_rows, max_bytes, seed)
    feature_bags = list(_build_feature_bags(sample["text"].combine_chunks()))
    targets = np.eye(2)[sample["label"].to_numpy().clip(0, 1)]
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**BUCKET_BITS, dimensions), np.float32)
    bias = np.zeros(2)
    output_weights = rng.normal(size=(dimensions, 2)) / np.sqrt(dimensions)

    n_epochs = max(epochs, -(-min_steps // len(feature_bags))) if feature_bags else 0
    train_order = [
        example_idx
        for _ in range(n_epochs)
        for example_idx in rng.permutation(len(feature_bags))
    ]
    for step, example_idx in enumerate(train_order):
        buckets, frequencies = feature_bags[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        logits = hidden @ output_weights + bias
        error = np.exp(logits - np.logaddexp(*logits)) - targets[example_idx]
        error *= learning_rate * (1 - step / len(train_order))
        embeddings[buckets] = vectors - np.outer(
            frequencies, (_EMBEDDING_STEP * output_weights @ error).astype(np.float32)
        )
        output_weights -= _SOFTMAX_STEP * np.outer(hidden, error)
        bias -= _SOFTMAX_STEP * error
    return QualityModel(embeddings, output_weights, bias)


def score_quality(
    docs: DataFrame, model: QualityModel, column: str = "score"
) -> DataFrame:
    """Add or replace ``column`` with the probability of label 1 for the full ``text``.

    A null or empty text has no features and is scored from the bias alone. Rows are scored independently, so duplicate
    rows get the same score and empty input gives an empty result.
    """
    distribute_package(docs.sparkSession)
    # Averaging and the output layer are both linear, so each embedding's log-odds can be precomputed.
    log_odds = docs.sparkSession.sparkContext.broadcast(
        (model.embeddings @ np.diff(model.output)).astype("f4").ravel()
    )
    bias = model.bias[1] - model.bias[0]

    def predict_proba(texts: pa.Array) -> np.ndarray:
        log_odds_sum = n_features = 0
        for buckets, offsets in _extract_features(texts):
            log_odds_sum = log_odds_sum + segment_sums(
                log_odds.value.take(buckets, mode="wrap"), offsets
            )
            n_features = n_features + np.diff(offsets)
        return np.exp(
            -np.logaddexp(0, -(log_odds_sum / np.maximum(n_features, 1) + bias))
        )

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    predict_proba(texts[row_slice])
                    for row_slice in slice_texts_by_bytes(texts)
                ]
            )
        )

    return docs.withColumn(column, score("text"))


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets and per-text offsets for words, word bigrams and each character n-gram length.

    Case and punctuation are preserved.
    """
    vocabulary, word_indices, word_offsets = split_words(texts)
    unigrams, bigrams = hash_ngrams(
        hash_words(vocabulary)[word_indices], word_offsets, 2
    )
    # Map all repeated-word bigrams to one feature, so repetition is detected even for words unseen in training.
    is_repeat = np.zeros(len(word_indices) + 1, bool)
    is_repeat[1:-1] = word_indices[1:] == word_indices[:-1]
    is_repeat[word_offsets] = False
    bigrams[is_repeat[:-1]] = 0
    yield from (
        (_hash_to_bucket(hashes), word_offsets) for hashes in (unigrams, bigrams)
    )

    code_points, char_offsets = to_code_points(texts)
    for hashes in islice(
        hash_ngrams(code_points, char_offsets, LONGEST_NGRAM), SHORTEST_NGRAM - 1, None
    ):
        yield _hash_to_bucket(hashes), char_offsets


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - BUCKET_BITS)).view(np.int64)


def _build_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for row_slice in slice_texts_by_bytes(texts):
        feature_groups = list(_extract_features(texts[row_slice]))
        for i in range(row_slice.stop - row_slice.start):
            features = [
                buckets[offsets[i] : offsets[i + 1]]
                for buckets, offsets in feature_groups
            ]
            buckets, counts = np.unique(
                np.concatenate(features, dtype=np.int32), return_counts=True
            )
            yield buckets, (counts / counts.sum()).astype(np.float32)
