"""Toxicity classification based on compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary (non-toxic) text. Every window of a document is
compressed with both. Windows that compress better with the toxic dictionary are compared with two sets of thresholds:
bytes saved and compressed size. A logistic regression, calibrated on documents held out from dictionary training,
converts the rates of windows that pass each threshold into a score.

Toxic documents are mostly ordinary text, so zstandard's built-in frequency-based trainer produces dictionaries that
differ only by chance. They are therefore trained discriminatively: the toxic dictionary holds the words that
distinguish toxic documents, and the ordinary one holds the harmless words that the toxic dictionary compresses best.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typetrail.llm.arrays import (
    lengths_to_offsets,
    normalize_texts,
    hash_words,
    hash_ngrams,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    split_words,
    slice_texts_by_bytes,
)
from typetrail.llm.corpus import sample_labelled_docs
from typetrail.shipping import distribute_package

# A toxic word saves only a few bytes, which would be lost in the noise of a longer window.
WINDOW_WORDS = 1
# Long texts are scored on their worst passage of at least this many windows, so harmless text cannot dilute the score.
PASSAGE_WINDOWS = 300
# Thresholds for the toxic dictionary, in bytes: minimum savings and maximum compressed size.
SAVINGS = np.arange(1, 7)
REMAINDERS = np.arange(2, 8)
TOXIC_WORDS, HARMLESS_WORDS = 1_000, 4_000
NUM_FOLDS = 5
# Minimum lift (toxic rate / ordinary rate) and log-likelihood ratio for a word or stem to indicate toxic text.
_LEAST_LIFT, _LEAST_EVIDENCE = 16, 8
_STEM_LENGTHS = range(3, 9)
_SKETCH_SIZE = 8
# Smoothing: assume this many extra windows that pass no threshold, so that one word cannot dominate a short text.
_PRIOR_WINDOWS = 50
# Padding: zstandard finds no matches at the edges of its input, and stores a block raw unless it shrinks enough.
_HEAD = "\2"
_TAIL = "\0" * 32
_DICTIONARY_EDGE = "\1" * 8
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY2,
    "min_match": 6,
    "window_log": 18,
    "hash_log": 17,
    "search_log": 4,
}


@dataclass(frozen=True)
class Dictionaries:
    """Raw content of the ordinary and toxic compression dictionaries."""

    ordinary: bytes
    toxic: bytes

    def lengths(self, windows: pa.Array) -> Iterator[np.ndarray]:
        """Yield compressed window sizes, minus that of an empty window, for the ordinary then the toxic dictionary."""
        padded = (
            pc.binary_join_element_wise(_HEAD, windows, _TAIL, " ")
            .cast(pa.binary())
            .to_numpy(False)
        )
        parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
        for content in (self.ordinary, self.toxic):
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            compress = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=parameters
            ).compress
            yield np.fromiter(map(len, map(compress, padded)), np.int64) - len(
                compress((_HEAD + _TAIL).encode())
            )


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and calibrated feature weights."""

    dictionaries: Dictionaries
    weights: np.ndarray
    window_words: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(
            _extract_features(self.dictionaries, texts, self.window_words)
            @ self.weights
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 24 * 2**20,
    window_words: int = WINDOW_WORDS,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on ``labels`` (``doc_id``, ``label`` of 1 for toxic and 0 for ordinary).

    Uses a seeded sample of at most ``max_rows`` whole texts totalling at most ``max_bytes``; see
    ``sample_labelled_docs`` for label edge cases. Near-duplicates in the sample are counted once. If there are no toxic
    examples, every text scores close to 0.
    """
    sample = sample_labelled_docs(docs, labels, max_rows, max_bytes, seed)
    return train(
        sample["text"].combine_chunks(), sample["label"].to_numpy() > 0, window_words
    )


def train(
    texts: pa.Array, is_toxic: np.ndarray, window_words: int = WINDOW_WORDS
) -> ToxicityModel:
    """Train a model on an in-memory sample."""
    is_unique = np.fromiter(_flag_unique_texts(texts), bool, len(texts))
    texts = texts.filter(is_unique)
    is_toxic = is_toxic[is_unique]
    fold_ids = np.argsort(np.argsort(is_toxic, kind="stable")) % NUM_FOLDS
    words, counts = _document_frequencies(texts, fold_ids * 2 + is_toxic, 2 * NUM_FOLDS)
    counts = counts.reshape(NUM_FOLDS, 2, -1)

    features = np.zeros((len(texts), len(SAVINGS) + len(REMAINDERS) + 2))
    for fold in np.unique(fold_ids):
        out_of_fold_dicts = _train_dictionaries(
            words, *(counts.sum(axis=0) - counts[fold])
        )
        features[fold_ids == fold] = _extract_features(
            out_of_fold_dicts, texts.filter(fold_ids == fold), window_words
        )
    return ToxicityModel(
        _train_dictionaries(words, *counts.sum(axis=0)),
        _fit_logistic_regression(features, is_toxic),
        window_words,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add or replace ``column`` with the probability that the whole ``text`` is toxic.

    Text is lowercased and only letters are used. A text that is null or has no letters scores the same as one in which
    no window saves any bytes. Rows are scored independently, so duplicate rows get the same score and empty input
    produces empty output.
    """
    return docs.withColumn(column, _toxicity_score(docs, model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``score_toxicity`` score is below the threshold."""
    return docs.filter(_toxicity_score(docs, model) < threshold)


def _toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    distribute_package(docs.sparkSession)
    return F.arrow_udf(lambda texts: pa.array(model.probabilities(texts)), "double")(
        "text"
    )


def _normalize_texts(texts: pa.Array) -> Iterator[pa.Array]:
    for rows in slice_texts_by_bytes(texts):
        code_points, offsets = normalize_texts(texts[rows], digits=False)
        joined = code_points.tobytes().decode("utf-32-le")
        yield pa.array([joined[start:end] for start, end in zip(offsets, offsets[1:])])


def _tokenize(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Apply ``split_words`` to batches of lowercased, letters-only text, collapsing consecutive duplicate words."""
    for rows in slice_texts_by_bytes(texts, 2**22):
        vocabulary, indices, offsets = split_words(
            pa.concat_arrays(list(_normalize_texts(texts[rows])))
        )
        run_starts = find_run_offsets(indices, offsets_to_parent_indices(offsets))[:-1]
        yield vocabulary, indices[run_starts], np.searchsorted(run_starts, offsets)


def _extract_features(
    dictionaries: Dictionaries, texts: pa.Array, window_words: int
) -> np.ndarray:
    """Return per-text features: log rates of windows passing each threshold, a confidence term and an intercept."""
    features = []
    for vocabulary, indices, offsets in _tokenize(texts):
        counts = -(-np.diff(offsets) // window_words)
        if window_words > 1:
            starts = np.repeat(offsets[:-1], counts) + window_words * concat_ranges(
                np.zeros_like(counts), counts
            )
            word_lists = pa.LargeListArray.from_arrays(
                np.append(starts, len(indices)), vocabulary.take(indices)
            )
            windows = pc.binary_join(word_lists, " ").dictionary_encode()
            vocabulary = windows.dictionary
            indices = windows.indices.to_numpy()
        ordinary_sizes, toxic_sizes = dictionaries.lengths(vocabulary)

        hits = np.flatnonzero((toxic_sizes < ordinary_sizes)[indices])
        bytes_saved = (ordinary_sizes - toxic_sizes)[indices[hits]]
        hit_sizes = toxic_sizes[indices[hits]]
        features.append(
            _worst_passage_features(
                counts,
                hits,
                [
                    *(bytes_saved >= SAVINGS[:, None]),
                    *(hit_sizes <= REMAINDERS[:, None]),
                ],
            )
        )
    return np.concatenate(features)


def _worst_passage_features(
    counts: np.ndarray, hits: np.ndarray, threshold_masks: list[np.ndarray]
) -> np.ndarray:
    """Split texts of ``counts`` windows evenly into passages and return the features of each text's worst passage.

    The worst passage is the one with the highest sum of log pass rates across all thresholds.
    """
    n_passages = np.maximum(counts // PASSAGE_WINDOWS, 1)
    offsets = lengths_to_offsets(n_passages)
    text_ids = offsets_to_parent_indices(offsets)
    starts = (
        lengths_to_offsets(counts)[text_ids]
        + concat_ranges(np.zeros_like(n_passages), n_passages)
        * counts[text_ids]
        // n_passages[text_ids]
    )
    sizes = np.diff(starts, append=counts.sum())
    passage_ids = np.searchsorted(starts, hits, "right") - 1
    smoothed_sizes = sizes + _PRIOR_WINDOWS
    rates = np.log1p(
        [
            100 * np.bincount(passage_ids, mask, len(sizes)) / smoothed_sizes
            for mask in threshold_masks
        ]
    )
    worst_passages = np.lexsort([rates.sum(axis=0), text_ids])[offsets[1:] - 1]
    return np.stack([*rates, sizes / smoothed_sizes, np.ones(len(sizes))], axis=1)[
        worst_passages
    ]


def _flag_unique_texts(texts: pa.Array) -> Iterator[bool]:
    """Yield True for each text that is not a near-duplicate of earlier ones. Duplicates would skew word frequencies."""
    seen = set()
    for vocabulary, indices, offsets in _tokenize(texts):
        *_, trigram_hashes = hash_ngrams(hash_words(vocabulary)[indices], offsets, 3)
        for start, end in zip(offsets, offsets[1:]):
            sketch = set(np.sort(trigram_hashes[start:end])[:_SKETCH_SIZE].tolist())
            yield 2 * len(sketch & seen) <= len(sketch)
            seen |= sketch


def _document_frequencies(
    texts: pa.Array, groups: np.ndarray, n_groups: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and their document frequencies, indexed by group and word."""
    words = [pa.array([], pa.string())]
    word_groups = [groups[:0]]
    n_processed = 0
    for vocabulary, indices, offsets in _tokenize(texts):
        pairs = np.sort(offsets_to_parent_indices(offsets) << 32 | indices)
        pairs = pairs[find_run_offsets(pairs)[:-1]]
        words.append(vocabulary.take(pairs & 0xFFFFFFFF))
        word_groups.append(groups[n_processed + (pairs >> 32)])
        n_processed += len(offsets) - 1
    encoded = pa.concat_arrays(words).dictionary_encode()
    counts = np.zeros((n_groups, len(encoded.dictionary)), np.int32)
    np.add.at(counts, (np.concatenate(word_groups), encoded.indices.to_numpy()), 1)
    return encoded.dictionary, counts


def _train_dictionaries(
    words: pa.Array, ordinary_freqs: np.ndarray, toxic_freqs: np.ndarray
) -> Dictionaries:
    """Build both dictionaries from each word's document frequency in ordinary and toxic texts."""
    toxic_prior = (toxic_freqs.sum() + 1) / (
        toxic_freqs.sum() + ordinary_freqs.sum() + 2
    )

    def log_likelihood_ratio(n_ordinary: np.ndarray, n_toxic: np.ndarray) -> np.ndarray:
        toxic_rate = n_toxic / toxic_prior
        ordinary_rate = n_ordinary / (1 - toxic_prior)
        total = n_toxic + n_ordinary + 1e-9
        ratio = n_toxic * np.log(toxic_rate / total + 1e-9) + n_ordinary * np.log(
            ordinary_rate / total + 1e-9
        )
        return ratio * (toxic_rate > _LEAST_LIFT * ordinary_rate)

    # A word that is too rare to score on its own may still share a predictive stem with other words.
    word_scores = scores = log_likelihood_ratio(ordinary_freqs, toxic_freqs)
    for length in _STEM_LENGTHS:
        stem_ids = (
            pc.utf8_slice_codeunits(words, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        scores = np.maximum(
            scores,
            log_likelihood_ratio(
                np.bincount(stem_ids, ordinary_freqs),
                np.bincount(stem_ids, toxic_freqs),
            )[stem_ids]
            * (word_scores > 0),
        )
    scores = scores * (scores >= _LEAST_EVIDENCE)
    toxic_content = _build_dictionary_content(words, scores, TOXIC_WORDS)

    harmless = np.flatnonzero((ordinary_freqs > 0) & (scores == 0))
    baseline_sizes, toxic_sizes = Dictionaries(
        _DICTIONARY_EDGE.encode(), toxic_content
    ).lengths(words.take(harmless))
    ordinary_content = _build_dictionary_content(
        words.take(harmless),
        (baseline_sizes - toxic_sizes).clip(0) ** 2 * ordinary_freqs[harmless],
        HARMLESS_WORDS,
    )
    return Dictionaries(ordinary_content, toxic_content)


def _build_dictionary_content(
    words: pa.Array, scores: np.ndarray, max_words: int
) -> bytes:
    """Concatenate the top-scoring words. The highest scores come last, where match offsets are shortest."""
    top = np.argsort(scores, kind="stable")[-max_words:]
    return " ".join(
        [
            _DICTIONARY_EDGE,
            *words.take(top[scores[top] > 0]).to_pylist(),
            _DICTIONARY_EDGE,
        ]
    ).encode()


def _fit_logistic_regression(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression using Newton's method. An empty text is added as a negative example."""
    identity = np.eye(features.shape[1])
    features = np.vstack([features, identity[-1]])
    is_toxic = np.append(is_toxic, False)
    weights = np.zeros(len(identity))
    ridge = identity * np.where(identity[-1], 0.001, 0.1)
    for _ in range(25):
        predicted = _sigmoid(features @ weights)
        hessian = (features.T * predicted * (1 - predicted)) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (predicted - is_toxic) + ridge @ weights
        )
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
