"""Language identification with support for multilingual documents.

Each text is split into short segments that are assumed to be monolingual. Character n-gram models give the likelihood
of every segment in every language, and expectation-maximisation (EM) estimates the document's language proportions.
Another language is selected only if it improves the log-likelihood by more than a penalty. See Lui, Lau and Baldwin,
"Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typetrail.llm.arrays import (
    lengths_to_offsets,
    normalize_texts,
    hash_ngrams,
    concat_ranges,
    slice_texts_by_bytes,
)
from typetrail.shipping import distribute_package

UNDETERMINED = "und"
NGRAM_ORDER = 4
BUCKET_BITS = 18
# Limits the size of the broadcast model, which takes 1 MB per language.
MAX_LANGUAGES = 256
SEGMENT_LENGTH = 40
_EM_STEPS = 8
# Weight for interpolating each language's distribution with the overall mean, so that no n-gram has zero probability.
_SMOOTHING = 0.01
_RESULT_SCHEMA = (
    "struct<lang_pred: string, score: double, proportions: map<string, double>>"
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log-probabilities for each hash bucket of character n-grams."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def identify(self, texts: pa.Array, penalty: float) -> pa.StructArray:
        """Compute the ``identify_languages`` output columns for a batch of texts."""
        letters, offsets = normalize_texts(texts, digits=False)
        is_scorable = (np.diff(offsets) > 0) & bool(self.languages)
        proportions = np.zeros((len(texts), len(self.languages)))
        scores = np.zeros(len(texts))
        predictions = np.full(len(texts), len(self.languages))
        if is_scorable.any():
            segments = self._segments(
                letters, np.append(offsets[:-1][is_scorable], offsets[-1])
            )
            selected = _select_languages(segments, penalty)
            proportions[is_scorable], predictions[is_scorable] = (
                selected.T,
                selected.argmax(axis=0),
            )
            scores[is_scorable] = segments.support()[
                predictions[is_scorable], np.arange(is_scorable.sum())
            ].clip(0, 1)

        labels, (rows, languages) = pa.array(
            [*self.languages, UNDETERMINED]
        ), np.nonzero(proportions)
        map_offsets = lengths_to_offsets(np.count_nonzero(proportions, axis=1)).astype(
            np.int32
        )
        proportion_maps = pa.MapArray.from_arrays(
            map_offsets, labels.take(languages), proportions[rows, languages]
        )
        return pa.StructArray.from_arrays(
            [labels.take(predictions), scores, proportion_maps],
            ["lang_pred", "score", "proportions"],
        )

    def _segments(self, letters: np.ndarray, offsets: np.ndarray) -> "_Segments":
        counts = np.maximum(np.diff(offsets) // SEGMENT_LENGTH, 1)
        starts = np.repeat(offsets[:-1], counts) + SEGMENT_LENGTH * concat_ranges(
            np.zeros_like(counts), counts
        )
        log_likelihoods = np.zeros((len(self.languages), len(starts)), np.float32)
        for buckets in _buckets(letters, offsets):
            for total, log_probs in zip(log_likelihoods, self.log_probabilities):
                total += np.add.reduceat(log_probs.take(buckets, mode="wrap"), starts)
        # Each letter is counted once per n-gram order, so scale the sum down to avoid overconfidence.
        likelihoods = np.exp(
            np.maximum(
                (log_likelihoods - log_likelihoods.max(axis=0)) / NGRAM_ORDER, -50
            )
        )
        return _Segments(likelihoods, np.diff(starts, append=len(letters)), counts)


@dataclass(frozen=True)
class _Segments:
    """Likelihoods by language and segment, segment lengths, and segment counts per text."""

    likelihoods: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(self.counts)[:-1], axis=-1)

    def support(self) -> np.ndarray:
        """Return each language's mean posterior probability over each text's segments, assuming a uniform prior."""
        return (
            self.per_text(self.likelihoods / self.likelihoods.sum(axis=0)) / self.counts
        )

    def fit(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the allowed languages and return each text's length-weighted proportions and log-likelihood."""
        proportions = (allowed / allowed.sum(axis=0)).astype(np.float32)
        for _ in range(_EM_STEPS):
            posterior = np.repeat(proportions, self.counts, axis=1) * self.likelihoods
            likelihood = posterior.sum(axis=0)
            posterior /= likelihood
            proportions = (
                np.maximum(self.per_text(posterior) / self.counts, 1e-9) * allowed
            ).astype(np.float32)
        weighted_proportions = self.per_text(posterior * self.lengths) / self.per_text(
            self.lengths
        )
        return weighted_proportions, self.per_text(np.log(likelihood, dtype=np.float64))


def fit_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Fit n-gram profiles on every ``text`` with a non-null ``lang``. Languages with no letters are omitted."""
    distribute_package(docs.sparkSession)
    labelled = docs.filter("lang IS NOT NULL").select("lang", "text")
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"A model holds {MAX_LANGUAGES} languages at most.")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket bigint, count bigint"
    )
    table = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(pc.unique(table["lang"]).to_pylist())
    counts = np.zeros((len(languages), 2**BUCKET_BITS), np.float32)
    language_indices = pc.index_in(table["lang"], pa.array(languages, pa.string()))
    counts[language_indices.to_numpy(), table["bucket"].to_numpy()] = table[
        "count"
    ].to_numpy()
    language_probs = counts / counts.sum(axis=1, keepdims=True)
    background_probs = (language_probs.sum(axis=0) + 2.0**-BUCKET_BITS) / (
        len(languages) + 1
    )
    return LanguageProfiles(
        tuple(languages),
        np.log((1 - _SMOOTHING) * language_probs + _SMOOTHING * background_probs),
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 2.0
) -> DataFrame:
    """Add or overwrite the ``lang_pred``, ``score`` and ``proportions`` columns, computed from the full ``text``.

    ``proportions`` maps each selected language to its fraction of the letters. ``lang_pred`` is the language with the
    largest proportion, with ties broken by name. ``score`` is its mean probability over the segments, which is low for
    mixed-language and very short texts. Each selected language incurs a cost of ``penalty`` times the log letter count.

    Null texts, texts without letters and all texts when ``profiles`` is empty get ``und``, 0 and an empty map. Rows are
    processed independently, so duplicate rows get the same result and empty input gives empty output.
    """
    distribute_package(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.arrow_udf(_RESULT_SCHEMA)
    def identify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model_bc.value.identify(texts[rows], penalty)
                for rows in slice_texts_by_bytes(texts)
            ]
        )

    result = identify("text")
    return docs.withColumns(
        {name: result[name] for name in ("lang_pred", "score", "proportions")}
    )


def _select_languages(segments: _Segments, penalty: float) -> np.ndarray:
    """Return each text's proportions, greedily adding top-ranked languages while the penalized likelihood improves."""
    n_languages = len(segments.likelihoods)
    n_texts = len(segments.counts)
    initial_proportions, _ = segments.fit(np.ones((n_languages, n_texts), bool))
    ranks = np.argsort(np.argsort(-initial_proportions, axis=0, kind="stable"), axis=0)
    cost = penalty * np.log1p(segments.per_text(segments.lengths))

    selected, log_likelihood = segments.fit(ranks == 0)
    is_improving = np.ones(n_texts, bool)
    for top_k in range(2, n_languages + 1):
        proportions, next_log_likelihood = segments.fit(ranks < top_k)
        is_improving &= next_log_likelihood - cost > log_likelihood
        if not is_improving.any():
            break
        selected = np.where(is_improving, proportions, selected)
        log_likelihood = next_log_likelihood
    return selected


def _buckets(letters: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    return (
        (hashes >> (64 - BUCKET_BITS)).view(np.int64)
        for hashes in hash_ngrams(letters, offsets, NGRAM_ORDER)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(lambda: np.zeros(2**BUCKET_BITS, np.int64))
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in slice_texts_by_bytes(texts):
                for buckets in _buckets(*normalize_texts(texts[rows], digits=False)):
                    np.add.at(counts_by_language[language.as_py()], buckets, 1)
    for language, counts in counts_by_language.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "count": counts[nonzero],
            }
        )
