"""Text scoring with a word n-gram language model smoothed by deleted interpolation.

A token's probability interpolates the uniform distribution with the maximum-likelihood estimate of every order whose
context was seen in training. Interpolation weights are bucketed by the longest seen context and its log2 frequency.
They are fitted by expectation-maximisation (EM) on leave-one-out counts: each training document in turn is subtracted
from the counts and predicted from the rest. See Jelinek and Mercer, "Interpolated Estimation of Markov Source
Parameters from Sparse Data" (1980).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typetrail.llm.arrays import hash_ngrams, offsets_to_parent_indices, segment_sums
from typetrail.llm.word_blocks import (
    BLOCK_BYTES,
    WordBlock,
    count_across_blocks,
    map_with_counts,
    build_word_blocks,
)
from typetrail.llm.workspace import stored, workspace

MAX_ORDER = 4
# Contexts seen 2**(FREQUENCY_LEVELS - 1) times or more share a bucket.
FREQUENCY_LEVELS = 24
_END = np.uint64(1)
_EM_STEPS = 60
_SCORES = "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class _TrainingStats:
    """Document count, token count and vocabulary size of the training set."""

    documents: int
    tokens: int
    vocabulary: int


def score_texts(
    docs: DataFrame, train: Column, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Fit the model on the rows where ``train`` is true, then score the full text of every row.

    Texts are tokenized into ASCII-lowercased words, identified by 64-bit hashes, followed by one end token. All
    out-of-vocabulary words share one vocabulary entry. Returns one row per input row with ``doc_id``, ``trained``,
    ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (log10 probability under an add-one unigram baseline),
    ``score`` (log10 probability under the model) and ``perplexity``.

    A null or empty text contains only the end token, and a null ``train`` is treated as false. Duplicate rows and rows
    with a null id count as separate documents. With no training rows, every token is unknown and both scores are 0.
    Empty input gives an empty result, and other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 1 and {MAX_ORDER}.")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(train, F.lit(False)).alias("trained"),
        "text",
    )
    with workspace(docs.sparkSession) as store:
        blocks = store(build_word_blocks(texts, block_bytes))
        counts = [
            store(count_across_blocks(blocks, partial(_count_ngrams, n)))
            for n in range(1, order + 1)
        ]
        n_tokens, vocab_size = (
            counts[0].agg(F.sum("n_occurrences"), F.sum("n_counted")).first()
        )
        n_docs = blocks.select(F.inline("rows")).filter("trained").count()
        totals = _TrainingStats(n_docs, n_tokens or 0, vocab_size or 0)

        partial_counts = map_with_counts(
            blocks,
            counts,
            partial(_count_leave_one_out_estimates, totals),
            "cell bigint, tokens bigint",
        )
        histogram = (
            store(partial_counts.groupBy("cell").agg(F.sum("tokens").alias("tokens")))
            .toArrow()
            .sort_by("cell")
        )
        weights = learn_weights(
            *_decode_cells(histogram["cell"].to_numpy(), order),
            histogram["tokens"].to_numpy(),
        )

        scores = stored(
            map_with_counts(
                blocks, counts, partial(_score_block, totals, weights), _SCORES
            )
        )
    perplexity = F.pow(F.lit(10), -F.col("score") / F.col("n_tokens"))
    return scores.withColumns(
        {"train_tokens": F.lit(totals.tokens).cast("long"), "perplexity": perplexity}
    )


def learn_weights(
    buckets: np.ndarray, estimates: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Fit interpolation weights by order (0 is uniform) and bucket, using EM to maximise held-out likelihood."""
    orders = np.arange(len(estimates))
    usable = orders[:, None] <= np.repeat(orders, FREQUENCY_LEVELS)
    weights = usable / usable.sum(axis=0)
    for _ in range(_EM_STEPS):
        responsibilities = weights[:, buckets] * estimates
        responsibilities *= tokens / responsibilities.sum(axis=0)
        # Add a pseudocount to each usable order so the weights of rare buckets stay above zero.
        expected_counts = usable * (
            np.stack(
                [np.bincount(buckets, row, usable.shape[1]) for row in responsibilities]
            )
            + 1
        )
        weights = expected_counts / expected_counts.sum(axis=0)
    return weights


def _tokenize_block(block: WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's tokens (including end tokens), document offsets and per-token training mask."""
    offsets = block.bounds + np.arange(len(block.bounds))
    train_mask = np.repeat(np.asarray(block.rows.field("trained")), np.diff(offsets))
    return np.insert(block.words, block.bounds[1:], _END), offsets, train_mask


def _count_ngrams(n: int, block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    tokens, offsets, train_mask = _tokenize_block(block)
    *_, keys = hash_ngrams(tokens, offsets, n)
    unique_keys, ngram_indices = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(
        ngram_indices[train_mask], minlength=len(unique_keys)
    )


def _index_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """For each order, map the n-gram ending at each token to its index among the block's distinct n-grams."""
    return (
        np.unique(keys, return_inverse=True)[1]
        for keys in hash_ngrams(tokens, offsets, order)
    )


def _estimate_probabilities(
    counts: Iterator[np.ndarray],
    offsets: np.ndarray,
    documents: int,
    tokens: int | np.ndarray,
    vocabulary: int,
) -> tuple[np.ndarray, list]:
    """Return each token's bucket and estimates from order 0 up, given the counts of the n-grams ending at it."""
    buckets = np.zeros(offsets[-1], np.int32)
    estimates = [1 / (vocabulary + 1)]
    context_counts = np.broadcast_to(tokens, buckets.shape)
    for n, ngram_counts in enumerate(counts, 1):
        estimates.append(ngram_counts / np.maximum(context_counts, 1))
        frequency_level = np.minimum(np.frexp(context_counts)[1], FREQUENCY_LEVELS) - 1
        np.copyto(
            buckets, n * FREQUENCY_LEVELS + frequency_level, where=context_counts > 0
        )
        # The next order's context is the preceding n-gram, or the document start, which occurs once per document.
        context_counts = np.roll(ngram_counts, 1)
        context_counts[offsets[:-1]] = documents
    return buckets, estimates


def _count_leave_one_out_estimates(
    totals: _TrainingStats, block: WordBlock, counts: list[np.ndarray]
) -> pa.Table:
    """Build a histogram of training tokens by bucket and estimates, leaving out each token's own document.

    Each cell key packs one byte for the bucket and one per estimate, quantized to a power of two. The number of cells
    is therefore polylogarithmic in the corpus size, small enough to collect to the driver.
    """
    tokens, offsets, train_mask = _tokenize_block(block)
    doc_indices = offsets_to_parent_indices(offsets)

    def exclude_own_document(
        ngram_counts: np.ndarray, ngram_indices: np.ndarray
    ) -> np.ndarray:
        _, pair_indices, in_doc_counts = np.unique(
            doc_indices * len(ngram_counts) + ngram_indices,
            return_inverse=True,
            return_counts=True,
        )
        return (ngram_counts[ngram_indices] - in_doc_counts[pair_indices]) * train_mask

    remaining_counts = map(
        exclude_own_document, counts, _index_ngrams(tokens, offsets, len(counts))
    )
    remaining_tokens = totals.tokens - np.diff(offsets)[doc_indices]
    buckets, estimates = _estimate_probabilities(
        remaining_counts,
        offsets,
        totals.documents - 1,
        remaining_tokens,
        totals.vocabulary,
    )
    cells = np.zeros((len(tokens), 8), np.uint8)
    cells[:, 0] = buckets
    for n, estimate in enumerate(estimates):
        cells[:, n + 1] = np.rint(-np.log2(np.maximum(estimate, 2.0**-255)))
    cell_keys, n_tokens = np.unique(
        cells.view(np.int64).ravel()[train_mask], return_counts=True
    )
    return pa.table({"cell": cell_keys, "tokens": n_tokens})


def _decode_cells(cells: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    fields = np.ascontiguousarray(cells.view(np.uint8).reshape(-1, 8).T, np.int64)
    return fields[0], 2.0 ** -fields[1 : order + 2]


def _score_block(
    totals: _TrainingStats,
    weights: np.ndarray,
    block: WordBlock,
    counts: list[np.ndarray],
) -> pa.Table:
    tokens, offsets, _ = _tokenize_block(block)
    per_token_counts = map(np.take, counts, _index_ngrams(tokens, offsets, len(counts)))
    buckets, estimates = _estimate_probabilities(
        per_token_counts, offsets, totals.documents, totals.tokens, totals.vocabulary
    )
    probabilities = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights, estimates)
    )
    unigram_counts = np.rint(estimates[1] * totals.tokens)
    return pa.table(
        {
            "doc_id": block.rows.field("doc_id"),
            "trained": block.rows.field("trained"),
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums(unigram_counts > 0, offsets, np.int64),
            "base_score": segment_sums(
                np.log10(
                    (unigram_counts + 1) / (totals.tokens + totals.vocabulary + 1)
                ),
                offsets,
            ),
            "score": segment_sums(np.log10(probabilities), offsets),
        }
    )
