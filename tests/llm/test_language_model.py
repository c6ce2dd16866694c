import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_lowercase_words,
)
from typetrail.llm import language_model, queries
from typetrail.llm.language_model import FREQUENCY_LEVELS, learn_weights, score_texts


def extract_trigrams(text):
    tokens = ["start", "start", *split_lowercase_words(text), "end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count(texts):
    """Return the n-gram counts and the number of times each context is followed by a token."""
    ngram_counts = Counter(
        trigram[-n:]
        for text in texts
        for trigram in extract_trigrams(text)
        for n in (1, 2, 3)
    )
    return ngram_counts, Counter(ngram[:-1] for ngram in ngram_counts.elements())


def compute_reference_estimates(trigram, ngram_counts, context_counts, vocab_size):
    bucket = 0
    estimates = [1 / (vocab_size + 1), 0, 0, 0]
    for n in (1, 2, 3):
        if context_count := context_counts[trigram[-n:-1]]:
            bucket, estimates[n] = (
                n * FREQUENCY_LEVELS + context_count.bit_length() - 1,
                ngram_counts[trigram[-n:]] / context_count,
            )
    return bucket, estimates


def test_held_out_counts_and_scores_match_brute_force(spark, monkeypatch):
    captured = {}

    def spy_learn_weights(*cells):
        captured.update(cells=cells, weights=learn_weights(*cells))
        return captured["weights"]

    monkeypatch.setattr(language_model, "learn_weights", spy_learn_weights)
    rng = Random(10)
    rows = [
        *enumerate(
            generate_text(rng, rng.randrange(60), "ka KA lo É é") for _ in range(60)
        ),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = score_texts(docs, F.col("doc_id") % 5 != 0, block_bytes=700)

    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 5]
    ngram_counts, context_counts = count(train_texts)
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def quantize_log2(estimates):
        return tuple(
            round(math.log2(max(estimate, 2.0**-255))) for estimate in estimates
        )

    held_out_counts = Counter()
    for text in train_texts:
        leave_one_out_counts = [
            corpus_counts - doc_counts
            for corpus_counts, doc_counts in zip(
                (ngram_counts, context_counts), count([text])
            )
        ]
        cells = (
            compute_reference_estimates(trigram, *leave_one_out_counts, vocab_size)
            for trigram in extract_trigrams(text)
        )
        held_out_counts.update(
            (bucket, quantize_log2(estimates)) for bucket, estimates in cells
        )
    buckets, estimates, token_counts = captured["cells"]
    assert (
        dict(zip(zip(buckets, map(quantize_log2, estimates.T)), token_counts))
        == held_out_counts
    )

    def compute_expected_row(doc_id, text):
        unigram_counts = [
            ngram_counts[trigram[-1:]] for trigram in extract_trigrams(text)
        ]
        cells = [
            compute_reference_estimates(
                trigram, ngram_counts, context_counts, vocab_size
            )
            for trigram in extract_trigrams(text)
        ]
        base_score = sum(
            math.log10((frequency + 1) / (total_tokens + vocab_size + 1))
            for frequency in unigram_counts
        )
        score = sum(
            math.log10(captured["weights"][:, bucket] @ estimates)
            for bucket, estimates in cells
        )
        return (
            doc_id,
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            total_tokens,
            round(base_score, 6),
            round(score, 6),
        )

    columns = (
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        F.round("base_score", 6),
        F.round("score", 6),
    )
    assert Counter(collect_rows(result, *columns)) == Counter(
        compute_expected_row(*row) for row in rows
    )


def test_em_weights_maximize_held_out_likelihood():
    # Of 10,000 tokens in one bucket, 2,000 have only a nonzero uniform estimate and the rest only a nonzero unigram estimate.
    weights = learn_weights(
        np.full(2, FREQUENCY_LEVELS), np.eye(2), np.array([2000, 8000])
    )
    assert weights[:, FREQUENCY_LEVELS] == pytest.approx([0.2, 0.8], abs=1e-3)
    assert weights[:, 0].tolist() == [1, 0]
    assert weights.sum(axis=0) == pytest.approx(1)


def test_word_order_affects_score_of_very_long_text(spark):
    texts = ["a b c d " * 100_000, "d c b a " * 100_000, *["a b c d a b c d"] * 20]
    forward_row, reversed_row = (
        score_texts(documents(spark, texts), F.col("doc_id") > 1)
        .orderBy("doc_id")
        .take(2)
    )
    assert (forward_row.n_tokens, forward_row.base_score) == (
        400_001,
        pytest.approx(reversed_row.base_score),
    )
    assert (
        reversed_row.score < forward_row.base_score < forward_row.score
        and forward_row.perplexity < 2
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = queries.language_model_scores(spark, sample_dir).filter("held_out")
    score, base_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores = score_texts(documents(spark, ["a b"]), F.lit(False), order=1)
    assert collect_rows(
        untrained_scores, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    ) == [(3, 0, 0, 0, 0)]
    assert score_texts(documents(spark, []), F.lit(True)).isEmpty()
