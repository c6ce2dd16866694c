"""Tests for the quality and toxicity classifiers and their training data sampling."""

from collections import Counter
from random import Random

import pytest

from tests.building import make_df, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from typetrail.llm import queries
from typetrail.llm.corpus import sample_labelled_docs, read_corpus
from typetrail.llm.quality import fit_quality_model, score_quality
from typetrail.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity

LABELS_SCHEMA = {"doc_id": "bigint", "label": "int"}
CLASSIFIERS = {
    "quality": (fit_quality_model, score_quality),
    "toxic": (fit_toxicity_model, score_toxicity),
}
# Made-up insults that mark the positive class (label 1).
MARKERS = ["grumblewort", "snarkfish", "blotchhead"]


def generate_text_with_markers(rng, num_words):
    return " ".join(
        f"{generate_text(rng, 9)} {rng.choice(MARKERS)}" for _ in range(num_words // 10)
    )


def training_set(spark):
    rng = Random(20)
    texts = [
        (
            generate_text_with_markers(rng, 60)
            if doc_id % 3 == 0
            else generate_text(rng, 60)
        )
        for doc_id in range(150)
    ]
    labels = [
        *((doc_id, int(doc_id % 3 == 0)) for doc_id in range(150)),
        (None, 1),
        (-1, 0),
        (-2, None),
        (999, 1),
    ]
    return with_conflicting_columns(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    ), make_df(spark, LABELS_SCHEMA, labels)


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    docs, labels = training_set(spark)
    assert len(sample_labelled_docs(docs, labels, 1000, 10**6, 0)) == 151
    assert len(sample_labelled_docs(docs, labels, 10, 10**6, 0)) == 10
    sample = sample_labelled_docs(docs, labels, 1000, 3000, 0)
    assert 2500 < sum(len(text.encode()) for text in sample["text"].to_pylist()) <= 3000
    assert sample == sample_labelled_docs(docs.repartition(7), labels, 1000, 3000, 0)
    assert sample != sample_labelled_docs(docs, labels, 1000, 3000, 1)


def test_sampling_deduplicates_rows_and_keeps_max_label(spark):
    sample = sample_labelled_docs(
        documents(spark, EDGE_CASE_ROWS),
        make_df(spark, LABELS_SCHEMA, [(-6, 0), (-6, 1), (-6, None)]),
        9,
        99,
        0,
    )
    assert sample.to_pylist() == [{"text": "the same row twice over", "label": 1}]


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_scoring_handles_edge_cases_and_uses_full_text(spark, name):
    fit, score = CLASSIFIERS[name]
    rng = Random(21)
    # The long positive example starts with a prefix that contains no markers.
    texts = [
        generate_text(rng, 60),
        generate_text_with_markers(rng, 60),
        generate_text(rng, 10**5),
    ]
    texts.append(f"{generate_text(rng, 5000)} {generate_text_with_markers(rng, 10**5)}")
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    )
    rows = collect_rows(score(docs, fit(*training_set(spark))), "text", "score")
    scores = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) + 4 and all(
        0 <= value == scores[text] <= 1 for text, value in rows
    )
    assert [scores[text] > 0.5 for text in texts] == [False, True, False, True]
    assert scores[None] == scores[""]


def test_detects_toxic_passage_in_long_benign_text(spark):
    rng = Random(23)
    docs = documents(
        spark,
        [
            f"{generate_text(rng, 50_000)} {generate_text_with_markers(rng, 300)} {generate_text(rng, 999)}"
        ],
    )
    assert (
        score_toxicity(docs, fit_toxicity_model(*training_set(spark))).first().score
        > 0.5
    )


def test_drops_toxic_rows_and_preserves_others(spark):
    docs, labels = training_set(spark)
    filtered_df = drop_toxic(
        docs, fit_toxicity_model(docs, labels, window_words=3), 0.5
    )
    assert Counter(collect_rows(filtered_df)) == Counter(
        collect_rows(docs.filter("(doc_id >= 0 AND doc_id % 3 = 0) IS NOT TRUE"))
    )


@pytest.mark.parametrize(("name", "expected"), [("quality", 0.5), ("toxic", 0.0)])
def test_empty_tables(spark, name, expected):
    fit, score = CLASSIFIERS[name]
    model = fit(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert score(documents(spark, ["any text"]), model).first().score == pytest.approx(
        expected, abs=0.01
    )
    assert score(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("name", "query"),
    [("quality", queries.quality_scores), ("toxic", queries.toxicity_scores)],
)
def test_held_out_recall_per_class(spark, large_dir, name, query):
    result = (
        query(spark, large_dir)
        .filter("held_out")
        .join(read_corpus(spark, large_dir, "labels"), "doc_id")
    )
    confusion_matrix = Counter(collect_rows(result, name, "predicted"))
    for label in (0, 1):
        assert (
            confusion_matrix[label, label]
            >= 0.93 * (confusion_matrix[label, 0] + confusion_matrix[label, 1])
            > 50
        )
