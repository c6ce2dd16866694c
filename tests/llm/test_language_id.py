from random import Random

import pytest

from tests.building import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from typetrail.llm import queries
from typetrail.llm.corpus import read_corpus
from typetrail.llm.language_id import fit_language_profiles, identify_languages

# Three synthetic languages, two of which share an alphabet.
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "ak ol im en us ka", "cc": "사 과 나 무 ka"}


@pytest.fixture(scope="module")
def profiles(spark):
    rng = Random(7)
    rows = [
        (1, generate_text(rng, 300, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(5)
    ]
    invalid_rows = [(2, None, "aa"), (3, "zzz", None), (None, "123", "digits")]
    return fit_language_profiles(
        with_conflicting_columns(documents(spark, rows + invalid_rows, lang="string"))
    )


def test_training_skips_languages_without_alphabetic_text(profiles):
    assert profiles.languages == ("aa", "bb", "cc")


def test_detects_languages_and_proportions_in_multilingual_text(spark, profiles):
    rng = Random(8)
    mixtures = [{"aa": 1.0}, {"bb": 0.7, "aa": 0.3}, {"cc": 0.5, "bb": 0.3, "aa": 0.2}]
    texts = [
        " ".join(
            generate_text(rng, 2000, SYLLABLES[lang])[: int(4000 * proportion)]
            for lang, proportion in mixture.items()
        )
        for mixture in mixtures
    ]
    results = (
        identify_languages(documents(spark, texts), profiles)
        .orderBy("doc_id")
        .collect()
    )
    for result, mixture in zip(results, mixtures):
        assert result.proportions == pytest.approx(mixture, abs=0.02)
        assert (result.lang_pred, result.score) == pytest.approx(
            next(iter(mixture.items())), abs=0.02
        )


def test_penalty_controls_detection_of_short_foreign_spans(spark, profiles):
    docs = documents(
        spark,
        [
            f"{generate_text(Random(9), 500, SYLLABLES['aa'])} {generate_text(Random(9), 25, SYLLABLES['bb'])}"
        ],
    )
    low_penalty_result, high_penalty_result = (
        identify_languages(docs, profiles, penalty).first().proportions
        for penalty in (2, 100)
    )
    assert (set(low_penalty_result), high_penalty_result) == ({"aa", "bb"}, {"aa": 1.0})


def test_handles_edge_cases(spark, profiles):
    # The long text starts in "aa" but is mostly "bb".
    long_text = f"{generate_text(Random(1), 100_000, SYLLABLES['aa'])} {generate_text(Random(1), 200_000, SYLLABLES['bb'])}"
    rows = identify_languages(
        with_conflicting_columns(documents(spark, [(0, long_text), *EDGE_CASE_ROWS])),
        profiles,
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert (
                row.lang_pred in ({"bb"} if row.doc_id == 0 else SYLLABLES)
                and 0 < row.score <= 1
            )
        else:
            assert (row.lang_pred, row.score, row.proportions) == ("und", 0, {})


def test_empty_tables(spark, profiles):
    empty_profiles = fit_language_profiles(documents(spark, [], lang="string"))
    assert collect_rows(
        identify_languages(documents(spark, ["word"]), empty_profiles),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(documents(spark, []), profiles).isEmpty()


def test_held_out_accuracy(spark, sample_dir):
    result = queries.document_languages(spark, sample_dir).join(
        read_corpus(spark, sample_dir), "doc_id"
    )
    predictions = collect_rows(result.filter("held_out"), "lang", "lang_pred")
    assert (
        sum(lang == predicted for lang, predicted in predictions)
        >= 0.98 * len(predictions)
        > 200
    )
