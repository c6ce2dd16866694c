import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.building import make_df, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.test_plans import get_executed_plan
from typetrail.llm import decontamination, queries
from typetrail.llm.corpus import read_corpus
from typetrail.llm.decontamination import (
    BenchmarkIndex,
    MatchRule,
    decontaminate,
    find_contamination,
)

BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}


def normal(text):
    return re.sub(r"[\W_]+", " ", text.lower()).lstrip()


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance from ``passage`` to any substring of ``text``.

    Uses Sellers' algorithm over the full edit distance matrix.
    """
    text_chars = np.array(list(text), "U1")
    columns = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for passage_char in passage:
        costs = np.append(
            costs[0] + 1,
            np.minimum(costs[:-1] + (text_chars != passage_char), costs[1:] + 1),
        )
        costs = np.minimum.accumulate(costs - columns) + columns
    return costs.min()


def brute_force_matches(text, items, rule):
    for item_id, item in enumerate(normal(item).rstrip() for item in items):
        passages = [
            item[start : start + rule.passage_length]
            for start in rule.passage_starts(len(item))
        ]
        edit_distance = min(
            (
                min_substring_edit_distance(passage, normal(text))
                for passage in passages
            ),
            default=None,
        )
        if passages and edit_distance <= rule.budget(len(passages[0])):
            yield item_id, edit_distance


@pytest.mark.parametrize("hits_at_once", [50, 2**20])
@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(30, 8, 0.2, 4), MatchRule(20, 5, 0.0, 5)]
)
def test_index_search_matches_brute_force_alignment(monkeypatch, rule, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = Random(4)
    items = [
        *(
            generate_text(rng, num_words, "ka lo mi ne")
            for num_words in (2, 6, 9, 14, 20, 40)
        ),
        "ab" * 30,
        "?!",
    ]
    texts = [
        generate_text(rng, rng.choice([0, 9]), "ka lo mi ne")
        + "".join(
            apply_random_edits(
                rng,
                item[rng.choice([0, 3, 50]) :],
                rng.randrange(len(item) // 6 + 1),
                "akl ",
            )
        )
        + generate_text(rng, rng.choice([0, 9]), "ka lo mi ne")
        for item in rng.choices(items, k=80)
    ]
    actual = (
        BenchmarkIndex(list(range(len(items))), items, rule)
        .search(pa.array(texts))
        .to_pylist()
    )
    expected = [list(brute_force_matches(text, items, rule)) for text in texts]
    assert [
        sorted(tuple(match.values()) for match in matches) for matches in actual
    ] == expected
    assert 15 < sum(map(bool, expected)) < 70


def test_matches_do_not_cross_document_boundaries():
    item = generate_text(Random(5), 30)[:70]
    assert BenchmarkIndex([1], [item], MatchRule()).search(
        pa.array([item[:35], item[35:]])
    ).to_pylist() == [[], []]


@pytest.mark.parametrize("block_length", [100, 2**21])
def test_handles_edge_cases_in_documents_and_benchmark(spark, block_length):
    rng = Random(6)
    first, second, third = (generate_text(rng, 30) for _ in range(3))
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, third),
        (4, None),
        (5, ""),
        (6, "one id"),
    ]
    texts = [
        f"{second.upper()}!! {first.replace(' ', ' | ')}",
        f"{generate_text(rng, 200_000)} {third}",
        generate_text(rng, 99),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    )

    matches_df = find_contamination(
        docs, make_df(spark, BENCHMARK_SCHEMA, items), block_length=block_length
    )
    matches = {
        row.doc_id: [tuple(match) for match in row.matches]
        for row in matches_df.collect()
        if row.matches
    }
    assert matches == {0: [(1, 0), (2, 0)], 1: [(None, 0)]}
    clean_df = decontaminate(
        docs, make_df(spark, BENCHMARK_SCHEMA, items), block_length=block_length
    )
    assert (clean_df.dtypes, clean_df.count()) == (docs.dtypes, len(EDGE_CASE_ROWS) + 1)


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        normal(text).rstrip()
        for (text,) in collect_rows(read_corpus(spark, sample_dir, "benchmark"), "text")
    ]
    docs = [
        (doc_id, normal(text))
        for doc_id, text in collect_rows(
            read_corpus(spark, sample_dir), "doc_id", "text"
        )
    ]
    result = queries.benchmark_contamination(spark, sample_dir)
    assert get_executed_plan(result).count("ArrowEvalPython") == 1
    assert dict(collect_rows(result, "doc_id", "contaminated")) == {
        doc_id: any(item in text for item in items) for doc_id, text in docs
    }


def test_empty_tables(spark):
    assert (
        decontaminate(
            documents(spark, ["a text"]), make_df(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 1
    )
    assert find_contamination(
        documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, [(1, "x" * 50)])
    ).isEmpty()
