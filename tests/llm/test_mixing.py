from collections import Counter, defaultdict
from random import Random

import pytest

from tests.building import make_df, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_lowercase_words,
)
from typetrail.llm import queries
from typetrail.llm.mixing import assign_cyclic_weights, mix, plan_mix, water_fill

SOURCES_SCHEMA = {"source": "string", "source_size": "bigint", "weight": "double"}


def make_edge_case_corpus():
    rng = Random(2)
    sources = ["hot"] * 4 + ["a", "B", "é", "", None]
    rows = [
        *enumerate(generate_text(rng, rng.randrange(1, 40)) for _ in range(600)),
        *EDGE_CASE_ROWS,
        *[(-9, "a b c")] * 50,
    ]
    return [(*row, rng.choice(sources)) for row in rows] + [
        (-20, None, "silent"),
        (-21, "w " * 10**5, "long"),
    ]


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (0.01, [3.0, 3.0, 2.0, 2.0, 0.0]),
        (1.0, [20.0, 200.0, 390.0, 390.0, 0.0]),
        (5.0, [20, 200, 800, 800, 0]),
    ],
)
def test_water_filling_caps_targets_and_redistributes_excess(spark, budget, expected):
    sources = make_df(
        spark,
        SOURCES_SCHEMA,
        [
            ("a", 10, 3.0),
            ("b", 100, 3.0),
            ("c", 400, 2.0),
            ("d", 400, 2.0),
            ("e", 90, 0.0),
        ],
    )
    targets = collect_rows(water_fill(sources, budget, 2).orderBy("source"), "target")
    assert [target for (target,) in targets] == pytest.approx(expected)


def test_redistributed_excess_can_saturate_another_source(spark):
    sources = make_df(
        spark, SOURCES_SCHEMA, [("a", 10, 1.0), ("b", 300, 1.0), ("c", 690, 1.0)]
    )
    assert collect_rows(water_fill(sources, 1.5, 2).orderBy("source"), "target") == [
        (20,),
        (600,),
        (880,),
    ]


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [(1, "", source) for source in ("é", None, "a", "B", "a", "")],
        source="string",
    )
    assert dict(collect_rows(assign_cyclic_weights(docs, (3, 1, 2)))) == {
        "": 3,
        "B": 1,
        "a": 2,
        "é": 3,
        None: 1,
    }


def test_assigns_source_weights_across_multiple_tasks(spark, small_tasks):
    docs = documents(
        spark,
        [(1, "", source) for source in (*(f"{n:03}" for n in range(200)), None)],
        source="string",
    )
    assert dict(collect_rows(assign_cyclic_weights(docs, range(7)))) == {
        f"{n:03}": n % 7 for n in range(200)
    } | {None: 200 % 7}


def test_every_source_is_within_half_a_document_of_its_target(spark, sample_dir):
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_dir).collect():
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
        assert all(row.taken <= 2 * row.size for row in rows)
    targets, sizes = zip(
        *((rows[0].target, rows[0].source_size) for rows in rows_by_source.values())
    )
    assert sum(targets) == pytest.approx(1.5 * sum(sizes))


def test_mix_matches_planned_repeat_counts_for_edge_case_rows(spark):
    rows = make_edge_case_corpus()
    docs = with_conflicting_columns(documents(spark, rows, source="string"))
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    plan = collect_rows(
        plan_mix(docs, weights, 0.2, 2.5), "doc_id", "source", "size", "repeats"
    )
    assert Counter(row[:3] for row in plan) == Counter(
        (doc_id, source, len(split_lowercase_words(text)))
        for doc_id, text, source in rows
    )
    assert {row[3] for row in plan} == {0, 1, 2, 3}

    mixed_docs = mix(docs.repartition(5), weights, 0.2, 2.5)
    assert mixed_docs.dtypes == docs.dtypes
    repeat_counts = Counter(
        (doc_id, source, len(split_lowercase_words(text)))
        for doc_id, text, source in collect_rows(mixed_docs, "doc_id", "text", "source")
    )
    assert repeat_counts == Counter(row[:3] for row in plan for _ in range(row[3]))


def test_partial_epoch_depends_on_seed_and_excludes_unweighted_sources(spark):
    docs = documents(spark, make_edge_case_corpus(), source="string")
    weights = make_df(
        spark,
        {"source": "string", "weight": "double"},
        [("hot", 1.0), ("a", -1.0), ("B", None)],
    )
    first_sample, second_sample = (
        set(collect_rows(mix(docs, weights, 0.02, 2, seed), "doc_id", "source"))
        for seed in (1, 2)
    )
    assert first_sample != second_sample
    assert {source for _, source in first_sample | second_sample} == {"hot"}


def test_handles_empty_input(spark):
    docs = documents(spark, [], source="string")
    assert plan_mix(docs, assign_cyclic_weights(docs, (1,)), 1.5, 2).isEmpty()
