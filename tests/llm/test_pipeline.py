from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from tests.building import collect_rows, collect_column
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.test_lost_executors import losing_executors
from typetrail.llm import queries
from typetrail.llm.corpus import read_corpus
from typetrail.llm.workspace import stored, workspace

__all__ = ["losing_executors"]


def run_stages(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, data_dir))
        yield docs


def test_each_stage_applies_its_transformation(spark, sample_dir):
    docs = read_corpus(spark, sample_dir)
    *stage_outputs, records = run_stages(spark, docs, sample_dir)
    assert all(
        df.dtypes == docs.dtypes and df.subtract(docs).isEmpty() for df in stage_outputs
    )
    non_toxic_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        collect_column(df, "doc_id") for df in stage_outputs
    )

    toxicity_labels = dict(
        collect_rows(read_corpus(spark, sample_dir, "labels"), "doc_id", "toxic")
    )
    counts_before = Counter(toxicity_labels.values())
    counts_after = Counter(toxicity_labels.get(doc_id) for doc_id in non_toxic_ids)
    assert (
        counts_after[1] <= 0.15 * counts_before[1]
        and counts_after[0] >= 0.95 * counts_before[0]
    )
    assert (
        len(set(collect_column(stage_outputs[1], "text")))
        == len(deduplicated_ids)
        < len(non_toxic_ids)
    )
    contaminated_ids = set(
        collect_column(
            queries.benchmark_contamination(spark, sample_dir).filter("contaminated"),
            "doc_id",
        )
    )
    assert (
        set(decontaminated_ids)
        == set(deduplicated_ids) - contaminated_ids
        != set(deduplicated_ids)
    )
    assert set(mixed_ids) < set(decontaminated_ids) and set(
        Counter(mixed_ids).values()
    ) == {1, 2}
    assert sorted(collect_column(records, "doc_id")) == sorted(mixed_ids)
    assert sorted(collect_rows(corpus_pipeline.run(spark, sample_dir))) == sorted(
        collect_rows(records)
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(*row, None) for row in [*EDGE_CASE_ROWS, (0, "long text " * 200_000)]]],
)
def test_all_stages_handle_edge_case_rows_and_empty_input(spark, small_dir, rows):
    docs = with_conflicting_columns(documents(spark, rows, source="string"))
    *stage_outputs, records = run_stages(spark, docs, small_dir)
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    assert set(collect_column(records, "doc_id")) == {row[0] for row in rows}


def test_results_are_unchanged_by_executor_loss(spark, small_dir, request):
    expected = sorted(collect_rows(queries.language_model_scores(spark, small_dir)))
    request.getfixturevalue("losing_executors")
    assert (
        sorted(collect_rows(queries.language_model_scores(spark, small_dir)))
        == expected
    )


def test_workspace_removes_only_its_own_tables(spark):
    with workspace(spark) as store:
        temporary_file, retained_file = (
            write(spark.range(1)).inputFiles()[0] for write in (store, stored)
        )
    assert [
        Path(urlparse(file).path).exists() for file in (temporary_file, retained_file)
    ] == [False, True]
