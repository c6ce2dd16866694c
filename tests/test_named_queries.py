"""Validate each named query against its reference SQL."""

import inspect

import pytest

from tests.comparing import assert_matches_sql
from typetrail.plans.index import named_queries

QUERIES = named_queries()
REFERENCE_SQL = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [name for name in QUERIES if REFERENCE_SQL[name]]
ORDERED_QUERIES = {
    "word_stats",
    "top_rankings",
    "leaderboard",
    "players_by_country",
    "common_mistakes",
    "daily_event_counts",
    "frequent_incorrect",
    "quarantine_errors_by_type",
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir),
        REFERENCE_SQL[name],
        sample_dir,
        name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_on_edge_case_tables_with_hot_keys_split(
    spark, awkward_dir, small_tasks, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir),
        REFERENCE_SQL[name],
        awkward_dir,
        name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if REFERENCE_SQL[name]:
        assert_matches_sql(result, REFERENCE_SQL[name], empty_dir)
    else:
        assert result.collect() == []


def test_only_approximate_and_ml_queries_lack_reference_sql():
    assert {name for name in QUERIES if not REFERENCE_SQL[name]} == {
        "approx_players",
        "approx_typing_time_quantiles",
        "approx_common_mistakes",
        "mistake_risk_model",
        "typing_time_model",
        "player_segments",
    }
