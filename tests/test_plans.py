"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest

from typetrail.operators.validation import validate_strictly
from typetrail.plans.index import named_queries
from typetrail.session import overridden
from typetrail.sources.exports import read_table


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, awkward_dir):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_executed_plan(named_queries()[name](spark, awkward_dir))


def test_validation_parses_once_without_a_shuffle(spark, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "raw_lines")
    plan_text = get_executed_plan(
        validate_strictly(lines_df).filter(
            "is_valid AND event_type = 'game_over' AND metadata.final_score > 0"
        )
    )
    assert (
        plan_text.count("from_json("),
        plan_text.count("Exchange"),
        plan_text.count("Python"),
    ) == (1, 0, 0)


def test_unused_payload_fields_are_pruned(plan):
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan("running_scoreboard"))
    assert "metadata:struct<word:string,current_speed:double>" in read_schema
    assert "web_context" not in read_schema


def test_filters_are_pushed_down(plan):
    assert "EqualTo(event_type,word_typed_incorrect)" in plan("frequent_incorrect")
    assert "GreaterThan(file_created_at" in plan("scan_after_watermark")


@pytest.mark.parametrize(
    "name",
    [
        "game_totals",
        "game_sequence",
        "running_scoreboard",
        "word_outcomes",
        "visible_words_replay",
    ],
)
def test_game_queries_shuffle_once_by_event_id_and_once_by_session_id(plan, name):
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan(name)) == [
        "session_id",
        "event_id",
    ]


def test_top_n_queries_apply_limit_before_shuffle(plan):
    assert all(
        "TakeOrderedAndProject" in plan(name)
        for name in ("top_rankings", "leaderboard", "common_mistakes")
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan("verified_leaderboard"))


@pytest.mark.parametrize(
    "name", ["attempts_with_catalog", "word_stats", "word_difficulty", "speed_trends"]
)
def test_catalog_is_broadcast_only_below_threshold(spark, plan, name):
    assert "BroadcastHashJoin" in plan(name)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert not re.search("Broadcast|Cartesian", plan(name))
