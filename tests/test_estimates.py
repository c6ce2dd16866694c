"""Validate sketches against exact counts and evaluate models on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import (
    timestamp_at,
    make_event_log_df,
    make_df,
    make_log_row,
    collect_rows,
    collect_column,
)
from tests.comparing import assert_matches_sql, run_sql
from typetrail.jobs.publish import store_player_sketches
from typetrail.operators import models, segments, sketches
from typetrail.plans.models import DEFAULT_SPLIT
from typetrail.plans.shared_sql import DEDUPLICATED_EVENTS_CTE, IS_TYPED_EVENT_SQL
from typetrail.schemas import TYPED_CORRECT, TYPED_INCORRECT
from typetrail.sources.exports import read_table

TIMED_WORD_FILTER = "event_type = 'word_typed_correct' AND word != '' AND time_to_type_ms BETWEEN 1 AND 90000"


def test_estimates_distinct_players_from_overlapping_sketches(spark, lake):
    rng = Random(8)
    visits = [
        (
            str(rng.randrange(60_000)),
            timestamp_at(days=rng.choice([0, 1, 6, 7, 20])),
            "KR",
        )
        for _ in range(100_000)
    ]
    visits += [
        ("", timestamp_at(), None),
        ("a", timestamp_at(), None),
        ("a", timestamp_at(days=1), None),
        ("a", timestamp_at(), ""),
    ]
    for batch in (visits[:70_000], visits[50_000:]):
        events = make_df(
            spark,
            {"session_id": "string", "timestamp": "timestamp", "country": "string"},
            batch,
        )
        sketch_table = store_player_sketches(
            lake, events.repartition(4).withColumn("web_context", F.struct("country"))
        )
    sessions_by_day_country = defaultdict(set)
    for session_id, timestamp, country in visits:
        sessions_by_day_country[timestamp.date(), country].add(session_id)

    estimates = collect_rows(sketches.estimate_players(sketch_table.read()))
    assert Counter(row[:2] for row in estimates) == Counter(
        sessions_by_day_country.keys()
    )
    for day, country, players, players_7d in estimates:
        sessions_7d = set().union(
            *(
                sessions_by_day_country[day - timedelta(days=days_ago), country]
                for days_ago in range(7)
            )
        )
        assert (players, players_7d) == pytest.approx(
            (len(sessions_by_day_country[day, country]), len(sessions_7d)), rel=0.05
        )


def test_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = Random(9)
    long_tailed_times = sorted(int(rng.paretovariate(1) * 300) for _ in range(150_000))
    times_by_word = {"": [2**62 + 1], "사과": [0, 5, 5], "long": long_tailed_times}
    rows = [
        (True, word, time_ms)
        for word in times_by_word
        for time_ms in times_by_word[word]
    ]
    rows += [(False, "x", 1), (True, None, 1), (True, "x", None), (True, "x", -1)]
    attempts = make_df(
        spark,
        {
            "was_correct": "boolean",
            "matched_word": "string",
            "time_to_type_ms": "bigint",
        },
        rows,
    )
    estimates = sorted(
        collect_rows(sketches.typing_time_quantiles(attempts.repartition(8)))
    )
    assert [row[:2] for row in estimates] == [
        (len(word), len(values)) for word, values in times_by_word.items()
    ]
    for (_, n, *quantiles), values in zip(estimates, times_by_word.values()):
        for p, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                quantile
                in values[
                    max(0, math.floor((p - 0.005) * n) - 1) : math.ceil((p + 0.005) * n)
                ]
            )


def test_frequent_mistakes_finds_heavy_hitters_within_tolerance(spark):
    common_counts = {f"common {n}": 20 * n for n in range(1, 50)}
    rare_counts = {f"rare {n}": 1 for n in range(120_000)}
    exact_counts = Counter({"": 50_000} | common_counts | rare_counts)
    rows = [(False, text) for text in exact_counts.elements()] + [
        (True, "right"),
        (False, None),
    ] * 5_000
    attempts = make_df(
        spark, {"was_correct": "boolean", "attempted_word": "string"}, rows
    )
    estimates = dict(collect_rows(sketches.frequent_mistakes(attempts.repartition(4))))
    tolerance = 0.001 * exact_counts.total()
    assert {
        text for text, count in exact_counts.items() if count > 2 * tolerance
    } <= set(estimates)
    assert all(
        exact_counts[text] >= tolerance and abs(count - exact_counts[text]) <= tolerance
        for text, count in estimates.items()
    )


def test_session_history_includes_only_strictly_earlier_events(spark, small_tasks):
    events = make_event_log_df(
        spark,
        *(make_log_row(TYPED_INCORRECT, n // 20) for n in range(60)),
        make_log_row(TYPED_INCORRECT, 9, "s2"),
    )
    history = models.with_session_history(events, F.struct("event_type"))
    assert Counter(collect_column(history, "earlier_mistakes")) == {
        0: 21,
        20: 20,
        40: 20,
    }


def test_mistake_model_meets_auc_threshold_on_held_out_attempts(spark, sample_dir):
    scored = (
        models.predict_mistakes(
            read_table(spark, sample_dir, "game_events"), DEFAULT_SPLIT
        )
        .toArrow()
        .to_pandas()
    )
    n_positive = scored.was_wrong.sum()
    n_negative = (~scored.was_wrong).sum()
    roc_auc = (
        scored.risk.rank()[scored.was_wrong].sum() - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)
    assert len(scored) > 500
    assert roc_auc >= 0.62


def test_typing_time_model_outperforms_training_median_baseline(spark, sample_dir):
    predictions = models.predict_typing_times(
        read_table(spark, sample_dir, "game_events"), DEFAULT_SPLIT
    )
    actual_ms, predicted_ms = np.array(
        collect_rows(predictions, "actual_ms", "predicted_ms")
    ).T
    sql = f"WITH {DEDUPLICATED_EVENTS_CTE} SELECT median(time_to_type_ms) FROM kept WHERE {TIMED_WORD_FILTER} AND timestamp < '2026-02-09'"
    assert len(actual_ms) > 500
    assert (
        np.abs(actual_ms - predicted_ms).mean()
        <= 0.7 * np.abs(actual_ms - run_sql(sql, sample_dir)[0][0].as_py()).mean()
    )


def test_models_return_valid_predictions_for_all_edge_cases(
    spark, awkward_dir, small_tasks
):
    events = read_table(spark, awkward_dir, "game_events")
    held_out_filter = "timestamp >= '2026-02-09'"
    risks = models.predict_mistakes(events, DEFAULT_SPLIT)
    typing_times = models.predict_typing_times(events, DEFAULT_SPLIT)
    attempts_sql = f"""WITH {DEDUPLICATED_EVENTS_CTE} SELECT event_id, event_type = 'word_typed_incorrect' AS was_wrong FROM kept
                   WHERE {IS_TYPED_EVENT_SQL} AND IF(was_wrong, intended_word, word) != '' AND {held_out_filter}"""
    assert_matches_sql(risks.drop("risk"), attempts_sql, awkward_dir)
    words_sql = f"WITH {DEDUPLICATED_EVENTS_CTE} SELECT event_id, time_to_type_ms AS actual_ms FROM kept WHERE {TIMED_WORD_FILTER} AND {held_out_filter}"
    assert_matches_sql(typing_times.drop("predicted_ms"), words_sql, awkward_dir)
    assert all(0 <= risk <= 1 for risk in collect_column(risks, "risk"))
    assert all(
        0 < time_ms < math.inf
        for time_ms in collect_column(typing_times, "predicted_ms")
    )


@pytest.mark.parametrize("split", [0, 1])
def test_models_handle_zero_or_one_training_example(spark, split):
    events = make_event_log_df(
        spark,
        *(
            make_log_row(TYPED_CORRECT, n, word="red", time_to_type_ms=600)
            for n in range(2)
        ),
    )
    risks = collect_column(models.predict_mistakes(events, timestamp_at(split)), "risk")
    assert [0 < risk < 1 for risk in risks] == [True] * (2 - split)
    typing_times = collect_column(
        models.predict_typing_times(events, timestamp_at(split)), "predicted_ms"
    )
    assert typing_times == pytest.approx([600] * (2 - split))


def test_segments_are_ordered_with_low_within_cluster_variance(spark, sample_dir):
    result = segments.player_segments(read_table(spark, sample_dir, "game_events"))
    rows = np.array(collect_rows(result, *segments.SESSION_METRICS, "segment"))
    scaled_features = (rows[:, :3] - rows[:, :3].mean(axis=0)) / rows[:, :3].std(axis=0)
    labels = rows[:, 3].astype(int)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [scaled_features[labels == segment].mean(axis=0) for segment in range(4)]
    )
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.4 * (
        scaled_features**2
    ).sum()
    assert centroids[0].sum() < centroids[3].sum()


def test_session_metrics_match_reference_sql(spark, awkward_dir):
    sql = f"""
        WITH {DEDUPLICATED_EVENTS_CTE}
        SELECT session_id, avg(IF(event_type = 'word_typed_correct', 0, 1)) FILTER ({IS_TYPED_EVENT_SQL}) AS error_rate,
            avg(IF(event_type = 'word_missed', 1, 0)) FILTER (event_type IN ('word_typed_correct', 'word_missed'))
            AS miss_rate,
            sum(time_to_type_ms) FILTER ({TIMED_WORD_FILTER}) / sum(length(word)) FILTER ({TIMED_WORD_FILTER}) AS ms_per_char
        FROM kept GROUP BY session_id HAVING ms_per_char IS NOT NULL"""
    assert_matches_sql(
        segments.compute_session_metrics(read_table(spark, awkward_dir, "game_events")),
        sql,
        awkward_dir,
    )


def test_identical_sessions_share_a_segment(spark):
    events = make_event_log_df(
        spark,
        *(
            make_log_row(TYPED_CORRECT, 0, session_id, word="red", time_to_type_ms=600)
            for session_id in "abc"
        ),
    )
    assert collect_column(segments.player_segments(events), "segment") == [0, 0, 0]
