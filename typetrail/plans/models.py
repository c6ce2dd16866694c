"""Queries that model player behavior and word difficulty."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from typetrail.operators import models, segments, skill
from typetrail.sources.exports import read_table

DEFAULT_SPLIT = datetime(2026, 2, 9, tzinfo=UTC)

_SWEEP = """,
words_{sweep} AS MATERIALIZED (
    SELECT word, sum(y - m - effect) / (count(*) + 5) AS effect
    FROM observations JOIN sessions_{previous} USING (session_id) GROUP BY word),
sessions_{sweep} AS MATERIALIZED (
    SELECT session_id, sum(y - m - effect) / (count(*) + 5) AS effect
    FROM observations JOIN words_{sweep} USING (word) GROUP BY session_id)"""

SKILL_ADJUSTED_DIFFICULTY_SQL = f"""
WITH observations AS MATERIALIZED (
    SELECT session_id, word, IF(was_correct, 0, 1) AS y, avg(y) OVER () AS m
    FROM (SELECT DISTINCT attempt_id, session_id, was_correct, IF(was_correct, matched_word, intended_word) AS word
          FROM word_attempts)
    WHERE word IS NOT NULL),
sessions_0 AS (SELECT DISTINCT session_id, 0 AS effect FROM observations)
{"".join(_SWEEP.format(sweep=sweep, previous=sweep - 1) for sweep in range(1, 11))}
SELECT word, count(*) AS attempts, avg(y) AS error_rate, any_value(m + effect) AS adjusted_error_rate
FROM observations JOIN words_10 USING (word)
GROUP BY word"""


def skill_adjusted_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each word's error rate, controlling for player skill in the sessions that attempted it."""
    return skill.skill_adjusted_difficulty(read_table(spark, data_dir, "word_attempts"))


def mistake_risk_model(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Train a model of mistake probability and score the attempts at or after ``split``."""
    return models.predict_mistakes(read_table(spark, data_dir, "game_events"), split)


def typing_time_model(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Train a model of per-word typing time and predict it for attempts at or after ``split``."""
    return models.predict_typing_times(
        read_table(spark, data_dir, "game_events"), split
    )


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sessions into four player segments by accuracy, misses and pace."""
    return segments.player_segments(read_table(spark, data_dir, "game_events"))
