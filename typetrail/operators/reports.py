"""Common reporting queries on the sessions, attempts and events tables. Input rows are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typetrail.functions.events import is_event_type
from typetrail.functions.matching import common_prefix_length
from typetrail.functions.text import lower_case
from typetrail.functions.times import to_utc_date
from typetrail.operators.skew import repeat_rows
from typetrail.schemas import GAME_LENGTH_MS, MISSES_TO_LOSE, TYPED_INCORRECT

# Browser timers can fire slightly early or late.
CLOCK_TOLERANCE_MS = 100


def players_by_country(sessions: DataFrame) -> DataFrame:
    """Count distinct sessions per country, in descending order."""
    players = sessions.groupBy("country").agg(
        F.count_distinct("session_id").alias("players")
    )
    return players.orderBy(F.desc("players"), "country")


def avg_score_by_language(sessions: DataFrame) -> DataFrame:
    """Compute the average final score per browser locale, which may differ from the game language."""
    return sessions.groupBy("language").agg(F.avg("final_score").alias("avg_score"))


def session_totals(sessions: DataFrame) -> DataFrame:
    """Return one row with totals for session rows, distinct countries, words typed and words missed."""
    return sessions.agg(
        F.count("*").alias("total_sessions"),
        F.count_distinct("country").alias("countries"),
        F.try_sum("words_typed").alias("total_correct"),
        F.try_sum("words_missed").alias("total_missed"),
    )


def with_end_reason(sessions: DataFrame) -> DataFrame:
    """Infer each game's ``end_reason``, which browsers do not log: 'missed', 'timeout', 'completed' or 'unknown'."""
    misses = F.col("words_missed")
    played_ms = F.col("active_play_time_ms")
    reason = (
        F.when(misses >= MISSES_TO_LOSE, "missed")
        .when(played_ms >= GAME_LENGTH_MS - CLOCK_TOLERANCE_MS, "timeout")
        .when(misses.isNull() | played_ms.isNull(), "unknown")
        .otherwise("completed")
    )
    return sessions.withColumn("end_reason", reason)


def attempts_by_correctness(attempts: DataFrame) -> DataFrame:
    """Count correct and incorrect attempts, with the average number of visible words for each."""
    return attempts.groupBy("was_correct").agg(
        F.count("*").alias("attempts"),
        F.avg("visible_words_count").alias("avg_visible"),
    )


def avg_visible_on_mistakes(attempts: DataFrame) -> DataFrame:
    """Return one row with the average number of visible words across incorrect attempts."""
    return attempts.filter(~F.col("was_correct")).agg(
        F.avg("visible_words_count").alias("avg_visible")
    )


def common_mistakes(attempts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top pairs of incorrect input and closest match, most frequent first."""
    group_cols = ("attempted_word", "closest_match")
    counts = (
        attempts.filter(~F.col("was_correct"))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("mistakes"))
    )
    return counts.orderBy(F.desc("mistakes"), *map(F.asc_nulls_last, group_cols)).limit(
        limit
    )


def character_confusions(attempts: DataFrame) -> DataFrame:
    """Count ``expected`` and ``typed`` character pairs at the first mismatch with the intended word.

    Case is ignored, as in the game. ``typed`` is empty if the input ends early, ``expected`` if the word does.
    """
    attempted = lower_case("attempted_word")
    intended = lower_case("intended_word")
    pairs = (
        attempts.filter(~F.col("was_correct"))
        .groupBy("attempted_word", "intended_word")
        .count()
    )
    return (
        pairs.filter(attempted != intended)
        .withColumn("place", common_prefix_length(attempted, intended) + 1)
        .groupBy(
            F.substring(intended, "place", 1).alias("expected"),
            F.substring(attempted, "place", 1).alias("typed"),
        )
        .agg(
            F.sum("count").alias("mistakes"),
            F.count_distinct("intended_word").alias("words"),
        )
    )


def correctness_by_country(sessions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count matching (session row, attempt) pairs by country and outcome.

    To avoid join fan-out, each side is pre-aggregated per session and the counts are multiplied.
    """
    session_counts = sessions.groupBy("session_id", "country").agg(
        F.count("*").alias("session_rows")
    )
    attempt_counts = attempts.groupBy("session_id", "was_correct").agg(
        F.count("*").alias("attempt_rows")
    )
    pair_count = F.sum(F.col("session_rows") * F.col("attempt_rows"))
    return (
        session_counts.join(attempt_counts, "session_id")
        .groupBy("country", "was_correct")
        .agg(pair_count.alias("count"))
    )


def sessions_without_attempts(sessions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the ``session_id`` of every session row with no matching attempt."""
    unmatched = (
        sessions.groupBy("session_id")
        .count()
        .join(attempts.select("session_id").distinct(), "session_id", "anti")
    )
    return repeat_rows(unmatched, "count")


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Count events by date and type, ordered by date and then count, both descending."""
    counts = events.groupBy(to_utc_date("timestamp").alias("date"), "event_type").agg(
        F.count("*").alias("event_count")
    )
    return counts.orderBy(F.desc("date"), F.desc("event_count"), "event_type")


def frequent_incorrect(flat_events: DataFrame, threshold: int = 10) -> DataFrame:
    """Return pairs of incorrect input and closest match seen over ``threshold`` times, with their average match ratio."""
    return (
        flat_events.filter(is_event_type(TYPED_INCORRECT))
        .groupBy("attempted", "closest_match")
        .agg(
            F.avg("match_ratio").alias("avg_completion"), F.count("*").alias("attempts")
        )
        .filter(F.col("attempts") > threshold)
        .orderBy(F.desc("attempts"), "attempted", "closest_match")
    )
