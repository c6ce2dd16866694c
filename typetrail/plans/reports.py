"""Monitoring and exploratory reports on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from typetrail.operators import reports
from typetrail.operators.curation import flatten_events
from typetrail.plans.shared_sql import EVENTS_CTE, SESSIONS_CTE
from typetrail.sources.exports import read_table, read_tables

PLAYERS_BY_COUNTRY_SQL = """
SELECT country, count(DISTINCT session_id) AS players
FROM game_sessions
GROUP BY ALL
ORDER BY players DESC, country NULLS FIRST"""


def players_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sessions per country."""
    return reports.players_by_country(read_table(spark, data_dir, "game_sessions"))


AVG_SCORE_BY_LANGUAGE_SQL = (
    "SELECT language, avg(final_score) AS avg_score FROM game_sessions GROUP BY ALL"
)


def avg_score_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average final score per browser locale."""
    return reports.avg_score_by_language(read_table(spark, data_dir, "game_sessions"))


SESSION_TOTALS_SQL = """
SELECT count(*) AS total_sessions, count(DISTINCT country) AS countries,
    CAST(sum(words_typed) AS BIGINT) AS total_correct, CAST(sum(words_missed) AS BIGINT) AS total_missed
FROM game_sessions"""


def session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monitoring totals for the sessions table."""
    return reports.session_totals(read_table(spark, data_dir, "game_sessions"))


GAME_END_REASON_SQL = f"""
WITH {SESSIONS_CTE}
SELECT session_id, game_over_timestamp,
    CASE WHEN words_missed >= 10 THEN 'missed'
         WHEN active_play_time_ms >= 89900 THEN 'timeout'
         WHEN words_missed IS NULL OR active_play_time_ms IS NULL THEN 'unknown'
         ELSE 'completed' END AS end_reason
FROM sessions"""


def game_end_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored game by the reason it ended."""
    sessions_df = reports.with_end_reason(read_table(spark, data_dir, "game_sessions"))
    return sessions_df.select("session_id", "game_over_timestamp", "end_reason")


ATTEMPTS_BY_CORRECTNESS_SQL = """
SELECT was_correct, count(*) AS attempts, avg(visible_words_count) AS avg_visible FROM word_attempts GROUP BY ALL"""


def attempts_by_correctness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count correct and incorrect attempts, with the average number of visible words for each group."""
    return reports.attempts_by_correctness(read_table(spark, data_dir, "word_attempts"))


AVG_VISIBLE_ON_MISTAKES_SQL = "SELECT avg(visible_words_count) AS avg_visible FROM word_attempts WHERE NOT was_correct"


def avg_visible_on_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of visible words across incorrect attempts."""
    return reports.avg_visible_on_mistakes(read_table(spark, data_dir, "word_attempts"))


COMMON_MISTAKES_SQL = """
SELECT attempted_word, closest_match, count(*) AS mistakes
FROM word_attempts
WHERE NOT was_correct
GROUP BY ALL
ORDER BY mistakes DESC, attempted_word, closest_match
LIMIT 20"""


def common_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent pairs of mistyped word and closest match."""
    return reports.common_mistakes(read_table(spark, data_dir, "word_attempts"))


CHARACTER_CONFUSIONS_SQL = """
WITH mistakes AS (
    SELECT intended_word, lower(attempted_word) AS text, lower(intended_word) AS word,
        [n FOR n IN range(1, length(word) + 2) IF text[n] != word[n]][1] AS place
    FROM word_attempts
    WHERE NOT was_correct AND text != word)
SELECT word[place] AS expected, text[place] AS typed, count(*) AS mistakes, count(DISTINCT intended_word) AS words
FROM mistakes
GROUP BY ALL"""


def character_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count (expected, typed) character pairs at the first mismatch between an attempt and its intended word."""
    return reports.character_confusions(read_table(spark, data_dir, "word_attempts"))


CORRECTNESS_BY_COUNTRY_SQL = """
SELECT country, was_correct, count(*) AS count FROM game_sessions JOIN word_attempts USING (session_id) GROUP BY ALL"""


def correctness_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join attempts to session rows and count by country and correctness."""
    return reports.correctness_by_country(
        *read_tables(spark, data_dir, "game_sessions", "word_attempts")
    )


SESSIONS_WITHOUT_ATTEMPTS_SQL = (
    "SELECT session_id FROM game_sessions ANTI JOIN word_attempts USING (session_id)"
)


def sessions_without_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session rows with no matching attempts, as a completeness check."""
    return reports.sessions_without_attempts(
        *read_tables(spark, data_dir, "game_sessions", "word_attempts")
    )


DAILY_EVENT_COUNTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT CAST(timestamp AS DATE) AS date, event_type, count(*) AS event_count
FROM events
GROUP BY ALL
ORDER BY date DESC, event_count DESC, event_type"""


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by day and event type."""
    return reports.daily_event_counts(read_table(spark, data_dir, "game_events"))


FREQUENT_INCORRECT_SQL = f"""
WITH {EVENTS_CTE}
SELECT attempted, closest_match, avg(match_ratio) AS avg_completion, count(*) AS attempts
FROM events
WHERE event_type = 'word_typed_incorrect'
GROUP BY ALL
HAVING attempts > 10
ORDER BY attempts DESC, attempted NULLS FIRST, closest_match NULLS FIRST"""


def frequent_incorrect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of mistyped word and closest match seen more than 10 times, with their average match ratio."""
    return reports.frequent_incorrect(
        flatten_events(read_table(spark, data_dir, "game_events"))
    )
