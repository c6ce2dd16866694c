"""Dashboard queries."""

from pyspark.sql import DataFrame, SparkSession

from typetrail.jobs.publish import publish_dashboard
from typetrail.operators import dashboard
from typetrail.plans.shared_sql import GAME_OVER_COLUMNS_SQL, SESSIONS_CTE
from typetrail.session import new_scratch_path
from typetrail.sources.exports import read_table, read_tables

WORD_STATS_SQL = """
SELECT lang, intended_word, count(*) AS cnt, avg(match_ratio) AS avg_match_ratio
FROM word_attempts JOIN word_catalog ON word = intended_word
GROUP BY ALL
ORDER BY lang, cnt DESC, intended_word"""


def word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempt count and average match ratio for each mistyped word."""
    return dashboard.word_stats(
        *read_tables(spark, data_dir, "word_attempts", "word_catalog")
    )


_RANKED = f"""{SESSIONS_CTE},
ranked AS (
    SELECT *, CAST(row_number() OVER (
        ORDER BY final_score DESC, session_id, game_start_timestamp, game_over_timestamp, {GAME_OVER_COLUMNS_SQL},
            processing_timestamp) AS INTEGER) AS rank
    FROM sessions
    QUALIFY rank <= 10)"""

TOP_RANKINGS_SQL = f"WITH {_RANKED} SELECT * EXCLUDE (rank) FROM ranked ORDER BY rank"


def top_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten session rows with the highest scores."""
    return dashboard.top_rankings(read_table(spark, data_dir, "game_sessions"))


LEADERBOARD_SQL = f"""
WITH {_RANKED}
SELECT rank, coalesce(strftime(game_start_timestamp, '%b %-d'), '-') AS date_label, final_score
FROM ranked
ORDER BY rank"""


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank, start date and score of the top ten games."""
    return dashboard.leaderboard(read_table(spark, data_dir, "game_sessions"))


WORD_STATS_REPORT_SQL = """
WITH stats AS (
    SELECT lang, word, count(*) AS tries,
        CAST(sum(try_cast(match_ratio AS DECIMAL(18, 6))) * 1000000 AS HUGEINT) AS millionths,
        count(*) FILTER (isfinite(match_ratio)) AS rated
    FROM word_attempts JOIN word_catalog ON word = intended_word
    WHERE lang IN ('en', 'ko')
    GROUP BY ALL)
SELECT lang, word,
    CAST(row_number() OVER (PARTITION BY lang ORDER BY tries DESC, word) AS INTEGER) AS position,
    IF(length(word) <= 16, word, regexp_replace(word[:-2], '(.{12,18})', '\\1<br>', 'gs') || word[-1]) AS display_word,
    tries,
    IF(rated = 0, '0.0%',
       printf('%.1f%%', sign(millionths) * ((abs(millionths) + 500 * rated) // (1000 * rated)) / 10)) AS accuracy
FROM stats"""


def word_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's words, attempt counts and accuracy, formatted for display."""
    return dashboard.word_stats_report(
        *read_tables(spark, data_dir, "word_attempts", "word_catalog")
    )


DASHBOARD_PAYLOAD_SQL = f"""
WITH {_RANKED}
SELECT 'top_rankings' AS section, rank AS position, session_id,
    strftime(game_start_timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') AS game_start_timestamp, final_score
FROM ranked
UNION ALL BY NAME
SELECT 'word_stats' AS section,
    CAST(row_number() OVER (ORDER BY lang, cnt DESC, intended_word) AS INTEGER) AS position, *
FROM ({WORD_STATS_SQL})"""


def dashboard_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's JSON document and return one row per published entry."""
    tables = read_tables(
        spark, data_dir, "game_sessions", "word_attempts", "word_catalog"
    )
    document = publish_dashboard(*tables, new_scratch_path(spark))
    return dashboard.explode_dashboard_document(
        document, "session_id", "game_start_timestamp", "final_score"
    )
