"""Trends and approximate aggregates for charts and capacity planning."""

from pyspark.sql import DataFrame, SparkSession

from typetrail.jobs.publish import store_player_sketches
from typetrail.operators import sketches, trends
from typetrail.plans.shared_sql import (
    ATTEMPTS_CTE,
    DEDUPLICATED_EVENTS_CTE,
    epoch_millis,
)
from typetrail.sources.exports import read_table, read_tables
from typetrail.sources.lake import Lake

WORD_DIFFICULTY_SQL = f"""
WITH {DEDUPLICATED_EVENTS_CTE},
words AS (
    SELECT word, count(*) FILTER (event_type = 'word_typed_correct') AS typed, count(*) - typed AS missed,
        median(CAST(time_to_type_ms AS DOUBLE)) FILTER (event_type = 'word_typed_correct' AND time_to_type_ms >= 0)
            AS median_type_ms
    FROM kept
    WHERE event_type IN ('word_typed_correct', 'word_missed')
    GROUP BY word)
SELECT lang, word, typed, missed,
    (SELECT count(*) FROM kept WHERE event_type = 'word_typed_incorrect' AND intended_word = words.word) AS mistakes,
    missed / (typed + missed) AS miss_rate, median_type_ms,
    CAST(rank() OVER (PARTITION BY lang ORDER BY miss_rate DESC) AS INTEGER) AS difficulty_rank
FROM words JOIN (SELECT DISTINCT lang, word FROM word_catalog) USING (word)"""


def word_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the miss rate, mistake count and median typing time per catalog word."""
    return trends.word_difficulty(
        *read_tables(spark, data_dir, "game_events", "word_catalog")
    )


SPEED_TRENDS_SQL = f"""
WITH {DEDUPLICATED_EVENTS_CTE},
daily AS (
    SELECT CAST(timestamp AS DATE) AS day, lang, count(*) AS words,
        sum(length(word)) AS chars, sum(time_to_type_ms) AS ms
    FROM kept JOIN (SELECT DISTINCT lang, word FROM word_catalog) USING (word)
    WHERE event_type = 'word_typed_correct' AND time_to_type_ms BETWEEN 1 AND 90000
    GROUP BY ALL)
SELECT day, lang, words, 60000 * chars / ms AS chars_per_minute,
    60000 * sum(chars) OVER trailing_week / sum(ms) OVER trailing_week AS chars_per_minute_7d
FROM daily
WINDOW trailing_week AS (PARTITION BY lang ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)"""


def speed_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute characters per minute by game language, both daily and over a rolling 7-day window."""
    return trends.speed_trends(
        *read_tables(spark, data_dir, "game_events", "word_catalog")
    )


ERROR_RATES_SQL = f"""
WITH {ATTEMPTS_CTE},
placed AS (
    SELECT DISTINCT attempt_id, session_id, timestamp, was_correct, CAST(timestamp AS DATE) AS day,
        (SELECT coalesce(min(country), 'UNKNOWN') FROM game_sessions
         WHERE session_id = attempts.session_id AND country != 'UNKNOWN') AS country
    FROM attempts)
SELECT ['day_country', 'day', 'country', 'all'][grouping(day, country) + 1] AS level, day, country,
    count(*) AS attempts, count(*) FILTER (NOT was_correct) AS mistakes, mistakes / count(*) AS error_rate
FROM placed
GROUP BY CUBE (day, country)
HAVING count(*) > 0"""


def error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attempt error rate by day and country, with subtotals."""
    return trends.error_rates(
        *read_tables(spark, data_dir, "word_attempts", "game_sessions")
    )


ARRIVAL_LATENESS_SQL = f"""
WITH {DEDUPLICATED_EVENTS_CTE},
delays AS (SELECT CAST(arrival_ts AS DATE) AS day, {epoch_millis("arrival_ts")} - {epoch_millis("timestamp")} AS delay FROM kept)
SELECT day, count(*) AS events, count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (delay > 6 * 3600000) AS over_6h, count(*) FILTER (delay > 7 * 86400000) AS over_7d,
    list(delay ORDER BY delay)[CAST(ceil(0.5 * count(*)) AS BIGINT)] AS p50_delay_ms,
    list(delay ORDER BY delay)[CAST(ceil(0.99 * count(*)) AS BIGINT)] AS p99_delay_ms,
    max(delay) AS max_delay_ms
FROM delays
GROUP BY day"""


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event arrival delays to help tune the load schedule and lookback window."""
    return trends.arrival_lateness(read_table(spark, data_dir, "game_events"))


def approx_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day and country, then use the sketches to estimate daily and weekly distinct players."""
    sketch_table = store_player_sketches(
        Lake.scratch(spark), read_table(spark, data_dir, "game_events")
    )
    return sketches.estimate_players(sketch_table.read())


def approx_typing_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of typing time by word length."""
    return sketches.typing_time_quantiles(read_table(spark, data_dir, "word_attempts"))


def approx_common_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent mistyped words using bounded memory."""
    return sketches.frequent_mistakes(read_table(spark, data_dir, "word_attempts"))
