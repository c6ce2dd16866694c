"""Plans for migrating, repairing and validating the curated tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from typetrail.jobs import backfill, maintenance
from typetrail.operators import curation, dedup
from typetrail.plans.shared_sql import (
    ATTEMPTS_CTE,
    EVENTS_CTE,
    DEDUPLICATED_EVENTS_CTE,
    SESSIONS_CTE,
    IS_TYPED_EVENT_SQL,
)
from typetrail.schemas import GAME_METRICS_SCHEMA, WEB_CONTEXT_SCHEMA
from typetrail.sources.exports import read_table, read_tables
from typetrail.sources.lake import Lake

MIGRATE_SESSIONS_SQL = f"""
WITH {EVENTS_CTE},
sessions AS (
    SELECT session_id, min(timestamp) FILTER (event_type = 'game_start') AS game_start_timestamp,
        max(timestamp) FILTER (event_type = 'game_over') AS game_over_timestamp,
        {", ".join(f"any_value({name} ORDER BY timestamp DESC, {name} DESC) AS {name}" for name in WEB_CONTEXT_SCHEMA)}
    FROM events
    GROUP BY session_id),
last_overs AS (
    SELECT session_id, {", ".join(GAME_METRICS_SCHEMA)}
    FROM events
    WHERE event_type = 'game_over'
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY timestamp DESC, line_id DESC) = 1)
SELECT * FROM sessions LEFT JOIN last_overs USING (session_id)"""


def migrate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a sessions table from the event log, with one row per session."""
    lake = Lake.scratch(spark)
    backfill.migrate_sessions(
        lake, read_table(spark, data_dir, "game_events"), datetime.now(UTC)
    )
    return lake.sessions.read().drop("processing_timestamp")


MIGRATE_ATTEMPTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_id AS attempt_id, session_id, timestamp, event_type = 'word_typed_correct' AS was_correct,
    attempted AS attempted_word, word AS matched_word, time_to_type_ms, current_speed,
    IF(visible_words IS NULL, NULL, coalesce(array_to_string(visible_words, ','), '')) AS visible_words,
    visible_words_count, closest_match, chars_matched, match_ratio
FROM events
WHERE {IS_TYPED_EVENT_SQL}"""


def migrate_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an attempts table from the event log."""
    lake = Lake.scratch(spark)
    backfill.migrate_attempts(
        lake, read_table(spark, data_dir, "game_events"), datetime.now(UTC)
    )
    return lake.attempts.read().drop("intended_word", "processing_timestamp")


MIGRATION_RECONCILIATION_SQL = f"""
WITH sent AS (SELECT DISTINCT session_id, event_id AS attempt_id, true AS was_sent FROM game_events WHERE {IS_TYPED_EVENT_SQL}),
loaded AS (SELECT session_id, attempt_id, count(*) AS copies FROM word_attempts GROUP BY ALL)
SELECT session_id, count(copies) FILTER (was_sent) AS matched_ids, count(*) - count(copies) AS missing_ids,
    count(*) - count(was_sent) AS extra_ids, CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS surplus_rows,
    missing_ids = 0 AND extra_ids = 0 AND surplus_rows = 0 AS in_sync
FROM sent FULL JOIN loaded USING (session_id, attempt_id)
GROUP BY session_id"""


def migration_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile attempts against the event log, counting missing, extra and duplicate records per session."""
    return curation.reconcile_attempts(
        *read_tables(spark, data_dir, "game_events", "word_attempts")
    )


EVENTS_FLATTEN_SQL = f"""
WITH {EVENTS_CTE}
SELECT * EXCLUDE (arrival_ts, line_id) REPLACE (
    CAST(to_json(visible_words) AS VARCHAR) AS visible_words,
    CAST(to_json(available_words) AS VARCHAR) AS available_words)
FROM events"""


def events_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the event log into scalar columns for tools that do not support structs or arrays."""
    return curation.arrays_to_json(
        curation.flatten_events(read_table(spark, data_dir, "game_events"))
    )


DEDUP_EVENTS_SQL = f"""
WITH {DEDUPLICATED_EVENTS_CTE}
SELECT event_id, line_id, session_id, event_type, timestamp, arrival_ts, copies
FROM kept JOIN (SELECT event_id, count(*) AS copies FROM events GROUP BY ALL) USING (event_id)"""


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, storing the earliest arrival per ID, and return each with its original row count."""
    table = maintenance.deduplicate_events(
        Lake.scratch(spark), read_table(spark, data_dir, "game_events")
    )
    return table.read().select(
        "event_id",
        "line_id",
        "session_id",
        "event_type",
        "timestamp",
        "arrival_ts",
        "copies",
    )


DUPLICATE_CAUSES_SQL = f"""
WITH {EVENTS_CTE},
labelled AS (
    SELECT CAST(min(arrival_ts) OVER (PARTITION BY event_id) AS DATE) AS day, event_id, line_id,
        (event_id, session_id, event_type, timestamp) AS version
    FROM events)
SELECT day, count(DISTINCT event_id) AS ids, count(*) - count(DISTINCT line_id) AS loaded_again,
    count(DISTINCT line_id) - count(DISTINCT version) AS sent_again, count(DISTINCT version) - ids AS reused_id
FROM labelled
GROUP BY day"""


def duplicate_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows per day by cause: reloaded line, resent event, or event ID collision."""
    return dedup.duplicate_causes(read_table(spark, data_dir, "game_events"))


SESSIONS_REPAIR_SQL = f"""
WITH {SESSIONS_CTE}
SELECT session_id, game_over_timestamp,
    max(game_start_timestamp) FILTER (sessions.game_start_timestamp <= game_over_timestamp) AS game_start_timestamp,
    max(final_score) AS final_score, count(*) AS rows_before
FROM sessions
WHERE game_over_timestamp IS NOT NULL
GROUP BY session_id, game_over_timestamp"""


def sessions_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sessions deduplicated to one row per finished game, and return each with its original row count."""
    repaired_table, _ = maintenance.repair_sessions(
        Lake.scratch(spark), read_table(spark, data_dir, "game_sessions")
    )
    return repaired_table.read().select(
        *curation.GAME_KEY, "game_start_timestamp", "final_score", "rows_before"
    )


ATTEMPTS_DAY_RANGE_SCAN_SQL = f"""
WITH {ATTEMPTS_CTE}
SELECT CAST(timestamp AS DATE) AS day, attempt_id, session_id, timestamp, was_correct, attempted_word, matched_word,
    intended_word
FROM attempts
WHERE day BETWEEN '2026-01-29' AND '2026-02-04'"""


def attempts_day_range_scan(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 1, 29),
    last_day: date = date(2026, 2, 4),
) -> DataFrame:
    """Write attempts partitioned by day, then read back a date range using partition pruning."""
    table = Lake.scratch(spark).attempts
    table.append(read_table(spark, data_dir, "word_attempts"))
    return table.read_range(first_day, last_day).select(
        "day",
        "attempt_id",
        "session_id",
        "timestamp",
        "was_correct",
        "attempted_word",
        "matched_word",
        "intended_word",
    )
