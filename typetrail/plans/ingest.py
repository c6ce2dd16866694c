"""Ingestion queries, from browser uploads through the raw zone to the dashboard."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typetrail.jobs.ingest import audit_ingest, export_events, ingest, land_uploads
from typetrail.jobs.load import LoadContext, load_tables
from typetrail.operators import uploads
from typetrail.operators.curation import flatten_events, arrays_to_json
from typetrail.operators.dashboard import word_stats
from typetrail.plans.shared_sql import (
    VALIDATED_LINES_CTE,
    IS_TYPED_EVENT_SQL,
    json_string,
    epoch_millis,
)
from typetrail.session import new_scratch_path
from typetrail.sources.dated_files import partition_folder
from typetrail.sources.exports import read_table, read_texts
from typetrail.sources.lake import Lake

_BODIES = """
bodies AS (
    SELECT *, strftime(timezone('UTC', arrival_ts), 'raw/%Y/%m/%d') AS folder,
        CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
             WHEN json_type(body) != 'ARRAY' THEN 'malformed'
             WHEN json_array_length(body) = 0 THEN 'empty'
             WHEN list_has_all(['OBJECT'], json_type(body, '$[*]')) THEN 'success' ELSE 'malformed' END AS status,
        CASE WHEN status = 'success' THEN json_extract(body, '$[*]') ELSE [] END AS sent
    FROM uploads)"""

_LANDED = f"""{_BODIES},
lines AS (
    SELECT folder, json_merge_patch(unnest(sent), json_object('web_context', json_object(
        'country', coalesce(country, 'UNKNOWN'), 'region', coalesce(region, 'UNKNOWN')))) AS line
    FROM bodies),
{VALIDATED_LINES_CTE}"""

UPLOAD_RECEIPTS_SQL = f"""
WITH {_BODIES}
SELECT upload_id, status, len(sent) AS events_received, IF(status = 'success', folder, NULL) AS folder FROM bodies"""


def upload_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and number of events received for each upload."""
    return uploads.build_upload_receipts(read_texts(spark, data_dir, "uploads"))


UPLOAD_EXPLODE_SQL = f"""
WITH {_BODIES},
events AS (
    SELECT upload_id, generate_subscripts(sent, 1) AS place, unnest(sent) AS event,
        coalesce(country, 'UNKNOWN') AS country
    FROM bodies)
SELECT upload_id, CAST(place AS INTEGER) AS position, {json_string("event", "event_id")} AS event_id, country,
    {json_string("event", "web_context.country")} AS claimed_country,
    coalesce(claimed_country != country, false) AS is_overridden
FROM events"""


def upload_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode uploads into events, with each event's position and whether ingestion overrides its country."""
    return uploads.compare_claimed_countries(read_texts(spark, data_dir, "uploads"))


INGEST_UPLOADS_SQL = f"""
WITH {_LANDED}
SELECT folder, event_id, session_id, event_type, time_text AS timestamp, timezone, language, country, region
FROM judged"""


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the uploads in a scratch raw zone and return the events read back from its files."""
    lake = Lake.scratch(spark)
    land_uploads(lake, read_texts(spark, data_dir, "uploads"))
    return uploads.parse_landed_envelopes(lake.raw.read()).select(
        partition_folder("raw").alias("folder"),
        "event_id",
        "session_id",
        "event_type",
        F.col("time_text").alias("timestamp"),
        "web_context.*",
    )


INGEST_AUDIT_SQL = f"""
WITH {_BODIES}
SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS day, count(*) FILTER (status = 'success') AS accepted_uploads,
    count(*) FILTER (status = 'empty') AS empty_uploads, count(*) FILTER (status = 'malformed') AS malformed_uploads,
    CAST(sum(len(sent)) AS BIGINT) AS events_received, events_received AS events_landed,
    empty_uploads + malformed_uploads AS bodies_kept,
    CAST(coalesce(sum(length(body)) FILTER (status != 'success'), 0) AS BIGINT) AS characters_kept
FROM bodies
GROUP BY day"""


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploads and reconcile daily receipts against the raw zone and the rejected upload bodies."""
    lake = Lake.scratch(spark)
    ingest(lake, read_texts(spark, data_dir, "uploads"))
    return audit_ingest(lake)


UPLOADS_TO_WORD_STATS_SQL = f"""
WITH {_LANDED}
SELECT lang, intended_word, count(*) AS cnt, avg(match_ratio) AS avg_match_ratio
FROM sound JOIN word_catalog ON word_catalog.word = intended_word
WHERE {IS_TYPED_EVENT_SQL}
GROUP BY ALL"""


def uploads_to_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: land uploads, load the tables from the raw zone and compute word statistics."""
    lake = Lake.scratch(spark)
    land_uploads(lake, read_texts(spark, data_dir, "uploads"))
    load_tables(lake, lake.raw.read(), LoadContext(datetime.now(UTC)))
    return word_stats(lake.attempts.read(), read_table(spark, data_dir, "word_catalog"))


EVENT_ENVELOPE_SQL = f"""
WITH actions AS (
    SELECT *, event_type = 'word_spawn' AS is_spawn, event_type = 'word_typed_correct' AS is_right,
        event_type = 'word_typed_incorrect' AS is_wrong, event_type = 'word_missed' AS is_miss,
        event_type = 'game_over' AS is_over, {epoch_millis("action_ts")} AS now, now - {epoch_millis("last_input_at")} AS gap
    FROM player_actions)
SELECT event_id, session_id, event_type, strftime(timezone('UTC', action_ts), '%Y-%m-%dT%H:%M:%S.%gZ') AS timestamp,
    timezone, language, page_url, user_agent,
    IF(event_type = 'game_start' OR is_over, now - {epoch_millis("page_loaded_at")}, NULL) AS page_dwell_time_ms,
    IF(is_spawn OR is_right OR is_miss, word, NULL) AS word,
    IF(is_spawn, spawn_x, NULL) AS spawn_x, IF(is_spawn, speed, NULL) AS initial_speed,
    IF({IS_TYPED_EVENT_SQL}, word, NULL) AS attempted,
    IF(is_right, time_to_type_ms, NULL) AS time_to_type_ms, IF(is_right, speed, NULL) AS current_speed,
    IF({IS_TYPED_EVENT_SQL}, CAST(to_json(visible_words) AS VARCHAR), NULL) AS visible_words,
    IF({IS_TYPED_EVENT_SQL}, len(visible_words), NULL) AS visible_words_count,
    IF(is_wrong, intended_word, NULL) AS intended_word, IF(is_wrong, closest_match, NULL) AS closest_match,
    IF(is_wrong, coalesce(chars_matched, 0), NULL) AS chars_matched,
    IF(is_wrong, coalesce(match_ratio, 0), NULL) AS match_ratio,
    IF(is_miss, speed, NULL) AS speed,
    IF(is_over, final_score, NULL) AS final_score, IF(is_over, words_typed, NULL) AS words_typed,
    IF(is_over, words_missed, NULL) AS words_missed,
    IF(is_over, now - {epoch_millis("game_started_at")}, NULL) AS active_play_time_ms,
    IF(is_over, speed, NULL) AS final_speed, IF(is_over, IF(gap > 5000, gap, 0), NULL) AS idle_time_ms
FROM actions"""


def event_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write player actions as nested JSON events and return the flattened events."""
    events = export_events(
        read_table(spark, data_dir, "player_actions"), new_scratch_path(spark)
    )
    return arrays_to_json(flatten_events(events))
