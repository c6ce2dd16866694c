"""Common table expressions and helpers shared by the ``*_SQL`` constants. All timestamps are in UTC."""

from typetrail.schemas import (
    EVENT_TYPES,
    GAME_METRICS_SCHEMA,
    METADATA_SCHEMA,
    TYPED_EVENTS,
    WEB_CONTEXT_SCHEMA,
)


def json_string(json_expr: str, path: str) -> str:
    """Build SQL that extracts the JSON string at ``path``, or NULL for any other type."""
    return f"IF(json_type({json_expr}, '$.{path}') = 'VARCHAR', json_extract_string({json_expr}, '$.{path}'), NULL)"


def json_label(json_expr: str) -> str:
    """Build SQL that converts a JSON string or whole number to text, or NULL for any other value."""
    text = f"json_extract_string({json_expr}, '$')"
    return rf"IF(json_type({json_expr}) = 'VARCHAR', {text}, nullif(regexp_extract({text}, '^(-?\d+)(\.0+)?$', 1), ''))"


def parse_json_object(text: str) -> str:
    """Build SQL that parses ``text`` as a JSON object, or NULL if it is malformed or not an object."""
    return f"CASE WHEN NOT json_valid({text}) THEN NULL WHEN json_type({text}) = 'OBJECT' THEN CAST({text} AS JSON) END"


def epoch_millis(timestamp_expr: str) -> str:
    """Build SQL that truncates a timestamp to epoch milliseconds."""
    return f"epoch_ms(date_trunc('millisecond', {timestamp_expr}))"


def next_load_time(timestamp_expr: str) -> str:
    """Build SQL for the first six-hour boundary at or after a timestamp."""
    return f"time_bucket(INTERVAL 6 HOUR, {timestamp_expr} - INTERVAL 1 MICROSECOND) + INTERVAL 6 HOUR"


def json_typed_value(path_expr: str, sql_type: str) -> str:
    """Build SQL that coerces the value of ``doc`` at a JSON path to ``sql_type``, or NULL if it cannot.

    ``path_expr`` is a SQL expression, so a literal path must be quoted.
    """
    json_type = f"json_type(doc, {path_expr})"
    text = f"json_extract_string(doc, {path_expr})"
    items_path = f"{path_expr} || '[*]'"
    casts_by_type = {
        "string": f"IF({json_type} = 'VARCHAR', {text}, NULL)",
        "bigint": rf"""CASE WHEN {json_type} = 'BOOLEAN' THEN CAST({text} = 'true' AS BIGINT)
            WHEN regexp_full_match({text}, '[+-]?\d+') OR ({json_type} = 'DOUBLE' AND try_cast({text} AS DOUBLE) % 1 = 0)
            THEN try_cast({text} AS BIGINT) END""",
        "double": rf"""CASE WHEN {json_type} = 'BOOLEAN' THEN CAST({text} = 'true' AS DOUBLE)
            WHEN regexp_full_match({text}, '[+-]?\d+(\.\d+)?') OR {json_type} = 'DOUBLE'
            THEN try_cast({text} AS DOUBLE) END""",
        "array<string>": f"""CASE WHEN {json_type} = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(doc, {items_path}))
            THEN json_extract_string(doc, {items_path}) END""",
    }
    return casts_by_type[sql_type]


def _payload_field(name: str, sql_type: str) -> str:
    return f"{json_typed_value(repr(f'$.metadata.{name}'), sql_type)} AS {name}"


IS_TYPED_EVENT_SQL = f"event_type IN {TYPED_EVENTS}"
GAME_OVER_COLUMNS_SQL = ", ".join([*WEB_CONTEXT_SCHEMA, *GAME_METRICS_SCHEMA])
NEXT_LOAD_SQL = next_load_time("file_created_at")
ALERT_LEVEL_SQL = "CASE WHEN invalid_count * 2 > total_events THEN 'critical' WHEN invalid_count > 0 THEN 'warning' ELSE 'ok' END"

LINES_CTE = """
lines AS (
    SELECT file_path, line_no, timezone('UTC', file_created_at) AS file_created_at, line
    FROM raw_lines
    WHERE ends_with(file_path, '.json.gz') AND trim(line, ' ') != '')"""

# Validates ``lines`` to produce ``judged``: all parsed fields plus ``envelope_errors`` and ``payload_errors``.
VALIDATED_LINES_CTE = rf"""
objects AS (SELECT *, {parse_json_object("line")} AS doc FROM lines),
fields AS (
    SELECT *,
        {", ".join(f"{json_string('doc', name)} AS {name}" for name in ("event_id", "session_id", "event_type"))},
        {json_string("doc", "timestamp")} AS time_text,
        {", ".join(f"{json_string('doc', 'web_context.' + name)} AS {name}" for name in WEB_CONTEXT_SCHEMA)},
        {", ".join(_payload_field(name, sql_type) for name, sql_type in METADATA_SCHEMA.items())},
        regexp_extract(
            time_text,
            '^(\d{{4}}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d{{1,9}})?)?'
                || '(?:Z|([+-])((?:0\d|1[0-7]):[0-5]\d|18:00))?)?$',
            ['date', 'minute', 'second', 'sign', 'zone']) AS iso
    FROM objects),
timed AS (
    SELECT *,
        try_cast(IF(iso.date < '0001', NULL, iso.date) || ' ' || coalesce(nullif(iso.minute, ''), '00:00')
                 || coalesce(nullif(left(iso.second, 10), ''), ':00') AS TIMESTAMP)
        - CAST(coalesce(nullif(iso.zone, ''), '00:00') || ':00' AS INTERVAL) * IF(iso.sign = '-', -1, 1) AS timestamp
    FROM fields),
judged AS (
    SELECT *,
        IF(doc IS NULL, 'json', nullif(concat_ws(',',
            IF(event_id != '', NULL, 'event_id'),
            IF(session_id != '', NULL, 'session_id'),
            IF(event_type IN {EVENT_TYPES}, NULL, 'event_type'),
            IF(timestamp IS NOT NULL, NULL, 'timestamp'),
            IF(coalesce(json_type(doc, '$.web_context'), 'NULL') IN ('NULL', 'OBJECT')
               AND list_has_all(['NULL', 'VARCHAR'],
                                json_type(doc, {[f"$.web_context.{name}" for name in WEB_CONTEXT_SCHEMA]})),
               NULL, 'web_context'),
            IF(json_type(doc, '$.metadata') = 'OBJECT', NULL, 'metadata')), '')) AS envelope_errors,
        CASE event_type
            WHEN 'game_start' THEN MAP {{'page_dwell_time_ms?': page_dwell_time_ms IS NOT NULL}}
            WHEN 'word_spawn' THEN MAP {{
                'word': length(word) BETWEEN 1 AND 100, 'spawn_x': spawn_x >= 0, 'initial_speed': initial_speed > 0}}
            WHEN 'word_typed_correct' THEN MAP {{
                'word': length(word) BETWEEN 1 AND 100, 'time_to_type_ms': time_to_type_ms >= 0,
                'current_speed': current_speed > 0}}
            WHEN 'word_typed_incorrect' THEN MAP {{
                'attempted': length(attempted) <= 100,
                'available_words': available_words IS NOT NULL OR json_type(doc, '$.metadata.available_words') IS NULL,
                'closest_match?': closest_match IS NOT NULL, 'chars_matched?': chars_matched >= 0,
                'match_ratio?': match_ratio BETWEEN 0 AND 1}}
            WHEN 'word_missed' THEN MAP {{'word': length(word) BETWEEN 1 AND 100, 'speed': speed > 0}}
            WHEN 'game_over' THEN MAP {{
                'final_score': final_score >= 0, 'words_typed': words_typed >= 0, 'words_missed': words_missed >= 0,
                'active_play_time_ms': active_play_time_ms >= 0, 'final_speed': final_speed > 0,
                'page_dwell_time_ms?': page_dwell_time_ms >= 0, 'idle_time_ms?': idle_time_ms >= 0}}
        END AS type_rules,
        map_concat(type_rules, MAP {{'page_url?': page_url IS NOT NULL, 'user_agent?': user_agent IS NOT NULL}})
            AS rules,
        nullif(array_to_string(list_sort([
            rtrim(rule.key, '?') FOR rule IN map_entries(rules)
            IF rule.value IS NOT TRUE AND NOT (ends_with(rule.key, '?')
                AND coalesce(json_type(doc, '$.metadata.' || rtrim(rule.key, '?')), 'NULL') = 'NULL')]), ','), '')
            AS payload_errors
    FROM timed),
sound AS (SELECT * FROM judged WHERE envelope_errors IS NULL),
refused AS (
    SELECT *, IF(envelope_errors IS NULL, 'ValueError', 'ValidationError') AS error_type
    FROM judged
    WHERE coalesce(envelope_errors, payload_errors) IS NOT NULL)"""

EVENTS_CTE = """
events AS (
    SELECT event_id, session_id, event_type, timezone('UTC', timestamp) AS timestamp, web_context.*, metadata.*,
        timezone('UTC', arrival_ts) AS arrival_ts, line_id
    FROM game_events)"""

DEDUPLICATED_EVENTS_CTE = f"""{EVENTS_CTE},
kept AS (SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, line_id) = 1)"""

GAME_EVENTS_CTE = f"""{DEDUPLICATED_EVENTS_CTE},
numbered AS (
    SELECT *,
        count(*) FILTER (event_type = 'game_start') OVER (PARTITION BY session_id ORDER BY timestamp, line_id)
            AS game_no
    FROM kept),
sequenced AS (
    SELECT *, row_number() OVER game AS event_no,
        count(*) FILTER (event_type = 'game_over') OVER (game ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0
            AS after_game_over
    FROM numbered
    WINDOW game AS (PARTITION BY session_id, game_no ORDER BY timestamp, line_id)),
played AS (
    SELECT *,
        CASE WHEN event_type = 'word_typed_correct' AND isfinite(current_speed) AND word IS NOT NULL
             THEN length(word) * CAST(floor(current_speed) AS BIGINT) ELSE 0 END AS points
    FROM sequenced
    WHERE game_no > 0 AND NOT after_game_over),
starts AS (SELECT * FROM played WHERE event_type = 'game_start'),
overs AS (SELECT * FROM played WHERE event_type = 'game_over'),
totals AS (
    SELECT session_id, game_no, CAST(sum(points) AS BIGINT) AS score,
        count(*) FILTER (event_type = 'word_typed_correct') AS words_typed,
        count(*) FILTER (event_type = 'word_missed') AS words_missed
    FROM played
    GROUP BY ALL)"""

SESSIONS_CTE = """
sessions AS (
    SELECT * REPLACE (
        timezone('UTC', game_start_timestamp) AS game_start_timestamp,
        timezone('UTC', game_over_timestamp) AS game_over_timestamp,
        timezone('UTC', processing_timestamp) AS processing_timestamp)
    FROM game_sessions)"""

ATTEMPTS_CTE = """
attempts AS (
    SELECT * REPLACE (
        timezone('UTC', timestamp) AS timestamp, timezone('UTC', processing_timestamp) AS processing_timestamp)
    FROM word_attempts)"""
