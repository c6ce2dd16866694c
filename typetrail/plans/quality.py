"""Data quality queries for raw lines and stored tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from typetrail.jobs.load import write_valid_and_invalid
from typetrail.operators import conform, quality, validation
from typetrail.operators.curation import arrays_to_json
from typetrail.operators.rule_tables import validate_by_version
from typetrail.plans.shared_sql import (
    ALERT_LEVEL_SQL,
    ATTEMPTS_CTE,
    VALIDATED_LINES_CTE,
    LINES_CTE,
    NEXT_LOAD_SQL,
    SESSIONS_CTE,
    IS_TYPED_EVENT_SQL,
    json_label,
    json_typed_value,
)
from typetrail.schemas import ENVELOPE_SCHEMA, EVENT_TYPES, METADATA_SCHEMA
from typetrail.session import new_scratch_path
from typetrail.sources.exports import read_event_lines, read_table, read_tables
from typetrail.sources.raw_zone import landed_between

LINE = ("file_path", "line_no")

VALIDATE_ENVELOPE_SQL = f"""
WITH {LINES_CTE}, {VALIDATED_LINES_CTE}
SELECT file_path, line_no, envelope_errors IS NULL AS is_valid, envelope_errors AS errors FROM judged"""


def validate_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid raw lines to separate folders and return every line with its envelope errors."""
    validated = _read_validated_envelopes(spark, data_dir).select(
        *LINE, "line", "errors", "is_valid"
    )
    valid, invalid = write_valid_and_invalid(validated, new_scratch_path(spark))
    return valid.union(invalid).select(*LINE, "is_valid", "errors")


VALIDATE_PAYLOADS_SQL = f"""
WITH {LINES_CTE}, {VALIDATED_LINES_CTE}
SELECT file_path, line_no, event_type, payload_errors IS NULL AS is_valid, payload_errors AS errors FROM sound"""


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report any invalid payload fields for each line with a valid envelope."""
    validated = validation.validate_strictly(read_event_lines(spark, data_dir))
    valid_envelopes = validated.filter(
        ~validated.error_type.eqNullSafe(validation.ENVELOPE_ERROR)
    )
    return valid_envelopes.select(*LINE, "event_type", "is_valid", "errors")


VALIDATE_STRICT_SQL = f"""
WITH {LINES_CTE}, {VALIDATED_LINES_CTE}
SELECT file_path, line_no, error_type IS NULL AS is_valid, error_type,
    coalesce(envelope_errors, payload_errors) AS errors
FROM lines LEFT JOIN refused USING (file_path, line_no)"""


def validate_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's strict validation result, checking the envelope before the payload."""
    validated = validation.validate_strictly(read_event_lines(spark, data_dir))
    return validated.select(*LINE, "is_valid", "error_type", "errors")


VALIDATION_STATS_SQL = f"""
WITH {LINES_CTE}, {VALIDATED_LINES_CTE}
SELECT count(*) AS total_events, count(*) - count(envelope_errors) AS valid_count,
    count(envelope_errors) AS invalid_count, IF(total_events = 0, 1, valid_count / total_events) AS validation_rate,
    {ALERT_LEVEL_SQL} AS alert
FROM judged"""


def validation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts, validation rate and alert level for all raw lines as a single batch."""
    return quality.validation_stats(_read_validated_envelopes(spark, data_dir))


ROUTE_BY_TYPE_SQL = f"""
WITH {LINES_CTE}, {VALIDATED_LINES_CTE}
SELECT CASE WHEN envelope_errors IS NOT NULL THEN 'quarantine' WHEN event_type LIKE 'game%' THEN 'sessions'
            WHEN {IS_TYPED_EVENT_SQL} THEN 'attempts' ELSE 'nowhere' END AS destination,
    IF(event_type IN {EVENT_TYPES}, event_type, NULL) AS event_type, count(*) AS lines
FROM judged
GROUP BY 1, 2"""


def route_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines by destination table and event type, including lines with no destination."""
    return quality.line_destinations(_read_validated_envelopes(spark, data_dir))


ERROR_SUMMARY_SQL = f"WITH {LINES_CTE}, {VALIDATED_LINES_CTE} SELECT error_type, count(*) AS errors FROM refused GROUP BY ALL"


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines that fail strict validation, by error type (envelope or payload)."""
    return quality.error_summary(
        validation.validate_strictly(read_event_lines(spark, data_dir))
    )


_SENT_MEMBERS = {
    name: f"IF(json_type(doc, '$.{name}') IS NULL, 'unknown', {json_label(f'json_extract(doc, {name!r})')}) AS {name}"
    for name in ("event_id", "event_type", "timestamp")
}

_READ_VALUES = {name: name for name in (*ENVELOPE_SCHEMA, *METADATA_SCHEMA)} | {
    "timestamp": "time_text"
}

ERROR_RECORDS_SQL = f"""
WITH {LINES_CTE}, {VALIDATED_LINES_CTE},
explained AS (
    SELECT *, IF(envelope_errors IS NULL, '$.metadata.', '$.') AS parent,
        [{", ".join(f"IF({value} IS NULL, '', '{name}')" for name, value in _READ_VALUES.items())}] AS readable,
        [field || CASE WHEN json_type(doc, parent || field) IS NULL THEN ' is absent'
                       WHEN json_type(doc, parent || field) = 'NULL' THEN ' is null'
                       WHEN list_contains(readable, field) THEN ' has a refused value' ELSE ' is mistyped' END
         FOR field IN split(coalesce(envelope_errors, payload_errors), ',')] AS reasons
    FROM refused)
SELECT file_path, line_no, {_SENT_MEMBERS["event_id"]}, {_SENT_MEMBERS["event_type"]}, error_type,
    IF(doc IS NULL, 'The line is not a JSON object',
       IF(envelope_errors IS NULL, 'Invalid metadata: ', 'Invalid envelope: ') || array_to_string(reasons, ', '))
        AS error_message,
    {_SENT_MEMBERS["timestamp"]}
FROM explained"""


def error_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one error record for each line that fails strict validation."""
    _, invalid = validation.split_by_validity(
        validation.validate_strictly(read_event_lines(spark, data_dir))
    )
    return invalid.withColumn("error", validation.error_record()).select(
        *LINE, "error.*"
    )


RULE_FAILURES_SQL = f"""
WITH {LINES_CTE}, {VALIDATED_LINES_CTE}
SELECT error_type, IF(event_type IN {EVENT_TYPES}, event_type, NULL) AS event_type, field, count(*) AS lines,
    min(file_created_at) AS first_seen, max(file_created_at) AS last_seen
FROM (SELECT *, unnest(split(coalesce(envelope_errors, payload_errors), ',')) AS field FROM refused)
GROUP BY 1, 2, 3"""


def rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that fail each envelope and payload rule, by event type."""
    return quality.count_rule_failures(
        validation.validate_strictly(read_event_lines(spark, data_dir))
    )


VERSIONED_VALIDATION_SQL = f"""
WITH {LINES_CTE}, {VALIDATED_LINES_CTE},
schedule AS (SELECT timezone('UTC', valid_from) AS since, max(version) AS version FROM rule_versions GROUP BY ALL),
versioned AS (
    SELECT *, (SELECT arg_max(version, since) FROM schedule) AS latest, coalesce(
        (SELECT arg_max(version, since) FROM schedule WHERE since <= coalesce(timestamp, file_created_at)),
        (SELECT arg_min(version, since) FROM schedule)) AS rules_version
    FROM judged),
checks AS (
    SELECT file_path, line_no, version, rules_version, latest, field, '$.metadata."' || field || '"' AS path,
        CASE value_type
            WHEN 'string' THEN length({json_typed_value("path", "string")})
            WHEN 'integer' THEN {json_typed_value("path", "bigint")}
            WHEN 'double' THEN {json_typed_value("path", "double")}
            WHEN 'list' THEN IF(
                json_type(doc, path) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(doc -> path, '$[*]')),
                json_array_length(doc, path), NULL) END AS measure,
        CASE WHEN json_type(doc, path) IS NULL THEN NOT required WHEN json_type(doc, path) = 'NULL' THEN nullable
             ELSE measure IS NOT NULL AND (measure >= at_least AND measure > above AND measure <= at_most) IS NOT FALSE
        END AS holds
    FROM versioned JOIN payload_rules AS rule
        ON version IN (rules_version, latest) AND (rule.event_type = versioned.event_type) IS NOT FALSE),
faults AS (
    SELECT file_path, line_no, bool_or(version = latest) AS fails_latest,
        string_agg(DISTINCT field, ',' ORDER BY field) FILTER (version = rules_version) AS fields
    FROM checks
    WHERE NOT holds
    GROUP BY ALL)
SELECT file_path, line_no, event_type, rules_version, coalesce(envelope_errors, fields) IS NULL AS is_valid,
    coalesce(envelope_errors, fields) AS errors, envelope_errors IS NULL AND fails_latest IS NOT TRUE AS passes_latest
FROM versioned LEFT JOIN faults USING (file_path, line_no)"""


def versioned_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each line against both the rules in effect when it was sent and the latest rules."""
    rules = read_tables(spark, data_dir, "rule_versions", "payload_rules")
    validated = validate_by_version(read_event_lines(spark, data_dir), *rules)
    return validated.select(
        *LINE, "event_type", "rules_version", "is_valid", "errors", "passes_latest"
    )


VALIDATION_ALERTS_SQL = f"""
WITH {LINES_CTE}, {VALIDATED_LINES_CTE},
marks AS (
    SELECT unnest(generate_series(min({NEXT_LOAD_SQL}), max({NEXT_LOAD_SQL}), INTERVAL 6 HOUR)) AS batch_timestamp FROM lines)
SELECT batch_timestamp, count(line) AS total_events, count(line) - count(envelope_errors) AS valid_count,
    count(envelope_errors) AS invalid_count, IF(total_events = 0, 1, valid_count / total_events) AS validation_rate,
    {ALERT_LEVEL_SQL} AS alert
FROM marks LEFT JOIN judged ON batch_timestamp = {NEXT_LOAD_SQL}
GROUP BY batch_timestamp"""


def validation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts, validation rate and alert level for each scheduled load."""
    return quality.scheduled_batch_stats(_read_validated_envelopes(spark, data_dir))


VALIDATION_TREND_SQL = f"""
WITH {LINES_CTE}, {VALIDATED_LINES_CTE},
daily AS (
    SELECT CAST(file_created_at AS DATE) AS day, count(*) AS total_events, count(envelope_errors) AS envelope_errors,
        count(payload_errors) FILTER (judged.envelope_errors IS NULL) AS payload_errors
    FROM judged
    GROUP BY day)
SELECT *, (total_events - envelope_errors - payload_errors) / total_events AS validation_rate,
    sum(total_events - envelope_errors - payload_errors) OVER trailing_week / sum(total_events) OVER trailing_week
        AS rate_7d
FROM daily
WINDOW trailing_week AS (ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)"""


def validation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling seven-day validation rates to reveal gradual degradation."""
    return quality.validation_trend(
        validation.validate_strictly(read_event_lines(spark, data_dir))
    )


SCHEMA_DRIFT_REPORT_SQL = f"""
WITH {LINES_CTE}, {VALIDATED_LINES_CTE},
counted AS (SELECT event_type, file_created_at, doc, count(*) OVER (PARTITION BY event_type) AS total FROM sound)
SELECT event_type, member.key AS field,
    CASE WHEN member.type = 'VARCHAR' THEN 'string'
         WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(member.type) END AS json_type,
    count(*) AS events, count(*) / any_value(total) AS share,
    min(file_created_at) AS first_seen, max(file_created_at) AS last_seen, member.key IN {tuple(METADATA_SCHEMA)} AS is_known
FROM counted, json_each(doc, '$.metadata') AS member
GROUP BY ALL"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload fields and JSON types observed per event type, and when each was first and last seen."""
    return quality.schema_drift(
        _read_validated_envelopes(spark, data_dir).filter("is_valid")
    )


PARSE_EVENT_TIME_SQL = f"""
WITH {LINES_CTE}, {VALIDATED_LINES_CTE}
SELECT file_path, line_no, time_text, timestamp AS event_time,
    CASE WHEN timestamp IS NULL THEN 'invalid'
         WHEN time_text LIKE '____-__-__T__:__:__.___Z' THEN 'standard' ELSE 'other_iso' END AS form
FROM judged"""


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's event timestamp and flag formats that differ from the standard browser format."""
    return quality.with_time_format(read_event_lines(spark, data_dir)).select(
        *LINE, "time_text", "event_time", "form"
    )


DATE_LABEL_SQL = rf"""
WITH {LINES_CTE}, {VALIDATED_LINES_CTE},
dated AS (
    SELECT *, try_cast(json_extract_string(doc, '$.timestamp') AS DOUBLE) AS number,
        IF(regexp_full_match(time_text, '\d+') OR (time_text IS NULL AND number != 0),
           IF(number > 1e10, number, number * 1000), epoch_us(timestamp) / 1000) AS millis
    FROM judged)
SELECT file_path, line_no,
    CASE WHEN millis >= -62135596800000 AND millis < 253402300800000
         THEN strftime(DATE '1970-01-01' + CAST(floor(millis / 86400000) AS INTEGER), '%b %-d') ELSE '-' END AS label
FROM dated"""


def date_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each line's ISO or epoch timestamp as the dashboard's short date label."""
    return quality.with_date_label(read_event_lines(spark, data_dir)).select(
        *LINE, "label"
    )


SCAN_AFTER_WATERMARK_SQL = f"""
WITH {LINES_CTE}, {VALIDATED_LINES_CTE}
SELECT file_path, max(file_created_at) AS file_created_at, count(*) AS lines,
    min(timestamp) AS first_event_time, max(timestamp) AS last_event_time
FROM judged
WHERE file_created_at > '2026-01-26' AND file_created_at <= '2026-02-16'
GROUP BY file_path"""


def scan_after_watermark(
    spark: SparkSession,
    data_dir: str,
    watermark: datetime = datetime(2026, 1, 26, tzinfo=UTC),
    batch_start: datetime = datetime(2026, 2, 16, tzinfo=UTC),
) -> DataFrame:
    """List the files a load would read between ``watermark`` and ``batch_start``, with their event time ranges."""
    return quality.file_inventory(
        read_event_lines(spark, data_dir).filter(landed_between(watermark, batch_start))
    )


_SESSION_INTEGERS = [
    name
    for name, sql_type in conform.SESSIONS_TABLE_SCHEMA.schema.items()
    if sql_type == "int"
]


def _int_overflow_sql(*columns: str) -> str:
    return ", ".join(
        f"IF(stored.{name} NOT BETWEEN -2147483648 AND 2147483647, '{name}', NULL)"
        for name in columns
    )


CONFORM_SESSIONS_SQL = f"""
WITH {SESSIONS_CTE},
checked AS (
    SELECT *, nullif(concat_ws(',',
        IF(game_over_timestamp IS NULL, 'game_over_timestamp', NULL), {_int_overflow_sql(*_SESSION_INTEGERS)}), '') AS faults
    FROM sessions AS stored)
SELECT * EXCLUDE (faults) REPLACE (
        {", ".join(f"try_cast({name} AS INTEGER) AS {name}" for name in _SESSION_INTEGERS)},
        CAST(final_speed AS FLOAT) AS final_speed),
    faults IS NULL AS conforms, faults AS violations
FROM checked"""


def conform_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the sessions table to its declared schema and flag rows with schema violations."""
    return conform.conform_sessions(read_table(spark, data_dir, "game_sessions"))


CONFORM_ATTEMPTS_SQL = f"""
WITH {ATTEMPTS_CTE},
checked AS (
    SELECT *,
        CASE WHEN visible_words = '' THEN []
             WHEN NOT starts_with(visible_words, '[') THEN split(visible_words, ',')
             WHEN NOT json_valid(visible_words) THEN NULL
             WHEN list_has_all(['VARCHAR', 'NULL'], json_type(visible_words, '$[*]'))
             THEN json_extract_string(visible_words, '$[*]') END AS words,
        nullif(concat_ws(',',
            IF(timestamp IS NULL, 'timestamp', NULL),
            {_int_overflow_sql("time_to_type_ms")},
            IF(words IS NULL AND visible_words IS NOT NULL, 'visible_words', NULL),
            {_int_overflow_sql("visible_words_count", "chars_matched")}), '') AS violations
    FROM attempts AS stored)
SELECT attempt_id, session_id, timestamp, was_correct, attempted_word, intended_word, matched_word,
    try_cast(time_to_type_ms AS INTEGER) AS time_to_type_ms, CAST(current_speed AS FLOAT) AS current_speed,
    CAST(to_json(words) AS VARCHAR) AS visible_words, try_cast(visible_words_count AS INTEGER) AS visible_words_count,
    closest_match, try_cast(chars_matched AS INTEGER) AS chars_matched, CAST(match_ratio AS FLOAT) AS match_ratio,
    processing_timestamp, violations IS NULL AS conforms, violations
FROM checked"""


def conform_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the attempts table to its declared schema and flag rows with schema violations."""
    return arrays_to_json(
        conform.conform_attempts(read_table(spark, data_dir, "word_attempts"))
    )


def _read_validated_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate(read_event_lines(spark, data_dir), fields=())
