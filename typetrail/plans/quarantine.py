"""Plans for writing, inspecting and reprocessing quarantined events."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typetrail.jobs.load import quarantine_by_schedule
from typetrail.jobs.reprocess import reprocess_quarantine
from typetrail.operators import quarantine
from typetrail.plans.shared_sql import (
    VALIDATED_LINES_CTE,
    LINES_CTE,
    NEXT_LOAD_SQL,
    json_label,
    parse_json_object,
    json_string,
)
from typetrail.sources.exports import read_event_lines, read_texts
from typetrail.sources.lake import Lake

QUARANTINE_WRITE_SQL = f"""
WITH {LINES_CTE}, {VALIDATED_LINES_CTE},
counts AS (SELECT {NEXT_LOAD_SQL} AS batch_timestamp, error_type, count(*) AS error_count FROM refused GROUP BY ALL)
SELECT *, CAST(sum(error_count) OVER (PARTITION BY batch_timestamp) AS BIGINT) AS invalid_count,
    strftime(batch_timestamp, 'quarantine/%Y/%m/%d') AS folder
FROM counts"""


def quarantine_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid lines of each scheduled load and return the stored error summaries."""
    lake = Lake.scratch(spark)
    quarantine_by_schedule(lake, read_event_lines(spark, data_dir))
    error_counts = F.explode("error_summary").alias("error_type", "error_count")
    return lake.quarantine.summaries().select(
        "batch_timestamp", error_counts, "invalid_count", "folder"
    )


_DOCUMENTS = f"documents AS (SELECT file_path, {parse_json_object('doc')} AS document FROM quarantine_docs)"

QUARANTINE_TOTAL_SQL = f"""
WITH {_DOCUMENTS}
SELECT count(document) AS documents, count(*) - count(document) AS unreadable_documents,
    CAST(coalesce(sum(try_cast(json_extract_string(document, 'invalid_count') AS HUGEINT))
        FILTER (json_type(document, 'invalid_count') IN ('BIGINT', 'UBIGINT')), 0) AS BIGINT) AS total_invalid
FROM documents"""


def quarantine_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined events by summing the ``invalid_count`` reported in each document."""
    return quarantine.document_totals(read_texts(spark, data_dir, "quarantine_docs"))


QUARANTINE_ERRORS_BY_TYPE_SQL = f"""
WITH {_DOCUMENTS}
SELECT coalesce({json_string("record", "error_type")}, 'unknown') AS error_type, count(*) AS errors
FROM (SELECT unnest(json_extract(document, '$.validation_errors[*]')) AS record FROM documents)
GROUP BY ALL
ORDER BY errors DESC, error_type"""


def quarantine_errors_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors by type across all quarantine documents."""
    return quarantine.errors_by_type(read_texts(spark, data_dir, "quarantine_docs"))


QUARANTINE_READ_SQL = f"""
WITH {_DOCUMENTS},
records AS (
    SELECT file_path, json_extract(document, 'batch_timestamp') AS batch,
        generate_subscripts(json_extract(document, '$.validation_errors[*]'), 1) AS position,
        unnest(json_extract(document, '$.validation_errors[*]')) AS record,
        unnest(json_extract(document, '$.invalid_events[*]')) AS event
    FROM documents)
SELECT file_path, CAST(position AS INTEGER) AS position, {json_label("batch")} AS batch_timestamp,
    {", ".join(f"{json_label(f'json_extract(record, {name!r})')} AS {name}" for name in quarantine.ERROR_FIELDS)},
    {json_label("event")} AS original_line
FROM records
WHERE position IS NOT NULL"""


def quarantine_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored validation error with the raw line that caused it."""
    return quarantine.errors_with_events(read_texts(spark, data_dir, "quarantine_docs"))


# Repairs and revalidates the lines in the ``text`` column of the ``quarantined`` CTE.
REPAIRED = f"""
originals AS (
    SELECT file_path, position, {parse_json_object("text")} AS original,
        IF(json_type(original, 'timestamp') = 'VARCHAR', NULL,
           try_cast(json_extract_string(original, 'timestamp') AS DOUBLE)) AS number,
        CASE WHEN number % 1 = 0 AND number BETWEEN 1 AND 1e13
             THEN epoch_ms(CAST(IF(number > 1e10, number, number * 1000) AS BIGINT)) END AS time
    FROM quarantined),
lines AS (
    SELECT file_path, position,
        IF(original IS NULL, 'null', json_merge_patch(original, json_object(
            'event_type', lower(trim({json_string("original", "event_type")}, ' ')),
            'timestamp', coalesce(CAST(time AS VARCHAR), {json_string("original", "timestamp")})))) AS line
    FROM originals),
{VALIDATED_LINES_CTE}"""

QUARANTINE_REPROCESS_SQL = f"""
WITH {_DOCUMENTS},
elements AS (
    SELECT file_path, generate_subscripts(json_extract(document, '$.invalid_events[*]'), 1) AS position,
        unnest(json_extract(document, '$.invalid_events[*]')) AS element
    FROM documents),
quarantined AS (
    SELECT file_path, position, json_extract_string(element, '$') AS text FROM elements
    WHERE json_type(element) = 'VARCHAR'),
{REPAIRED}
SELECT file_path, CAST(position AS INTEGER) AS position,
    IF(coalesce(envelope_errors, payload_errors) IS NULL, 'resubmitted', 'kept') AS status,
    IF(status = 'kept', NULL, event_id) AS event_id, IF(status = 'kept', NULL, event_type) AS event_type,
    IF(status = 'kept', NULL, timestamp) AS event_time
FROM judged"""


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined events, resubmit those that pass validation, and return each event's status."""
    documents_df = read_texts(spark, data_dir, "quarantine_docs")
    results_table = reprocess_quarantine(
        Lake.scratch(spark), documents_df, datetime.now(UTC)
    )
    return results_table.read().select(
        "file_path", "position", "status", "event_id", "event_type", "event_time"
    )
