"""Data quality monitoring for the raw zone: validation rates, alerts, timestamp formats and schema drift."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typetrail.functions.events import is_event_type
from typetrail.functions.json_sql import as_members, as_number, json_type, parse_json
from typetrail.functions.times import (
    BROWSER_TIMESTAMP_PATTERN,
    LOAD_INTERVAL,
    epoch_to_timestamp,
    next_load_time,
    format_short_date,
    to_utc_date,
)
from typetrail.operators.parsing import parse_times
from typetrail.operators.skew import null_safe_join
from typetrail.operators.trailing import with_trailing_week
from typetrail.operators.validation import ENVELOPE_ERROR, PAYLOAD_ERROR
from typetrail.schemas import EVENT_TYPES, METADATA_SCHEMA, EVENT_TYPES_BY_TABLE
from typetrail.session import checkpoint

# A batch above this percentage of invalid lines is flagged as critical, but is still loaded.
MAX_INVALID_PERCENT = 50


def alert_level(
    total: Column, invalid: Column, max_invalid_percent: float = MAX_INVALID_PERCENT
) -> Column:
    """Return 'critical' above the threshold, 'warning' if any line is invalid, and 'ok' otherwise."""
    return (
        F.when(invalid * 100 > total * max_invalid_percent, "critical")
        .when(invalid > 0, "warning")
        .otherwise("ok")
    )


def validation_stats(
    validated: DataFrame, keys: Sequence[Column | str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute line counts, validation rate and alert level, overall or per group. Supports streaming DataFrames."""
    counts = validated.groupBy(*keys).agg(
        F.count("*").alias("total_events"),
        F.count_if("is_valid").alias("valid_count"),
        *extra_aggs,
    )
    return _with_rate_and_alert(counts)


def scheduled_batch_stats(
    validated: DataFrame, interval: timedelta = LOAD_INTERVAL
) -> DataFrame:
    """Compute ``validation_stats`` for every scheduled batch from first to last, including empty batches."""
    interval_seconds = int(interval.total_seconds())
    batches = validation_stats(
        validated,
        [F.unix_seconds(next_load_time("file_created_at", interval)).alias("mark")],
    )
    # The unpartitioned window is safe: it has one row per batch, regardless of line count.
    last_empty = F.coalesce(
        F.lead("mark").over(Window.orderBy("mark")) - interval_seconds, "mark"
    )
    gap_filled = batches.withColumn("last_empty", last_empty).select(
        "*",
        F.explode(F.sequence("mark", "last_empty", F.lit(interval_seconds))).alias(
            "batch"
        ),
    )
    has_lines = (F.col("batch") == F.col("mark")).cast("int")
    counts = [
        (F.col(name) * has_lines).alias(name)
        for name in ("total_events", "valid_count")
    ]
    return _with_rate_and_alert(
        gap_filled.select(
            F.timestamp_seconds("batch").alias("batch_timestamp"), *counts
        )
    )


def validation_trend(validated: DataFrame) -> DataFrame:
    """Compute error counts and the validation rate per landing date, plus the rolling 7-day rate."""
    daily = validated.groupBy(to_utc_date("file_created_at").alias("day")).agg(
        F.count("*").alias("total_events"),
        F.count_if(F.col("error_type") == ENVELOPE_ERROR).alias("envelope_errors"),
        F.count_if(F.col("error_type") == PAYLOAD_ERROR).alias("payload_errors"),
    )
    valid = F.col("total_events") - F.col("envelope_errors") - F.col("payload_errors")
    daily_rates = daily.withColumn("validation_rate", valid / F.col("total_events"))
    return with_trailing_week(
        daily_rates, [], rate_7d=F.sum(valid) / F.sum("total_events")
    )


def error_summary(validated: DataFrame) -> DataFrame:
    """Count invalid lines by error type."""
    return (
        validated.filter("NOT is_valid")
        .groupBy("error_type")
        .agg(F.count("*").alias("errors"))
    )


def line_destinations(validated: DataFrame) -> DataFrame:
    """Count lines by event type and load destination: 'sessions', 'attempts', 'quarantine' or 'nowhere'."""
    destination = F.when(~F.col("is_valid"), "quarantine")
    for table, event_types in EVENT_TYPES_BY_TABLE.items():
        destination = destination.when(is_event_type(*event_types), table)
    groups = validated.groupBy(
        destination.otherwise("nowhere").alias("destination"), _known_event_type()
    )
    return groups.agg(F.count("*").alias("lines"))


def count_rule_failures(validated: DataFrame) -> DataFrame:
    """Count rule failures per field, with first and last seen times. Unknown event types are grouped under null."""
    return (
        validated.withColumn("field", F.explode(F.split("errors", ",")))
        .groupBy("error_type", _known_event_type(), "field")
        .agg(F.count("*").alias("lines"), *_first_and_last_seen())
    )


def schema_drift(valid_events: DataFrame) -> DataFrame:
    """Profile the payload fields and JSON types observed per event type, with first and last seen times."""
    payload = F.expr(as_members(f"variant_get({parse_json('line')}, '$.metadata')"))
    payload_fields = valid_events.select(
        "event_type", "file_created_at", F.posexplode_outer(payload)
    )
    # Each line yields exactly one row whose pos is 0 or null, so the same pass also counts the lines.
    counts = checkpoint(
        payload_fields.groupBy(
            "event_type",
            F.col("key").alias("field"),
            F.expr(json_type("value")).alias("json_type"),
        ).agg(
            F.count("*").alias("events"),
            F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("lines"),
            *_first_and_last_seen(),
        )
    )
    totals = counts.groupBy("event_type").agg(F.sum("lines").alias("total"))
    return null_safe_join(
        counts.filter(F.isnotnull("field")), totals, ["event_type"]
    ).select(
        "event_type",
        "field",
        "json_type",
        "events",
        (F.col("events") / F.col("total")).alias("share"),
        "first_seen",
        "last_seen",
        F.col("field").isin(*METADATA_SCHEMA).alias("is_known"),
    )


def file_inventory(lines: DataFrame) -> DataFrame:
    """Return each file's landing time, line count and event time range."""
    return (
        parse_times(lines)
        .groupBy("file_path")
        .agg(
            F.max("file_created_at").alias("file_created_at"),
            F.count("*").alias("lines"),
            F.min("timestamp").alias("first_event_time"),
            F.max("timestamp").alias("last_event_time"),
        )
    )


def with_time_format(lines: DataFrame) -> DataFrame:
    """Add ``time_text``, the parsed ``event_time`` and its format as ``form``: 'standard', 'other_iso' or 'invalid'."""
    time_format = F.when(F.isnull("timestamp"), "invalid").when(
        F.col("time_text").rlike(BROWSER_TIMESTAMP_PATTERN), "standard"
    )
    return parse_times(lines).select(
        *lines.columns,
        "time_text",
        F.col("timestamp").alias("event_time"),
        time_format.otherwise("other_iso").alias("form"),
    )


def with_date_label(lines: DataFrame) -> DataFrame:
    """Add a short date ``label`` from an ISO timestamp, epoch seconds or epoch milliseconds.

    A numeric 0 is treated as a missing timestamp.
    """
    epoch_from_text = F.when(
        F.col("time_text").rlike(r"\A\d+\z"), F.col("time_text").cast("double")
    )
    epoch = F.coalesce(
        F.nullif(F.expr(as_number("sent_time")), F.lit(0)), epoch_from_text
    )
    label = format_short_date(
        F.coalesce("timestamp", epoch_to_timestamp(F.col("epoch")))
    )
    return (
        parse_times(lines)
        .withColumn("epoch", epoch)
        .select(*lines.columns, label.alias("label"))
    )


def _known_event_type() -> Column:
    return F.when(is_event_type(*EVENT_TYPES), F.col("event_type")).alias("event_type")


def _first_and_last_seen() -> tuple[Column, Column]:
    return F.min("file_created_at").alias("first_seen"), F.max("file_created_at").alias(
        "last_seen"
    )


def _with_rate_and_alert(counts: DataFrame) -> DataFrame:
    total = F.col("total_events")
    valid = F.col("valid_count")
    return counts.withColumns(
        {
            "invalid_count": total - valid,
            "validation_rate": F.coalesce(F.try_divide(valid, total), F.lit(1.0)),
            "alert": alert_level(total, total - valid),
        }
    )
