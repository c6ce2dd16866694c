"""Row-level validation of raw event lines.

Validation uses only projections: there are no shuffles or Python UDFs, and no input line can fail the job.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typetrail.functions.events import is_event_type
from typetrail.functions.json_sql import (
    as_label,
    as_members,
    let,
    parse_json,
    read_member,
)
from typetrail.functions.text import failed_checks
from typetrail.operators.parsing import parse_events, with_column_no_inline
from typetrail.operators.rules import (
    PAYLOAD_RULES,
    PayloadRules,
    get_null_sensitive_fields,
)
from typetrail.schemas import ENVELOPE_SCHEMA, EVENT_TYPES, METADATA_SCHEMA, Schema

# Error types in quarantine documents, for an invalid envelope and a payload rule violation respectively.
ENVELOPE_ERROR = "ValidationError"
PAYLOAD_ERROR = "ValueError"
# Reported instead of the invalid fields when a line is not a JSON object.
JSON_OBJECT_ERROR = "json"
# Placeholder for a field that is missing from an invalid event.
UNKNOWN = "unknown"

ENVELOPE_CHECKS = {
    "event_id": "event_id != ''",
    "session_id": "session_id != ''",
    "event_type": f"event_type IN {EVENT_TYPES}",
    "timestamp": "timestamp IS NOT NULL",
    "web_context": "has_sound_context",
    "metadata": "metadata IS NOT NULL",
}


def envelope_errors() -> Column:
    """Return a parsed event's invalid envelope fields, comma-separated, or an empty string if there are none."""
    return F.when(F.col("is_object"), failed_checks(ENVELOPE_CHECKS)).otherwise(
        JSON_OBJECT_ERROR
    )


def payload_errors(rules: PayloadRules = PAYLOAD_RULES) -> Column:
    """Return a parsed event's payload fields that violate their rules, sorted and comma-separated."""
    errors = F.lit("")
    for event_type, field_rules in rules.items():
        checks = {name: field_rules[name].as_sql(name) for name in sorted(field_rules)}
        errors = F.when(is_event_type(event_type), failed_checks(checks)).otherwise(
            errors
        )
    return errors


def validate(
    lines: DataFrame,
    rules: PayloadRules | None = None,
    fields: Collection[str] = METADATA_SCHEMA,
) -> DataFrame:
    """Parse lines into nested events and add ``is_valid``, ``error_type`` and ``errors`` (the invalid fields).

    By default only the envelope is validated, because browsers send payloads that violate a rule but are
    still usable. If ``rules`` is given, the payloads of events with a valid envelope are validated too.
    ``fields`` lists the payload fields to parse and must include every field the rules reference.
    """
    rules = rules or {}
    return _with_validation_result(
        parse_events(lines, fields, get_null_sensitive_fields(rules)),
        payload_errors(rules),
    )


def validate_strictly(lines: DataFrame) -> DataFrame:
    """Run ``validate`` with the standard payload rules."""
    return validate(lines, PAYLOAD_RULES)


def split_by_validity(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split all rows into valid and invalid DataFrames. Cache ``validated`` to avoid parsing twice."""
    return validated.filter("is_valid"), validated.filter("NOT is_valid")


def error_record() -> Column:
    """Build the quarantine error struct for an invalid line, using the field values as originally sent.

    The message states whether each invalid field is absent, null, of the wrong type or has a disallowed value.
    """
    labels = {
        name: f"IF(sent.{name} IS NULL, '{UNKNOWN}', {as_label(f'sent.{name}')})"
        for name in ("event_id", "event_type", "timestamp")
    }
    record_sql = f"""named_struct(
        'event_id', {labels["event_id"]},
        'event_type', {labels["event_type"]},
        'error_type', error_type,
        'error_message', CASE
            WHEN sent IS NULL THEN 'The line is not a JSON object'
            WHEN error_type = '{ENVELOPE_ERROR}'
            THEN 'Invalid envelope: ' || {_error_reasons_sql("sent", dict.fromkeys(ENVELOPE_SCHEMA, "string"))}
            ELSE 'Invalid metadata: ' || {_error_reasons_sql(as_members("sent.metadata"), METADATA_SCHEMA)} END,
        'timestamp', {labels["timestamp"]})"""
    return F.expr(let("sent", as_members(parse_json("line")), record_sql))


def _error_reasons_sql(members: str, schema: Schema) -> str:
    reason_sql = f"""CASE WHEN member IS NULL THEN 'is absent' WHEN is_variant_null(member) THEN 'is null'
        WHEN {read_member("field", "member", schema)} IS NULL THEN 'is mistyped' ELSE 'has a refused value' END"""
    message_sql = f"field || ' ' || {let('member', f'{members}[field]', reason_sql)}"
    return f"array_join(transform(split(errors, ','), field -> {message_sql}), ', ')"


def _with_validation_result(
    events: DataFrame, invalid_payload_fields: Column
) -> DataFrame:
    has_envelope_errors = F.col("_faults.envelope") != ""
    has_payload_errors = F.col("_faults.payload") != ""
    result_cols = {
        "is_valid": ~(has_envelope_errors | has_payload_errors),
        "error_type": F.when(has_envelope_errors, ENVELOPE_ERROR).when(
            has_payload_errors, PAYLOAD_ERROR
        ),
        "errors": F.when(has_envelope_errors, F.col("_faults.envelope")).when(
            has_payload_errors, F.col("_faults.payload")
        ),
    }
    errors = F.struct(
        envelope_errors().alias("envelope"), invalid_payload_fields.alias("payload")
    )
    return (
        with_column_no_inline(events, "_faults", errors)
        .withColumns(result_cols)
        .drop("_faults")
    )
