"""Validate payloads against versioned rules stored in tables.

``versions`` gives the event time at which each version takes effect, and ``rules`` holds each version's full rule set
(see ``schemas.RULE_VERSIONS_SCHEMA`` and ``schemas.PAYLOAD_RULES_SCHEMA``). If versions share a start time, the highest
takes precedence. The first version also applies to all earlier events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typetrail.functions.json_sql import (
    as_double,
    as_integer,
    as_list,
    as_members,
    as_string,
    let,
    parse_json,
)
from typetrail.operators.skew import null_safe_join
from typetrail.operators.validation import PAYLOAD_ERROR, validate
from typetrail.schemas import EVENT_TYPES

# Capped because version start times are embedded in the query plan as literals.
MAX_VERSIONS = 10_000

# The expression checked against a rule's bounds. It is null if the value cannot be parsed as that type.
_MEASURE_SQL_BY_TYPE = {
    "string": f"length({as_string('member')})",
    "integer": as_integer("member"),
    "double": as_double("member"),
    "list": f"array_size({as_list('member')})",
}


def validate_by_version(
    lines: DataFrame, versions: DataFrame, rules: DataFrame
) -> DataFrame:
    """``validate`` each event against the rules in effect at its ``timestamp``. Rules may reference any payload field.

    Also adds ``rules_version`` and ``passes_latest``, which shows what a backfill under the version with the latest
    start time would reject. Lines without a parseable timestamp fall back to ``file_created_at``. If there are no
    versions, only envelopes are validated.
    """
    schedule = _collect_version_starts(versions)
    start_times, version_numbers = (
        F.lit([row[index] for row in schedule]).cast("array<bigint>")
        for index in (0, 1)
    )
    sent_at = F.unix_micros(F.coalesce("timestamp", "file_created_at"))
    started_count = F.size(F.filter(start_times, lambda start: start <= sent_at))
    events = validate(lines, fields=()).withColumn(
        "rules_version", F.get(version_numbers, F.greatest(started_count - 1, F.lit(0)))
    )

    event_type = F.explode(
        F.when(F.isnull("event_type"), F.lit(list(EVENT_TYPES))).otherwise(
            F.array("event_type")
        )
    )
    rule = F.struct(*rules.drop("version", "event_type").columns).alias("rule")
    rule_sets = (
        rules.select(
            F.col("version").alias("rules_version"),
            event_type.alias("event_type"),
            rule,
        )
        .groupBy("rules_version", "event_type")
        .agg(F.collect_set("rule").alias("rules"))
    )
    latest_rules = rule_sets.filter(
        F.col("rules_version") == F.try_element_at(version_numbers, F.lit(-1))
    )
    with_rules = null_safe_join(
        events, rule_sets, ["rules_version", "event_type"], "left"
    )
    with_rules = null_safe_join(
        with_rules,
        latest_rules.selectExpr("event_type", "rules AS latest_rules"),
        ["event_type"],
        "left",
    )

    payload = F.expr(as_members(f"try_variant_get({parse_json('line')}, '$.metadata')"))
    is_envelope_valid = F.col("is_valid")
    payload_errors = F.col("faults")
    result_cols = {
        "is_valid": is_envelope_valid & payload_errors.isNull(),
        "error_type": F.coalesce(
            "error_type", F.when(payload_errors.isNotNull(), PAYLOAD_ERROR)
        ),
        "errors": F.coalesce("errors", payload_errors),
        "passes_latest": is_envelope_valid & _invalid_fields("latest_rules").isNull(),
    }
    validated = (
        with_rules.withColumn("payload", payload)
        .withColumn("faults", _invalid_fields("rules"))
        .withColumns(result_cols)
    )
    return validated.select(*events.columns, "passes_latest")


def _collect_version_starts(versions: DataFrame) -> list[tuple[int, int]]:
    """Collect sorted (start time in microseconds, version) pairs, keeping the highest version per start time."""
    version_starts = (
        versions.groupBy(F.unix_micros("valid_from"))
        .agg(F.max("version"))
        .take(MAX_VERSIONS + 1)
    )
    if len(version_starts) > MAX_VERSIONS:
        raise ValueError(f"The rules may have {MAX_VERSIONS} versions at most.")
    return sorted(version_starts)


def _invalid_fields(rules_col: str) -> Column:
    """Return the sorted, comma-separated names of payload fields that violate a rule, or null if there are none."""
    cases = " ".join(
        f"WHEN '{name}' THEN CAST({measure} AS double)"
        for name, measure in _MEASURE_SQL_BY_TYPE.items()
    )
    in_bounds = """measure IS NOT NULL
        AND (measure >= rule.at_least AND measure > rule.above AND measure <= rule.at_most) IS NOT FALSE"""
    passes_rule = f"""CASE WHEN member IS NULL THEN NOT rule.required WHEN is_variant_null(member) THEN rule.nullable
        ELSE {let("measure", f"CASE rule.value_type {cases} END", in_bounds)} END"""
    failed_fields = F.expr(
        f"filter({rules_col}, rule -> NOT {let('member', 'payload[rule.field]', passes_rule)}).field"
    )
    return F.get(
        F.array_remove(
            F.array(F.array_join(F.array_sort(F.array_distinct(failed_fields)), ",")),
            "",
        ),
        0,
    )
