"""Tests for event parsing and validation. All malformed lines and events in this module are synthetic."""

import json
import re
from random import Random

from pyspark.sql import functions as F

from tests.awkward import generate_corrupt_line
from tests.building import (
    ABSENT,
    timestamp_at,
    make_df,
    raw_lines,
    collect_rows,
    sent_event,
    collect_column,
)
from typetrail import schemas
from typetrail.operators.parsing import parse_events
from typetrail.operators.quality import scheduled_batch_stats, validation_stats
from typetrail.operators.rule_tables import validate_by_version
from typetrail.operators.rules import Rule
from typetrail.operators.validation import error_record, validate, validate_strictly
from typetrail.schemas import (
    GAME_OVER,
    GAME_START,
    METADATA_SCHEMA,
    TYPED_CORRECT,
    TYPED_INCORRECT,
    WEB_CONTEXT_SCHEMA,
    WORD_MISSED,
    WORD_SPAWN,
)

ENVELOPE_CASES = [
    (sent_event(), None),
    (sent_event(event_id=" ", session_id="17", extra=[1]), None),
    (sent_event(event_id=""), "event_id"),
    (sent_event(event_id=17), "event_id"),
    (sent_event(session_id=ABSENT), "session_id"),
    (sent_event(event_type="GAME_START"), "event_type"),
    (sent_event(timestamp="2026-02-01"), None),
    (sent_event(timestamp=1769947200), "timestamp"),
    (sent_event(web_context=ABSENT), None),
    (sent_event(web_context=None), None),
    (sent_event(web_context={"region": None, "screen": 1}), None),
    (sent_event(web_context={"region": 11}), "web_context"),
    (sent_event(web_context=""), "web_context"),
    (sent_event(web_context=[]), "web_context"),
    (sent_event(metadata={}), None),
    (sent_event(metadata=None), "metadata"),
    (sent_event(metadata="{}"), "metadata"),
    ("{}", "event_id,session_id,event_type,timestamp,metadata"),
    *(
        (json.dumps(sent_event(event_id=event_id))[:-1] + ', "x": 1, "x": 2}', None)
        for event_id in ("d1", "123")
    ),
    (json.dumps(sent_event(extra=10**1100)), None),
    ("null", "json"),
    ("]}", "json"),
    ('],"items":[{}', "json"),
    ("[" * 100_000, "json"),
    (
        json.dumps(sent_event(event_id="x")).replace('"x"', "[" * 900 + "]" * 900),
        "event_id",
    ),
    (json.dumps([sent_event()]), "json"),
    (json.dumps(sent_event()) * 2, "json"),
    (json.dumps(sent_event()).replace('"', "'"), "json"),
    (json.dumps(sent_event(extra=float("nan"))), "json"),
    (json.dumps(sent_event())[:-1] + ",}", "json"),
    (json.dumps(sent_event()) + ',{"seal":0}]}', "json"),
]

# Boundary cases for each rule: (event type, field, valid values, invalid values).
PAYLOAD_CASES = [
    (GAME_START, "page_url", [ABSENT, None, "", "5"], [5]),
    (GAME_START, "user_agent", [None], [["a"]]),
    (GAME_START, "page_dwell_time_ms", [ABSENT, None, -1], ["soon", 1.5, ""]),
    (GAME_START, "word", [5], []),
    (WORD_SPAWN, "word", [" ", "🌧" * 100], [ABSENT, None, "", "x" * 101, 5]),
    (WORD_SPAWN, "spawn_x", [0, -0.0, "2.5"], [-1, None, "NaN", "1e3"]),
    (WORD_SPAWN, "initial_speed", [True], [0, False, "fast", "Infinity"]),
    (TYPED_CORRECT, "word", ["x"], [""]),
    (
        TYPED_CORRECT,
        "time_to_type_ms",
        [0, "5", 5.0, 2**63 - 1],
        [None, -1, 1.5, 2**63, 2.0**63],
    ),
    (TYPED_CORRECT, "current_speed", [0.1], [0]),
    (TYPED_INCORRECT, "attempted", ["", "x" * 100], [None, "x" * 101]),
    (
        TYPED_INCORRECT,
        "available_words",
        [ABSENT, [], ["a"]],
        [None, "a", ["a", None], [1]],
    ),
    (TYPED_INCORRECT, "closest_match", [None], [1]),
    (TYPED_INCORRECT, "chars_matched", [None, 0], [-1]),
    (TYPED_INCORRECT, "match_ratio", [None, 0, 1], [-0.01, 1.01]),
    (WORD_MISSED, "word", ["x"], [ABSENT]),
    (WORD_MISSED, "speed", ["2"], [0]),
    (GAME_OVER, "final_score", [0], [-1, ABSENT]),
    (GAME_OVER, "words_typed", [0], [-1, ABSENT]),
    (GAME_OVER, "words_missed", [0], [-1, ABSENT]),
    (GAME_OVER, "active_play_time_ms", [0], [-1, ABSENT]),
    (GAME_OVER, "final_speed", [1], [0]),
    *(
        (GAME_OVER, field, [ABSENT, None, 0], [-1])
        for field in ("page_dwell_time_ms", "idle_time_ms")
    ),
]


def test_envelope_rules(spark):
    events, expected_errors = zip(*ENVELOPE_CASES)
    validated_df = validate(raw_lines(spark, events))
    assert collect_rows(validated_df, "errors", "is_valid") == [
        (error, error is None) for error in expected_errors
    ]


def test_payload_rules_apply_only_in_strict_validation(spark):
    cases = [
        (sent_event(event_type, {field: value}), error)
        for event_type, field, valid_values, invalid_values in PAYLOAD_CASES
        for values, error in ((valid_values, None), (invalid_values, field))
        for value in values
    ]
    lines_df = raw_lines(spark, [event for event, _ in cases])
    assert collect_column(validate_strictly(lines_df), "errors") == [
        error for _, error in cases
    ]
    assert all(collect_column(validate(lines_df), "is_valid"))


def test_applies_custom_rules(spark):
    max_score_rule = Rule("{} <= 100 * metadata.words_typed")
    not_null_rule = Rule(optional=True, null_fails=True)
    rules = {GAME_OVER: {"final_score": max_score_rule, "word": not_null_rule}}
    events = [
        sent_event(GAME_OVER),
        sent_event(GAME_OVER, {"final_score": 101, "word": None}),
    ]
    assert collect_column(validate(raw_lines(spark, events), rules), "errors") == [
        None,
        "final_score,word",
    ]


def parse_typed_value(value, sql_type):
    if sql_type == "string":
        return value if isinstance(value, str) else None
    if sql_type == "array<string>":
        return (
            value
            if isinstance(value, list) and all(isinstance(item, str) for item in value)
            else None
        )
    if isinstance(value, str) and re.fullmatch(
        r"[+-]?\d+" + (r"(\.\d+)?" if sql_type == "double" else ""), value
    ):
        value = json.loads(value.lstrip("+"))
    if not isinstance(value, int | float):
        return None
    if sql_type == "double":
        return float(value)
    return int(value) if value == int(value) and -(2**63) <= value < 2**63 else None


def parse_line_in_python(line):
    def parse_struct(obj, schema):
        return (
            {name: parse_typed_value(obj.get(name), schema[name]) for name in schema}
            if isinstance(obj, dict)
            else None
        )

    try:
        parsed = json.loads(line)
    except ValueError:
        parsed = None
    event = parsed if isinstance(parsed, dict) else {}
    string_fields = (
        parse_typed_value(event.get(name), "string")
        for name in ("event_id", "session_id", "event_type", "timestamp")
    )
    return (
        event is parsed,
        *string_fields,
        parse_struct(event.get("web_context"), WEB_CONTEXT_SCHEMA),
        parse_struct(event.get("metadata"), METADATA_SCHEMA),
    )


def test_fast_and_exact_parsing_match_python_reference(spark):
    rng = Random(2)
    lines = [generate_corrupt_line(rng) for _ in range(20_000)]
    events_df = parse_events(raw_lines(spark, lines).repartition(8))
    columns = (
        "is_object",
        "event_id",
        "session_id",
        "event_type",
        "time_text",
        "web_context",
        "metadata",
    )
    rows = collect_rows(events_df.select("line", F.isnull("was_filled"), *columns))
    for line, _, *event in rows:
        assert tuple(event) == parse_line_in_python(line), line
    assert (
        0.2 < sum(used_fast_path for _, used_fast_path, *_ in rows) / len(lines) < 0.8
    )


def test_error_records_include_original_values_and_failure_reasons(spark):
    invalid_event = sent_event(
        event_id=17, session_id="", event_type=None, timestamp=ABSENT
    )
    payload = {"page_url": 5, "speed": "0", "word": ABSENT}
    events = ["timed out", invalid_event, sent_event(WORD_MISSED, payload)]
    errors_df = (
        validate_strictly(raw_lines(spark, events))
        .select(error_record().alias("error"))
        .select("error.*")
    )
    assert collect_rows(errors_df.drop("error_message")) == [
        ("unknown", "unknown", "ValidationError", "unknown"),
        ("17", None, "ValidationError", "unknown"),
        ("e1", WORD_MISSED, "ValueError", "2026-02-01T12:00:00.000Z"),
    ]
    assert collect_column(errors_df, "error_message") == [
        "The line is not a JSON object",
        "Invalid envelope: event_id is mistyped, session_id has a refused value, event_type is null, "
        "timestamp is absent",
        "Invalid metadata: page_url is mistyped, speed has a refused value, word is absent",
    ]


def test_applies_rule_version_effective_at_event_time(spark):
    versions_df = make_df(
        spark,
        schemas.RULE_VERSIONS_SCHEMA,
        [
            (1, timestamp_at(days=-9)),
            (2, timestamp_at()),
            (3, timestamp_at()),
            (0, timestamp_at(days=9)),
        ],
    )
    rules = [
        (1, TYPED_CORRECT, "time_to_type_ms", "integer", True, False, 0.0, None, None),
        (2, None, "never", "string", True, False, None, None, None),
        (3, TYPED_CORRECT, "time_to_type_ms", "integer", True, True, None, None, None),
        (3, TYPED_CORRECT, "lane", "double", False, True, None, 0.0, None),
        (3, None, "lane", "integer", False, True, None, None, 2.0),
        (0, None, "lane", "list", False, True, 1.0, None, None),
    ]
    lane_cases = [
        ("01-01", ABSENT),
        ("02-01", "2"),
        ("02-01", 0),
        ("02-02", 1.5),
        ("02-10", ["left"]),
        ("02-10", []),
    ]
    events = [
        sent_event(
            TYPED_CORRECT,
            {"time_to_type_ms": None, "lane": lane},
            timestamp=f"2026-{day}T12:00",
        )
        for day, lane in lane_cases
    ]
    validated_df = validate_by_version(
        raw_lines(spark, [*events, "x"]),
        versions_df,
        make_df(spark, schemas.PAYLOAD_RULES_SCHEMA, rules),
    )
    assert collect_rows(
        validated_df.orderBy("line_no"), "rules_version", "errors", "passes_latest"
    ) == [
        (1, "time_to_type_ms", True),
        (3, None, False),
        (3, "lane", False),
        (3, "lane", False),
        (0, None, True),
        (0, "lane", False),
        (3, "json", False),
    ]


def test_validation_stats_report_alert_levels_and_handle_empty_batches(spark):
    half_invalid_df = raw_lines(spark, [sent_event()] * 5 + ["x"] * 5, timestamp_at())
    mostly_invalid_df = raw_lines(
        spark, [sent_event()] * 4 + ["x"] * 6, timestamp_at(1, hours=6)
    )
    stats_df = scheduled_batch_stats(validate(half_invalid_df.union(mostly_invalid_df)))
    assert sorted(
        collect_rows(stats_df, "batch_timestamp", "validation_rate", "alert")
    ) == [
        (timestamp_at(), 0.5, "warning"),
        (timestamp_at(hours=6), 1.0, "ok"),
        (timestamp_at(hours=12), 0.4, "critical"),
    ]
    assert collect_rows(validation_stats(validate(raw_lines(spark, [])))) == [
        (0, 0, 0, 1.0, "ok")
    ]
