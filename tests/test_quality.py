"""Tests for event building and data quality monitoring. Expected values are hand-computed; invalid input is synthetic."""

import json
from datetime import date

from tests.building import (
    timestamp_at,
    make_df,
    raw_lines,
    collect_rows,
    sent_event,
    collect_column,
)
from typetrail.operators import quality
from typetrail.operators.quarantine import errors_with_events, repair_lines
from typetrail.operators.tracking import build_events
from typetrail.operators.uploads import build_upload_receipts
from typetrail.operators.validation import validate, validate_strictly
from typetrail.schemas import (
    EVENT_TYPES,
    GAME_START,
    PLAYER_ACTIONS_SCHEMA,
    UPLOADS_SCHEMA,
    WORD_MISSED,
)
from typetrail.sources.exports import EXPORTED_TABLES


def test_each_event_type_includes_only_its_own_payload_fields(spark):
    timestamps = {
        "action_ts": timestamp_at(0.4179),
        "page_loaded_at": timestamp_at(-100),
        "game_started_at": timestamp_at(-90),
        "last_input_at": timestamp_at(-6),
    }
    totals = {"final_score": 4, "words_typed": 1, "words_missed": 10}
    word_fields = {
        "word": "red",
        "speed": 1.5,
        "spawn_x": 7.0,
        "time_to_type_ms": 900,
        "visible_words": ["red", "rod"],
    }
    action = (
        timestamps
        | totals
        | word_fields
        | {"page_url": "/", "intended_word": "rod", "closest_match": "red"}
    )
    events_df = build_events(
        make_df(
            spark,
            PLAYER_ACTIONS_SCHEMA,
            [action | {"event_type": event_type} for event_type in EVENT_TYPES],
        )
    )

    attempt_fields = {
        "attempted": "red",
        "visible_words": ["red", "rod"],
        "visible_words_count": 2,
    }
    durations = {
        "page_dwell_time_ms": 100_417,
        "active_play_time_ms": 90_417,
        "idle_time_ms": 6_417,
    }
    expected = [
        {"page_dwell_time_ms": 100_417},
        {"word": "red", "spawn_x": 7.0, "initial_speed": 1.5},
        attempt_fields | {"word": "red", "time_to_type_ms": 900, "current_speed": 1.5},
        attempt_fields
        | {
            "intended_word": "rod",
            "closest_match": "red",
            "chars_matched": 0,
            "match_ratio": 0.0,
        },
        {"word": "red", "speed": 1.5},
        totals | durations | {"final_speed": 1.5},
    ]
    actual = [
        {name: value for name, value in row.items() if value is not None}
        for row in collect_column(events_df, "metadata")
    ]
    assert actual == [payload | {"page_url": "/"} for payload in expected]
    assert set(collect_column(events_df, "timestamp")) == {"2026-02-01T12:00:00.417Z"}


def test_upload_body_must_be_an_array_of_objects(spark):
    bodies = [
        " [{}, {}]\n",
        "[]",
        None,
        "",
        "{}",
        "[{}",
        "[{}] x",
        "[{}, null]",
        "[[{}]]",
        "[{'a':1}]",
        '[{"a":NaN}]',
    ]
    receipts_df = build_upload_receipts(
        make_df(
            spark,
            UPLOADS_SCHEMA,
            [
                (i, timestamp_at(hours=12), None, None, body)
                for i, body in enumerate(bodies)
            ],
        )
    )
    assert collect_rows(receipts_df) == [
        (0, "success", 2, "raw/2026/02/02"),
        (1, "empty", 0, None),
        *((i, "malformed", 0, None) for i in range(2, len(bodies))),
    ]


def test_errors_are_matched_to_lines_by_position(spark):
    errors = [
        {"event_id": 7, "error_type": "ValueError", "error_message": "speed"},
        {"event_type": "pause"},
    ]
    document = json.dumps(
        {
            "batch_timestamp": "noon",
            "invalid_events": ["one"],
            "validation_errors": errors,
        }
    )
    documents_df = make_df(
        spark,
        EXPORTED_TABLES["quarantine_docs"],
        [("whole", document), ("cut off", document[:-1])],
    )
    assert collect_rows(errors_with_events(documents_df)) == [
        ("whole", 1, "noon", "7", None, "ValueError", "speed", None, "one"),
        ("whole", 2, "noon", None, "pause", None, None, None, None),
    ]


def test_repair_preserves_other_fields_verbatim(spark):
    other_fields = r'"big":1e400,"half":"\ud83d"'
    repaired_df = repair_lines(
        raw_lines(
            spark,
            [
                f'{{"event_type": " GAME_START", "timestamp": 1769947200, {other_fields}}}'
            ],
        )
    )
    assert collect_column(repaired_df, "line") == [
        f'{{{other_fields},"event_type":"game_start","timestamp":"2026-02-01T12:00:00.000Z"}}'
    ]


def test_schema_drift_reports_when_a_field_changed_type(spark):
    before_df = raw_lines(
        spark, [sent_event(), sent_event(), sent_event(metadata={})], timestamp_at()
    )
    after_df = raw_lines(
        spark,
        [sent_event(GAME_START, {"page_dwell_time_ms": "5", "lane": None})],
        timestamp_at(days=1),
    )
    assert sorted(
        collect_rows(quality.schema_drift(validate(before_df.union(after_df))))
    ) == [
        (
            GAME_START,
            "lane",
            "null",
            1,
            0.25,
            timestamp_at(days=1),
            timestamp_at(days=1),
            False,
        ),
        (
            GAME_START,
            "page_dwell_time_ms",
            "number",
            2,
            0.5,
            timestamp_at(),
            timestamp_at(),
            True,
        ),
        (
            GAME_START,
            "page_dwell_time_ms",
            "string",
            1,
            0.25,
            timestamp_at(days=1),
            timestamp_at(days=1),
            True,
        ),
    ]


def test_validation_trend_and_rule_failure_counts(spark):
    zero_speed_event = sent_event(WORD_MISSED, {"speed": 0})
    empty_word_event = sent_event(WORD_MISSED, {"speed": 0, "word": ""})
    events_by_day = {
        0: ["oops", zero_speed_event, sent_event(), sent_event()],
        6: [empty_word_event],
        7: [sent_event()],
    }
    first_df, second_df, third_df = (
        raw_lines(spark, events, timestamp_at(days=day))
        for day, events in events_by_day.items()
    )
    validated_df = validate_strictly(first_df.union(second_df).union(third_df))
    assert sorted(collect_rows(quality.validation_trend(validated_df))) == [
        (date(2026, 2, 1), 4, 1, 1, 0.5, 0.5),
        (date(2026, 2, 7), 1, 0, 1, 0.0, 0.4),
        (date(2026, 2, 8), 1, 0, 0, 1.0, 0.5),
    ]
    assert set(collect_rows(quality.count_rule_failures(validated_df))) == {
        ("ValidationError", None, "json", 1, timestamp_at(), timestamp_at()),
        ("ValueError", WORD_MISSED, "speed", 2, timestamp_at(), timestamp_at(days=6)),
        (
            "ValueError",
            WORD_MISSED,
            "word",
            1,
            timestamp_at(days=6),
            timestamp_at(days=6),
        ),
    }
