"""Generators for small random tables that are far dirtier than real data.

All data, including the malformed JSON, is synthetic. Low-cardinality sessions, words and timestamps make ties,
duplicates and hot keys common, and timestamps cluster around midnight and load times.
"""

import hashlib
import json
import math
from datetime import UTC, datetime, timedelta
from random import Random

from tests.building import ABSENT, sent_event
from typetrail import schemas

SAMPLE_WORDS = [
    "red",
    "Red",
    "rod",
    "rep",
    "ring",
    "사과",
    "사진",
    'a "b",\tc',
    "🌧x",
    "seventeenletterss",
    "w" * 40,
    "12",
]
SAMPLE_TEXTS = [*SAMPLE_WORDS, "rx", "rex", "red ", "RED", "사", "www", "zz", "", None]
SESSION_IDS = ["kiosk"] * 5 + ["a", "A", "b", "c", "d", " "]
COUNTRIES = ["KR", "US", "UNKNOWN", "", None]
INTEGERS = [0, 1, 3, 10, -1, 900, 89_900, 90_001, 2**31, None]
DOUBLES = [0.0, 0.33, 0.5, 1.0, 1.25, 1.9999999999999998, 2.5, -1.5, None]
BOUNDARY_TIMESTAMPS = [
    datetime(2026, *day, tzinfo=UTC)
    for day in ((1, 26), (2, 2), (2, 3, 6), (2, 9), (2, 12), (2, 16))
]
OFFSET_SECONDS = [
    0,
    0,
    1e-6,
    -1e-6,
    0.0015,
    5,
    5.001,
    -30,
    65,
    95,
    95.000001,
    300,
    -300,
    600.000001,
    40_000,
    -90_000,
]

JSON_VALUES = [
    *(
        ABSENT,
        None,
        True,
        False,
        0,
        5,
        -1,
        5.0,
        1.5,
        0.5,
        1e-7,
        2**31,
        2**63 - 1,
        2**63,
    ),
    *(
        "",
        " ",
        "5",
        "+5",
        "-1.5",
        "5 ",
        "1e3",
        "NaN",
        "true",
        "[1]",
        '"',
        "word",
        "é🌧",
        "x" * 100,
        "x" * 101,
    ),
    *([], ["a"], ["1"], ["a", None], ["a", 1], [["a"]], {}, {"a": 1}),
]
TIME_VALUES = [
    *(
        "2026-02-01",
        "2026-02-01T23:59",
        "2026-02-01 23:59Z",
        "2026-02-01T23:59-18:00",
        "2026-02-02T00:00:00+09:30",
    ),
    *(
        "2026-03-08T02:30:00",
        "2026-02-01T12:00:00.123456789Z",
        "2024-02-29T00:00:00.5",
        "2026-02-01T12:00+18:01",
    ),
    *("2026-02-30", "2026-02-01T24:00", "2026-02-01T12:00:60Z", "0000-01-01"),
    *("2026-02-01T12", "2026-02-01Z", "2026-2-3"),
    *(
        " 2026-02-01",
        "2026-02-01\n",
        "2026-02-01T12:00:00.1234567890Z",
        "2026-02-01T12:00+01:60",
        "2026",
        "0",
    ),
    *(
        "1769947200000",
        1769947200,
        1769947200123,
        1769947200.5,
        10**10,
        10**10 + 1,
        10**13 + 1,
        -1,
        10**18,
    ),
]
MALFORMED_LINES = [
    "",
    "  ",
    "\t",
    "null",
    "17",
    '"text"',
    "[]",
    "{}",
    "[{}]",
    "timed out",
    "{'event_id': 'e'}",
]


def generate_corrupt_event(rng: Random) -> dict:
    """Generate a client event with up to three fields replaced by arbitrary JSON values."""
    event_type = rng.choice(schemas.EVENT_TYPES)
    payload = {}
    overrides = {
        "event_id": f"e{rng.randrange(200)}",
        "session_id": rng.choice(SESSION_IDS),
        "timestamp": _random_timestamp(rng)
        .isoformat(timespec="milliseconds")
        .replace("+00:00", "Z"),
    }
    for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
        value = rng.choice(JSON_VALUES)
        match rng.choice(
            ["envelope", "time", "type", "context", "own", "own", "own", "any", "any"]
        ):
            case "envelope":
                overrides[
                    rng.choice(
                        [
                            *schemas.ENVELOPE_SCHEMA,
                            "metadata",
                            "web_context",
                            "seal",
                            "mismatch",
                        ]
                    )
                ] = value
            case "time":
                overrides["timestamp"] = rng.choice(TIME_VALUES)
            case "type":
                overrides["event_type"] = rng.choice(
                    [event_type.upper(), f" {event_type} ", "pause"]
                )
            case "context":
                field_names = [*schemas.WEB_CONTEXT_SCHEMA, "screen"]
                overrides["web_context"] = (
                    {} if value is ABSENT else {rng.choice(field_names): value}
                )
            case "own":
                payload[
                    rng.choice(
                        [
                            *sent_event(event_type)["metadata"],
                            "available_words",
                            "page_url",
                        ]
                    )
                ] = value
            case "any":
                payload[rng.choice([*schemas.METADATA_SCHEMA, "lane", "Word"])] = value
    return sent_event(event_type, payload, **overrides)


def generate_corrupt_line(rng: Random) -> str:
    """Serialize a ``generate_corrupt_event`` result, occasionally truncating it, appending text or using a non-event."""
    line = json.dumps(generate_corrupt_event(rng))
    if rng.random() < 0.9:
        return line
    suffix = rng.choice([" ", " x", ",", "}", "]}", f",{line}", line, ',{"seal":0}]}'])
    return rng.choice(
        [line[: rng.randrange(len(line))], line + suffix, rng.choice(MALFORMED_LINES)]
    )


def game_events(rng: Random, count: int) -> list[dict]:
    """Generate skewed event log rows, with a third of them in a single game of one session."""
    rows = []
    for line_id in range(count):
        session_id = "marathon" if line_id % 3 == 0 else rng.choice(SESSION_IDS)
        weights = (
            [0, 8, 5, 2, 3, 0] if session_id == "marathon" else [1.5, 8, 5, 2, 3, 1]
        )
        metadata = {
            name: _random_value(rng, sql_type)
            for name, sql_type in schemas.METADATA_SCHEMA.items()
        }
        metadata["word"] = rng.choice([*SAMPLE_WORDS[:3] * 4, *SAMPLE_TEXTS])
        metadata["current_speed"] = rng.choice([*DOUBLES, math.nan, math.inf])
        rows.append(
            {
                "event_id": rng.choice(
                    [f"e{line_id}"] * 8 + [f"e{rng.randrange(count)}", "flood"]
                ),
                "session_id": session_id,
                "event_type": rng.choices(schemas.EVENT_TYPES, weights)[0],
                "timestamp": _random_timestamp(rng),
                "web_context": _maybe_null(
                    rng,
                    {
                        name: rng.choice(COUNTRIES)
                        for name in schemas.WEB_CONTEXT_SCHEMA
                    },
                ),
                "metadata": _maybe_null(rng, metadata),
                "arrival_ts": _random_timestamp(rng),
                "line_id": line_id,
            }
        )
    rows[0] |= {
        "event_id": "opening",
        "event_type": schemas.GAME_START,
        "timestamp": BOUNDARY_TIMESTAMPS[0] - timedelta(minutes=1),
    }
    return _with_duplicates(rng, rows)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate edge-case rows for every exported table, keyed by table name."""
    rng = Random(seed)
    catalog = [
        (hashlib.sha1(f"{lang}:{word}".encode()).hexdigest(), lang, word, len(word))
        for lang in ("en", "ko", "de")
        for word in rng.sample([*SAMPLE_WORDS[:4], *SAMPLE_WORDS[5:], "unused"], 9)
    ]
    return {
        "uploads": [_random_upload(rng, i) for i in range(40)],
        "player_actions": _with_duplicates(
            rng, [_random_action(rng) for _ in range(80)]
        ),
        "raw_lines": [line for i in range(40) for line in _random_raw_file(rng, i)],
        "quarantine_docs": [
            (f"quarantine/{i}.json", _random_document(rng)) for i in range(40)
        ],
        "game_events": game_events(rng, 900),
        "game_sessions": _with_duplicates(
            rng, [_random_session(rng) for _ in range(80)]
        ),
        "word_attempts": _with_duplicates(
            rng, [_random_attempt(rng) for _ in range(300)]
        ),
        "word_catalog": _with_duplicates(rng, catalog),
        "word_sources": [
            (i, rng.choice(["en", "ko"]), _random_script(rng)) for i in range(30)
        ],
        "rule_versions": [
            (1, BOUNDARY_TIMESTAMPS[1]),
            (2, BOUNDARY_TIMESTAMPS[3]),
            (3, BOUNDARY_TIMESTAMPS[3]),
            (4, BOUNDARY_TIMESTAMPS[2]),
        ],
        "payload_rules": _with_duplicates(rng, [_random_rule(rng) for _ in range(60)]),
    }


def _random_timestamp(rng: Random) -> datetime:
    return rng.choice(BOUNDARY_TIMESTAMPS) + timedelta(
        seconds=rng.choice(OFFSET_SECONDS)
    )


def _maybe_null(rng: Random, value):
    return value if rng.random() < 0.93 else None


def _random_value(rng: Random, sql_type: str):
    if sql_type == "timestamp":
        return _maybe_null(rng, _random_timestamp(rng))
    if sql_type == "array<string>":
        return rng.choice(
            [
                None,
                rng.choices(SAMPLE_TEXTS, k=rng.randrange(5)),
                rng.choices(SAMPLE_WORDS[:3], k=1),
            ]
        )
    return rng.choice(
        {
            "string": SAMPLE_TEXTS,
            "bigint": INTEGERS,
            "double": DOUBLES,
            "boolean": [True, False],
        }[sql_type]
    )


def _random_row(rng: Random, schema: schemas.Schema, *required_timestamps: str) -> dict:
    row = {name: _random_value(rng, sql_type) for name, sql_type in schema.items()}
    return (
        row
        | {"session_id": rng.choice(SESSION_IDS)}
        | {name: _random_timestamp(rng) for name in required_timestamps}
    )


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _random_upload(rng: Random, upload_id: int) -> tuple:
    body = json.dumps(
        [generate_corrupt_event(rng) for _ in range(rng.randrange(20))],
        indent=rng.choice([None, 1]),
    )
    malformed_bodies = [
        None,
        "",
        " [ ] ",
        "{}",
        "[{}, null]",
        "[{}, [{}]]",
        "[{}]",
        body[:-1],
        f"{body}]",
        f"{body},{body}",
    ]
    body = body if rng.random() < 0.6 else rng.choice(malformed_bodies)
    return (
        upload_id,
        _random_timestamp(rng),
        rng.choice(COUNTRIES),
        rng.choice(COUNTRIES),
        body,
    )


def _random_action(rng: Random) -> dict:
    row = _random_row(
        rng,
        schemas.PLAYER_ACTIONS_SCHEMA,
        "action_ts",
        "page_loaded_at",
        "last_input_at",
    )
    return row | {
        "event_id": f"e{rng.randrange(99)}",
        "event_type": rng.choice([*schemas.EVENT_TYPES, "pause"]),
    }


def _random_raw_file(rng: Random, file_index: int) -> list[tuple]:
    path = f"raw/2026/02/01/events_{file_index}" + rng.choice(
        [".json.gz"] * 12 + [".json", ".JSON.GZ", ".json.gz.tmp"]
    )
    timestamps = [_random_timestamp(rng) for _ in range(rng.choice([1, 1, 1, 2]))]
    line_numbers = range(1, rng.randrange(2, 50))
    return [
        (path, line_no, rng.choice(timestamps), generate_corrupt_line(rng))
        for line_no in line_numbers
    ]


def _random_document(rng: Random) -> str:
    values = [None, 7, "", "ValueError", "ValidationError", "e1", True, 1.5, {}]
    error_fields = [
        "event_id",
        "event_type",
        "error_type",
        "error_message",
        "timestamp",
    ]
    errors = [
        {name: rng.choice(values) for name in rng.sample(error_fields, 4)}
        for _ in range(rng.randrange(9))
    ]
    document = {
        "batch_timestamp": rng.choice(values),
        "invalid_count": rng.choice([3, 40, -1, "5", 1.5, None, True]),
        "invalid_events": [
            rng.choice([generate_corrupt_line(rng)] * 30 + values)
            for _ in range(rng.randrange(20))
        ],
        "validation_errors": errors + rng.sample(values, 1),
    }
    if rng.random() < 0.3:
        document[rng.choice(list(document))] = rng.choice(values)
    text = json.dumps(document, indent=2)
    return rng.choice([text] * 12 + [text[:-5], "[]", "{}", ""])


def _random_session(rng: Random) -> dict:
    row = _random_row(rng, schemas.SESSIONS_SCHEMA, "processing_timestamp")
    return row | {
        "country": rng.choice(COUNTRIES),
        "session_id": rng.choice([*SESSION_IDS, "idle"]),
    }


def _random_attempt(rng: Random) -> dict:
    visible_words_values = [
        None,
        "",
        "a,,b",
        "[]",
        '[ "사", null ]',
        '["a\\tb"]',
        '["a", 1]',
        "[x",
        '["a"] x',
        ' ["a"]',
    ]
    row = _random_row(rng, schemas.ATTEMPTS_SCHEMA, "processing_timestamp")
    return row | {
        "attempt_id": f"e{rng.randrange(600)}",
        "visible_words": rng.choice(visible_words_values),
    }


def _random_rule(rng: Random) -> tuple:
    event_type = rng.choice([*schemas.EVENT_TYPES, "pause", None])
    field = rng.choice([*schemas.METADATA_SCHEMA, "lane"])
    value_type = rng.choice(["string", "integer", "double", "list"])
    bounds = rng.choices([None, None, None, 0.0, 1.0, 5.0], k=3)
    return (
        rng.randrange(1, 6),
        event_type,
        field,
        value_type,
        rng.random() < 0.1,
        rng.random() < 0.5,
        *bounds,
    )


def _random_script(rng: Random) -> str:
    fragments = [
        "'red'",
        '"rod"',
        "' 사과 '",
        "'a//b'",
        "''",
        "' '",
        "'mixed\"",
        "'",
        "/*",
        "*/",
        "//",
        "\r\n",
        "\n",
        ", ",
    ]
    return "".join(rng.choices(fragments, k=rng.randrange(40)))
