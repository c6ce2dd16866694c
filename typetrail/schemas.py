"""Event schemas, game rules and curated table schemas.

Each schema is an ordered mapping from column name to Spark SQL type.
"""

Schema = dict[str, str]

GAME_START = "game_start"
WORD_SPAWN = "word_spawn"
TYPED_CORRECT = "word_typed_correct"
TYPED_INCORRECT = "word_typed_incorrect"
WORD_MISSED = "word_missed"
GAME_OVER = "game_over"
EVENT_TYPES = (
    GAME_START,
    WORD_SPAWN,
    TYPED_CORRECT,
    TYPED_INCORRECT,
    WORD_MISSED,
    GAME_OVER,
)
TYPED_EVENTS = (TYPED_CORRECT, TYPED_INCORRECT)
GAME_BOUNDARY_EVENTS = (GAME_START, GAME_OVER)
# Spawn and miss events are not loaded into either table.
EVENT_TYPES_BY_TABLE = {"sessions": GAME_BOUNDARY_EVENTS, "attempts": TYPED_EVENTS}

# Game rules enforced by the browser client.
GAME_LANGUAGES = ("en", "ko")
GAME_LENGTH_MS = 90_000
MISSES_TO_LOSE = 10
IDLE_THRESHOLD_MS = 5_000

# Placeholder used when a request has no country or region header.
UNKNOWN_LOCATION = "UNKNOWN"

WEB_CONTEXT_SCHEMA: Schema = {
    "timezone": "string",
    "language": "string",
    "country": "string",
    "region": "string",
}

# Union of the payload fields of all event types. Fields that an event type does not send are null.
METADATA_SCHEMA: Schema = {
    "page_url": "string",
    "user_agent": "string",
    "page_dwell_time_ms": "bigint",
    "word": "string",
    "spawn_x": "double",
    "initial_speed": "double",
    "attempted": "string",
    "time_to_type_ms": "bigint",
    "current_speed": "double",
    "visible_words": "array<string>",
    "visible_words_count": "bigint",
    "intended_word": "string",
    "closest_match": "string",
    "chars_matched": "bigint",
    "match_ratio": "double",
    "available_words": "array<string>",
    "speed": "double",
    "final_score": "bigint",
    "words_typed": "bigint",
    "words_missed": "bigint",
    "active_play_time_ms": "bigint",
    "final_speed": "double",
    "idle_time_ms": "bigint",
}

# Metrics reported by the browser when a game ends.
GAME_METRICS_SCHEMA: Schema = {
    "final_score": "bigint",
    "words_typed": "bigint",
    "words_missed": "bigint",
    "final_speed": "double",
    "active_play_time_ms": "bigint",
    "page_dwell_time_ms": "bigint",
    "idle_time_ms": "bigint",
}

SESSIONS_SCHEMA: Schema = {
    "session_id": "string",
    "game_start_timestamp": "timestamp",
    "game_over_timestamp": "timestamp",
    **WEB_CONTEXT_SCHEMA,
    **GAME_METRICS_SCHEMA,
    "processing_timestamp": "timestamp",
}

ATTEMPTS_SCHEMA: Schema = {
    "attempt_id": "string",
    "session_id": "string",
    "timestamp": "timestamp",
    "was_correct": "boolean",
    "attempted_word": "string",
    "matched_word": "string",
    "time_to_type_ms": "bigint",
    "current_speed": "double",
    "visible_words": "string",
    "visible_words_count": "bigint",
    "closest_match": "string",
    "chars_matched": "bigint",
    "match_ratio": "double",
    "intended_word": "string",
    "processing_timestamp": "timestamp",
}

WORD_CATALOG_SCHEMA: Schema = {
    "id": "string",
    "lang": "string",
    "word": "string",
    "length": "int",
}

# Raw requests received by the ingest service. Country and region come from the request headers.
UPLOADS_SCHEMA: Schema = {
    "upload_id": "bigint",
    "arrival_ts": "timestamp",
    "country": "string",
    "region": "string",
    "body": "string",
}

# The ingest service's response to an upload. ``folder`` is the raw zone directory its events were written to.
RECEIPTS_SCHEMA: Schema = {
    "upload_id": "bigint",
    "arrival_ts": "timestamp",
    "status": "string",
    "events_received": "bigint",
    "folder": "string",
}

# Client-side state of a player action before it is converted to an event.
PLAYER_ACTIONS_SCHEMA: Schema = {
    "event_id": "string",
    "session_id": "string",
    "event_type": "string",
    "action_ts": "timestamp",
    "page_loaded_at": "timestamp",
    "game_started_at": "timestamp",
    "last_input_at": "timestamp",
    "timezone": "string",
    "language": "string",
    "page_url": "string",
    "user_agent": "string",
    "word": "string",
    "speed": "double",
    "spawn_x": "double",
    "time_to_type_ms": "bigint",
    "visible_words": "array<string>",
    "intended_word": "string",
    "closest_match": "string",
    "chars_matched": "bigint",
    "match_ratio": "double",
    "final_score": "bigint",
    "words_typed": "bigint",
    "words_missed": "bigint",
}

RULE_VERSIONS_SCHEMA: Schema = {"version": "bigint", "valid_from": "timestamp"}

# One row per validation rule and version. A null ``event_type`` matches all types. ``value_type`` is 'string',
# 'integer', 'double' or 'list'. The three bounds apply to a numeric value or to the length of a string or list.
PAYLOAD_RULES_SCHEMA: Schema = {
    "version": "bigint",
    "event_type": "string",
    "field": "string",
    "value_type": "string",
    "required": "boolean",
    "nullable": "boolean",
    "at_least": "double",
    "above": "double",
    "at_most": "double",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string accepted by ``DataFrameReader.schema``."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


ENVELOPE_SCHEMA: Schema = {
    "event_id": "string",
    "session_id": "string",
    "event_type": "string",
    "timestamp": "timestamp",
}

FLAT_EVENTS_SCHEMA: Schema = {
    **ENVELOPE_SCHEMA,
    **WEB_CONTEXT_SCHEMA,
    **METADATA_SCHEMA,
}

# Parsed events, each with its upload's arrival time and the ID of its raw line.
EVENT_LOG_SCHEMA: Schema = {
    **ENVELOPE_SCHEMA,
    "web_context": f"struct<{to_ddl(WEB_CONTEXT_SCHEMA)}>",
    "metadata": f"struct<{to_ddl(METADATA_SCHEMA)}>",
    "arrival_ts": "timestamp",
    "line_id": "bigint",
}
