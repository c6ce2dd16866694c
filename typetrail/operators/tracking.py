"""Convert flat player action records into the nested events that browsers upload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typetrail.functions.events import is_event_type
from typetrail.functions.times import format_iso_timestamp, millis_between
from typetrail.schemas import (
    GAME_OVER,
    GAME_START,
    IDLE_THRESHOLD_MS,
    METADATA_SCHEMA,
    TYPED_CORRECT,
    TYPED_INCORRECT,
    WORD_MISSED,
    WORD_SPAWN,
)

# Payload fields common to all events, followed by those specific to each event type.
COMMON_FIELDS = ("page_url", "user_agent")
_ATTEMPT_FIELDS = ("attempted", "visible_words", "visible_words_count")
FIELDS_BY_TYPE = {
    GAME_START: ("page_dwell_time_ms",),
    WORD_SPAWN: ("word", "spawn_x", "initial_speed"),
    TYPED_CORRECT: (*_ATTEMPT_FIELDS, "word", "time_to_type_ms", "current_speed"),
    TYPED_INCORRECT: (
        *_ATTEMPT_FIELDS,
        "intended_word",
        "closest_match",
        "chars_matched",
        "match_ratio",
    ),
    WORD_MISSED: ("word", "speed"),
    GAME_OVER: (
        "final_score",
        "words_typed",
        "words_missed",
        "final_speed",
        "active_play_time_ms",
        "page_dwell_time_ms",
        "idle_time_ms",
    ),
}


def idle_millis(gap_ms: Column, threshold_ms: int = IDLE_THRESHOLD_MS) -> Column:
    """Return the entire input gap as idle time if it exceeds the threshold, otherwise 0."""
    return F.when(gap_ms > threshold_ms, gap_ms).otherwise(0)


def build_events(actions: DataFrame) -> DataFrame:
    """Build one nested event per action, with an ISO ``timestamp`` and only its event type's payload populated."""
    derived_fields = {
        "attempted": F.col("word"),
        "initial_speed": F.col("speed"),
        "current_speed": F.col("speed"),
        "final_speed": F.col("speed"),
        "visible_words_count": F.array_size("visible_words").cast("bigint"),
        "chars_matched": F.coalesce("chars_matched", F.lit(0)),
        "match_ratio": F.coalesce("match_ratio", F.lit(0.0)),
        "page_dwell_time_ms": millis_between("page_loaded_at", "action_ts"),
        "active_play_time_ms": millis_between("game_started_at", "action_ts"),
        "idle_time_ms": idle_millis(millis_between("last_input_at", "action_ts")),
    }
    payload = [F.col(name) for name in COMMON_FIELDS]
    for name in METADATA_SCHEMA:
        event_types = [
            event_type
            for event_type, fields in FIELDS_BY_TYPE.items()
            if name in fields
        ]
        if event_types:
            payload.append(
                F.when(
                    is_event_type(*event_types), derived_fields.get(name, F.col(name))
                ).alias(name)
            )
    return actions.select(
        "event_id",
        "session_id",
        "event_type",
        format_iso_timestamp("action_ts").alias("timestamp"),
        F.struct(*payload).alias("metadata"),
        F.struct("timezone", "language").alias("web_context"),
    )
