"""Build the sessions, attempts and flat events tables from parsed events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typetrail.functions.events import is_event_type, field_for_event_type
from typetrail.functions.times import timestamp_lit
from typetrail.operators.skew import skew_join
from typetrail.schemas import (
    ENVELOPE_SCHEMA,
    GAME_METRICS_SCHEMA,
    GAME_OVER,
    GAME_START,
    SESSIONS_SCHEMA,
    TYPED_CORRECT,
    TYPED_EVENTS,
    WEB_CONTEXT_SCHEMA,
)

# Maps attempt columns to their source fields in the event payload.
ATTEMPT_PAYLOAD = {
    "attempted_word": "attempted",
    "matched_word": "word",
    "time_to_type_ms": "time_to_type_ms",
    "current_speed": "current_speed",
    "visible_words": "visible_words",
    "visible_words_count": "visible_words_count",
    "closest_match": "closest_match",
    "chars_matched": "chars_matched",
    "match_ratio": "match_ratio",
    "intended_word": "intended_word",
}
# Attempt columns that are cast to 32-bit integers on load.
INT32_ATTEMPT_COLUMNS = ("time_to_type_ms", "visible_words_count", "chars_matched")
GAME_KEY = ("session_id", "game_over_timestamp")


def with_processing_timestamp(df: DataFrame, processed_at: datetime) -> DataFrame:
    """Add the ``processing_timestamp``. It is an argument so that a retry writes the same rows."""
    return df.withColumn("processing_timestamp", timestamp_lit(processed_at))


def flatten_events(events: DataFrame) -> DataFrame:
    """Flatten the context and payload structs into top-level columns."""
    return events.select(*ENVELOPE_SCHEMA, "web_context.*", "metadata.*")


def arrays_to_json(df: DataFrame) -> DataFrame:
    """Serialize every array column as compact JSON for consumers that do not support arrays."""
    return df.withColumns(
        {
            name: F.to_json(name)
            for name, sql_type in df.dtypes
            if sql_type.startswith("array")
        }
    )


def game_over_columns() -> list[str]:
    """Return the paths of the context and metric fields that a session row takes from its game-over event."""
    return [
        *(f"web_context.{name}" for name in WEB_CONTEXT_SCHEMA),
        *(f"metadata.{name}" for name in GAME_METRICS_SCHEMA),
    ]


def select_game_starts(events: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the session columns that come from game-start events."""
    game_starts = events.filter(is_event_type(GAME_START))
    return game_starts.select(
        "session_id", F.col("timestamp").alias("game_start_timestamp"), *extra_columns
    )


def select_game_overs(events: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the session columns that come from game-over events."""
    game_overs = events.filter(is_event_type(GAME_OVER))
    return game_overs.select(
        "session_id",
        F.col("timestamp").alias("game_over_timestamp"),
        *game_over_columns(),
        *extra_columns,
    )


def join_starts_with_game_overs(
    game_starts: DataFrame, game_overs: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join every game start to every game over of the same session, regardless of their timestamps.

    Replays reuse the session id, so m starts and n game overs produce m * n rows. That is how the sessions
    table is defined; use ``games.sessions_per_game`` for one row per game.
    """
    joined = skew_join(game_starts, game_overs, ["session_id", *extra_keys])
    return joined.select(
        *(name for name in SESSIONS_SCHEMA if name != "processing_timestamp")
    )


def build_sessions(events: DataFrame) -> DataFrame:
    """Build the session rows for one batch of events."""
    return join_starts_with_game_overs(
        select_game_starts(events), select_game_overs(events)
    )


def select_raw_attempts(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select one row per attempt, correct or incorrect, with its payload values unchanged."""
    return events.filter(is_event_type(*TYPED_EVENTS)).select(
        F.col("event_id").alias("attempt_id"),
        "session_id",
        "timestamp",
        is_event_type(TYPED_CORRECT).alias("was_correct"),
        *(
            F.col(f"metadata.{field}").alias(name)
            for name, field in ATTEMPT_PAYLOAD.items()
        ),
        *extra_columns,
    )


def build_attempts(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Build attempt rows for a load: 32-bit integers, speed rounded to one decimal, visible words as JSON."""
    int_columns = {name: F.col(name).try_cast("int") for name in INT32_ATTEMPT_COLUMNS}
    rounded_columns = {"current_speed": F.round("current_speed", 1)}
    return arrays_to_json(select_raw_attempts(events, *extra_columns)).withColumns(
        int_columns | rounded_columns
    )


def build_migrated_attempts(events: DataFrame) -> DataFrame:
    """Build attempt rows for the migration: no rounding, comma-separated visible words, null intended word."""
    visible_words_csv = F.array_join("visible_words", ",")
    return select_raw_attempts(events).withColumns(
        {
            "visible_words": visible_words_csv,
            "intended_word": F.lit(None).cast("string"),
        }
    )


def migrated_sessions(events: DataFrame) -> DataFrame:
    """Return exactly one row per session, finished or not, with its first start and its last game over.

    Each context field takes the session's latest non-null value. Timestamp ties resolve to the greatest value.
    """
    metrics = F.struct(*(f"metadata.{name}" for name in GAME_METRICS_SCHEMA)).alias(
        "metrics"
    )
    game_over = F.when(
        is_event_type(GAME_OVER), F.struct("timestamp", "line_id", metrics)
    ).alias("game_over")
    # Aggregating strings and structs requires a sort. This pre-aggregation does not, and leaves a few rows per session.
    contexts = events.select(
        "session_id", "event_type", "timestamp", "web_context.*", game_over
    )
    contexts = contexts.groupBy("session_id", *WEB_CONTEXT_SCHEMA, "game_over").agg(
        F.min(field_for_event_type(GAME_START, "timestamp")).alias("started_at"),
        F.max("timestamp").alias("seen_at"),
    )
    latest_context = {
        name: F.max(F.when(F.isnotnull(name), F.struct("seen_at", name)))[name]
        for name in WEB_CONTEXT_SCHEMA
    }
    sessions = contexts.groupBy("session_id").agg(
        F.min("started_at").alias("game_start_timestamp"),
        F.max("game_over.timestamp").alias("game_over_timestamp"),
        *(value.alias(name) for name, value in latest_context.items()),
        F.max("game_over")["metrics"].alias("metrics"),
    )
    return sessions.select("*", "metrics.*").drop("metrics")


def deduplicate_sessions(sessions: DataFrame) -> DataFrame:
    """Return one row per finished game, removing the duplicates caused by replays and repeated loads.

    Keeps the latest start at or before the game over. All other columns come from a single row with the
    highest score, and ``rows_before`` is the row count before deduplication.
    """
    start_timestamp = F.col("game_start_timestamp")
    other_columns = [
        name
        for name in SESSIONS_SCHEMA
        if name not in (*GAME_KEY, "game_start_timestamp", "final_score")
    ]
    return (
        sessions.filter(F.isnotnull("game_over_timestamp"))
        .groupBy(*GAME_KEY)
        .agg(
            F.max(
                F.when(start_timestamp <= F.col("game_over_timestamp"), start_timestamp)
            ).alias("game_start_timestamp"),
            F.max(F.struct("final_score", *other_columns)).alias("best"),
            F.count("*").alias("rows_before"),
        )
        .select(*GAME_KEY, "game_start_timestamp", "best.*", "rows_before")
    )


def reconcile_attempts(events: DataFrame, attempts: DataFrame) -> DataFrame:
    """Reconcile typing event ids with stored attempt ids, counting matches and discrepancies per session."""
    source_ids = events.filter(is_event_type(*TYPED_EVENTS)).select(
        "session_id", "event_id", F.lit(False).alias("is_stored")
    )
    id_status = (
        source_ids.union(attempts.select("session_id", "attempt_id", F.lit(True)))
        .groupBy("session_id", "event_id")
        .agg(
            F.some(~F.col("is_stored")).alias("was_sent"),
            F.count_if("is_stored").alias("stored_rows"),
        )
    )
    was_sent = F.col("was_sent")
    is_stored = F.col("stored_rows") > 0
    counts = id_status.groupBy("session_id").agg(
        F.count_if(was_sent & is_stored).alias("matched_ids"),
        F.count_if(~is_stored).alias("missing_ids"),
        F.count_if(~was_sent).alias("extra_ids"),
        (F.sum("stored_rows") - F.count_if(is_stored)).alias("surplus_rows"),
    )
    return counts.withColumn(
        "in_sync",
        F.col("missing_ids") + F.col("extra_ids") + F.col("surplus_rows") == 0,
    )
