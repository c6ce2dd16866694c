"""Sessionize events into sittings by inactivity gap, and match game starts to game-over events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typetrail.functions.events import is_event_type
from typetrail.functions.times import duration_to_micros
from typetrail.schemas import (
    GAME_BOUNDARY_EVENTS,
    GAME_LENGTH_MS,
    GAME_OVER,
    GAME_START,
    Schema,
)

# Inactivity longer than this ends a sitting.
INACTIVITY_GAP = timedelta(minutes=5)
# A game-over event more than this long after a start belongs to a different game.
MAX_GAME_DURATION = timedelta(milliseconds=GAME_LENGTH_MS, seconds=5)

SPANS_SCHEMA: Schema = {
    "session_id": "string",
    "first_timestamp": "timestamp",
    "last_timestamp": "timestamp",
    "events": "bigint",
    "games_started": "bigint",
    "games_finished": "bigint",
    "last_arrival": "timestamp",
}


def build_activity_spans(
    events: DataFrame, gap: timedelta = INACTIVITY_GAP
) -> DataFrame:
    """Aggregate events by session and ``gap``-sized time bucket. Each span falls within a single sitting."""
    spans = events.groupBy("session_id", _time_bucket(gap)).agg(
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count("*").alias("events"),
        F.count_if(is_event_type(GAME_START)).alias("games_started"),
        F.count_if(is_event_type(GAME_OVER)).alias("games_finished"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    return spans.select(*SPANS_SCHEMA)


def merge_spans(spans: DataFrame, gap: timedelta = INACTIVITY_GAP) -> DataFrame:
    """Merge a session's spans that are at most ``gap`` apart into sittings, which also use ``SPANS_SCHEMA``.

    The window runs over spans rather than events: a few hundred rows per session and day, regardless of volume.
    """
    session_window = Window.partitionBy("session_id").orderBy("first_timestamp")
    previous_max_end = F.max(F.unix_micros("last_timestamp")).over(
        session_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sittings = (
        spans.withColumn(
            "opens",
            F.unix_micros("first_timestamp") - previous_max_end
            > duration_to_micros(gap),
        )
        .withColumn("sitting", F.count_if("opens").over(session_window))
        .groupBy("session_id", "sitting")
        .agg(
            F.min("first_timestamp").alias("first_timestamp"),
            *(F.max(name).alias(name) for name in ("last_timestamp", "last_arrival")),
            *(
                F.sum(name).alias(name)
                for name in ("events", "games_started", "games_finished")
            ),
        )
    )
    return sittings.select(*SPANS_SCHEMA)


def match_game_overs(
    events: DataFrame, max_duration: timedelta = MAX_GAME_DURATION
) -> DataFrame:
    """Match each distinct game start to the session's next game-over event within ``max_duration``, if any.

    A match can only be in the start's time bucket or the next, so game-over events are also copied to the
    previous bucket and each bucket is processed independently.
    """
    is_game_over = is_event_type(GAME_OVER)
    buckets = F.when(
        is_game_over,
        F.array(_time_bucket(max_duration), _time_bucket(max_duration) - 1),
    ).otherwise(F.array(_time_bucket(max_duration)))
    latest_first = Window.partitionBy("session_id", "slot").orderBy(
        F.desc("timestamp"), is_game_over
    )
    next_game_over = F.min(F.when(is_game_over, F.col("timestamp"))).over(latest_first)
    is_within_duration = F.unix_micros("next_over") - F.unix_micros(
        "timestamp"
    ) <= duration_to_micros(max_duration)
    return (
        events.filter(is_event_type(*GAME_BOUNDARY_EVENTS))
        .select("session_id", "event_type", "timestamp")
        .distinct()
        .withColumn("slot", F.explode(buckets))
        .withColumn("next_over", next_game_over)
        .filter(~is_game_over)
        .select(
            "session_id",
            F.col("timestamp").alias("game_start_timestamp"),
            F.when(is_within_duration, F.col("next_over")).alias("game_over_timestamp"),
        )
    )


def _time_bucket(bucket_size: timedelta) -> Column:
    micros = F.unix_micros("timestamp")
    return F.call_function(
        "div",
        micros - F.pmod(micros, F.lit(duration_to_micros(bucket_size))),
        F.lit(duration_to_micros(bucket_size)),
    )
