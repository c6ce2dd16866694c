"""Column expressions for parsed events."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from typetrail.schemas import GAME_LENGTH_MS, TYPED_CORRECT

# Overflow sentinel, large enough that other words cannot bring a game's total back into the 64-bit range.
OVERFLOW = Decimal(10**27)


def is_event_type(*event_types: str) -> Column:
    """Return whether the event has one of the given types."""
    return F.col("event_type").isin(*event_types)


def event_type_indicator(*event_types: str) -> Column:
    """Return 1 for the given event types and 0 for other types, for counting with ``sum``."""
    return is_event_type(*event_types).cast("int")


def field_for_event_type(event_type: str, field: str) -> Column:
    """Return the field's value for events of the given type, and null otherwise."""
    return F.when(is_event_type(event_type), F.col(field))


def points() -> Column:
    """Compute an event's points: a correct word's length times the floor of the game speed.

    A missing word, or a missing or non-finite speed, scores 0. Points that overflow 64 bits are replaced with
    ``OVERFLOW``, which makes the game's score null. The result is a decimal, so summing it cannot fail the job.
    """
    speed = F.col("metadata.current_speed")
    word_length = F.length("metadata.word")
    word_points = F.try_multiply(
        word_length, F.when(F.abs(speed) < 2.0**63, F.floor(speed))
    )
    is_scoring_event = (
        is_event_type(TYPED_CORRECT) & (word_length > 0) & (F.abs(speed) < math.inf)
    )
    return F.when(is_scoring_event, F.coalesce(word_points, F.lit(OVERFLOW))).otherwise(
        0
    )


def is_timed_word() -> Column:
    """Return whether the event is a correct word with a typing time between 1 ms and the game length."""
    return is_event_type(TYPED_CORRECT) & F.col("metadata.time_to_type_ms").between(
        1, GAME_LENGTH_MS
    )


def has_time_per_char() -> Column:
    """Return whether the event is a non-empty timed word, so that time per character is defined."""
    return is_timed_word() & (F.col("metadata.word") != "")


def get_visible_words() -> Column:
    """Return an attempt's non-null visible words, falling back to the legacy ``available_words`` field."""
    words = F.coalesce(
        "metadata.visible_words",
        "metadata.available_words",
        F.array().cast("array<string>"),
    )
    return F.array_compact(words)
