"""Regrade attempts against the visible words to audit the results that browsers logged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typetrail.functions.events import is_event_type, get_visible_words
from typetrail.functions.matching import (
    find_closest_word,
    find_matching_word,
    prefix_matches,
)
from typetrail.functions.text import lower_case
from typetrail.operators.dedup import first_arrivals
from typetrail.schemas import TYPED_CORRECT, TYPED_EVENTS, TYPED_INCORRECT


def grade_attempts(events: DataFrame) -> DataFrame:
    """Check whether each non-empty attempt equals a visible word, ignoring case, and whether the log agrees."""
    attempts = _prepare_attempts(events, TYPED_EVENTS, "event_type").filter(
        F.col("attempted") != ""
    )
    is_correct = F.isnotnull("matched_word")
    return attempts.withColumn(
        "matched_word", find_matching_word(F.col("typed"), F.col("words"))
    ).select(
        "event_id",
        "attempted",
        is_correct.alias("is_correct"),
        "matched_word",
        (is_correct == is_event_type(TYPED_CORRECT)).alias("agrees"),
    )


def closest_match(events: DataFrame) -> DataFrame:
    """For each incorrect attempt, find the visible word with the longest common prefix and its match ratio."""
    non_empty_words = F.array_remove("words", "")
    return (
        _prepare_attempts(events, [TYPED_INCORRECT], "metadata.closest_match")
        .withColumn("matches", prefix_matches(F.col("typed"), non_empty_words))
        .withColumn("best", find_closest_word(F.col("matches")))
        .select(
            "event_id",
            F.col("best.word").alias("closest_match"),
            F.col("best.chars").alias("chars_matched"),
            F.col("best.ratio").alias("match_ratio"),
            F.col("closest_match").alias("reported_match"),
        )
    )


def intended_word(events: DataFrame) -> DataFrame:
    """Infer the intended word for each incorrect attempt.

    The game highlights the last word that starts with the input. Keystrokes are not logged, so this
    assumes that no characters were deleted: the last word with the longest common prefix was highlighted last.
    """
    prefix_length = F.coalesce("best.chars", F.lit(0))
    return (
        _prepare_attempts(events, [TYPED_INCORRECT], "metadata.intended_word")
        .withColumn("best", F.array_max(prefix_matches(F.col("typed"), F.col("words"))))
        .select(
            "event_id",
            F.when(prefix_length > 0, F.col("best.word")).alias("intended_word"),
            prefix_length.alias("prefix_length"),
            ((prefix_length > 0) & (prefix_length == F.length("typed"))).alias(
                "is_prefix"
            ),
            F.col("intended_word").alias("reported_word"),
        )
    )


def _prepare_attempts(
    events: DataFrame, event_types: Sequence[str], reported_column: str
) -> DataFrame:
    visible_words = get_visible_words().alias("words")
    attempts = first_arrivals(
        events,
        "metadata.attempted",
        visible_words,
        reported_column,
        where=is_event_type(*event_types),
    )
    return attempts.withColumn("typed", lower_case(F.coalesce("attempted", F.lit(""))))
