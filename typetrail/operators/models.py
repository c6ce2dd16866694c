"""Predict mistakes and typing times from the target word, the visible words and the session history.

Both models train on the events before a split time and score the rest. To avoid leakage, history features use
only a session's strictly earlier events, as they would for online predictions during a game.
"""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typetrail.functions.events import (
    has_time_per_char,
    is_event_type,
    event_type_indicator,
    get_visible_words,
)
from typetrail.functions.times import timestamp_lit
from typetrail.operators.dedup import first_arrivals
from typetrail.operators.running import Cuts, max_before, sum_before, with_totals
from typetrail.operators.skew import null_safe_join
from typetrail.schemas import (
    GAME_LENGTH_MS,
    TYPED_CORRECT,
    TYPED_EVENTS,
    TYPED_INCORRECT,
)
from typetrail.session import checkpoint

# Smoothing weights: a session's or word's own error rate outweighs the overall rate after this many attempts.
SESSION_PRIOR = 10
WORD_PRIOR = 20
# Word error rates are computed out of fold, with folds assigned by session, to avoid target leakage.
NUM_FOLDS = 5
# Clip features to these limits so that forged values cannot distort a linear model.
MAX_VISIBLE_WORDS = 15
MAX_WORD_LENGTH = 100
# The baseline typing pace, also used as the fallback when there is no training data.
DEFAULT_MS_PER_CHAR = 200


def with_session_history(events: DataFrame, example: Column) -> DataFrame:
    """Return the fields of ``example`` and the prior session history for attempts where that struct is not null.

    The history is ``last_was_wrong`` and the ``earlier_*`` sums. Each attempt is exploded into an example row and
    an outcome row (``is_answer``). Examples sort before outcomes with the same timestamp, so plain running totals
    exclude any number of simultaneous events.
    """
    history_metrics = {
        "attempts": event_type_indicator(*TYPED_EVENTS),
        "mistakes": event_type_indicator(TYPED_INCORRECT),
        "timed_words": has_time_per_char().cast("int"),
        "log_pace": F.when(
            has_time_per_char(),
            F.log(F.col("metadata.time_to_type_ms") / F.length("metadata.word")),
        ),
        "hangul": (has_time_per_char() & _is_hangul("metadata.word")).cast("int"),
    }
    outcome = F.struct(*(value.alias(name) for name, value in history_metrics.items()))
    columns = (
        "session_id",
        "micros",
        "line_id",
        example.alias("example"),
        outcome.alias("answer"),
    )
    event_log = events.withColumn("micros", F.unix_micros("timestamp"))
    is_outcome = F.col("is_answer")
    exploded = (
        first_arrivals(event_log, *columns, where=is_event_type(*TYPED_EVENTS))
        .withColumn("is_answer", F.explode(F.lit([False, True])))
        .withColumns(
            {
                "example": F.when(~is_outcome, F.col("example")),
                "answer": F.when(is_outcome, F.col("answer")),
            }
        )
        .filter("example IS NOT NULL OR answer IS NOT NULL")
    )
    # To sample cut points, it is enough to treat half of the attempts as examples and half as outcomes.
    sample_input = event_log.filter(is_event_type(*TYPED_EVENTS)).withColumn(
        "is_answer", F.xxhash64("line_id") > 0
    )
    cuts = Cuts.sample(sample_input, "session_id", ["micros", "is_answer", "line_id"])
    running_sums = {
        f"earlier_{name}": sum_before(F.col(f"answer.{name}"))
        for name in history_metrics
    }
    last_outcome = max_before(
        F.when(is_outcome, F.struct("micros", "line_id", "answer.mistakes"))
    )
    examples = with_totals(exploded, cuts, last=last_outcome, **running_sums).filter(
        ~is_outcome
    )
    return examples.select(
        "event_id",
        "session_id",
        F.timestamp_micros("micros").alias("timestamp"),
        "example.*",
        F.col("last.mistakes").eqNullSafe(1).alias("last_was_wrong"),
        *running_sums,
    )


def predict_mistakes(events: DataFrame, split_time: datetime) -> DataFrame:
    """Predict the mistake probability (``risk``) of each attempt from ``split_time`` on, by logistic regression."""
    was_wrong = is_event_type(TYPED_INCORRECT)
    word = F.when(was_wrong, F.col("metadata.intended_word")).when(
        is_event_type(TYPED_CORRECT), F.col("metadata.word")
    )
    example = F.struct(
        was_wrong.alias("was_wrong"), word.alias("word"), "metadata.visible_words_count"
    )
    is_training = F.col("timestamp") < timestamp_lit(split_time)
    fold = F.when(is_training, F.pmod(F.xxhash64("session_id"), F.lit(NUM_FOLDS)))
    examples = checkpoint(
        with_session_history(events, F.when(word != "", example)).withColumn(
            "fold", fold
        )
    )
    training_set = examples.filter(is_training)
    attempt_count, mistake_count = training_set.agg(
        F.count("*"), F.count_if("was_wrong")
    ).first()
    base_rate = (mistake_count + 1) / (attempt_count + 2)
    if mistake_count in (0, attempt_count):
        return examples.filter(~is_training).select(
            "event_id", "was_wrong", F.lit(base_rate).alias("risk")
        )

    features = _assemble_features(
        *_word_and_pace_features(),
        _clip(F.col("visible_words_count"), 1, MAX_VISIBLE_WORDS),
        _smoothed_log_odds(
            "earlier_mistakes", "earlier_attempts", base_rate, SESSION_PRIOR
        ),
        _smoothed_log_odds("word_mistakes", "word_attempts", base_rate, WORD_PRIOR),
        F.col("last_was_wrong"),
    )
    dataset = null_safe_join(
        examples, _out_of_fold_word_counts(training_set), ["word", "fold"], "left"
    ).select(
        "event_id",
        "timestamp",
        "was_wrong",
        F.col("was_wrong").cast("double").alias("label"),
        features,
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(dataset.filter(is_training))
    predictions = model.transform(dataset.filter(~is_training))
    return predictions.select(
        "event_id", "was_wrong", vector_to_array(F.col("probability"))[1].alias("risk")
    )


def predict_typing_times(events: DataFrame, split_time: datetime) -> DataFrame:
    """Predict the typing time (``predicted_ms``) of each timed word from ``split_time`` on.

    Typing time is roughly the word's length times the player's pace for its script, so the model is
    linear in log space. This also targets the median, which is robust to a few long pauses.
    """
    example = F.struct(
        "metadata.word",
        F.col("metadata.time_to_type_ms").alias("actual_ms"),
        F.size(get_visible_words()).alias("on_screen"),
    )
    examples = with_session_history(
        events, F.when(has_time_per_char(), example)
    ).withColumn("label", F.log("actual_ms"))
    features = _assemble_features(
        *_word_and_pace_features(), _clip(F.col("on_screen"), 1, MAX_VISIBLE_WORDS)
    )
    dataset = checkpoint(
        examples.select("event_id", "timestamp", "word", "actual_ms", "label", features)
    )

    is_training = F.col("timestamp") < timestamp_lit(split_time)
    training_set = dataset.filter(is_training)
    test_set = dataset.filter(~is_training)
    if training_set.isEmpty():
        predictions = test_set.withColumn(
            "prediction", F.log(F.length("word")) + math.log(DEFAULT_MS_PER_CHAR)
        )
    else:
        predictions = (
            LinearRegression(solver="normal", regParam=1e-4)
            .fit(training_set)
            .transform(test_set)
        )
    predicted_ms = _clip(F.exp("prediction"), 1, GAME_LENGTH_MS)
    return predictions.select(
        "event_id", "actual_ms", predicted_ms.alias("predicted_ms")
    )


def _out_of_fold_word_counts(training_set: DataFrame) -> DataFrame:
    """Count out-of-fold attempts and mistakes per word and fold. The null fold, used for scoring, covers all folds."""
    fold_counts = training_set.groupBy("word", F.col("fold").alias("own_fold")).agg(
        F.count("*").alias("attempts"), F.count_if("was_wrong").alias("mistakes")
    )
    return (
        fold_counts.withColumn(
            "fold", F.explode(F.lit([*range(NUM_FOLDS), None]).cast("array<bigint>"))
        )
        .filter(~F.col("fold").eqNullSafe(F.col("own_fold")))
        .groupBy("word", "fold")
        .agg(
            F.sum("attempts").alias("word_attempts"),
            F.sum("mistakes").alias("word_mistakes"),
        )
    )


def _word_and_pace_features() -> list[Column]:
    # A pseudocount of 0.5 in the denominator smooths short histories and leaves a new session at the baseline.
    word_count = F.col("earlier_timed_words")
    centered_log_pace = F.col("earlier_log_pace") - word_count * math.log(
        DEFAULT_MS_PER_CHAR
    )
    smoothed_means = (
        total / (word_count + 0.5)
        for total in (word_count, centered_log_pace, F.col("earlier_hangul"))
    )
    return [
        F.log(_clip(F.length("word"), 1, MAX_WORD_LENGTH)),
        _is_hangul("word"),
        *smoothed_means,
    ]


def _is_hangul(word_column: str) -> Column:
    """Check for Hangul, whose syllables take two to four keystrokes, so word lengths are not comparable."""
    return F.col(word_column).rlike(r"\p{IsHangul}")


def _smoothed_log_odds(
    mistakes_column: str, attempts_column: str, base_rate: float, prior_weight: int
) -> Column:
    mistake_count = F.zeroifnull(mistakes_column)
    return F.log(
        (mistake_count + prior_weight * base_rate)
        / (
            F.zeroifnull(attempts_column)
            - mistake_count
            + prior_weight * (1 - base_rate)
        )
    )


def _clip(value: Column, lower_bound: int, upper_bound: int) -> Column:
    """Clip a value to the given bounds. Null becomes the lower bound."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def _assemble_features(*features: Column) -> Column:
    return array_to_vector(
        F.array(*(feature.cast("double") for feature in features))
    ).alias("features")
