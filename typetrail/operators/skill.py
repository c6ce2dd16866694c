"""Estimate word difficulty while controlling for player skill."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typetrail.operators.skew import MAX_BROADCAST_BYTES, fits_broadcast, null_safe_join
from typetrail.session import cached, checkpoint

NUM_ITERATIONS = 10
# Ridge penalty, equivalent to adding this many average attempts to every word and session.
SHRINKAGE = 5


def skill_adjusted_difficulty(
    attempts: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Compute each word's error rate, both raw and adjusted for the skill of the sessions that attempted it.

    An attempt's error probability is modelled as the overall rate plus a word effect plus a session
    effect, fitted by alternating least squares with ridge regularization. Attempts are scanned once;
    the iterations run over counts per (session, word) cell.
    """
    word = F.when(F.col("was_correct"), F.col("matched_word")).otherwise(
        F.col("intended_word")
    )
    counts = (
        attempts.select("attempt_id", "session_id", "was_correct", word.alias("word"))
        .filter(F.isnotnull("word"))
        .distinct()
        .groupBy("session_id", "word")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(~F.col("was_correct")).alias("mistakes"),
        )
    )
    with cached(counts):
        overall_error_rate = (
            counts.selectExpr("sum(mistakes) / sum(attempts)").first()[0] or 0.0
        )
        cells = counts.withColumn(
            "excess", F.col("mistakes") - F.col("attempts") * overall_error_rate
        )
        words = _estimate_effects(cells.withColumn("effect", F.lit(0.0)), "word")
        fit = (
            _fit_small_vocabulary
            if fits_broadcast(words, max_broadcast_bytes)
            else _fit_large_vocabulary
        )
        return fit(cells, words).select(
            "word",
            "attempts",
            (F.col("mistakes") / F.col("attempts")).alias("error_rate"),
            (F.col("effect") + overall_error_rate).alias("adjusted_error_rate"),
        )


def _fit_small_vocabulary(cells: DataFrame, words: DataFrame) -> DataFrame:
    """Fit by broadcasting ``words`` and shuffling ``cells`` once.

    A session has at most one cell per word, so each window partition fits in memory.
    """
    session_window = Window.partitionBy("session_id")
    session_effect = F.sum(_residual()).over(session_window) / (
        F.sum("attempts").over(session_window) + SHRINKAGE
    )
    with cached(
        cells.repartition("session_id").sortWithinPartitions("session_id")
    ) as cells_by_session:
        for _ in range(NUM_ITERATIONS - 1):
            with_word_effects = cells_by_session.join(
                F.broadcast(words.select("word", "effect")), "word"
            )
            words = checkpoint(
                _estimate_effects(
                    with_word_effects.withColumn("effect", session_effect), "word"
                )
            )
    return words


def _fit_large_vocabulary(cells: DataFrame, words: DataFrame) -> DataFrame:
    for _ in range(NUM_ITERATIONS - 1):
        sessions = _estimate_effects(
            null_safe_join(cells, words.select("word", "effect"), ["word"]),
            "session_id",
        )
        with_session_effects = null_safe_join(
            cells, sessions.select("session_id", "effect"), ["session_id"]
        )
        words = checkpoint(_estimate_effects(with_session_effects, "word"))
    return words


def _residual() -> Column:
    return F.col("excess") - F.col("attempts") * F.col("effect")


def _estimate_effects(cells: DataFrame, key: str) -> DataFrame:
    """Estimate the effect per ``key``, holding the other factor's ``effect`` in ``cells`` fixed."""
    return cells.groupBy(key).agg(
        F.sum("attempts").alias("attempts"),
        F.sum("mistakes").alias("mistakes"),
        (F.sum(_residual()) / (F.sum("attempts") + SHRINKAGE)).alias("effect"),
    )
