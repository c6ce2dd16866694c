"""Approximate aggregations using mergeable sketches, where an exact result would need a full shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typetrail.functions.times import day_start, to_utc_date
from typetrail.operators.trailing import with_trailing_week
from typetrail.schemas import Schema

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14
# Keeps the rank error of a quantile near 0.05%.
KLL_SIZE = 8_192
# Per-task top-k sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256

PLAYER_SKETCHES_SCHEMA: Schema = {
    "day_start": "timestamp",
    "country": "string",
    "sketch": "binary",
}


def build_player_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct sessions per day and country."""
    # Hash first, because the sketch ignores empty-string session IDs.
    sketch = F.hll_sketch_agg(F.xxhash64("session_id"), HLL_PRECISION)
    day = day_start(to_utc_date("timestamp"))
    return events.groupBy(day.alias("day_start"), "web_context.country").agg(
        sketch.alias("sketch")
    )


def estimate_players(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing-week distinct players per country. A day may have several overlapping sketches."""
    day = to_utc_date("day_start")
    daily = sketches.groupBy(day.alias("day"), "country").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    weekly = with_trailing_week(
        daily, ["country"], players_7d=F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    )
    return weekly.select(
        "day", "country", F.hll_sketch_estimate("sketch").alias("players"), "players_7d"
    )


def typing_time_quantiles(
    attempts: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate typing time percentiles per word length. Results are observed values, never interpolated."""
    sketches = (
        attempts.filter(
            "was_correct AND matched_word IS NOT NULL AND time_to_type_ms >= 0"
        )
        .groupBy(F.length("matched_word").alias("word_length"))
        .agg(
            F.count("*").alias("attempts"),
            F.kll_sketch_agg_bigint("time_to_type_ms", KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).alias(f"p{p}_ms")
        for p in percentiles
    )
    return sketches.select("word_length", "attempts", *quantiles)


def frequent_mistakes(attempts: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Find frequent incorrect inputs with a top-k sketch whose memory use depends only on ``tolerance``.

    As fractions of all incorrect inputs: count errors are below the tolerance, every input with a frequency
    above twice the tolerance is returned, and none below the tolerance is.
    """
    top_k = round(1 / tolerance)
    merged_sketch = (
        attempts.filter("NOT was_correct AND attempted_word IS NOT NULL")
        .withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k_accumulate(attempted_word, {10 * top_k}) AS texts"),
        )
        # Group by a constant, because an ungrouped merge fails on empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("total").alias("total"),
            F.expr(f"approx_top_k_combine(texts, {10 * top_k})").alias("texts"),
        )
    )
    counts = merged_sketch.select(
        "total", F.inline(F.expr(f"approx_top_k_estimate(texts, {top_k})"))
    )
    frequent = counts.filter(F.col("count") >= F.col("total") * (1.5 * tolerance))
    return frequent.select(
        F.col("item").alias("attempted_word"), F.col("count").alias("mistakes")
    )
