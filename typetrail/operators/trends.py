"""Aggregations for the charts: word difficulty, typing speed, error rates and event arrival delay."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typetrail.functions.events import (
    is_timed_word,
    is_event_type,
    field_for_event_type,
)
from typetrail.functions.times import (
    LOAD_INTERVAL,
    LOOKBACK,
    millis_between,
    to_utc_date,
)
from typetrail.operators.dedup import first_arrivals
from typetrail.operators.quantiles import percentile_rank, values_at_ranks
from typetrail.operators.skew import null_safe_join
from typetrail.operators.trailing import with_trailing_week
from typetrail.schemas import (
    TYPED_CORRECT,
    TYPED_INCORRECT,
    UNKNOWN_LOCATION,
    WORD_MISSED,
)

MILLIS_PER_MINUTE = 60_000


def word_difficulty(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute typed, missed and mistyped counts, median typing time and difficulty rank per catalog word."""
    word = F.when(is_event_type(TYPED_CORRECT, WORD_MISSED), F.col("metadata.word"))
    word = word.when(is_event_type(TYPED_INCORRECT), F.col("metadata.intended_word"))
    typing_time = field_for_event_type(TYPED_CORRECT, "metadata.time_to_type_ms")
    word_events = first_arrivals(
        events,
        "event_type",
        word.alias("word"),
        typing_time.alias("value"),
        where=word.isNotNull(),
    )
    counts = word_events.groupBy("word").agg(
        F.count_if(is_event_type(TYPED_CORRECT)).alias("typed"),
        F.count_if(is_event_type(WORD_MISSED)).alias("missed"),
        F.count_if(is_event_type(TYPED_INCORRECT)).alias("mistakes"),
    )
    median_bounds = values_at_ranks(
        word_events.filter("value >= 0").groupBy("word", "value").count(),
        ["word"],
        lower=percentile_rank(50),
        upper=lambda size: F.shiftright(size, 1) + 1,
    )
    word_stats = counts.filter("typed + missed > 0").join(median_bounds, "word", "left")
    metrics = word_stats.join(catalog.select("lang", "word").distinct(), "word").select(
        "lang",
        "word",
        "typed",
        "missed",
        "mistakes",
        F.expr("missed / (typed + missed)").alias("miss_rate"),
        F.expr("lower / 2 + upper / 2").alias("median_type_ms"),
    )
    # Each window partition has at most one row per catalog word, regardless of event volume.
    return metrics.withColumn(
        "difficulty_rank",
        F.rank().over(Window.partitionBy("lang").orderBy(F.desc("miss_rate"))),
    )


def speed_trends(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute daily and trailing-week characters per minute for each game language."""
    day = to_utc_date("timestamp").alias("day")
    daily = (
        first_arrivals(
            events,
            day,
            "metadata.word",
            "metadata.time_to_type_ms",
            where=is_timed_word(),
        )
        .groupBy("day", "word")
        .agg(F.count("*").alias("words"), F.sum("time_to_type_ms").alias("millis"))
        .join(catalog.select("lang", "word").distinct(), "word")
        .withColumn("chars", F.col("words") * F.length("word"))
        .groupBy("day", "lang")
        .agg(*(F.sum(name).alias(name) for name in ("words", "chars", "millis")))
    )

    def chars_per_minute(chars: Column, millis: Column) -> Column:
        return chars.cast("double") * MILLIS_PER_MINUTE / millis

    daily_speed = daily.withColumn(
        "chars_per_minute", chars_per_minute(F.col("chars"), F.col("millis"))
    )
    weekly = with_trailing_week(
        daily_speed,
        ["lang"],
        chars_per_minute_7d=chars_per_minute(F.sum("chars"), F.sum("millis")),
    )
    return weekly.drop("chars", "millis")


def error_rates(attempts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute error rates by day and country, with subtotals identified by ``level``.

    Sessions are reduced to one country each before the join, so replays do not fan out their attempts.
    """
    located_sessions = sessions.filter(F.col("country") != UNKNOWN_LOCATION)
    session_countries = located_sessions.groupBy("session_id").agg(
        F.min("country").alias("country")
    )
    level = F.get(
        F.lit(["day_country", "day", "country", "all"]), F.grouping_id().cast("int")
    )
    return (
        attempts.select("attempt_id", "session_id", "timestamp", "was_correct")
        .distinct()
        .groupBy("session_id", to_utc_date("timestamp").alias("day"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(~F.col("was_correct")).alias("mistakes"),
        )
        .join(session_countries, "session_id", "left")
        .fillna({"country": UNKNOWN_LOCATION})
        .cube("day", "country")
        .agg(
            level.alias("level"),
            F.sum("attempts").alias("attempts"),
            F.sum("mistakes").alias("mistakes"),
        )
        .selectExpr(
            "level",
            "day",
            "country",
            "attempts",
            "mistakes",
            "mistakes / attempts AS error_rate",
        )
    )


def arrival_lateness(events: DataFrame) -> DataFrame:
    """Compute exact delay percentiles and counts of delays beyond the load interval and lookback, per arrival day."""
    delay = millis_between("timestamp", "arrival_ts")
    deduplicated = first_arrivals(
        events, to_utc_date("arrival_ts").alias("day"), delay.alias("value")
    )
    delay_histogram = deduplicated.groupBy("day", "value").count()

    def count_events_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    counts = delay_histogram.groupBy("day").agg(
        F.sum("count").alias("events"),
        count_events_where(F.col("value") < 0).alias("ahead"),
        count_events_where(
            F.col("value") > LOAD_INTERVAL // timedelta(milliseconds=1)
        ).alias("over_6h"),
        count_events_where(
            F.col("value") > LOOKBACK // timedelta(milliseconds=1)
        ).alias("over_7d"),
    )
    percentiles = values_at_ranks(
        delay_histogram,
        ["day"],
        p50_delay_ms=percentile_rank(50),
        p99_delay_ms=percentile_rank(99),
        max_delay_ms=percentile_rank(100),
    )
    return null_safe_join(counts, percentiles, ["day"])
