"""Dashboard queries for the top-scoring games and the statistics per mistyped word."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typetrail.functions.text import (
    decompose_for_exact_sum,
    format_mean_percent,
    with_line_breaks,
)
from typetrail.functions.times import format_iso_timestamp, format_short_date
from typetrail.schemas import GAME_LANGUAGES, SESSIONS_SCHEMA, Schema

RANKING_SIZE = 10
WORD_STATS_SCHEMA: Schema = {
    "lang": "string",
    "intended_word": "string",
    "cnt": "bigint",
    "avg_match_ratio": "double",
}


def top_rankings(sessions: DataFrame, top_n: int = RANKING_SIZE) -> DataFrame:
    """Return the ``top_n`` session rows by descending score. The other columns break ties."""
    return sessions.select(*SESSIONS_SCHEMA).orderBy(*_ranking_order()).limit(top_n)


def leaderboard(
    sessions: DataFrame, top_n: int = RANKING_SIZE, time_zone: str = "UTC"
) -> DataFrame:
    """Return the top games' rank, start date in the viewer's time zone and score. Ties get distinct ranks."""
    start_date = format_short_date("game_start_timestamp", time_zone)
    return _rank_top_sessions(sessions, top_n).select(
        "rank", start_date.alias("date_label"), "final_score"
    )


def word_totals(attempts: DataFrame) -> DataFrame:
    """Compute the attempt count and mean match ratio per intended word. Supports streaming DataFrames."""
    return (
        attempts.filter(F.isnotnull("intended_word"))
        .groupBy("intended_word")
        .agg(
            F.count("*").alias("attempts"),
            F.avg("match_ratio").alias("avg_match_ratio"),
        )
    )


def aggregate_by_language(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Expand ``word_totals`` to one row per word and catalog language; ``cnt`` is attempts times catalog rows.

    Both sides are aggregated before the join, so frequently mistyped words do not cause skew.
    """
    catalog_counts = catalog.groupBy(
        "lang", F.col("word").alias("intended_word")
    ).count()
    return totals.join(catalog_counts, "intended_word").withColumn(
        "cnt", F.col("attempts") * F.col("count")
    )


def word_stats(attempts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the attempt count and mean match ratio per catalog word, sorted by language and frequency.

    Only incorrect attempts have an intended word, so these statistics describe mistakes.
    """
    stats = aggregate_by_language(word_totals(attempts), catalog).select(
        *WORD_STATS_SCHEMA
    )
    return stats.orderBy("lang", F.desc("cnt"), "intended_word")


def word_stats_report(attempts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``word_stats`` for the game's languages, ranked and formatted for display."""
    totals = (
        attempts.select("intended_word", *decompose_for_exact_sum(F.col("match_ratio")))
        .groupBy("intended_word", "power")
        .agg(
            F.count("*").alias("attempts"),
            F.count("amount").alias("rated"),
            F.sum("amount").alias("amount"),
        )
        .groupBy("intended_word")
        .agg(
            *(F.sum(name).alias(name) for name in ("attempts", "rated")),
            F.collect_list(F.struct("amount", "power")).alias("sums"),
        )
    )
    # A window partition has at most one row per catalog word, regardless of the number of attempts.
    position = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("cnt"), "intended_word")
    )
    return aggregate_by_language(
        totals, catalog.filter(F.col("lang").isin(*GAME_LANGUAGES))
    ).select(
        "lang",
        F.col("intended_word").alias("word"),
        position.alias("position"),
        with_line_breaks("intended_word").alias("display_word"),
        F.col("cnt").alias("tries"),
        format_mean_percent(F.col("sums"), F.col("rated")).alias("accuracy"),
    )


def build_dashboard_document(
    sessions: DataFrame, attempts: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build one row with the sorted arrays ``top_rankings`` and ``word_stats``. The catalog bounds its size."""
    display_columns = (
        format_iso_timestamp(name).alias(name) if sql_type == "timestamp" else name
        for name, sql_type in SESSIONS_SCHEMA.items()
    )
    games = _rank_top_sessions(sessions, RANKING_SIZE).select(
        F.struct("rank", F.struct(*display_columns).alias("entry")).alias("game")
    )
    words = aggregate_by_language(word_totals(attempts), catalog).select(
        F.struct(
            "lang",
            F.negative("cnt"),
            "intended_word",
            F.struct(*WORD_STATS_SCHEMA).alias("entry"),
        ).alias("word")
    )
    return games.unionByName(words, allowMissingColumns=True).agg(
        F.sort_array(F.collect_list("game"))["entry"].alias("top_rankings"),
        F.sort_array(F.collect_list("word"))["entry"].alias("word_stats"),
    )


def explode_dashboard_document(document: DataFrame, *ranking_columns: str) -> DataFrame:
    """Explode a dashboard document into one row per entry, with its ``section`` and ``position``."""

    def explode_section(section: str, *fields: str) -> DataFrame:
        return document.select(F.posexplode(section)).select(
            F.lit(section).alias("section"),
            (F.col("pos") + 1).alias("position"),
            *(f"col.{name}" for name in fields),
        )

    rankings = explode_section("top_rankings", *ranking_columns)
    return rankings.unionByName(
        explode_section("word_stats", *WORD_STATS_SCHEMA), allowMissingColumns=True
    )


def _ranking_order() -> list[Column]:
    return [
        F.desc_nulls_last("final_score"),
        *(F.asc_nulls_last(name) for name in SESSIONS_SCHEMA if name != "final_score"),
    ]


def _rank_top_sessions(sessions: DataFrame, top_n: int) -> DataFrame:
    # Rank after the limit, so the unpartitioned window processes at most ``top_n`` rows.
    return top_rankings(sessions, top_n).withColumn(
        "rank", F.row_number().over(Window.orderBy(*_ranking_order()))
    )
