"""Streaming jobs that maintain small tables: event counts, word statistics, the leaderboard and alerts.

Each table's size is bounded by the calendar or the word catalog, so it is fully overwritten after each micro-batch.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from typetrail.functions.events import is_event_type
from typetrail.functions.times import format_iso_timestamp
from typetrail.jobs.load import LOG_LEVELS
from typetrail.operators.dashboard import (
    RANKING_SIZE,
    WORD_STATS_SCHEMA,
    aggregate_by_language,
    word_totals,
)
from typetrail.operators.merging import upsert
from typetrail.operators.quality import validation_stats
from typetrail.operators.validation import validate
from typetrail.schemas import GAME_OVER
from typetrail.session import overridden
from typetrail.sources.day_table import DayPartitionedTable, TableLayout
from typetrail.sources.journal import Batch
from typetrail.sources.lake import Lake
from typetrail.streaming.runner import BatchHandler, start_stateful_stream, start_stream

log = logging.getLogger(__name__)

# Rows are pre-aggregated before the shuffle and there are few groups, so more state stores would only add files.
STATE_PARTITIONS = 4


def hourly_event_counts_table(lake: Lake) -> DayPartitionedTable:
    """Return the table maintained by ``start_event_counts``."""
    schema = {
        "hour_start": "timestamp",
        "event_type": "string",
        "event_count": "bigint",
    }
    return lake.table(
        "hourly_event_counts", TableLayout(schema, cluster_by=("hour_start",))
    )


def start_event_counts(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count events by UTC hour and event type. Each micro-batch upserts the counts that changed."""
    counts_df = events.groupBy(F.window("timestamp", "1 hour"), "event_type").agg(
        F.count("*").alias("event_count")
    )

    def write_batch(updates_df: DataFrame, _: Batch) -> None:
        _upsert(hourly_event_counts_table(lake), updates_df, "hour_start", "event_type")

    return _start_monitor(
        lake,
        "event_counts",
        counts_df.withColumn("hour_start", F.col("window.start")),
        write_batch,
        every,
    )


def live_word_stats_table(lake: Lake) -> DayPartitionedTable:
    """Return the table maintained by ``start_word_stats``."""
    return lake.table("live_word_stats", TableLayout(WORD_STATS_SCHEMA))


def start_word_stats(
    lake: Lake,
    attempts: DataFrame,
    catalog: DataFrame,
    every: str | None = None,
    num_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain the dashboard's word statistics, using ``num_partitions`` state store partitions.

    Clients can send arbitrary words, so state is kept only for words in the catalog. A word added to the catalog
    is counted only after the stream restarts.
    """

    def write_batch(updates_df: DataFrame, _: Batch) -> None:
        _upsert(
            live_word_stats_table(lake),
            aggregate_by_language(updates_df, catalog),
            "lang",
            "intended_word",
        )

    matched_df = attempts.join(
        catalog.select(F.col("word").alias("intended_word")), "intended_word", "semi"
    )
    return _start_monitor(
        lake, "word_stats", word_totals(matched_df), write_batch, every, num_partitions
    )


def live_leaderboard_table(lake: Lake) -> DayPartitionedTable:
    """Return the table maintained by ``start_leaderboard``."""
    entry_schema = {
        "event_id": "string",
        "session_id": "string",
        "game_over_timestamp": "timestamp",
        "final_score": "bigint",
    }
    return lake.table(
        "live_leaderboard",
        TableLayout({"rank": "int", **entry_schema}, cluster_by=("rank",)),
    )


def start_leaderboard(
    lake: Lake, events: DataFrame, every: str | None = None, size: int = RANKING_SIZE
) -> StreamingQuery:
    """Maintain the top reported scores. The output table is the only state, as evicted entries can never re-enter."""
    table = live_leaderboard_table(lake)
    scores_df = events.filter(
        is_event_type(GAME_OVER) & F.isnotnull("metadata.final_score")
    ).select(
        "event_id",
        "session_id",
        F.col("timestamp").alias("game_over_timestamp"),
        "metadata.final_score",
    )
    sort_order: list[Column | str] = [
        F.desc("final_score"),
        "game_over_timestamp",
        "event_id",
        "session_id",
    ]

    def write_batch(batch_df: DataFrame, _: Batch) -> None:
        top_scores_df = (
            batch_df.unionByName(table.read().drop("rank"))
            .distinct()
            .orderBy(*sort_order)
            .limit(size)
        )
        table.replace_all(
            top_scores_df.withColumn(
                "rank", F.row_number().over(Window.orderBy(*sort_order))
            )
        )

    return start_stream(lake, "leaderboard", scores_df, write_batch, every)


def validation_windows_table(lake: Lake) -> DayPartitionedTable:
    """Return the table maintained by ``start_validation_alerts``."""
    schema = {
        "window_start": "timestamp",
        "total_events": "bigint",
        "invalid_count": "bigint",
        "alert": "string",
    }
    return lake.table(
        "validation_windows", TableLayout(schema, cluster_by=("window_start",))
    )


def start_validation_alerts(
    lake: Lake, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Compute validation statistics over six-hour landing-time windows that slide hourly, and log the alerts."""
    window_stats_df = validation_stats(
        validate(lines, fields=()), [F.window("file_created_at", "6 hours", "1 hour")]
    )

    def write_batch(updates_df: DataFrame, _: Batch) -> None:
        _upsert(validation_windows_table(lake), updates_df, "window_start")
        alerts_df = updates_df.groupBy("alert").agg(
            F.count("*"), format_iso_timestamp(F.max("window_start"))
        )
        for alert, count, latest_start in alerts_df.collect():
            log.log(
                LOG_LEVELS[alert],
                "%d windows of raw lines are rated %s, the latest from %s",
                count,
                alert,
                latest_start,
            )

    return _start_monitor(
        lake,
        "validation_alerts",
        window_stats_df.withColumn("window_start", F.col("window.start")),
        write_batch,
        every,
    )


def _start_monitor(
    lake: Lake,
    name: str,
    aggregated_df: DataFrame,
    write_batch: BatchHandler,
    every: str | None,
    num_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    with overridden(
        aggregated_df.sparkSession,
        {"spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        return start_stateful_stream(lake, name, aggregated_df, write_batch, every)


def _upsert(table: DayPartitionedTable, updates_df: DataFrame, *keys: str) -> None:
    table.replace_all(upsert(table.read(), updates_df, keys))
