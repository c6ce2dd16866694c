"""Detect abandoned games by matching streamed game-start and game-over events, regardless of arrival order."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from typetrail.functions.events import is_event_type
from typetrail.functions.times import timestamp_lit, shift_timestamp, to_utc_date
from typetrail.operators.sittings import MAX_GAME_DURATION, match_game_overs
from typetrail.operators.skew import null_safe_join
from typetrail.schemas import GAME_BOUNDARY_EVENTS
from typetrail.sources.day_table import (
    DayPartitionedTable,
    TableLayout,
    collect_day_partitions,
    partition_name,
)
from typetrail.sources.journal import Batch
from typetrail.sources.lake import Lake
from typetrail.streaming.runner import COMPACT_AFTER, start_stream

BOUNDARIES = TableLayout(
    {"session_id": "string", "event_type": "string", "timestamp": "timestamp"},
    "timestamp",
    ("session_id",),
)
MATCHES = TableLayout(
    {
        "session_id": "string",
        "game_start_timestamp": "timestamp",
        "game_over_timestamp": "timestamp",
    },
    "game_start_timestamp",
    ("session_id",),
)


def start_game_outcomes(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the stream that matches each game start to its game-over event.

    Each micro-batch recomputes only the affected sessions and day partitions.
    """
    boundaries_table = lake.table("game_boundaries", BOUNDARIES)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        boundaries_table.compact(COMPACT_AFTER)
        new_boundaries = boundaries_table.append(batch_df.distinct(), batch)
        # A game-over event just after midnight may match a game that started the previous day.
        candidate_dates = F.array(
            to_utc_date("timestamp"),
            to_utc_date(shift_timestamp("timestamp", -MAX_GAME_DURATION)),
        )
        affected_days = collect_day_partitions(
            new_boundaries, F.explode(candidate_dates)
        )
        stored_days = sorted(boundaries_table.days())
        next_days = {
            next_day for day, next_day in pairwise(stored_days) if day in affected_days
        }
        changed_sessions = new_boundaries.select("session_id").distinct()
        matches = match_game_overs(
            null_safe_join(
                boundaries_table.read(affected_days | next_days),
                changed_sessions,
                ["session_id"],
                "semi",
            )
        )
        unchanged_matches = null_safe_join(
            _matches(lake).read(affected_days), changed_sessions, ["session_id"], "anti"
        )
        _matches(lake).swap(
            affected_days,
            matches.filter(partition_name(MATCHES.day()).isin(affected_days)).union(
                unchanged_matches
            ),
            batch,
        )

    boundary_events = BOUNDARIES.select_from(
        events.filter(is_event_type(*GAME_BOUNDARY_EVENTS))
    )
    return start_stream(lake, "game_outcomes", boundary_events, process_batch, every)


def game_outcomes(lake: Lake, as_of: datetime | None = None) -> DataFrame:
    """Return games with a known outcome, including an ``abandoned`` flag.

    While the stream is running, set ``as_of`` to the time up to which its input is complete. This excludes games
    whose game-over event may still arrive. Without ``as_of``, the stream is assumed to have ended and all games
    are returned.
    """
    games = (
        _matches(lake).read().withColumn("abandoned", F.isnull("game_over_timestamp"))
    )
    if as_of is None:
        return games
    return games.filter(
        ~F.col("abandoned")
        | (F.col("game_start_timestamp") < timestamp_lit(as_of - MAX_GAME_DURATION))
    )


def _matches(lake: Lake) -> DayPartitionedTable:
    return lake.table("game_outcomes", MATCHES)
