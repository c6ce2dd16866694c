"""Maintain a live scoreboard of each session's current game from the event stream.

The streaming state deduplicates events by keeping the earliest arrival of each. Out-of-order input can change
which record that is, so counted events are stored in a ledger where a row with weight -1 retracts an earlier row.
The state also tracks the day partitions of each event ID and session. A micro-batch reads only those partitions
of the ledger and scoreboard, and skips ledger partitions from before a session's current game started.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from typetrail.functions.events import is_event_type, points
from typetrail.functions.times import to_utc_date
from typetrail.operators.dedup import ARRIVAL_ORDER
from typetrail.operators.games import SCORED_EVENTS, aggregate_per_game, score_counters
from typetrail.operators.skew import null_safe_join
from typetrail.schemas import ENVELOPE_SCHEMA, GAME_BOUNDARY_EVENTS, GAME_START
from typetrail.session import cached, checkpoint
from typetrail.sources.day_table import (
    NULL_PARTITION,
    DayPartitionedTable,
    TableLayout,
    collect_day_partitions,
    partition_name,
)
from typetrail.sources.journal import Batch
from typetrail.sources.lake import Lake
from typetrail.streaming.runner import COMPACT_AFTER, start_stateful_stream

# Other event types take part in deduplication by event ID but do not contribute to game metrics.
_COUNTED_EVENTS = (*GAME_BOUNDARY_EVENTS, *SCORED_EVENTS)
_PLAY = ENVELOPE_SCHEMA | {
    "arrival_ts": "timestamp",
    "line_id": "bigint",
    "points": "decimal(30, 0)",
}
LEDGER = TableLayout(_PLAY | {"weight": "bigint"}, "timestamp", ("session_id",))
BOARD = TableLayout(
    {
        "session_id": "string",
        "games": "bigint",
        "started_at": "timestamp",
        "score": "bigint",
        "words_typed": "bigint",
        "words_missed": "bigint",
        "finished": "boolean",
    },
    "started_at",
    ("session_id",),
)


def start_scoreboard(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the stream that maintains the scoreboard table used by ``read_current_games``."""
    ledger = lake.table("scoreboard_ledger", LEDGER)
    scoreboard = _scoreboard_table(lake)
    # A single aggregation holds both kinds of state: each row is grouped once by event ID and once by session ID.
    is_event = F.col("is_event")
    event_struct = F.when(
        is_event,
        F.struct(
            *ARRIVAL_ORDER, *(name for name in _PLAY if name not in ARRIVAL_ORDER)
        ),
    )
    state = (
        events.withColumn("points", points().cast(_PLAY["points"]))
        .withColumn("is_event", F.explode(F.lit([True, False])))
        .groupBy(
            "is_event",
            F.when(is_event, F.col("event_id"))
            .otherwise(F.col("session_id"))
            .alias("id"),
        )
        .agg(
            F.min(event_struct).alias("first"),
            F.count("*").alias("rows"),
            F.collect_set(LEDGER.day()).alias("days"),
        )
    )

    def process_batch(state_updates: DataFrame, batch: Batch) -> None:
        ledger.compact(COMPACT_AFTER)
        deltas = ledger.append(
            _build_ledger_deltas(ledger, state_updates.filter(is_event)), batch
        )
        session_days = state_updates.filter(~is_event).selectExpr(
            "id AS session_id", "days"
        )
        # Spark uses a cache built directly on stateful output only for its first reference in a query plan.
        changes = checkpoint(
            _aggregate_session_changes(deltas).join(session_days, "session_id", "left")
        )
        with cached(
            _get_changed_sessions(
                scoreboard.read(_collect_session_days(changes)), changes
            )
        ) as sessions:
            _update_scoreboard(scoreboard, ledger, sessions, batch)

    return start_stateful_stream(lake, "scoreboard", state, process_batch, every)


def read_current_games(lake: Lake) -> DataFrame:
    """Return the game count and latest game state for each session that has started a game."""
    return _scoreboard_table(lake).read().filter("games > 0")


def _scoreboard_table(lake: Lake) -> DayPartitionedTable:
    return lake.table("scoreboard", BOARD)


def _sum_net_weights(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy(*_PLAY)
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
    )


def _collect_session_days(sessions: DataFrame) -> set[str] | None:
    """Return the sessions' day partitions plus the null partition, or None if any session's ``days`` are unknown.

    They are unknown only when a session has no new input but one of its events was superseded by an earlier
    duplicate from another session.
    """
    days = collect_day_partitions(
        sessions, F.explode(F.coalesce("days", F.array(F.lit(None))))
    )
    return None if NULL_PARTITION in days else days | {NULL_PARTITION}


def _build_ledger_deltas(ledger: DayPartitionedTable, ids: DataFrame) -> DataFrame:
    """Build the inserts and retractions that update the ledger to the earliest record for each event ID.

    An ID seen only once cannot be in the ledger yet, so it needs no lookup.
    """
    duplicate_ids = ids.filter("rows > 1")
    candidate_entries = ledger.read(
        collect_day_partitions(duplicate_ids, F.explode("days"))
    )
    existing_entries = null_safe_join(
        candidate_entries, duplicate_ids.select("first.event_id"), ["event_id"], "semi"
    )
    first_arrivals = ids.selectExpr("first.*", "1L AS weight", "rows").filter(
        is_event_type(*_COUNTED_EVENTS)
    )
    unique_events, duplicated_events = (
        first_arrivals.filter(condition).drop("rows")
        for condition in ("rows = 1", "rows > 1")
    )
    return unique_events.unionByName(
        _sum_net_weights(
            duplicated_events.unionByName(
                existing_entries.withColumn("weight", F.negative("weight"))
            )
        )
    )


def _aggregate_session_changes(deltas: DataFrame) -> DataFrame:
    is_start = is_event_type(GAME_START)
    return deltas.groupBy("session_id").agg(
        F.sum(F.when(is_start, F.col("weight")).otherwise(0)).alias("new_games"),
        F.max(F.when(is_start, F.col("timestamp"))).alias("new_start"),
        F.some(is_start & (F.col("weight") < 0)).alias("lost_start"),
    )


def _get_changed_sessions(scoreboard: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each changed session's new game count, with the lower bound (``since``) and ``days`` to recompute.

    If a game start was retracted, ``since`` is null and the session's full history is recomputed.
    """
    days = F.filter(
        "days", lambda day: F.isnull("since") | (day >= to_utc_date("since"))
    )
    return (
        changes.join(
            scoreboard.withColumn("old_day", partition_name(BOARD.day())),
            "session_id",
            "left",
        )
        .withColumn("games", F.zeroifnull("games") + F.col("new_games"))
        .filter("games > 0 OR lost_start")
        .withColumn(
            "since", F.when(~F.col("lost_start"), F.greatest("started_at", "new_start"))
        )
        .select("session_id", "games", "since", days.alias("days"), "old_day")
    )


def _update_scoreboard(
    scoreboard: DayPartitionedTable,
    ledger: DayPartitionedTable,
    sessions: DataFrame,
    batch: Batch,
) -> None:
    session_count, old_days = sessions.agg(
        F.count("*"), F.collect_set("old_day")
    ).first()
    if session_count:
        with cached(
            _get_recent_plays(
                ledger.read(_collect_session_days(sessions)),
                sessions.select("session_id", "since"),
            )
        ) as plays:
            updated_rows = sessions.join(
                _get_latest_games(plays), "session_id", "left"
            ).select(*BOARD.schema)
            unchanged_rows = null_safe_join(
                scoreboard.read(old_days),
                sessions.select("session_id"),
                ["session_id"],
                "anti",
            )
            scoreboard.swap(old_days, unchanged_rows.union(updated_rows), batch)


def _get_recent_plays(entries: DataFrame, sessions: DataFrame) -> DataFrame:
    recent_entries = null_safe_join(entries, sessions, ["session_id"]).filter(
        "since IS NULL OR timestamp >= since"
    )
    # ``aggregate_per_game`` also groups by event ID, so both aggregations share one shuffle.
    # Each ID gains at most two entries per micro-batch, which limits skew.
    return _sum_net_weights(recent_entries.repartition("event_id"))


def _get_latest_games(plays: DataFrame) -> DataFrame:
    counters = score_counters() | {"score": F.col("points")}
    games = aggregate_per_game(
        plays,
        SCORED_EVENTS,
        counters,
        started_at=F.when(is_event_type(GAME_START), F.col("timestamp")),
    )
    game_struct = F.struct(
        "started_at", *counters, F.col("is_finished").alias("finished")
    )
    return (
        games.groupBy("session_id")
        .agg(F.max_by(game_struct, "game_no").alias("game"))
        .select("session_id", "game.*")
    )
