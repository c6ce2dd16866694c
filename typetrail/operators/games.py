"""Reconstruct individual games from the event log, where all replays of a page load share one session id.

Events are deduplicated and ordered by event time. A session's n-th start begins game n, which runs through
the next game over or up to the next start. Neither a session nor a game has to fit into a single task.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typetrail.functions.events import (
    is_event_type,
    event_type_indicator,
    points,
    field_for_event_type,
)
from typetrail.functions.times import (
    timestamp_lit,
    millis_between,
    next_load_time,
    to_utc_date,
)
from typetrail.operators.curation import game_over_columns
from typetrail.operators.dedup import first_arrivals
from typetrail.operators.running import (
    Cuts,
    RunningAggregate,
    max_before,
    sum_before,
    with_totals,
)
from typetrail.operators.skew import null_safe_join
from typetrail.operators.tracking import idle_millis
from typetrail.schemas import (
    GAME_BOUNDARY_EVENTS,
    GAME_LENGTH_MS,
    GAME_OVER,
    GAME_START,
    IDLE_THRESHOLD_MS,
    MISSES_TO_LOSE,
    TYPED_CORRECT,
    TYPED_EVENTS,
    TYPED_INCORRECT,
    UNKNOWN_LOCATION,
    WORD_MISSED,
)
from typetrail.session import checkpoint, get_checkpoint_dir

GAME_KEY = ("session_id", "game_no")
EVENT_ORDER = ("micros", "line_id")
SCORED_EVENTS = (TYPED_CORRECT, WORD_MISSED)


class GameEventLog:
    """An event log with every event assigned to a game.

    Filters to game starts, game overs and the given ``event_types`` (all by default), and selects only the ids,
    the event type, the ``EVENT_ORDER`` columns and the named ``columns``.
    """

    def __init__(
        self,
        events: DataFrame,
        event_types: Sequence[str] | None = None,
        **columns: Column,
    ):
        self._log = events.withColumn("micros", F.unix_micros("timestamp"))
        self._is_wanted = (
            F.lit(True)
            if event_types is None
            else is_event_type(*GAME_BOUNDARY_EVENTS, *event_types)
        )
        self._session_cuts = Cuts.sample(
            self._log.filter(self._is_wanted), "session_id", EVENT_ORDER
        )
        self._columns = [value.alias(name) for name, value in columns.items()]
        if event_types is not None and not event_types:
            # Boundary events are rare enough that it is cheaper to deduplicate only their ids.
            boundary_ids = (
                self._log.filter(self._is_wanted).select("event_id").distinct()
            )
            self._copies = null_safe_join(self._log, boundary_ids, ["event_id"], "semi")
        else:
            self._copies = self._log

    def all_events(self) -> DataFrame:
        """Return every event with its ``game_no`` (0 before the first start) and an ``after_game_over`` flag."""
        columns = "session_id", "event_type", *EVENT_ORDER, *self._columns
        deduplicated = first_arrivals(self._copies, *columns, where=self._is_wanted)
        boundary = F.when(
            is_event_type(*GAME_BOUNDARY_EVENTS),
            F.struct(*EVENT_ORDER, is_event_type(GAME_OVER).alias("is_over")),
        )
        prior_start_count = sum_before(event_type_indicator(GAME_START))
        prior_totals = with_totals(
            deduplicated,
            self._session_cuts,
            starts=prior_start_count,
            boundary=max_before(boundary),
        )
        return prior_totals.select(
            *deduplicated.columns,
            (F.col("starts") + event_type_indicator(GAME_START)).alias("game_no"),
            (
                F.col("boundary.is_over").eqNullSafe(True) & ~is_event_type(GAME_START)
            ).alias("after_game_over"),
        )

    def events(self) -> DataFrame:
        """Return only the events that belong to a game."""
        return (
            self.all_events()
            .filter("game_no > 0 AND NOT after_game_over")
            .drop("after_game_over")
        )

    def with_totals(
        self,
        rows: DataFrame,
        extra_keys: Sequence[str] = (),
        **totals: RunningAggregate,
    ) -> DataFrame:
        """Add running totals to a subset of the events, partitioned by game and any ``extra_keys``."""
        # Fail fast on a missing checkpoint directory, even if no game is large enough to need it yet.
        get_checkpoint_dir(rows.sparkSession)
        # With cut points the input is read twice. Checkpoint it so that chained calls do not each double the plan.
        source = checkpoint(rows) if self._game_cuts.points else rows
        return with_totals(source, self._game_cuts, ["game_no", *extra_keys], **totals)

    @cached_property
    def _game_cuts(self) -> Cuts:
        return self._session_cuts.between(self._log.filter(is_event_type(GAME_START)))


def score_counters() -> dict[str, Column]:
    """Return the per-event increment for each scoreboard counter."""
    return {
        "score": points(),
        "words_typed": event_type_indicator(TYPED_CORRECT),
        "words_missed": event_type_indicator(WORD_MISSED),
    }


def aggregate_per_game(
    events: DataFrame,
    event_types: Sequence[str] = (),
    sum_exprs: dict[str, Column] | None = None,
    **max_exprs: Column,
) -> DataFrame:
    """Aggregate events to one row per game, with ``is_finished`` and the requested sums and maxima.

    The aggregates cover the start, the game over and the events of the given types. A game has one start and
    at most one game over, so ``max_exprs`` can also extract a value from either.
    """
    sum_exprs = sum_exprs or {}
    return (
        GameEventLog(events, event_types, **sum_exprs, **max_exprs)
        .events()
        .groupBy(*GAME_KEY)
        .agg(
            F.some(is_event_type(GAME_OVER)).alias("is_finished"),
            *(F.sum(name).try_cast("bigint").alias(name) for name in sum_exprs),
            *(F.max(name).alias(name) for name in max_exprs),
        )
    )


def game_sequence(events: DataFrame) -> DataFrame:
    """Return every event with its game number, its sequence number in that game and an ``after_game_over`` flag."""
    game_log = GameEventLog(events)
    numbered = game_log.with_totals(game_log.all_events(), earlier=sum_before(F.lit(1)))
    event_no = (F.col("earlier") + 1).alias("event_no")
    return numbered.select(
        "event_id", "session_id", "event_type", "game_no", event_no, "after_game_over"
    )


def running_scoreboard(events: DataFrame) -> DataFrame:
    """Compute each game's scoreboard after every event, and flag the miss that loses the game."""
    counters = score_counters()
    game_log = GameEventLog(events, **counters)
    prior_totals = game_log.with_totals(
        game_log.events(),
        **{f"{name}_before": sum_before(F.col(name)) for name in counters},
    )
    scoreboard = prior_totals.withColumns(
        {
            name: (F.col(f"{name}_before") + F.col(name)).try_cast("bigint")
            for name in counters
        }
    )
    is_losing_miss = is_event_type(WORD_MISSED) & (
        F.col("words_missed") == MISSES_TO_LOSE
    )
    return scoreboard.select(
        "event_id", *GAME_KEY, *counters, is_losing_miss.alias("is_tenth_miss")
    )


def sessions_per_game(events: DataFrame) -> DataFrame:
    """Build one session row per finished game, avoiding the join fan-out caused by replays."""
    return _aggregate_finished_games(
        events,
        game_start_timestamp=field_for_event_type(GAME_START, "timestamp"),
        game_over_timestamp=field_for_event_type(GAME_OVER, "timestamp"),
        report=F.when(is_event_type(GAME_OVER), F.struct(*game_over_columns())),
    ).select(*GAME_KEY, "game_start_timestamp", "game_over_timestamp", "report.*")


def game_totals(events: DataFrame) -> DataFrame:
    """Recompute each game's totals from its events and compare them with the browser-reported totals."""
    games = aggregate_per_game(
        events,
        SCORED_EVENTS,
        score_counters(),
        reported_score=field_for_event_type(GAME_OVER, "metadata.final_score"),
        reported_typed=field_for_event_type(GAME_OVER, "metadata.words_typed"),
        reported_missed=field_for_event_type(GAME_OVER, "metadata.words_missed"),
    )
    totals_match = F.expr(
        "score = reported_score AND words_typed = reported_typed AND words_missed = reported_missed"
    )
    return games.withColumn(
        "agrees", F.when(F.col("is_finished"), totals_match.eqNullSafe(True))
    ).drop("is_finished")


def game_timing(events: DataFrame) -> DataFrame:
    """Compute each finished game's play time and page dwell time, alongside the browser-reported values."""
    games = _aggregate_finished_games(
        events,
        started_at=field_for_event_type(GAME_START, "timestamp"),
        ended_at=field_for_event_type(GAME_OVER, "timestamp"),
        waited_ms=field_for_event_type(GAME_START, "metadata.page_dwell_time_ms"),
        reported_active_ms=field_for_event_type(
            GAME_OVER, "metadata.active_play_time_ms"
        ),
        reported_dwell_ms=field_for_event_type(
            GAME_OVER, "metadata.page_dwell_time_ms"
        ),
    )
    active_ms = millis_between("started_at", "ended_at")
    dwell_ms = F.try_add(active_ms, "waited_ms")
    reported_columns = ("reported_active_ms", "reported_dwell_ms")
    return games.select(
        *GAME_KEY,
        active_ms.alias("active_ms"),
        dwell_ms.alias("dwell_ms"),
        *reported_columns,
    )


def idle_time(events: DataFrame, threshold_ms: int = IDLE_THRESHOLD_MS) -> DataFrame:
    """Compute the player's idle time at the end of each game. Game starts and attempts count as activity."""
    games = _aggregate_finished_games(
        events,
        TYPED_EVENTS,
        active_at=F.when(is_event_type(GAME_START, *TYPED_EVENTS), F.col("timestamp")),
        ended_at=field_for_event_type(GAME_OVER, "timestamp"),
        reported_idle_ms=field_for_event_type(GAME_OVER, "metadata.idle_time_ms"),
    )
    gap_ms = millis_between("active_at", "ended_at")
    return games.select(
        *GAME_KEY,
        gap_ms.alias("gap_ms"),
        idle_millis(gap_ms, threshold_ms).alias("idle_ms"),
        "reported_idle_ms",
    )


def verified_leaderboard(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top games per country among those whose recomputed score matches the reported score."""
    games = _aggregate_finished_games(
        events,
        [TYPED_CORRECT],
        {"score": points()},
        reported_score=field_for_event_type(GAME_OVER, "metadata.final_score"),
        country=field_for_event_type(GAME_OVER, "web_context.country"),
        game_over_timestamp=field_for_event_type(GAME_OVER, "timestamp"),
    )
    verified = games.filter("score = reported_score").fillna(
        {"country": UNKNOWN_LOCATION}
    )
    # Spark also applies the rank limit before the shuffle, so no single task receives a country's full data.
    rank = F.row_number().over(
        Window.partitionBy("country").orderBy(
            F.desc("score"), "game_over_timestamp", *GAME_KEY
        )
    )
    ranked = verified.select(
        "country", rank.alias("rank"), *GAME_KEY, "game_over_timestamp", "score"
    )
    return ranked.filter(F.col("rank") <= top_n)


def game_funnel(events: DataFrame) -> DataFrame:
    """Count games per day at each funnel stage (started, attempted, finished, replayed), plus abandoned games."""
    day = to_utc_date(field_for_event_type(GAME_START, "timestamp"))
    games = aggregate_per_game(
        events, TYPED_EVENTS, day=day, is_attempted=is_event_type(*TYPED_EVENTS)
    )
    is_attempted_and_finished = F.col("is_attempted") & F.col("is_finished")
    session_days = games.groupBy("session_id", "day").agg(
        F.count("*").alias("started"),
        F.count_if("is_attempted").alias("attempted"),
        F.count_if(is_attempted_and_finished).alias("finished"),
        F.count_if(~F.col("is_finished")).alias("abandoned"),
        F.max("game_no").alias("last_game"),
        F.max(F.when(is_attempted_and_finished, F.col("game_no"))).alias(
            "last_finished"
        ),
    )
    # Every game but a session's last is followed by a replay. Each window partition has one row per day.
    is_last_game_finished = F.col("last_finished").eqNullSafe(
        F.max("last_game").over(Window.partitionBy("session_id"))
    )
    stages = session_days.withColumn(
        "replayed", F.col("finished") - is_last_game_finished.cast("int")
    )
    count_columns = ("started", "attempted", "finished", "replayed", "abandoned")
    return stages.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def game_survival(events: DataFrame, step_ms: int = 5_000) -> DataFrame:
    """Compute, per step of game time, the games that reach it or end in it, the event counts and the ``stay_rate``.

    Elapsed time is capped at the full game length, so later events fall into the last step. ``stay_rate`` is the
    Kaplan-Meier estimate that a game has not been abandoned, with finished games treated as censored.
    """
    game_log = GameEventLog(events)
    events_with_start = game_log.with_totals(
        game_log.events(), start=max_before(field_for_event_type(GAME_START, "micros"))
    )
    elapsed_micros = F.least(
        F.col("micros") - F.coalesce("start", "micros"), F.lit(GAME_LENGTH_MS * 1000)
    )
    counted_event_types = {
        "finished": GAME_OVER,
        "typed": TYPED_CORRECT,
        "mistakes": TYPED_INCORRECT,
        "missed": WORD_MISSED,
    }
    game_steps = events_with_start.groupBy(
        *GAME_KEY, F.floor(elapsed_micros / (step_ms * 1000)).cast("int").alias("step")
    ).agg(
        *(
            F.count_if(is_event_type(event_type)).alias(name)
            for name, event_type in counted_event_types.items()
        )
    )
    # To fill gaps, each row also covers the empty steps before it. A window partition has at most one row per step.
    step_window = Window.partitionBy(*GAME_KEY).orderBy("step")
    step_ranges = game_steps.withColumns(
        {
            "first_step": F.lag("step", 1, -1).over(step_window) + 1,
            "is_last": F.isnull(F.lead("step").over(step_window)),
        }
    ).withColumn(
        "abandoned", (F.col("is_last") & (F.col("finished") == 0)).cast("bigint")
    )
    filled_steps = step_ranges.withColumns(
        {"own_step": F.col("step"), "step": F.explode(F.sequence("first_step", "step"))}
    )
    count_columns = "finished", "abandoned", "typed", "mistakes", "missed"
    step_totals = filled_steps.groupBy("step").agg(
        F.count("*").alias("games"),
        *(
            F.expr(f"sum(IF(step = own_step, {name}, 0)) AS {name}")
            for name in count_columns
        ),
    )
    stay_rate = F.product(1 - F.col("abandoned") / F.col("games")).over(
        Window.orderBy("step")
    )
    return step_totals.withColumn("stay_rate", stay_rate)


def find_games_split_across_loads(events: DataFrame) -> DataFrame:
    """Find finished games that the scheduled load misses because no batch has both their start and game over.

    Loads do not deduplicate, so resent events count too. The output has the load times of the first arrivals.
    """
    load_time = next_load_time("arrival_ts")
    games = _aggregate_finished_games(
        events,
        start_id=field_for_event_type(GAME_START, "event_id"),
        over_id=field_for_event_type(GAME_OVER, "event_id"),
        start_load=F.when(is_event_type(GAME_START), load_time),
        over_load=F.when(is_event_type(GAME_OVER), load_time),
        final_score=field_for_event_type(GAME_OVER, "metadata.final_score"),
    ).filter("start_load != over_load")
    for prefix, event_type in (("start", GAME_START), ("over", GAME_OVER)):
        arrivals_by_id = events.filter(is_event_type(event_type)).groupBy(
            "session_id", F.col("event_id").alias(f"{prefix}_id")
        )
        games = games.join(
            arrivals_by_id.agg(F.collect_set(load_time).alias(f"{prefix}_loads")),
            ["session_id", f"{prefix}_id"],
        )
    split_games = games.filter(~F.arrays_overlap("start_loads", "over_loads"))
    return split_games.select(*GAME_KEY, "start_load", "over_load", "final_score")


def get_changed_boundary_ids(events: DataFrame, since: datetime) -> DataFrame:
    """Return the ids of all starts and game overs in sessions that received either at or after ``since``."""
    boundaries = events.filter(is_event_type(*GAME_BOUNDARY_EVENTS))
    changed_sessions = (
        boundaries.filter(F.col("arrival_ts") >= timestamp_lit(since))
        .select("session_id")
        .distinct()
    )
    return (
        null_safe_join(boundaries, changed_sessions, ["session_id"], "semi")
        .select("event_id")
        .distinct()
    )


def games_changed_since(
    events: DataFrame, boundary_ids: DataFrame, since: datetime
) -> DataFrame:
    """Build a session row for each game over that arrived at or after ``since``, or whose start did.

    A game over is paired with its session's latest start at or before it, regardless of arrival time.
    ``boundary_ids`` comes from ``get_changed_boundary_ids`` and limits deduplication to those events.
    """
    order_columns = ("micros", "is_over")
    event_log = events.withColumns(
        {"micros": F.unix_micros("timestamp"), "is_over": is_event_type(GAME_OVER)}
    )
    is_boundary = is_event_type(*GAME_BOUNDARY_EVENTS)
    report = F.struct(*game_over_columns()).alias("report")
    is_new = (F.col("arrival_ts") >= timestamp_lit(since)).alias("is_new")
    candidate_events = null_safe_join(event_log, boundary_ids, ["event_id"], "semi")
    boundaries = (
        first_arrivals(
            candidate_events,
            "session_id",
            "line_id",
            *order_columns,
            report,
            is_new,
            where=is_boundary,
        )
        .groupBy("session_id", *order_columns)
        .agg(
            F.min_by("report", "line_id").alias("report"),
            F.some("is_new").alias("is_new"),
        )
    )
    cuts = Cuts.sample(event_log.filter(is_boundary), "session_id", order_columns)
    paired = with_totals(
        boundaries,
        cuts,
        start=max_before(F.when(~F.col("is_over"), F.struct("micros", "is_new"))),
    )
    return paired.filter("is_over AND (is_new OR start.is_new)").select(
        "session_id",
        F.timestamp_micros("start.micros").alias("game_start_timestamp"),
        F.timestamp_micros("micros").alias("game_over_timestamp"),
        "report.*",
    )


def _aggregate_finished_games(
    events: DataFrame,
    event_types: Sequence[str] = (),
    sum_exprs: dict[str, Column] | None = None,
    **max_exprs: Column,
) -> DataFrame:
    return aggregate_per_game(events, event_types, sum_exprs, **max_exprs).filter(
        "is_finished"
    )
