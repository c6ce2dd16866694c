"""Track on-screen words from spawn to removal.

Typing or missing a word removes its oldest instance from the screen, if there is one. This is a FIFO queue
per game and word, which can be computed with running counts instead of a sequential replay: the n-th spawn
of a word matches the n-th removal that occurred while the word was on screen.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typetrail.functions.events import is_event_type, event_type_indicator
from typetrail.functions.times import millis_between
from typetrail.operators.games import GAME_KEY, EVENT_ORDER, GameEventLog
from typetrail.operators.running import max_before, sum_after, sum_before
from typetrail.schemas import TYPED_CORRECT, TYPED_EVENTS, WORD_MISSED, WORD_SPAWN
from typetrail.session import shuffle_parallelism

REMOVAL_EVENTS = (TYPED_CORRECT, WORD_MISSED)
# Maximum number of (word, attempt) pairs that one task should generate for a single session.
MAX_WORD_ATTEMPT_PAIRS = 50_000_000
_ATTEMPTS_PER_BLOCK = 64


def word_outcomes(events: DataFrame) -> DataFrame:
    """Return each spawned word's outcome ('typed', 'missed' or 'unresolved') and its time on screen."""
    event_log = GameEventLog(events, word=_spawned_or_removed_word())
    numbered = _with_spawn_number(
        event_log, event_log.events().filter(F.isnotnull("word"))
    ).filter(F.isnotnull("copy_no"))
    spawn_window = Window.partitionBy(*GAME_KEY, "word", "copy_no").orderBy(
        *EVENT_ORDER
    )
    with_removals = numbered.withColumns(
        {
            "ended_by": F.lead("event_type").over(spawn_window),
            "ended_at": F.lead("micros").over(spawn_window),
        }
    )
    outcome = F.when(F.col("ended_by") == TYPED_CORRECT, "typed").when(
        F.col("ended_by") == WORD_MISSED, "missed"
    )
    return with_removals.filter(is_event_type(WORD_SPAWN)).select(
        "event_id",
        *GAME_KEY,
        "word",
        outcome.otherwise("unresolved").alias("outcome"),
        millis_between(
            F.timestamp_micros("micros"), F.timestamp_micros("ended_at")
        ).alias("on_screen_ms"),
    )


def visible_words_replay(
    events: DataFrame, max_sightings: int = MAX_WORD_ATTEMPT_PAIRS
) -> DataFrame:
    """Reconstruct the words visible just before each attempt, in spawn order, and compare with the browser's list.

    Each word is visible for a contiguous range of its game's attempts and is exploded over only that range, so
    the cost is proportional to the output size, which can be quadratic in the game's length. If any session could
    exceed ``max_sightings`` (word, attempt) pairs, ranges are repartitioned by attempt block before exploding.
    """
    is_attempt = is_event_type(*TYPED_EVENTS)
    event_log = GameEventLog(
        events,
        word=_spawned_or_removed_word(),
        listed=F.when(is_attempt, F.col("metadata.visible_words")),
    )
    with_attempt_counts = event_log.with_totals(
        event_log.events().filter(F.isnotnull("word") | is_attempt),
        earlier=sum_before(event_type_indicator(*TYPED_EVENTS)),
        later=sum_after(event_type_indicator(*TYPED_EVENTS)),
    ).withColumn("attempt_no", F.col("earlier") + event_type_indicator(*TYPED_EVENTS))
    numbered = _with_spawn_number(event_log, with_attempt_counts).filter(
        F.isnotnull("copy_no") | is_attempt
    )

    # Each attempt that removes no word gets its own window partition.
    spawn_window = Window.partitionBy(
        *GAME_KEY, "word", F.coalesce("copy_no", F.negative("attempt_no"))
    ).orderBy(*EVENT_ORDER)
    first_attempt = F.col("earlier") + 1
    last_attempt = F.col("last_attempt")
    last_visible_attempt = F.coalesce(
        F.lead("attempt_no").over(spawn_window), F.col("earlier") + F.col("later")
    )
    block_starts = F.sequence(
        first_attempt - first_attempt % _ATTEMPTS_PER_BLOCK,
        last_attempt,
        F.lit(_ATTEMPTS_PER_BLOCK),
    )
    ranges = (
        numbered.withColumn(
            "last_attempt",
            F.when(is_attempt, first_attempt).when(
                is_event_type(WORD_SPAWN), last_visible_attempt
            ),
        )
        .filter(first_attempt <= last_attempt)
        .withColumn("block", F.explode(block_starts))
    )
    if _estimate_max_pairs(events) > max_sightings:
        ranges = ranges.repartition(
            shuffle_parallelism(events.sparkSession), *GAME_KEY, "block"
        )
    block_attempts = F.sequence(
        F.greatest(first_attempt, "block"),
        F.least(last_attempt, F.col("block") + _ATTEMPTS_PER_BLOCK - 1),
    )
    word_attempt_pairs = ranges.withColumn("attempt_no", F.explode(block_attempts))
    snapshots = word_attempt_pairs.groupBy(*GAME_KEY, "block", "attempt_no").agg(
        F.any_value(F.when(is_attempt, F.struct("event_id", "listed")), True).alias(
            "attempt"
        ),
        F.sort_array(
            F.collect_list(F.when(~is_attempt, F.struct(*EVENT_ORDER, "word")))
        )["word"].alias("words"),
    )
    return snapshots.select(
        "attempt.event_id",
        *GAME_KEY,
        F.to_json("words").alias("visible_words"),
        F.size("words").alias("visible_words_count"),
        (F.col("words") == F.col("attempt.listed")).alias("agrees"),
    )


def _estimate_max_pairs(events: DataFrame) -> float:
    """Return an upper bound on the (word, attempt) pairs in any session: spawns times attempts."""
    spawn_count = F.count_if(is_event_type(WORD_SPAWN))
    attempt_count = F.count_if(is_event_type(*TYPED_EVENTS))
    pair_counts = events.groupBy("session_id").agg(
        (spawn_count.cast("double") * attempt_count).alias("sightings")
    )
    return pair_counts.agg(F.max("sightings")).first()[0] or 0


def _spawned_or_removed_word() -> Column:
    return F.when(is_event_type(WORD_SPAWN, *REMOVAL_EVENTS), F.col("metadata.word"))


def _with_spawn_number(event_log: GameEventLog, df: DataFrame) -> DataFrame:
    """Number each word's spawns and assign each removal the number of its matching spawn.

    The number of unmatched removals is the running maximum of removals minus spawns, floored at zero.
    """
    prior_spawns = sum_before(event_type_indicator(WORD_SPAWN))
    prior_removals = sum_before(event_type_indicator(*REMOVAL_EVENTS))
    with_counts = event_log.with_totals(
        df, ["word"], spawns=prior_spawns, removals=prior_removals
    )
    excess_removals = F.when(
        is_event_type(*REMOVAL_EVENTS), F.col("removals") + 1 - F.col("spawns")
    )
    unmatched_count = F.greatest("greatest_lead", F.lit(0))
    spawn_number = F.when(is_event_type(WORD_SPAWN), F.col("spawns") + 1).when(
        excess_removals <= unmatched_count, F.col("removals") + 1 - unmatched_count
    )
    with_max_excess = event_log.with_totals(
        with_counts, ["word"], greatest_lead=max_before(excess_removals)
    )
    return with_max_excess.select(
        *df.columns, F.when(F.isnotnull("word"), spawn_number).alias("copy_no")
    )
