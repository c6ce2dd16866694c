"""Backfill the sessions and attempts tables from the event log, the legacy table that holds all events."""

import logging
from contextlib import nullcontext
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typetrail.functions.events import is_event_type
from typetrail.operators import curation
from typetrail.operators.dedup import ARRIVAL_ORDER, first_arrivals
from typetrail.operators.games import get_changed_boundary_ids, games_changed_since
from typetrail.schemas import TYPED_EVENTS
from typetrail.session import cached, checkpoint
from typetrail.sources.day_table import DayPartitionedTable
from typetrail.sources.journal import Batch
from typetrail.sources.lake import Lake

log = logging.getLogger(__name__)

ATTEMPT_KEY = ("attempt_id",)
MIGRATION_BATCH = Batch("migration", 0)


def migrate_sessions(lake: Lake, events: DataFrame, processed_at: datetime) -> bool:
    """Append one row per session of the log. False means that the table was migrated before and took nothing."""
    return _migrate(
        lake.sessions,
        curation.with_processing_timestamp(
            curation.migrated_sessions(events), processed_at
        ),
    )


def migrate_attempts(lake: Lake, events: DataFrame, processed_at: datetime) -> bool:
    """Append one row per typed event of the log. False means that the table was migrated before and took nothing."""
    return _migrate(
        lake.attempts,
        curation.with_processing_timestamp(
            curation.build_migrated_attempts(events), processed_at
        ),
    )


def build_deduplicated_attempts(events: DataFrame) -> DataFrame:
    """Return one attempt for each event ID whose earliest arrival is a typed event."""
    is_typed = is_event_type(*TYPED_EVENTS).eqNullSafe(True)
    # Build attempts before the shuffle because they are smaller than events. Other events only affect deduplication.
    attempts = curation.build_attempts(events, *ARRIVAL_ORDER).withColumnRenamed(
        "attempt_id", "event_id"
    )
    candidates = attempts.unionByName(
        events.filter(~is_typed).select("event_id", *ARRIVAL_ORDER),
        allowMissingColumns=True,
    )
    deduplicated = first_arrivals(
        candidates,
        *attempts.drop("event_id", *ARRIVAL_ORDER).columns,
        where=F.isnotnull("was_correct")
    )
    return deduplicated.withColumnRenamed("event_id", "attempt_id")


def upsert_attempts(lake: Lake, events: DataFrame, processed_at: datetime) -> DataFrame:
    """Upsert typed events into the attempts table by ID, and return the source rows of the merge.

    To merge the same event log repeatedly without rereading it, cache the result of ``build_deduplicated_attempts``.
    """
    deduplicated = build_deduplicated_attempts(events)
    attempts = curation.with_processing_timestamp(deduplicated, processed_at)
    with (
        cached(deduplicated)
        if deduplicated.storageLevel == StorageLevel.NONE
        else nullcontext()
    ):
        # This also materializes the cache, so the merge is planned with accurate size statistics.
        attempt_ids = checkpoint(deduplicated.select(*ATTEMPT_KEY))
        lake.attempts.merge(attempts, ATTEMPT_KEY)
    # Spark eliminates this join if the caller selects only the IDs, which avoids rereading the event log.
    return attempt_ids.join(attempts, list(ATTEMPT_KEY), "left")


def upsert_sessions(
    lake: Lake,
    events: DataFrame,
    processed_at: datetime,
    since: datetime = datetime.min,
) -> DataFrame:
    """Upsert the games affected by events that arrived since the given time, and return the source rows of the merge.

    ``events`` must be the full event log to date: a game over is matched to a start that arrived earlier, and a late
    start corrects the row of an earlier game over. Incremental merges are therefore equivalent to one full merge.
    """
    with cached(get_changed_boundary_ids(events, since)) as changed_ids:
        # Materialize the IDs so Spark knows their size and can broadcast a small set instead of shuffling the whole log.
        changed_ids.count()
        games = checkpoint(
            curation.with_processing_timestamp(
                games_changed_since(events, changed_ids, since), processed_at
            )
        )
    with cached(games):
        lake.sessions.merge(games, curation.GAME_KEY)
    return games


def _migrate(table: DayPartitionedTable, df: DataFrame) -> bool:
    if table.has_taken(MIGRATION_BATCH):
        log.warning(
            "Skipped %s, which was migrated before. Upsert the log to add its events.",
            table.path,
        )
        return False
    table.append(df, MIGRATION_BATCH)
    return True
