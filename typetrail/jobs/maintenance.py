"""Maintenance jobs: deduplicate events and sessions, pick up late-arriving files and compact small files."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typetrail import schemas
from typetrail.functions.times import EPOCH, LOOKBACK, day_partition_path, to_utc_date
from typetrail.operators.curation import (
    ATTEMPT_PAYLOAD,
    build_attempts,
    deduplicate_sessions,
    with_processing_timestamp,
)
from typetrail.operators.dedup import first_arrivals, deduplicate_by_key
from typetrail.operators.skew import null_safe_join
from typetrail.operators.validation import validate
from typetrail.session import run_concurrently
from typetrail.sources.dated_files import partition_folder
from typetrail.sources.day_table import DayPartitionedTable, TableLayout
from typetrail.sources.journal import Batch
from typetrail.sources.lake import SESSIONS, Lake
from typetrail.sources.raw_zone import RawZone, file_count, size_based_file_packing

UNIQUE_EVENTS_LAYOUT = TableLayout(
    schemas.EVENT_LOG_SCHEMA | {"copies": "bigint"},
    "timestamp",
    ("session_id", "event_type"),
)
REPAIRED_SESSIONS_LAYOUT = TableLayout(
    schemas.SESSIONS_SCHEMA | {"rows_before": "bigint"},
    "game_over_timestamp",
    ("session_id",),
)
COMPACTED_FILES_LAYOUT = TableLayout(
    {"name": "string", "file_created_at": "timestamp"}, cluster_by=("name",)
)
_COMPACTION = "compaction"


def deduplicate_events(lake: Lake, events: DataFrame) -> DayPartitionedTable:
    """Overwrite ``unique_events`` with the earliest arrival of each event and its number of copies."""
    table = lake.table("unique_events", UNIQUE_EVENTS_LAYOUT)
    table.replace_all(first_arrivals(events, copies=True))
    return table


def repair_sessions(
    lake: Lake, sessions: DataFrame
) -> tuple[DayPartitionedTable, DayPartitionedTable]:
    """Overwrite ``repaired_sessions`` with one row per game, and ``unfinished_sessions`` with rows lacking an end time."""
    repaired = lake.table("repaired_sessions", REPAIRED_SESSIONS_LAYOUT)
    unfinished = lake.table("unfinished_sessions", SESSIONS)
    run_concurrently(
        lake.spark,
        lambda: repaired.replace_all(deduplicate_sessions(sessions)),
        lambda: unfinished.replace_all(
            sessions.filter(F.isnull("game_over_timestamp"))
        ),
    )
    return repaired, unfinished


def rebuild_recent_attempts(
    lake: Lake, last_day: date, processed_at: datetime, lookback: timedelta = LOOKBACK
) -> set[str]:
    """Rebuild the attempts partitions in the lookback window from the raw partitions for the same days.

    This picks up late-arriving files and deduplicates by day and ID. Days with no attempts in those raw
    partitions are left unchanged, as are all older days. Returns the days that were overwritten.
    """
    first_day = last_day - lookback + timedelta(days=1)
    validated = validate(
        lake.raw.read(first_day, last_day), fields=ATTEMPT_PAYLOAD.values()
    )
    attempts = build_attempts(validated.filter("is_valid"))
    day = to_utc_date("timestamp")
    recent_attempts = deduplicate_by_key(
        attempts.filter(day.between(first_day, last_day)), [day, "attempt_id"]
    )
    with size_based_file_packing(lake.spark):
        return lake.attempts.replace_days(
            with_processing_timestamp(recent_attempts, processed_at)
        )


def compact_raw_zone(
    source: RawZone,
    target: RawZone,
    first_day: date | None = None,
    last_day: date | None = None,
    watermarks: Collection[datetime] = (),
) -> int:
    """Compact a raw zone, or a date range within it, into a few large files per day. The source is not modified.

    The target keeps a manifest of compacted files, so each run copies only new files and returns their count.
    A load reads the same lines from either zone if its watermark is a scheduled load time or one of ``watermarks``.
    """
    manifest = DayPartitionedTable(
        target.spark, f"{target.folder.path}/_compacted", COMPACTED_FILES_LAYOUT
    )
    relative_path = F.substring_index("file_path", "/", -4)

    def compact_files(files: DataFrame, batch: Batch) -> int:
        created_micros = F.unix_micros("file_created_at")
        n_files, min_micros, max_micros = files.agg(
            F.count("*"), F.min(created_micros), F.max(created_micros)
        ).first()
        if n_files:
            lines = source.read_landed(
                *(
                    EPOCH + timedelta(microseconds=micros)
                    for micros in (min_micros - 1, max_micros)
                )
            )
            batch_lines = null_safe_join(
                lines.withColumn("name", relative_path),
                files.select("name"),
                ["name"],
                "semi",
            )
            with size_based_file_packing(source.spark):
                target.archive(batch_lines, batch, watermarks)
        return n_files

    # Files are added to the manifest before they are copied, so first replay the previous batch in case it was interrupted.
    previous_batch = Batch(_COMPACTION, manifest.last_batch(_COMPACTION))
    compact_files(manifest.read_last_batch(_COMPACTION), previous_batch)
    new_files = (
        source.files(first_day, last_day)
        .withColumn("name", relative_path)
        .join(manifest.read(), "name", "anti")
    )
    batch = Batch(_COMPACTION, previous_batch.number + 1)
    return compact_files(manifest.append(new_files, batch), batch)


def audit_compaction(source: RawZone, target: RawZone) -> DataFrame:
    """Return the source file count and the compacted line, distinct line and character counts per day partition."""
    source_by_day = source.read().groupBy(
        day_partition_path("raw", "file_created_at").alias("folder")
    )
    target_stats = (
        target.read()
        .groupBy(partition_folder("raw").alias("folder"))
        .agg(
            F.count("*").alias("lines"),
            # Shuffle hashes instead of the full lines, which are many times larger.
            F.count_distinct(F.unhex(F.sha2("line", 256))).alias("distinct_lines"),
            F.sum(F.length("line")).alias("characters"),
        )
    )
    return source_by_day.agg(file_count().alias("source_files")).join(
        target_stats, "folder", "full"
    )
