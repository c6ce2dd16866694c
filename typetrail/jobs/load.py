"""Load one batch of raw lines: validate them, quarantine the invalid ones and append the rest.

Each line is parsed once. All counts come from one aggregation, and the outputs are written concurrently.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typetrail.functions.events import is_event_type
from typetrail.functions.times import timestamp_lit, next_load_time
from typetrail.operators.curation import (
    ATTEMPT_PAYLOAD,
    build_attempts,
    build_sessions,
    flatten_events,
    with_processing_timestamp,
)
from typetrail.operators.quality import validation_stats
from typetrail.operators.validation import (
    error_record,
    split_by_validity,
    validate,
    validate_strictly,
)
from typetrail.schemas import (
    EVENT_TYPES,
    GAME_BOUNDARY_EVENTS,
    GAME_METRICS_SCHEMA,
    TYPED_EVENTS,
)
from typetrail.session import cached, run_concurrently
from typetrail.sources.journal import Batch
from typetrail.sources.lake import Lake
from typetrail.sources.raw_zone import file_count, size_based_file_packing

log = logging.getLogger(__name__)

LOG_LEVELS = {
    "ok": logging.INFO,
    "warning": logging.WARNING,
    "critical": logging.CRITICAL,
}


@dataclass(frozen=True)
class LoadContext:
    """Parameters for a single load.

    Setting ``batch`` makes the load idempotent. Invalid lines that landed up to ``quarantined_until``
    were quarantined by an earlier load and are not quarantined again. If ``count_written`` is False,
    the new rows are not read back and their counts are reported as 0.
    """

    processed_at: datetime
    batch: Batch | None = None
    quarantined_until: datetime | None = None
    count_written: bool = True


@dataclass(frozen=True)
class LoadCounts:
    """Input and output counts for a load."""

    files: int = 0
    valid_count: int = 0
    invalid_count: int = 0
    sessions_written: int = 0
    attempts_written: int = 0
    events_written: int = 0

    def __add__(self, other: "LoadCounts") -> "LoadCounts":
        return LoadCounts(*map(sum, zip(astuple(self), astuple(other))))


def load_tables(
    lake: Lake,
    lines: DataFrame,
    load: LoadContext,
    sessions_of: Callable[[DataFrame], DataFrame] = build_sessions,
) -> LoadCounts:
    """Load lines into the sessions and attempts tables, validating only the event envelopes."""

    def write_sessions(events: DataFrame) -> DataFrame:
        return lake.sessions.append(
            with_processing_timestamp(sessions_of(events), load.processed_at),
            load.batch,
        )

    fields = [*GAME_METRICS_SCHEMA, *ATTEMPT_PAYLOAD.values()]
    validated = _prune_for_cache(
        validate(lines, fields=fields), (*GAME_BOUNDARY_EVENTS, *TYPED_EVENTS)
    )
    return _run_load(
        lake,
        validated,
        load,
        sessions_written=write_sessions,
        attempts_written=partial(_append_attempts, lake, load),
    )


def load_attempts(lake: Lake, lines: DataFrame, load: LoadContext) -> LoadCounts:
    """Like ``load_tables``, but load only the attempts table, without pairing game events or parsing their fields."""
    validated = _prune_for_cache(
        validate(lines, fields=ATTEMPT_PAYLOAD.values()), TYPED_EVENTS
    )
    return _run_load(
        lake, validated, load, attempts_written=partial(_append_attempts, lake, load)
    )


def load_flat_events(lake: Lake, lines: DataFrame, load: LoadContext) -> LoadCounts:
    """Load lines of all event types into the flat events table, validating both envelopes and payloads."""

    def write_events(events: DataFrame) -> DataFrame:
        return lake.flat_events.append(flatten_events(events), load.batch)

    return _run_load(
        lake,
        _prune_for_cache(validate_strictly(lines), EVENT_TYPES),
        load,
        events_written=write_events,
    )


def quarantine_by_schedule(
    lake: Lake, lines: DataFrame, batch: Batch | None = None
) -> None:
    """Validate lines strictly and quarantine each invalid line under the timestamp of its scheduled load."""
    _, invalid = split_by_validity(validate_strictly(lines))
    batch_time = next_load_time("file_created_at").alias("batch_timestamp")
    rejected = invalid.select(
        "file_path",
        "file_created_at",
        "line",
        error_record().alias("error"),
        batch_time,
    )
    with cached(rejected):
        lake.quarantine.append(rejected, batch)


def write_valid_and_invalid(
    validated: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write lines to a new folder in one pass, partitioned by ``is_valid``, and return the valid and invalid lines."""
    validated.write.partitionBy("is_valid").parquet(path)
    return split_by_validity(
        validated.sparkSession.read.schema(validated.schema).parquet(path)
    )


def _append_attempts(lake: Lake, load: LoadContext, events: DataFrame) -> DataFrame:
    return lake.attempts.append(
        with_processing_timestamp(build_attempts(events), load.processed_at), load.batch
    )


def _prune_for_cache(validated: DataFrame, event_types: Sequence[str]) -> DataFrame:
    """Keep raw text only for invalid lines and event fields only for valid ``event_types``, to reduce cache size."""

    def null_unless(condition: Column, **columns: Column) -> list[Column]:
        return [F.when(condition, value).alias(name) for name, value in columns.items()]

    event_columns = {
        name: F.col(name)
        for name in ("event_id", "session_id", "timestamp", "web_context", "metadata")
    }
    return validated.select(
        "file_path",
        "file_created_at",
        "is_valid",
        "event_type",
        *null_unless(~F.col("is_valid"), line=F.col("line"), error=error_record()),
        *null_unless(F.col("is_valid") & is_event_type(*event_types), **event_columns),
    )


def _run_load(
    lake: Lake,
    validated: DataFrame,
    load: LoadContext,
    **writers: Callable[[DataFrame], DataFrame]
) -> LoadCounts:
    with cached(validated):
        with size_based_file_packing(validated.sparkSession):
            stats = validation_stats(validated, (), file_count().alias("files")).first()
        counts = (
            stats.total_events,
            stats.files,
            stats.valid_count,
            stats.invalid_count,
        )
        log.log(
            LOG_LEVELS[stats.alert],
            "Loading %d lines from %d files: %d valid, %d invalid",
            *counts,
        )
        valid, invalid = split_by_validity(validated)
        if load.quarantined_until:
            invalid = invalid.filter(
                F.col("file_created_at") > timestamp_lit(load.quarantined_until)
            )

        def quarantine_invalid() -> None:
            if stats.invalid_count:
                lake.quarantine.append(
                    invalid.withColumn(
                        "batch_timestamp", timestamp_lit(load.processed_at)
                    ),
                    load.batch,
                )

        def write_valid(writer: Callable[[DataFrame], DataFrame]) -> int:
            if not stats.valid_count:
                return 0
            written = writer(valid)
            return written.count() if load.count_written else 0

        *written_counts, _ = run_concurrently(
            lake.spark,
            *(partial(write_valid, writer) for writer in writers.values()),
            quarantine_invalid,
        )
    return LoadCounts(
        stats.files,
        stats.valid_count,
        stats.invalid_count,
        **dict(zip(writers, written_counts)),
    )
