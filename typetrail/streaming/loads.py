"""Streaming jobs that ingest uploads into the raw zone, load raw files into tables and deduplicate events."""

from datetime import UTC, datetime
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from typetrail import schemas
from typetrail.functions.events import is_event_type
from typetrail.jobs.ingest import ingest
from typetrail.jobs.load import LoadContext, load_tables
from typetrail.jobs.reprocess import reprocess_lake_quarantine
from typetrail.operators.curation import (
    select_game_overs,
    select_game_starts,
    join_starts_with_game_overs,
)
from typetrail.operators.parsing import parse_events
from typetrail.operators.skew import null_safe_join, ensure_min_partitions
from typetrail.session import checkpoint
from typetrail.shipping import distribute_package
from typetrail.sources.day_table import (
    DayPartitionedTable,
    TableLayout,
    collect_day_partitions,
)
from typetrail.sources.files import Folder
from typetrail.sources.journal import Batch
from typetrail.sources.lake import EVENT_LOG, Lake
from typetrail.streaming.runner import (
    COMPACT_AFTER,
    start_stateful_stream,
    start_stream,
)

# Game-start and game-over events, retained so that later arrivals can be joined with them.
LOADED_BOUNDARIES = TableLayout(
    {
        "session_id": "string",
        "event_type": "string",
        "timestamp": "timestamp",
        "web_context": schemas.EVENT_LOG_SCHEMA["web_context"],
        "metadata": f"struct<{schemas.to_ddl(schemas.GAME_METRICS_SCHEMA)}>",
        "increment": "bigint",
        "file_created_at": "timestamp",
    },
    "file_created_at",
    ("session_id",),
)
_LOAD = "continuous_load"


def start_ingest(
    lake: Lake, uploads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of uploads into the raw zone exactly once, writing a receipt for each."""
    # Distribute the package up front: files added during a micro-batch are scoped to the stream's own session.
    distribute_package(lake.spark)
    return start_stream(lake, "ingest", uploads, partial(ingest, lake), every)


def start_load(
    lake: Lake, every: str | None = None, max_files: int | None = None
) -> StreamingQuery:
    """Load each raw file once into the sessions and attempts tables and the quarantine zone.

    Unlike the scheduled load, this joins game-start and game-over events even if they land far apart. Do not
    use both loads on the same lake.

    The streaming state tracks the days on which each session's boundary events landed, so a micro-batch reads
    only the partitions for its own sessions, regardless of how much history there is.
    """
    boundaries = lake.table("loaded_boundaries", LOADED_BOUNDARIES)
    lines = lake.raw.stream(max_files)
    session_days_df = (
        parse_events(lines.filter(_may_be_boundary(F.col("line"))), fields=())
        .filter(
            is_event_type(*schemas.GAME_BOUNDARY_EVENTS) & (F.col("session_id") != "")
        )
        .groupBy("session_id")
        .agg(F.collect_set(LOADED_BOUNDARIES.day()).alias("days"))
    )

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        boundaries.compact(COMPACT_AFTER)
        build_sessions = partial(
            _build_new_session_rows,
            boundaries,
            collect_day_partitions(batch_df, F.explode("days")),
            batch,
        )
        new_lines = ensure_min_partitions(
            batch_df.filter(F.isnotnull("line")).drop("days")
        )
        load_tables(
            lake,
            new_lines,
            LoadContext(datetime.now(UTC), batch, count_written=False),
            build_sessions,
        )

    stream_df = lines.unionByName(
        session_days_df.select("days"), allowMissingColumns=True
    )
    return start_stateful_stream(lake, _LOAD, stream_df, load_batch, every)


def recover_quarantined_events(lake: Lake) -> None:
    """Repair quarantined events after a faulty release, then run the continuous load to process them.

    Repaired events are joined with previously loaded game-start and game-over events. This is idempotent. If the
    continuous load is already running, calling ``reprocess_lake_quarantine`` alone has the same effect.
    """
    if not Folder(lake.spark, lake.state_folder(_LOAD)).exists():
        raise ValueError(
            f"{lake.root} is not filled by the continuous load, which would take all its files again."
        )
    reprocess_lake_quarantine(lake, datetime.now(UTC))
    start_load(lake).awaitTermination()


def passed_events(lake: Lake) -> DayPartitionedTable:
    """Return the table of deduplicated events that ``start_dedup`` appends to."""
    return lake.table("passed_events", EVENT_LOG)


def start_dedup(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate events by ``event_id``, regardless of how far apart the duplicates arrive."""

    # Streaming deduplication has no map-side step, so all duplicates of an ID would be shuffled to one task.
    def deduplicate_arrow_batches(record_batches):
        for record_batch in record_batches:
            encoded_ids = pc.dictionary_encode(
                record_batch["event_id"], null_encoding="encode"
            ).indices
            yield record_batch.take(np.unique(encoded_ids, return_index=True)[1])

    deduplicated_df = events.mapInArrow(
        deduplicate_arrow_batches, events.schema
    ).dropDuplicates(["event_id"])
    return start_stateful_stream(
        lake, "dedup", deduplicated_df, passed_events(lake).append, every, "append"
    )


def _may_be_boundary(line: Column) -> Column:
    """Return a prefilter matching every game-start or game-over line, even if its event type uses Unicode escapes."""
    # A substring search is much cheaper than a regex, so only apply the regex to lines containing escapes.
    return line.contains("game_") | (line.contains(r"\u00") & line.rlike(r"\\u00[5-7]"))


def _build_new_session_rows(
    boundaries: DayPartitionedTable, days: set[str], batch: Batch, events: DataFrame
) -> DataFrame:
    """Build the session rows whose game start, game over or both arrived in this micro-batch."""
    metrics = F.struct(*(f"metadata.{name}" for name in schemas.GAME_METRICS_SCHEMA))
    incoming_df = events.filter(is_event_type(*schemas.GAME_BOUNDARY_EVENTS))
    appended_df = boundaries.append(
        incoming_df.withColumns(
            {"metadata": metrics, "increment": F.lit(batch.number)}
        ),
        batch,
    )
    session_ids_df = appended_df.select("session_id").distinct()
    boundaries_df = checkpoint(
        null_safe_join(boundaries.read(days), session_ids_df, ["session_id"], "semi")
    )
    # New game-over events join with all starts in their session; previously loaded ones join only with new starts.
    is_new = F.col("increment") == batch.number
    join_key = F.explode(F.when(is_new, F.lit([True, False])).otherwise(F.lit([True])))
    starts_df = select_game_starts(boundaries_df, join_key.alias("over_is_new"))
    game_overs_df = select_game_overs(boundaries_df, is_new.alias("over_is_new"))
    return join_starts_with_game_overs(starts_df, game_overs_df, "over_is_new")
