"""Repair, revalidate and resubmit quarantined events."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typetrail.operators.curation import with_processing_timestamp
from typetrail.operators.quarantine import extract_quarantined_lines, repair_lines
from typetrail.operators.skew import null_safe_join
from typetrail.operators.validation import validate_strictly
from typetrail.session import shuffle_parallelism
from typetrail.sources.dated_files import folder_date
from typetrail.sources.day_table import (
    DayPartitionedTable,
    TableLayout,
    collect_day_partitions,
)
from typetrail.sources.journal import Batch
from typetrail.sources.lake import Lake

RESUBMITTED = "resubmitted"
STILL_QUARANTINED = "kept"

REPROCESSED_EVENTS_LAYOUT = TableLayout(
    {
        "file_path": "string",
        "position": "int",
        "status": "string",
        "event_id": "string",
        "event_type": "string",
        "event_time": "timestamp",
        "errors": "string",
        "line": "string",
        "processing_timestamp": "timestamp",
    },
    "processing_timestamp",
    ("status", "file_path"),
)

_WRITER = "reprocess"


def reprocess_quarantine(
    lake: Lake, documents: DataFrame, processed_at: datetime
) -> DayPartitionedTable:
    """Repair events from unprocessed quarantine files, and append those that pass strict validation to the raw zone.

    Returns the ``reprocessed_events`` table, which records the result for every event: the repaired ``line``
    if it was resubmitted, otherwise the original line and its ``errors``. Results are committed before the
    raw zone is written, so neither a rerun nor a restart resubmits an event twice.
    """
    results_table = _get_reprocessed_events_table(lake)
    last_batch_number = results_table.last_batch(_WRITER)
    if last_batch_number >= 0:
        _resubmit(
            lake,
            results_table.read_last_batch(_WRITER),
            Batch(_WRITER, last_batch_number),
        )
    new_documents = null_safe_join(
        documents,
        results_table.read().select("file_path").distinct(),
        ["file_path"],
        "anti",
    )
    batch = Batch(_WRITER, last_batch_number + 1)
    _resubmit(
        lake,
        results_table.append(
            with_processing_timestamp(
                _repair_and_revalidate(new_documents), processed_at
            ),
            batch,
        ),
        batch,
    )
    return results_table


def reprocess_lake_quarantine(
    lake: Lake, processed_at: datetime
) -> DayPartitionedTable:
    """Run ``reprocess_quarantine`` on the lake's quarantine, reading only the day partitions with new files."""
    new_files = lake.quarantine.files().join(
        _get_reprocessed_events_table(lake).read().select("file_path").distinct(),
        "file_path",
        "anti",
    )
    return reprocess_quarantine(
        lake,
        lake.quarantine.documents(collect_day_partitions(new_files, folder_date())),
        processed_at,
    )


def get_unresolved_quarantine_lines(lake: Lake) -> DataFrame:
    """Return the quarantined lines that have not been resubmitted, as ``(file_path, position, line)``."""
    resubmitted = (
        _get_reprocessed_events_table(lake)
        .read()
        .filter(F.col("status") == RESUBMITTED)
    )
    return extract_quarantined_lines(lake.quarantine.documents()).join(
        resubmitted, ["file_path", "position"], "anti"
    )


def _get_reprocessed_events_table(lake: Lake) -> DayPartitionedTable:
    return lake.table("reprocessed_events", REPROCESSED_EVENTS_LAYOUT)


def _repair_and_revalidate(documents: DataFrame) -> DataFrame:
    is_valid = F.col("is_valid")
    # Repartition to avoid skew: one legacy document can hold a whole invalid batch, and repair costs far more than extraction.
    lines = extract_quarantined_lines(documents).repartition(
        shuffle_parallelism(documents.sparkSession)
    )
    return validate_strictly(repair_lines(lines)).select(
        "file_path",
        "position",
        F.when(is_valid, RESUBMITTED).otherwise(STILL_QUARANTINED).alias("status"),
        F.when(is_valid, F.col("event_id")).alias("event_id"),
        F.when(is_valid, F.col("event_type")).alias("event_type"),
        F.when(is_valid, F.col("timestamp")).alias("event_time"),
        "errors",
        F.when(is_valid, F.col("line")).otherwise(F.col("original_line")).alias("line"),
    )


def _resubmit(lake: Lake, results: DataFrame, batch: Batch) -> None:
    resubmitted = results.filter(F.col("status") == RESUBMITTED)
    lake.raw.append(
        resubmitted.select(F.col("processing_timestamp").alias("arrival_ts"), "line"),
        batch,
    )
