"""Ingest uploads into the raw zone and export events to files."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from typetrail.functions.times import to_utc_date
from typetrail.operators.tracking import build_events
from typetrail.operators.uploads import (
    ACCEPTED,
    EMPTY,
    MALFORMED,
    explode_uploads,
    validate_uploads,
    uploads_to_lines,
)
from typetrail.session import cached, run_concurrently
from typetrail.sources.dated_files import folder_date
from typetrail.sources.journal import Batch
from typetrail.sources.lake import Lake

log = logging.getLogger(__name__)

_STATUS_COUNTS = {
    "accepted_uploads": ACCEPTED,
    "empty_uploads": EMPTY,
    "malformed_uploads": MALFORMED,
}


@dataclass(frozen=True)
class IngestCounts:
    """Upload counts by status, and the number of events received."""

    accepted_uploads: int
    empty_uploads: int
    malformed_uploads: int
    events_received: int


def land_uploads(lake: Lake, uploads: DataFrame, batch: Batch | None = None) -> None:
    """Append the events from all valid uploads to the raw zone, partitioned by arrival date."""
    lake.raw.append(uploads_to_lines(uploads), batch)


def ingest(lake: Lake, uploads: DataFrame, batch: Batch | None = None) -> IngestCounts:
    """Like ``land_uploads``, but also store the rejected uploads and a receipt for every upload in the same pass."""
    is_rejected = F.col("status") != ACCEPTED
    with cached(
        validate_uploads(uploads).withColumn("body", F.when(is_rejected, F.col("body")))
    ) as validated:
        counts = IngestCounts(*_aggregate_receipts(validated.groupBy()).first())
        rejected_count = counts.empty_uploads + counts.malformed_uploads
        log.log(
            logging.WARNING if rejected_count else logging.INFO,
            "Ingesting uploads: %s",
            counts,
        )
        run_concurrently(
            lake.spark,
            lambda: lake.raw.append(explode_uploads(validated), batch),
            lambda: lake.receipts.append(validated, batch),
            lambda: lake.refused_uploads.append(validated.filter(is_rejected), batch),
        )
    return counts


def audit_ingest(lake: Lake) -> DataFrame:
    """Return totals per arrival date for reconciling receipts with raw zone lines and stored rejected uploads."""
    day = to_utc_date("arrival_ts").alias("day")
    daily_totals = (
        _aggregate_receipts(lake.receipts.read().groupBy(day)),
        lake.raw.read()
        .groupBy(folder_date().alias("day"))
        .agg(F.count("*").alias("events_landed")),
        lake.refused_uploads.read()
        .groupBy(day)
        .agg(
            F.count("*").alias("bodies_kept"),
            F.sum(F.length("body")).alias("characters_kept"),
        ),
    )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        daily_totals,
    )
    return combined.groupBy("day").agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in combined.drop("day").columns
        )
    )


def export_events(actions: DataFrame, path: str) -> DataFrame:
    """Write player actions to a new folder as nested events in JSON Lines, and return them as written."""
    events = build_events(actions)
    events.write.json(path)
    return actions.sparkSession.read.json(path, events.schema)


def _aggregate_receipts(receipts: GroupedData) -> DataFrame:
    status_counts = (
        F.count_if(F.col("status") == status).alias(name)
        for name, status in _STATUS_COUNTS.items()
    )
    return receipts.agg(
        *status_counts, F.zeroifnull(F.sum("events_received")).alias("events_received")
    )
