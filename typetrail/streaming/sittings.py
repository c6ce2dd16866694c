"""Sessionize each session's events into sittings, which are released after an inactivity gap.

Spark's session windows require a watermark and would drop late events. Here, a late event reopens any sittings
within the gap, including released ones, which are then merged and released again as a single sitting.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from typetrail.functions.times import duration_to_micros, shift_timestamp, to_utc_date
from typetrail.operators.sittings import (
    INACTIVITY_GAP,
    SPANS_SCHEMA,
    build_activity_spans,
    merge_spans,
)
from typetrail.session import cached
from typetrail.sources.day_table import (
    NULL_PARTITION,
    DayPartitionedTable,
    TableLayout,
    collect_day_partitions,
)
from typetrail.sources.journal import Batch
from typetrail.sources.lake import Lake
from typetrail.streaming.runner import start_stream

# ``closed_at`` is null while a sitting is open. Released sittings are partitioned by closing date, so they can be
# looked up from any timestamp they cover. Open or very long sittings stay in the null partition.
SITTINGS = TableLayout(
    SPANS_SCHEMA | {"closed_at": "timestamp", "filed_at": "timestamp"},
    "filed_at",
    ("session_id",),
)
MAX_FILED_DURATION = timedelta(days=1)


def start_sittings(
    lake: Lake,
    events: DataFrame,
    every: str | None = None,
    gap: timedelta = INACTIVITY_GAP,
) -> StreamingQuery:
    """Start the stream that builds sittings and releases each once it has received no events for ``gap``.

    Inactivity is measured against the micro-batch's latest ``arrival_ts`` because of clock skew between browsers.
    Each micro-batch reads only the day partitions near its own events.
    """
    table = _sittings_table(lake)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(build_activity_spans(batch_df, gap)) as spans:
            (max_arrival_micros,) = spans.agg(
                F.max(F.unix_micros("last_arrival"))
            ).first()
            if max_arrival_micros is None:
                return
            affected_days = _find_days_to_reopen(table, spans, gap) | {NULL_PARTITION}
            sittings = merge_spans(
                table.read(affected_days).select(*SPANS_SCHEMA).unionByName(spans), gap
            )
            table.swap(
                affected_days,
                _with_closing_timestamps(
                    sittings,
                    F.unix_micros("last_arrival")
                    < max_arrival_micros - duration_to_micros(gap),
                    gap,
                ),
                batch,
            )

    activity_events = events.select(
        "session_id", "event_type", "timestamp", "arrival_ts"
    )
    return start_stream(lake, "sittings", activity_events, process_batch, every)


def release_held_sittings(lake: Lake, gap: timedelta = INACTIVITY_GAP) -> None:
    """Close and release all open sittings. Call this after the stream has ended."""
    table = _sittings_table(lake)
    table.swap(
        {NULL_PARTITION},
        _with_closing_timestamps(table.read({NULL_PARTITION}), F.lit(True), gap),
    )


def read_released_sittings(lake: Lake) -> DataFrame:
    """Return the sittings that are currently released."""
    return (
        _sittings_table(lake)
        .read()
        .filter(F.isnotnull("closed_at"))
        .drop("last_arrival", "closed_at", "filed_at")
    )


def _sittings_table(lake: Lake) -> DayPartitionedTable:
    return lake.table("sittings", SITTINGS)


def _with_closing_timestamps(
    sittings: DataFrame, is_inactive: Column, gap: timedelta
) -> DataFrame:
    closed_at = F.when(is_inactive, shift_timestamp("last_timestamp", gap))
    filed_at = F.when(
        closed_at <= shift_timestamp("first_timestamp", MAX_FILED_DURATION - gap),
        closed_at,
    )
    return sittings.withColumns({"closed_at": closed_at, "filed_at": filed_at})


def _find_days_to_reopen(
    table: DayPartitionedTable, spans: DataFrame, gap: timedelta
) -> set[str]:
    """Return the day partitions that contain a released sitting within ``gap`` of its session's new spans."""
    if not table.days() - {NULL_PARTITION}:
        return set()
    start_date = to_utc_date("first_timestamp")
    end_date = to_utc_date(shift_timestamp("last_timestamp", MAX_FILED_DURATION))
    epoch_days = F.sequence(F.unix_date(start_date), F.unix_date(end_date))
    spans_by_day = spans.withColumn("day", F.explode(epoch_days)).withColumn(
        "day", F.date_from_unix_date("day")
    )
    time_bounds = spans_by_day.groupBy("session_id", "day").agg(
        F.min("first_timestamp").alias("earliest"),
        shift_timestamp(F.max("last_timestamp"), gap).alias("latest"),
    )
    candidate_sittings = table.read(
        collect_day_partitions(spans_by_day, F.col("day"))
    ).withColumn("day", SITTINGS.day())
    overlapping_sittings = candidate_sittings.join(
        time_bounds, ["session_id", "day"]
    ).filter("closed_at >= earliest AND first_timestamp <= latest")
    return collect_day_partitions(overlapping_sittings, F.col("day"))
