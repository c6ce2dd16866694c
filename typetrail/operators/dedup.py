"""Deduplicate events that were resent or loaded more than once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typetrail.functions.times import to_utc_date

ARRIVAL_ORDER = ("arrival_ts", "line_id")


def first_arrivals(
    events: DataFrame,
    *columns: Column | str,
    where: Column | None = None,
    copies: bool = False
) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the given columns (all by default) of the earliest arrival.

    An id is dropped if its earliest row fails ``where``. Filtering first would keep a later duplicate
    instead, so failing rows take part in the deduplication, but their payload is not shuffled. If ``copies``
    is true, a column of that name holds the input row count per id.

    Map-side aggregation keeps one row per id and task, so heavily duplicated ids do not inflate the shuffle.
    Plans that reference the result twice reuse that shuffle.
    """
    payload = F.struct(
        *(columns or [name for name in events.columns if name != "event_id"])
    )
    filtered_payload = payload if where is None else F.when(where, payload)
    deduplicated = events.groupBy("event_id").agg(
        F.min(F.struct(*ARRIVAL_ORDER, filtered_payload.alias("row"))).alias("first"),
        F.count("*").alias("copies"),
    )
    return deduplicated.filter(F.isnotnull("first.row")).select(
        "event_id", "first.row.*", *(["copies"] if copies else [])
    )


def duplicate_causes(events: DataFrame) -> DataFrame:
    """Count duplicate rows by cause, grouped by the day on which each id first arrived.

    A duplicate is ``loaded_again`` if it comes from the same raw line, which indicates a repeated load. It is
    ``sent_again`` if it has the same id, session, type and timestamp, which indicates a browser retry.
    Otherwise it is a distinct event with a ``reused_id``, and is lost in deduplication.
    """
    versions = events.groupBy("event_id", "session_id", "event_type", "timestamp").agg(
        F.count("*").alias("rows"),
        F.count_distinct("line_id").alias("lines"),
        F.min("arrival_ts").alias("arrival_ts"),
    )
    counts_by_id = versions.groupBy("event_id").agg(
        to_utc_date(F.min("arrival_ts")).alias("day"),
        F.sum(F.col("rows") - F.col("lines")).alias("loaded_again"),
        F.sum(F.col("lines") - 1).alias("sent_again"),
        (F.count("*") - 1).alias("reused_id"),
    )
    cause_totals = (
        F.sum(name).alias(name) for name in ("loaded_again", "sent_again", "reused_id")
    )
    return counts_by_id.groupBy("day").agg(F.count("*").alias("ids"), *cause_totals)


def deduplicate_by_key(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Keep the row that sorts first for each key. Unlike ``dropDuplicates``, this is deterministic."""
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*df.columns)).alias("least"))
        .select("least.*")
    )
