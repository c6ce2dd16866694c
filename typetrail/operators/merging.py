"""Upserts and change detection for merging source rows into a target table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typetrail.operators.skew import null_safe_join

# Serialize timestamps with their microseconds and era, independently of the session time zone.
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "G yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all source rows plus the target rows with unmatched keys, using the columns of ``target``."""
    return null_safe_join(target, source.select(*keys), keys, "anti").unionByName(
        source.select(*target.columns)
    )


def find_changed_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str], day: Column
) -> DataFrame:
    """Find source rows that are new, changed or duplicated in the target, with the replaced rows' ``old_days``.

    ``processing_timestamp`` is not compared. Target rows are aggregated before the join, so hot keys are safe.
    They are shuffled once, reduced to their key, their day and a hash of the remaining columns.
    """
    row_hash = _row_hash(
        [name for name in source.columns if name not in (*keys, "processing_timestamp")]
    )
    target_matches = (
        target.groupBy(*keys).agg(
            F.count("*").alias("_rows"),
            F.any_value(row_hash).alias("_stored"),
            F.collect_set(day).alias("old_days"),
        )
        # If there are few enough keys to broadcast, Spark pushes this join below the shuffle.
        .join(source.select(*keys), list(keys), "semi")
    )
    is_unchanged = F.col("_rows").eqNullSafe(1) & (F.col("_stored") == row_hash)
    joined = source.join(target_matches, list(keys), "left")
    return joined.filter(~is_unchanged).select(*source.columns, "old_days")


def with_merge_outcome(
    merged: DataFrame, original: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an ``outcome`` column that marks each merged row as 'kept' from the original, 'updated' or 'inserted'."""
    tagged_keys = source.select(*keys, F.lit(True).alias("in_source")).union(
        original.select(*keys, F.lit(False))
    )
    outcomes = (
        tagged_keys.groupBy(*keys)
        .agg(
            F.when(F.every("in_source"), "inserted")
            .when(F.some("in_source"), "updated")
            .alias("outcome")
        )
        .filter(F.col("outcome").isNotNull())
    )
    # Force a sort-merge join: keys compress poorly, so Spark underestimates their size and would broadcast too many.
    return null_safe_join(merged, outcomes.hint("merge"), keys, "left").fillna(
        {"outcome": "kept"}
    )


def _row_hash(columns: Sequence[str]) -> Column:
    """Hash the columns with SHA-256 truncated to 128 bits, which is enough to compare two versions of one key."""
    return F.unhex(
        F.substring(
            F.sha2(F.to_json(F.struct(*columns), _LOSSLESS_JSON_OPTIONS), 256), 1, 32
        )
    )
