"""Rolling seven-day aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7


def with_trailing_week(
    daily: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates over each row's ``day`` and the six preceding days. ``daily`` must have one row per day and key.

    Each row is exploded into the seven trailing weeks that include it. Unlike a window function, this runs in
    parallel without a partition key and supports sketches as well as sums.
    """
    value_cols = [name for name in daily.columns if name not in ("day", *keys)]
    return (
        daily.withColumn(
            "_age", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1)))
        )
        .groupBy(F.date_add("day", "_age").alias("day"), *keys)
        .agg(
            F.any_value(F.when(F.col("_age") == 0, F.struct(*value_cols)), True).alias(
                "_own"
            ),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .filter(F.col("_own").isNotNull())
        .select("day", *keys, "_own.*", *aggregates)
    )
