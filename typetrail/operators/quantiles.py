"""Exact order statistics of integers, without collecting a group's values into a single partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typetrail.operators.skew import null_safe_join

# Each bucket spans 2**16 integers, which bounds its number of histogram rows.
BUCKET_BITS = 16


def percentile_rank(percent: int) -> Callable[[Column], Column]:
    """Return a function that computes the rank ``ceil(percent / 100 * size)`` using integer arithmetic."""
    return lambda size: F.call_function("div", size * percent + 99, F.lit(100))


def values_at_ranks(
    histogram: DataFrame, keys: Sequence[str], **places: Callable[[Column], Column]
) -> DataFrame:
    """Return the value at each named rank (1-based, ascending) per group.

    ``histogram`` has the keys, a non-null ``value`` and its ``count``. Each function in ``places`` maps the
    group size to a rank. Bucket totals locate the bucket containing that rank, and only that bucket is sorted.
    """

    def count_before(partition_cols: Sequence[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("count").over(window) - F.col("count")

    def contains_rank(rank_fn: Callable[[Column], Column]) -> Column:
        return (rank_fn(F.col("size")) - F.col("before")).between(1, F.col("count"))

    bucket_keys = [*keys, "bucket"]
    bucketed = histogram.withColumn("bucket", F.shiftright("value", BUCKET_BITS))
    target_buckets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "size": F.sum("count").over(Window.partitionBy(*keys)),
                "before": count_before(keys, "bucket"),
            }
        )
        .filter(F.array_contains(F.array(*map(contains_rank, places.values())), True))
        .drop("count")
    )
    return (
        null_safe_join(bucketed, target_buckets, bucket_keys)
        .withColumn("before", F.col("before") + count_before(bucket_keys, "value"))
        .groupBy(*keys)
        .agg(
            *(
                F.max(F.when(contains_rank(rank_fn), F.col("value"))).alias(name)
                for name, rank_fn in places.items()
            )
        )
    )
