"""Running aggregates over ordered groups, including skewed groups too large for a single task.

A window sorts each group in one task. This module samples the data to find hot keys, which exceed one
task's share of the rows, and picks split points along their sort order. The resulting chunks are windowed
in parallel, then combined with the partial aggregates of the group's other chunks. Split points only affect
how work is distributed, never the result. Without them, the plan is a plain window.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from typetrail.session import shuffle_parallelism

# Keys with fewer rows than this setting are never split: sorting them in one task is faster.
MIN_HOT_ROWS_SETTING = "spark.typetrail.minHotRows"
DEFAULT_MIN_HOT_ROWS = 200_000
# Chunks are smaller than one task's share so that the load stays balanced after hash partitioning.
CHUNKS_PER_SHARE = 4
# These two bound the sample size and the number of split points, regardless of table size.
MAX_CHUNKS = 10_000
SAMPLES_PER_CHUNK = 40


@dataclass(frozen=True)
class Cuts:
    """Split points for hot keys. ``position`` is their schema: the key column followed by the sort columns.

    ``points`` holds the split points as JSON objects in ascending order.
    """

    position: StructType
    points: tuple[str, ...] = ()

    @classmethod
    def sample(cls, rows: DataFrame, key: str, order_cols: Sequence[str]) -> "Cuts":
        """Find keys that exceed one task's share of ``rows`` and split them into evenly sized chunks.

        ``rows`` only needs the same distribution as the data being aggregated, so pass a plain scan.
        """
        spark = rows.sparkSession
        positions = rows.select(key, *order_cols)
        row_count = positions.count()
        rows_per_task = max(
            int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))),
            row_count
            // min(shuffle_parallelism(spark), MAX_CHUNKS // CHUNKS_PER_SHARE),
        )
        if row_count <= rows_per_task:
            return cls(positions.schema)
        rows_per_chunk = max(1, rows_per_task // CHUNKS_PER_SHARE)
        samples_per_chunk = min(SAMPLES_PER_CHUNK, rows_per_chunk)
        points = (
            positions.sample(samples_per_chunk / rows_per_chunk, seed=0)
            .dropna()
            .withColumn("_sampled", F.count("*").over(Window.partitionBy(key)))
            .withColumn(
                "_place",
                F.row_number().over(Window.partitionBy(key).orderBy(*order_cols)),
            )
            .filter(
                (F.col("_sampled") > CHUNKS_PER_SHARE * samples_per_chunk)
                & (F.col("_place") % samples_per_chunk == 0)
            )
            .agg(
                F.transform(
                    F.sort_array(F.collect_set(F.struct(key, *order_cols))),
                    lambda point: F.to_json(point),
                )
            )
        )
        return cls(positions.schema, tuple(points.first()[0]))

    @property
    def key(self) -> str:
        return self.position.names[0]

    @property
    def order(self) -> list[str]:
        return self.position.names[1:]

    def is_cut(self) -> Column:
        """Return whether the row's key has any split points."""
        return F.col(self.key).isin(
            sorted({json.loads(point)[self.key] for point in self.points})
        )

    def chunk(self) -> Column:
        """Return the row's chunk index, found by binary search, or -1 if its key is not split."""
        points = F.from_json(
            F.lit(f"[{','.join(self.points)}]"), ArrayType(self.position)
        )
        position = F.struct(*self.position.names)
        strides = F.lit(
            [2**power for power in reversed(range(len(self.points).bit_length()))]
        )
        chunk_index = F.aggregate(
            strides,
            F.lit(0),
            lambda acc, stride: F.when(
                F.get(points, acc + stride - 1) <= position, acc + stride
            ).otherwise(acc),
        )
        return F.when(self.is_cut(), chunk_index).otherwise(-1)

    def between(self, boundaries: DataFrame) -> "Cuts":
        """Return the split points still needed once each key is divided into subgroups at the boundary rows."""
        if not self.points:
            return self
        boundary_chunks = {
            row[0] for row in boundaries.select(self.chunk()).distinct().collect()
        }
        remaining_points = (
            point
            for chunk, point in enumerate(self.points, start=1)
            if chunk not in boundary_chunks
        )
        return replace(self, points=tuple(remaining_points))


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Sequence[Column]], Column]
    backwards: bool = False

    def over(
        self, value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc if self.backwards else F.asc, order_cols)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Sum over the group's preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_sum)


def sum_after(value: Column) -> RunningAggregate:
    """Sum over the group's following rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_sum, backwards=True)


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum over the group's preceding rows, or null if there are none."""
    return RunningAggregate(value, F.max, _greatest)


def with_totals(
    rows: DataFrame,
    splits: Cuts,
    subgroup_cols: Sequence[str] = (),
    **totals: RunningAggregate,
) -> DataFrame:
    """Add the named running aggregates, partitioned by ``splits.key`` and ``subgroup_cols``.

    ``splits.order`` must have no ties within a group.
    """
    partition_cols = [splits.key, *subgroup_cols]
    if not splits.points:
        return rows.withColumns(
            {
                name: agg.combine([agg.over(agg.value, partition_cols, splits.order)])
                for name, agg in totals.items()
            }
        )

    # Use a struct as the join key so that groups with a null key still match.
    chunked = rows.withColumn(
        "_chunk", F.struct(*partition_cols, splits.chunk().alias("_number"))
    )
    cross_chunk_window = [f"_chunk.{name}" for name in partition_cols], [
        "_chunk._number"
    ]
    chunk_offsets = (
        chunked.filter(splits.is_cut())
        .groupBy("_chunk")
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in totals.items()))
        .select(
            "_chunk",
            *(
                agg.over(F.col(name), *cross_chunk_window).alias(f"_{name}")
                for name, agg in totals.items()
            ),
        )
    )
    local_totals = chunked.withColumns(
        {
            name: agg.over(agg.value, ["_chunk"], splits.order)
            for name, agg in totals.items()
        }
    )
    return local_totals.join(chunk_offsets, "_chunk", "left").select(
        *rows.columns,
        *(
            agg.combine([F.col(name), F.col(f"_{name}")]).alias(name)
            for name, agg in totals.items()
        ),
    )


def _null_safe_sum(parts: Sequence[Column]) -> Column:
    return sum(F.coalesce(part, F.lit(0)) for part in parts)


def _greatest(parts: Sequence[Column]) -> Column:
    return F.greatest(*parts) if len(parts) > 1 else parts[0]
