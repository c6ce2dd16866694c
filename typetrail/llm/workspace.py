"""Intermediate tables on shared storage."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from typetrail.session import (
    overridden,
    new_scratch_path,
    get_checkpoint_dir,
    shuffle_parallelism,
)
from typetrail.sources.files import Folder

Store = Callable[[DataFrame], DataFrame]

_SPARK_SETTINGS = {
    # Once a table is written, its upstream shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python tasks hold two batches at a time, outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "15m",
}
# A single row can be several megabytes, so the writer must check the row group size starting from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
# Below this size, the overhead of splitting a group outweighs the benefit.
_MIN_GROUP_SIZE = 64


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize the rows as a new Parquet table on shared storage, which survives executor loss, and read it back."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    with overridden(spark, _SPARK_SETTINGS):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits."""
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    with checkpoint_dir.staging() as staging_name:
        yield lambda rows: stored(
            rows, f"{checkpoint_dir.path}/{staging_name}/{uuid.uuid4().hex}"
        )


def choose_group_size(spark: SparkSession, rows: int, max_size: int) -> int:
    """Choose a group size, up to ``max_size``, that spreads ``rows`` rows across all tasks. Does not affect results."""
    return min(max(rows // shuffle_parallelism(spark), _MIN_GROUP_SIZE), max_size)
