"""Append text files to YYYY/MM/DD partition directories, a layout that Spark's ``partitionBy`` cannot produce."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typetrail.sources.files import Folder
from typetrail.sources.journal import Batch

MAX_PARALLEL_MOVES = 8

# Callback that returns a unique file name for a day and tag. Called just before the file is published.
FileNameAllocator = Callable[[str, str], str]


def partition_folder(zone: str) -> Column:
    """Derive the '<zone>/YYYY/MM/DD' partition directory from ``file_path``."""
    return F.concat(F.lit(f"{zone}/"), _folder())


def folder_date() -> Column:
    """Parse the partition date from ``file_path``."""
    return F.translate(_folder(), "/", "-").try_cast("date")


def append_dated_files(
    df: DataFrame,
    zone: Folder,
    allocate_name: FileNameAllocator,
    options: dict[str, str],
    batch: Batch | None = None,
) -> None:
    """Write ``(day, tag, line)`` rows as a few large files per day and tag, passing ``options`` to the text writer.

    Executors write to a hidden staging directory in the zone, and the completed files are then moved to their
    date partitions. If ``batch`` is given, a commit marker is written between the two steps, so a retry only
    moves the files that are still staged.
    """
    marker_path = f"_batches/{batch.writer}/{batch.number}" if batch else None
    if marker_path and zone.exists(marker_path):
        _publish_staged_files(zone, zone.read_text(marker_path), allocate_name)
        return
    with zone.staging() as staging_dir:
        writer = (
            df.select("day", "tag", "line")
            .hint("rebalance", "day")
            .write.partitionBy("day", "tag")
        )
        writer.options(**options).text(f"{zone.path}/{staging_dir}")
        if marker_path:
            zone.create_text(marker_path, staging_dir)
        _publish_staged_files(zone, staging_dir, allocate_name)


def _folder() -> Column:
    return F.substring_index(F.substring_index("file_path", "/", -4), "/", 3)


def _publish_staged_files(
    zone: Folder, staging_dir: str, allocate_name: FileNameAllocator
) -> None:
    def move_to_partition(staged_path: str) -> None:
        day, tag = (
            segment.partition("=")[2] for segment in staged_path.split("/")[-3:-1]
        )
        zone.move(staged_path, f"{day.replace('-', '/')}/{allocate_name(day, tag)}")

    with ThreadPoolExecutor(MAX_PARALLEL_MOVES) as pool:
        list(
            pool.map(move_to_partition, zone.glob(f"{staging_dir}/day=*/tag=*/part-*"))
        )
