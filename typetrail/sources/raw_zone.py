"""The raw zone: gzipped JSON Lines partitioned by arrival date (YYYY/MM/DD), one event per line.

A file's landing time determines which load processes it. Files written here encode that time in their name,
``events_<uuid>.at-<epoch microseconds>.json.gz``, because copying a zone resets modification times.
Files written by other programs fall back to their modification time.
"""

import re
import uuid
from collections.abc import Collection
from contextlib import AbstractContextManager
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typetrail.functions.times import (
    LOAD_INTERVAL,
    day_start,
    to_epoch_micros,
    timestamp_lit,
    next_load_time,
    to_utc_date,
)
from typetrail.session import empty_dataframe, overridden, shuffle_parallelism
from typetrail.sources.dated_files import append_dated_files
from typetrail.sources.files import Folder, stream_options
from typetrail.sources.journal import Batch

EVENT_FILE_SUFFIX = ".json.gz"
# Precedes the landing time in a file name.
TIMESTAMP_MARKER = ".at-"
# Bounds of the size threshold above which a file is too large for a single task to parse.
LARGE_FILE_BYTES = (4 * 2**20, 128 * 2**20)
# Opening a file costs about as much as parsing this many compressed bytes. Tasks are sized to run for a few seconds.
FILE_OPEN_COST_BYTES = 2**10
BYTES_PER_TASK = 4 * 2**20

_FILE_METADATA_SCHEMA = "file_path string, file_created_at timestamp"
_WRITE_OPTIONS = {"compression": "gzip"}
_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": f"*{EVENT_FILE_SUFFIX}",
    "lineSep": "\n",
}


def filter_event_lines(lines: DataFrame) -> DataFrame:
    """Filter out blank lines and lines from non-event files."""
    return lines.filter(
        F.col("file_path").endswith(EVENT_FILE_SUFFIX) & (F.trim("line") != "")
    )


def landed_between(after: datetime, until: datetime) -> Column:
    """Return whether a line's file landed in ``(after, until]``. Consecutive intervals have no gaps or overlaps."""
    landed_at = F.col("file_created_at")
    return (landed_at > timestamp_lit(after)) & (landed_at <= timestamp_lit(until))


def file_count() -> Column:
    """Count distinct source files. Parts whose paths match up to the timestamp marker count as one file."""
    return F.count_distinct(
        F.regexp_replace("file_path", rf"{re.escape(TIMESTAMP_MARKER)}[^/]*\z", "")
    )


def size_based_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Pack files into tasks by their actual size for scans first executed in this context.

    Spark adds a 4 MB open cost per file by default, so a task would read only 32 uploads of a few kilobytes. Scheduling
    overhead dominates such small tasks, and every later pass over the cached lines incurs it again.
    """
    size_configs = {
        "openCostInBytes": FILE_OPEN_COST_BYTES,
        "maxPartitionBytes": BYTES_PER_TASK,
    }
    return overridden(
        spark,
        {f"spark.sql.files.{name}": str(size) for name, size in size_configs.items()},
    )


class RawZone:
    """Storage for raw event files. Reads return non-blank lines as ``(file_path, file_created_at, line)``.

    Filters on the first two columns prune files without opening them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        large_file_bytes: tuple[int, int] = LARGE_FILE_BYTES,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._large_file_bytes = large_file_bytes

    def read(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the whole zone, or only the partitions in a range of arrival dates."""
        return self._read_lines(self._paths(first_day, last_day), F.lit(True))

    def read_landed(self, after: datetime, until: datetime) -> DataFrame:
        """Read files that landed in ``(after, until]`` from any partition. Other files are listed but not opened."""
        return self._read_lines(self._paths(), landed_between(after, until))

    def files(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """List ``file_path`` and ``file_created_at`` for the files ``read`` would scan, without opening them."""
        paths = self._paths(first_day, last_day)
        if not paths:
            return empty_dataframe(self.spark, _FILE_METADATA_SCHEMA)
        return (
            self.spark.read.format("binaryFile")
            .options(**_READ_OPTIONS)
            .load(paths)
            .select(*_file_metadata_columns())
        )

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Read the zone as a stream that processes each file once, regardless of its age."""
        reader = self.spark.readStream.format("text").options(
            **_READ_OPTIONS | stream_options(max_files)
        )
        return _to_raw_lines(reader.load(f"{self.folder.path}/[0-9]*"))

    def append(self, lines: DataFrame, batch: Batch | None = None) -> None:
        """Write ``(arrival_ts, line)`` rows as new files for the next load to process."""
        dated_df = lines.select(
            to_utc_date("arrival_ts").alias("day"), F.lit("new").alias("tag"), "line"
        )
        append_dated_files(
            dated_df,
            self.folder,
            lambda *_: _generate_file_name(),
            _WRITE_OPTIONS,
            batch,
        )

    def archive(
        self,
        lines: DataFrame,
        batch: Batch | None = None,
        watermarks: Collection[datetime] = (),
        interval: timedelta = LOAD_INTERVAL,
    ) -> None:
        """Compact previously landed lines into a few files, partitioned by the date of ``file_created_at``.

        No file spans a multiple of ``interval`` or one of the ``watermarks``, and each file's landing time is the end
        of its window. A load between any two such boundaries therefore reads the same lines as from the original files.
        """
        day = to_utc_date("file_created_at")
        landed_micros = F.unix_micros("file_created_at")
        window_end = F.least(
            F.unix_micros(day_start(F.date_add(day, 1))) - 1,
            F.unix_micros(next_load_time("file_created_at", interval)),
            *(
                F.when(
                    landed_micros <= to_epoch_micros(watermark),
                    to_epoch_micros(watermark),
                )
                for watermark in watermarks
            ),
        )
        dated_df = lines.select(day.alias("day"), window_end.alias("tag"), "line")
        append_dated_files(
            dated_df,
            self.folder,
            lambda _, end_micros: _generate_file_name(end_micros),
            _WRITE_OPTIONS,
            batch,
        )

    def _paths(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> list[str]:
        if not first_day and not last_day:
            return [self.folder.path] if self.folder.exists() else []
        first = (first_day or date.min).isoformat()
        last = (last_day or date.max).isoformat()
        days = self.folder.glob("[0-9]*/[0-9]*/[0-9]*")
        return [
            f"{self.folder.path}/{day}"
            for day in days
            if first <= day.replace("/", "-") <= last
        ]

    def _read_lines(self, paths: list[str], predicate: Column) -> DataFrame:
        """Read matching lines. Gzip is not splittable, so files well above the average bytes per core are repartitioned."""
        if not paths:
            return empty_dataframe(self.spark, f"{_FILE_METADATA_SCHEMA}, line string")
        text_df = self.spark.read.format("text").options(**_READ_OPTIONS).load(paths)
        min_threshold, max_threshold = self._large_file_bytes
        total_bytes = int(
            str(text_df._jdf.queryExecution().analyzed().stats().sizeInBytes())
        )
        bytes_per_core = total_bytes // self.spark.sparkContext.defaultParallelism
        is_large = F.col("_metadata.file_size") > min(
            max(2 * bytes_per_core, min_threshold), max_threshold
        )
        large_df, small_df = (
            _to_raw_lines(text_df.filter(size_filter)).filter(predicate)
            for size_filter in (is_large, ~is_large)
        )
        return (
            small_df
            if large_df.isEmpty()
            else small_df.union(large_df.repartition(shuffle_parallelism(self.spark)))
        )


def _generate_file_name(landed_micros: str | None = None) -> str:
    return f"events_{uuid.uuid4()}{TIMESTAMP_MARKER}{landed_micros or to_epoch_micros(datetime.now(UTC))}{EVENT_FILE_SUFFIX}"


def _file_metadata_columns() -> tuple[Column, Column]:
    file_name = F.col("_metadata.file_name")
    micros_text = F.substring_index(
        F.substring_index(file_name, TIMESTAMP_MARKER, -1), ".", 1
    )
    landed_at = F.when(
        file_name.contains(TIMESTAMP_MARKER),
        F.timestamp_micros(micros_text.try_cast("bigint")),
    )
    return F.col("_metadata.file_path"), F.coalesce(
        landed_at, "_metadata.file_modification_time"
    ).alias("file_created_at")


def _to_raw_lines(text_df: DataFrame) -> DataFrame:
    return text_df.filter(F.trim("value") != "").select(
        *_file_metadata_columns(), F.col("value").alias("line")
    )
