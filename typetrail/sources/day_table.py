"""Parquet tables partitioned by UTC day, with atomic commits.

Each write goes to its own directory, ``write=<id>/day=<date>``, and is then committed to the table's
journal. Overwriting a partition removes its old directories from the journal. Data files are immutable,
so a job can read the partitions it overwrites, and a job that fails midway leaves the table unchanged.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typetrail.functions.times import to_utc_date
from typetrail.operators.merging import find_changed_rows, upsert
from typetrail.schemas import Schema, to_ddl
from typetrail.session import cached, empty_dataframe
from typetrail.sources.files import Folder
from typetrail.sources.journal import Batch, Journal

# Spark's partition name for rows with a null timestamp. All other partitions are named 'YYYY-MM-DD'.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maps each write ID to its active day partitions.
WritesByPartition = dict[str, list[str]]


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, the timestamp column it is partitioned on, and the sort order within its files."""

    schema: Schema
    time_column: str | None = None
    cluster_by: tuple[str, ...] = ()

    def day(self) -> Column:
        return (
            to_utc_date(self.time_column)
            if self.time_column
            else F.lit(None).cast("date")
        )

    def select_from(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({name} AS {sql_type}) AS {name}"
                for name, sql_type in self.schema.items()
            )
        )


def partition_name(day: Column) -> Column:
    """Return the partition name for a date column."""
    return F.coalesce(day.cast("string"), F.lit(NULL_PARTITION))


def collect_day_partitions(df: DataFrame, day: Column) -> set[str]:
    """Collect the distinct partition names of a date column. The result is small: at most one per day."""
    days_df = df.select(day.alias("day")).distinct()
    return {row[0] for row in days_df.select(partition_name(F.col("day"))).collect()}


class DayPartitionedTable:
    """A day-partitioned table that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.layout = layout
        self.path = str(path).rstrip("/")
        self._journal = Journal(spark, f"{self.path}/_journal")

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read all partitions, or only the given ``days``. Other partitions are pruned before file listing."""
        return self._scan(self._writes(), days).drop("day")

    def read_range(self, first_day: date, last_day: date) -> DataFrame:
        """Read an inclusive date range, keeping the ``day`` partition column."""
        first = first_day.isoformat()
        last = last_day.isoformat()
        days = [day for day in self.days() if first <= day <= last]
        return self._scan(self._writes(), days).filter(
            F.col("day").between(first, last)
        )

    def read_last_batch(self, writer: str) -> DataFrame:
        """Read the rows appended by a writer's latest batch."""
        _, state = self._journal.read()
        return self._scan(
            state.get("batches", {}).get(writer, {}).get("writes", {}), None
        ).drop("day")

    def last_batch(self, writer: str) -> int:
        """Return a writer's latest committed batch number, or -1 if it has none."""
        _, state = self._journal.read()
        return state.get("batches", {}).get(writer, {}).get("number", -1)

    def days(self) -> set[str]:
        """Return the names of the non-empty partitions."""
        return {day for days in self._writes().values() for day in days}

    def append(self, df: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Append rows and return them as stored. Replaying a committed batch appends nothing."""
        if self.has_taken(batch):
            return self.read_last_batch(batch.writer)
        return self._scan(self._commit(df, lambda _: (), batch), None).drop("day")

    def swap(
        self, days: Collection[str], df: DataFrame, batch: Batch | None = None
    ) -> None:
        """Atomically drop the given partitions and append ``df``, whose rows may belong to any partition."""
        if not self.has_taken(batch):
            self._commit(df, lambda _: days, batch)

    def replace_days(self, df: DataFrame) -> set[str]:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite) and return their names."""
        return set().union(
            *self._commit(df, lambda written_days: written_days).values()
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self.swap(self.days(), df)

    def merge(self, df: DataFrame, keys: Sequence[str]) -> int:
        """Upsert ``df``, replacing all stored rows with a matching key. ``df`` must have one row per key.

        Only partitions containing replaced rows are rewritten. Rows that are already stored, ignoring
        ``processing_timestamp``, are skipped, so a repeated merge writes nothing. Returns the number
        of changed rows. ``df`` is evaluated several times, so cache it first.
        """
        source_df = self.layout.select_from(df)
        day = self.layout.day()
        target_df = self.read(
            collect_day_partitions(source_df, day)
            if self.layout.time_column in keys
            else None
        )
        with cached(
            find_changed_rows(source_df, target_df, keys, partition_name(day))
        ) as changes_df:
            old_days_df = changes_df.select(
                F.posexplode_outer("old_days").alias("place", "day")
            )
            change_count, affected_days = old_days_df.selectExpr(
                "count_if(coalesce(place, 0) = 0)", "collect_set(day)"
            ).first()
            if change_count:
                # Keys already known to be absent from the target are plain inserts and can skip the second join.
                is_new = F.expr(
                    " AND ".join(
                        ["old_days IS NULL", *(f"{key} IS NOT NULL" for key in keys)]
                    )
                )
                upserted_df = upsert(
                    self.read(affected_days), changes_df.filter(~is_new), keys
                )
                self.swap(
                    affected_days,
                    upserted_df.unionByName(changes_df.filter(is_new).drop("old_days")),
                )
            return change_count

    def compact(self, max_writes: int = 1) -> set[str]:
        """Compact partitions spread over more than ``max_writes`` writes into one write and return their names."""
        writes_per_day = Counter(
            day for days in self._writes().values() for day in days
        )
        fragmented_days = {
            day
            for day, write_count in writes_per_day.items()
            if write_count > max_writes
        }
        if fragmented_days:
            self.swap(fragmented_days, self.read(fragmented_days))
        return fragmented_days

    def unused_folders(self) -> list[str]:
        """List directories orphaned by overwrites and failed writes. Delete them only while no job or query is running."""
        partition_dirs = Folder(self.spark, self.path).glob("write=*/day=*")
        _, state = self._journal.read()
        # A restarted writer rereads its last batch, even if that batch has since been compacted.
        referenced_writes = [
            state.get("writes", {}),
            *(batch["writes"] for batch in state.get("batches", {}).values()),
        ]
        return sorted(
            {f"{self.path}/{name}" for name in partition_dirs}.difference(
                *(self._folders(w, None) for w in referenced_writes)
            )
        )

    def has_taken(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        if batch is None:
            return False
        last_committed = self.last_batch(batch.writer)
        if batch.number < last_committed:
            raise ValueError(
                f"{self.path} is already past {batch}. Was the writer's progress lost?"
            )
        return batch.number == last_committed

    def _commit(
        self,
        df: DataFrame,
        get_days_to_drop: Callable[[list[str]], Collection[str]],
        batch: Batch | None = None,
    ) -> WritesByPartition:
        version, state = self._journal.read()
        write_id, written_days = self._write(df)
        new_writes = {write_id: written_days} if written_days else {}
        dropped_days = set(get_days_to_drop(written_days))
        if new_writes or dropped_days or batch:
            retained_writes = {
                write_id: sorted(set(days) - dropped_days)
                for write_id, days in state.get("writes", {}).items()
            }
            active_writes = {
                write_id: days for write_id, days in retained_writes.items() if days
            } | new_writes
            batch_entry = (
                {batch.writer: {"number": batch.number, "writes": new_writes}}
                if batch
                else {}
            )
            self._journal.write(
                version + 1,
                {
                    "writes": active_writes,
                    "batches": state.get("batches", {}) | batch_entry,
                },
            )
        return new_writes

    def _writes(self) -> WritesByPartition:
        return self._journal.read()[1].get("writes", {})

    def _folders(
        self, writes: WritesByPartition, selected_days: Collection[str] | None
    ) -> list[str]:
        return [
            f"{self.path}/write={write_id}/day={day}"
            for write_id, days in writes.items()
            for day in days
            if selected_days is None or day in selected_days
        ]

    def _scan(
        self, writes: WritesByPartition, selected_days: Collection[str] | None
    ) -> DataFrame:
        schema = to_ddl(self.layout.schema | {"write": "string", "day": "date"})
        paths = self._folders(writes, selected_days)
        if not paths:
            return empty_dataframe(self.spark, schema).drop("write")
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .drop("write")
        )

    def _write(self, df: DataFrame) -> tuple[str, list[str]]:
        write_id = uuid.uuid4().hex
        write_dir = Folder(self.spark, f"{self.path}/write={write_id}")
        # Hide a constant day from the optimizer, which would otherwise eliminate the whole sort.
        day = (
            self.layout.day()
            if self.layout.time_column
            else F.explode(F.array(self.layout.day()))
        )
        # Rebalancing writes a small partition as one file and splits a large one across as many tasks as needed.
        (
            self.layout.select_from(df)
            .withColumn("day", day)
            .hint("rebalance", "day")
            .sortWithinPartitions("day", *self.layout.cluster_by)
            .write.partitionBy("day")
            .parquet(write_dir.path, compression="zstd")
        )
        return write_id, [name.removeprefix("day=") for name in write_dir.glob("day=*")]
