"""The quarantine zone: rejected events stored by batch date as ``YYYY/MM/DD/invalid_events_<uuid>.json``.

Each file holds one JSON document. Large batches are split across several files.
"""

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typetrail.functions.times import to_utc_date
from typetrail.operators.quarantine import DOCUMENT_BYTES, build_documents
from typetrail.session import empty_dataframe
from typetrail.sources.dated_files import (
    append_dated_files,
    folder_date,
    partition_folder,
)
from typetrail.sources.day_table import partition_name
from typetrail.sources.files import Folder
from typetrail.sources.journal import Batch

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}
_READ_OPTIONS = {
    "wholetext": "true",
    "pathGlobFilter": "*.json",
    "recursiveFileLookup": "true",
}
_DOCUMENT_SCHEMA = """
    batch_timestamp timestamp, error_summary map<string, bigint>, invalid_events array<string>,
    validation_errors array<struct<
        event_id string, event_type string, error_type string, error_message string, timestamp string>>,
    origins array<struct<source_file string, file_created_at timestamp>>"""


class QuarantineZone:
    """Append-only storage for rejected events."""

    def __init__(
        self, spark: SparkSession, path: str, document_bytes: int = DOCUMENT_BYTES
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._document_bytes = document_bytes

    def append(self, rejected_df: DataFrame, batch: Batch | None = None) -> None:
        """Append invalid lines, which need a ``batch_timestamp``. The input is evaluated twice, so cache it first."""
        documents_df = build_documents(rejected_df, self._document_bytes).select(
            to_utc_date("batch_timestamp").alias("day"),
            F.lit("invalid_events").alias("tag"),
            F.to_json(F.struct("*"), _JSON_OPTIONS).alias("line"),
        )
        write_options = {"maxRecordsPerFile": "1"}
        append_dated_files(
            documents_df,
            self.folder,
            lambda _, tag: f"{tag}_{uuid.uuid4()}.json",
            write_options,
            batch,
        )

    def files(self) -> DataFrame:
        """List the ``file_path`` of every document without opening any files."""
        if not self.folder.exists():
            return empty_dataframe(self.spark, "file_path string")
        return self.spark.read.load(
            self.folder.path, "binaryFile", **_READ_OPTIONS
        ).select("_metadata.file_path")

    def documents(self, days: Collection[str] | None = None) -> DataFrame:
        """Read documents as ``(file_path, doc)``, optionally filtered to the given ``days``."""
        if not self.folder.exists():
            return empty_dataframe(self.spark, "file_path string, doc string")
        text_df = self.spark.read.load(self.folder.path, "text", **_READ_OPTIONS)
        documents_df = text_df.select(
            "_metadata.file_path", F.col("value").alias("doc")
        )
        return (
            documents_df
            if days is None
            else documents_df.filter(partition_name(folder_date()).isin(list(days)))
        )

    def summaries(self) -> DataFrame:
        """Return one row per batch with its ``folder`` and aggregated ``invalid_count`` and ``error_summary``."""
        batch_keys = "batch_timestamp", "folder"
        summary_entries_df = (
            self._parsed()
            .filter("batch_timestamp IS NOT NULL")
            .select(*batch_keys, F.explode("error_summary"))
        )
        counts_df = summary_entries_df.groupBy(*batch_keys, "key").agg(
            F.sum("value").alias("value")
        )
        summary = F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("key", "value")))
        )
        return counts_df.groupBy(*batch_keys).agg(
            F.sum("value").alias("invalid_count"), summary.alias("error_summary")
        )

    def records(self) -> DataFrame:
        """Return one row per quarantined event with its origin (if recorded), raw line and validation error."""
        array_columns = (
            F.coalesce(name, F.array()).alias(name)
            for name in ("origins", "invalid_events", "validation_errors")
        )
        events_df = self._parsed().select(
            "batch_timestamp", F.inline(F.arrays_zip(*array_columns))
        )
        line = F.col("invalid_events").alias("line")
        return events_df.select(
            "batch_timestamp", "origins.*", line, "validation_errors.*"
        ).filter("line IS NOT NULL")

    def _parsed(self) -> DataFrame:
        document_fields = F.inline(
            F.array(F.from_json("doc", _DOCUMENT_SCHEMA, _JSON_OPTIONS))
        )
        return self.documents().select(
            partition_folder("quarantine").alias("folder"), document_fields
        )
