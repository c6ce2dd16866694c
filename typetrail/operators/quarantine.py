"""Build quarantine documents, report on them and repair their events.

A document is a JSON object with ``batch_timestamp``, ``invalid_count``, ``error_summary`` and the
parallel arrays ``invalid_events`` and ``validation_errors``. Readers take rows of ``(file_path, doc)``
and skip truncated or otherwise malformed documents.
"""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typetrail.functions import json_text
from typetrail.functions.json_sql import (
    as_elements,
    as_label,
    as_members,
    as_object,
    as_string,
    as_whole_number,
    may_change_as_variant,
    parse_json,
)
from typetrail.functions.text import lower_case
from typetrail.functions.times import epoch_to_timestamp, format_iso_timestamp
from typetrail.operators.parsing import with_column_no_inline
from typetrail.operators.skew import null_safe_join
from typetrail.operators.validation import UNKNOWN
from typetrail.shipping import distribute_package

DOCUMENT_FIELDS = (
    "batch_timestamp",
    "invalid_count",
    "invalid_events",
    "validation_errors",
)
ERROR_FIELDS = ("event_id", "event_type", "error_type", "error_message", "timestamp")
# Numbers in this range are treated as epoch timestamps when an event is repaired.
REPAIRABLE_EPOCH_RANGE = (1, 10**13)
DOCUMENT_BYTES = 8 * 2**20
# Approximate per-line overhead of the error record and origin.
_RECORD_BYTES = 500


def build_documents(
    rejected: DataFrame, document_bytes: int = DOCUMENT_BYTES
) -> DataFrame:
    """Build documents from rejected lines with a ``batch_timestamp`` and an ``error`` record. Scans the input twice.

    A bad release can invalidate an entire batch, so each batch is split into documents of roughly
    ``document_bytes``. A third parallel array, ``origins``, records each line's source file.
    """
    with_size = rejected.withColumn("size", F.octet_length("line") + _RECORD_BYTES)
    bucket_counts = with_size.groupBy("batch_timestamp").agg(
        F.ceil(F.sum("size") / document_bytes).alias("lots")
    )
    order_cols = "file_created_at", "file_path", "line"
    bucket_window = (
        Window.partitionBy("batch_timestamp", "lot")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    origin = F.struct("file_created_at", F.col("file_path").alias("source_file")).alias(
        "origin"
    )
    documents = (
        null_safe_join(with_size, bucket_counts, ["batch_timestamp"])
        .withColumn("lot", F.pmod(F.xxhash64(*order_cols), F.col("lots")))
        # Duplicate lines hash to the same bucket, so a bucket may still need splitting.
        .withColumn(
            "piece", F.floor(F.sum("size").over(bucket_window) / (2 * document_bytes))
        )
        .groupBy("batch_timestamp", "lot", "piece")
        .agg(
            F.sort_array(F.collect_list(F.struct(origin, "line", "error"))).alias(
                "events"
            )
        )
    )
    error_types = F.col("events.error.error_type")
    error_counts = F.transform(
        F.array_distinct(error_types),
        lambda name: F.struct(name, F.size(F.filter(error_types, name.eqNullSafe))),
    )
    return documents.select(
        "batch_timestamp",
        F.size("events").alias("invalid_count"),
        F.map_from_entries(F.sort_array(error_counts)).alias("error_summary"),
        F.col("events.line").alias("invalid_events"),
        F.col("events.error").alias("validation_errors"),
        F.col("events.origin").alias("origins"),
    )


def document_totals(documents: DataFrame) -> DataFrame:
    """Return one row with the readable and unreadable document counts and the sum of ``invalid_count``."""
    reported_total = F.coalesce(
        F.sum(F.expr(as_whole_number("document.invalid_count"))), F.lit(0)
    )
    return _parsed(documents).agg(
        F.count_if(F.isnotnull("document")).alias("documents"),
        F.count_if(F.isnull("document")).alias("unreadable_documents"),
        reported_total.try_cast("bigint").alias("total_invalid"),
    )


def errors_by_type(documents: DataFrame) -> DataFrame:
    """Count error records by type, most frequent first."""
    records = _parsed(documents).select(
        F.explode(F.expr(as_elements("document.validation_errors"))).alias("record")
    )
    error_type = F.coalesce(
        F.expr(as_string("try_variant_get(record, '$.error_type')")), F.lit(UNKNOWN)
    )
    counts = records.groupBy(error_type.alias("error_type")).agg(
        F.count("*").alias("errors")
    )
    return counts.orderBy(F.desc("errors"), "error_type")


def errors_with_events(documents: DataFrame) -> DataFrame:
    """Return one row per error record, paired with the line at the same position in its document."""
    arrays = _parsed(documents).select(
        "file_path",
        F.expr(as_label("document.batch_timestamp")).alias("batch_timestamp"),
        F.expr(as_elements("document.validation_errors")).alias("record"),
        F.coalesce(F.expr(as_elements("document.invalid_events")), F.array()).alias(
            "event"
        ),
    )
    zipped = F.posexplode(F.arrays_zip("record", "event")).alias("pos", "pair")
    pairs = arrays.select("file_path", "batch_timestamp", zipped)
    return (
        pairs.filter(F.isnotnull("pair.record"))
        .withColumn("error", F.expr(as_object("pair.record", ERROR_FIELDS)))
        .select(
            "file_path",
            (F.col("pos") + 1).alias("position"),
            "batch_timestamp",
            *(
                F.expr(as_label(f"error.{field}")).alias(field)
                for field in ERROR_FIELDS
            ),
            F.expr(as_label("pair.event")).alias("original_line"),
        )
    )


def extract_quarantined_lines(documents: DataFrame) -> DataFrame:
    """Return the original lines as ``(file_path, position, line)``."""
    events = _parsed(documents).select(
        "file_path", F.posexplode(F.expr(as_elements("document.invalid_events")))
    )
    lines = events.select(
        "file_path",
        (F.col("pos") + 1).alias("position"),
        F.expr(as_string("col")).alias("line"),
    )
    return lines.filter(F.isnotnull("line"))


def repair_lines(lines: DataFrame) -> DataFrame:
    """Repair the two errors that can be fixed safely, preserving the input as ``original_line``.

    Event types are trimmed and lowercased, and numeric epoch timestamps are converted to ISO format. All
    other fields keep their values, and lines that are not JSON objects are left unchanged.
    """
    parsed = lines.withColumn("_members", F.expr(as_members(parse_json("line"))))
    epoch = F.expr(as_whole_number("_members['timestamp']"))
    with_fixes = parsed.withColumns(
        {
            "_type": lower_case(F.trim(F.expr(as_string("_members['event_type']")))),
            "_time": F.when(
                epoch.between(*REPAIRABLE_EPOCH_RANGE),
                epoch_to_timestamp(epoch.cast("bigint")),
            ),
        }
    )

    def repair_field(name: Column, value: Column) -> Column:
        fix = F.when(name == "event_type", F.col("_type")).when(
            name == "timestamp", format_iso_timestamp("_time")
        )
        return F.coalesce(fix.cast("variant"), value)

    repaired = F.to_json(
        F.to_variant_object(F.transform_values("_members", repair_field))
    )
    distribute_package(lines.sparkSession)
    variant_unsafe_line = F.when(
        F.isnotnull("_members") & F.expr(may_change_as_variant("line")), F.col("line")
    )
    line = F.coalesce(
        F.arrow_udf(_repair_as_text, "string")(
            variant_unsafe_line, "_type", format_iso_timestamp("_time")
        ),
        repaired,
        "line",
    )
    return with_fixes.select(
        *lines.drop("line").columns,
        F.col("line").alias("original_line"),
        line.alias("line"),
    )


def _repair_as_text(
    lines: pa.Array, event_types: pa.Array, times: pa.Array
) -> pa.Array:
    def repair(
        line: str | None, event_type: str | None, timestamp: str | None
    ) -> str | None:
        tokens = line and json_text.tokenize(line)
        fixes = {"event_type": event_type, "timestamp": timestamp}
        updates = {
            name: json.dumps(value)
            for name, value in fixes.items()
            if value is not None
        }
        return tokens and json_text.with_members(tokens, **updates)

    return pa.array(
        map(repair, lines.to_pylist(), event_types.to_pylist(), times.to_pylist()),
        pa.string(),
    )


def _parsed(documents: DataFrame) -> DataFrame:
    return with_column_no_inline(
        documents, "document", F.expr(as_object(parse_json("doc"), DOCUMENT_FIELDS))
    ).drop("doc")
