"""Read corpus tables, assign folds and sample training data.

A corpus folder contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
``quality``, ``toxic``) and ``benchmark`` (``item_id``, ``text``), each stored as ``<name>.parquet``.
"""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are separated by ASCII whitespace only.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read one corpus table, stored as either a Parquet file or a folder of Parquet files."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def assign_fold(n_folds: int) -> Column:
    """Assign each ``doc_id`` a deterministic fold in ``[0, n_folds)``. Rows with a null ID go to fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n_folds, F.lit(0))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> pa.Table:
    """Return a seeded random sample of ``(text, label)`` within both limits, ordered independently of partitioning.

    ``labels`` has ``doc_id`` and ``label``. Null labels and null IDs are ignored, and an ID with several labels gets
    the maximum. Rows are deduplicated, null text is treated as empty, and texts are never truncated.
    """
    doc_labels = (
        labels.filter(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    sizes = texts.select("doc_id", "draw", F.octet_length("text").alias("size")).filter(
        F.col("size") <= max_bytes
    )
    candidates = (
        sizes.join(doc_labels, "doc_id")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .collect()
    )
    cumulative_bytes = accumulate(row.size for row in candidates)
    label_by_hash = {
        row.draw: row.label
        for row, total in zip(candidates, cumulative_bytes)
        if total <= max_bytes
    }

    sample_hashes = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(label_by_hash.keys(), pa.int64())})
    )
    sample = (
        texts.join(F.broadcast(sample_hashes), "draw")
        .select("draw", "text")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    sample_labels = pa.array(
        [label_by_hash[doc_hash] for doc_hash in sample["draw"].to_pylist()], pa.int64()
    )
    return pa.table({"text": sample["text"], "label": sample_labels})
