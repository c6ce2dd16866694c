"""Readers for tables exported as ``<data_dir>/<name>.parquet`` and for word packs delivered as scripts."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typetrail import schemas
from typetrail.operators.skew import ensure_min_partitions
from typetrail.sources.files import stream_options
from typetrail.sources.raw_zone import filter_event_lines

EXPORTED_TABLES: dict[str, schemas.Schema] = {
    "uploads": schemas.UPLOADS_SCHEMA,
    "player_actions": schemas.PLAYER_ACTIONS_SCHEMA,
    "raw_lines": {
        "file_path": "string",
        "line_no": "int",
        "file_created_at": "timestamp",
        "line": "string",
    },
    "quarantine_docs": {"file_path": "string", "doc": "string"},
    "game_events": schemas.EVENT_LOG_SCHEMA,
    "game_sessions": schemas.SESSIONS_SCHEMA,
    "word_attempts": schemas.ATTEMPTS_SCHEMA,
    "word_catalog": schemas.WORD_CATALOG_SCHEMA,
    "word_sources": {"source_id": "bigint", "lang": "string", "source_text": "string"},
    "rule_versions": schemas.RULE_VERSIONS_SCHEMA,
    "payload_rules": schemas.PAYLOAD_RULES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an exported table with its declared schema. The table may be a single file or a directory."""
    return spark.read.schema(schemas.to_ddl(EXPORTED_TABLES[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several exported tables and return them in the order given."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_texts(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of unparsed text with enough partitions to parse it on all cores."""
    return ensure_min_partitions(read_table(spark, data_dir, table_name))


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``raw_lines`` table, keeping only the lines that a load would process."""
    return filter_event_lines(read_texts(spark, data_dir, "raw_lines"))


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .options(**stream_options(max_files))
        .parquet(path)
    )


def read_word_packs(
    spark: SparkSession, locations: Iterable[tuple[str, str]]
) -> DataFrame:
    """Read script files as ``(source_id, lang, source_text)``, given (language, path or glob) pairs."""
    pack_dfs = [
        spark.read.text(path, wholetext=True).select(
            F.xxhash64(F.lit(lang), "_metadata.file_path").alias("source_id"),
            F.lit(lang).alias("lang"),
            F.col("value").alias("source_text"),
        )
        for lang, path in locations
    ]
    return reduce(DataFrame.unionByName, pack_dfs)
