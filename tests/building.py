"""Helpers for building small test inputs and collecting results as plain Python values."""

import gzip
import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from typetrail import schemas
from typetrail.sources.exports import EXPORTED_TABLES
from typetrail.sources.lake import Lake

BASE_TIME = datetime(2026, 2, 1, 12, tzinfo=UTC)
ABSENT = object()

VALID_PAYLOADS = {
    schemas.GAME_START: {"page_dwell_time_ms": 2000},
    schemas.WORD_SPAWN: {"word": "bolt", "spawn_x": 100.5, "initial_speed": 0.5},
    schemas.TYPED_CORRECT: {
        "word": "blue",
        "attempted": "blue",
        "time_to_type_ms": 900,
        "current_speed": 1.25,
        "visible_words": ["bolt", "blue"],
        "visible_words_count": 2,
    },
    schemas.TYPED_INCORRECT: {
        "attempted": "blx",
        "intended_word": "blue",
        "closest_match": "blue",
        "chars_matched": 2,
        "match_ratio": 0.5,
        "visible_words": ["bolt", "사과"],
        "visible_words_count": 2,
    },
    schemas.WORD_MISSED: {"word": "bolt", "speed": 1.4},
    schemas.GAME_OVER: {
        "final_score": 4,
        "words_typed": 1,
        "words_missed": 1,
        "final_speed": 2.8,
        "active_play_time_ms": 90000,
    },
}


def timestamp_at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``BASE_TIME`` (noon UTC on February 1)."""
    return BASE_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def make_arrow_table(schema: schemas.Schema, rows: list) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(schemas.to_ddl(schema)))
    )


def make_df(spark: SparkSession, schema: schemas.Schema, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every exported table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in EXPORTED_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving row order and returning timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_column(df: DataFrame, column: str) -> list:
    return [row[0] for row in collect_rows(df, column)]


def sent_event(
    kind: str = schemas.GAME_START, payload: dict | None = None, **members
) -> dict:
    """Build a valid browser event and apply field overrides. Fields set to ``ABSENT`` are omitted."""
    metadata = {
        name: value
        for name, value in (VALID_PAYLOADS[kind] | (payload or {})).items()
        if value is not ABSENT
    }
    event = {
        "event_id": "e1",
        "session_id": "s1",
        "event_type": kind,
        "timestamp": "2026-02-01T12:00:00.000Z",
        "metadata": metadata,
        "web_context": {
            "timezone": "Asia/Seoul",
            "language": "ko-KR",
            "country": "KR",
            "region": "11",
        },
    }
    return {
        name: value for name, value in (event | members).items() if value is not ABSENT
    }


def as_line(event: dict | str) -> str:
    return event if isinstance(event, str) else json.dumps(event)


def raw_lines(
    spark: SparkSession, events: list, landed_at: datetime = BASE_TIME
) -> DataFrame:
    rows = [
        ("raw/a.json.gz", line_no, landed_at, as_line(event))
        for line_no, event in enumerate(events)
    ]
    return make_df(spark, EXPORTED_TABLES["raw_lines"], rows)


def write_raw_file(
    lake: Lake,
    name: str,
    landed_at: datetime,
    events: list,
    arrived: datetime | None = None,
) -> Path:
    """Write a gzipped file to the raw zone, simulating an external producer.

    The date partition comes from ``arrived`` if given, otherwise from ``landed_at``.
    """
    path = Path(lake.root, "raw", f"{arrived or landed_at:%Y/%m/%d}", name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("\n".join(map(as_line, events)).encode()))
    os.utime(path, (landed_at.timestamp(), landed_at.timestamp()))
    return path


def make_log_row(kind: str, seconds: float, session_id: str = "s1", **fields) -> dict:
    """Build an event log row, nesting payload fields under ``metadata``."""
    metadata = {
        name: fields.pop(name)
        for name in list(fields)
        if name in schemas.METADATA_SCHEMA
    }
    return {
        "session_id": session_id,
        "event_type": kind,
        "timestamp": timestamp_at(seconds),
        "metadata": metadata,
        **fields,
    }


def fill_log_defaults(events: list[dict]) -> list[dict]:
    """Fill in missing event IDs, line IDs and arrival timestamps on rows from ``make_log_row``."""
    return [
        {"event_id": f"e{i}", "line_id": i, "arrival_ts": row["timestamp"]} | row
        for i, row in enumerate(events)
    ]


def make_event_log_df(spark: SparkSession, *events: dict) -> DataFrame:
    return make_df(spark, schemas.EVENT_LOG_SCHEMA, fill_log_defaults(list(events)))


def get_file_mtimes(root_dir: str) -> dict[Path, int]:
    """Map every file under ``root_dir`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }
