"""Validate stored rows against the declared table schemas, which are stricter than those that load jobs write."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typetrail.functions.json_sql import as_list_with_nulls, let, parse_json
from typetrail.functions.text import failed_checks
from typetrail.operators.parsing import with_column_no_inline
from typetrail.schemas import SESSIONS_SCHEMA, Schema


@dataclass(frozen=True)
class TableSchema:
    """A table's ordered columns and the names of those that are non-nullable."""

    schema: Schema
    required: tuple[str, ...]


SESSIONS_TABLE_SCHEMA = TableSchema(
    {
        name: {"bigint": "int", "double": "float"}.get(sql_type, sql_type)
        for name, sql_type in SESSIONS_SCHEMA.items()
    },
    required=("session_id", "game_over_timestamp", "processing_timestamp"),
)

ATTEMPTS_TABLE_SCHEMA = TableSchema(
    {
        "attempt_id": "string",
        "session_id": "string",
        "timestamp": "timestamp",
        "was_correct": "boolean",
        "attempted_word": "string",
        "intended_word": "string",
        "matched_word": "string",
        "time_to_type_ms": "int",
        "current_speed": "float",
        "visible_words": "array<string>",
        "visible_words_count": "int",
        "closest_match": "string",
        "chars_matched": "int",
        "match_ratio": "float",
        "processing_timestamp": "timestamp",
    },
    required=(
        "attempt_id",
        "session_id",
        "timestamp",
        "was_correct",
        "processing_timestamp",
    ),
)


def conform_to_schema(
    df: DataFrame, target: TableSchema, **conversions: Column
) -> DataFrame:
    """Convert rows to the target schema, adding a ``conforms`` flag and the failing column names as ``violations``.

    Each column is cast unless it has an entry in ``conversions``. A column fails validation if its value cannot be
    converted, in which case it becomes null, or if it is required and null. No rows are dropped.
    """
    columns = (
        conversions.get(name, F.col(name).try_cast(t)).alias(name)
        for name, t in target.schema.items()
    )
    checks = {
        name: f"declared.{name} IS NOT NULL"
        + ("" if name in target.required else f" OR {name} IS NULL")
        for name in target.schema
    }
    return (
        with_column_no_inline(df, "declared", F.struct(*columns))
        .withColumn("violations", failed_checks(checks))
        .selectExpr(
            "declared.*",
            "violations = '' AS conforms",
            "nullif(violations, '') AS violations",
        )
    )


def conform_sessions(sessions: DataFrame) -> DataFrame:
    """Apply ``conform_to_schema`` to the sessions table."""
    return conform_to_schema(sessions, SESSIONS_TABLE_SCHEMA)


def conform_attempts(attempts: DataFrame) -> DataFrame:
    """Apply ``conform_to_schema`` to the attempts table.

    Load jobs store ``visible_words`` as JSON, while the migration stores it as a comma-separated string.
    """
    raw_words = F.col("visible_words")
    parsed_words = (
        F.when(
            raw_words.startswith("["),
            F.expr(
                let("list", parse_json("visible_words"), as_list_with_nulls("list"))
            ),
        )
        .when(raw_words == "", F.array())
        .otherwise(F.split(raw_words, ","))
    )
    return conform_to_schema(
        attempts, ATTEMPTS_TABLE_SCHEMA, visible_words=parsed_words
    )
