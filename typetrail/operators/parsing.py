"""Parse raw lines into typed events. This is the most expensive step of a load.

``from_json`` is fast but not reliable on its own: it coerces the number 5 to a string and rejects the
string "5" as an integer. Extracting each field from a variant is exact but several times slower. Every
line therefore takes the fast path first and falls back to exact parsing if the result is ambiguous.
"""

from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typetrail.functions.json_sql import (
    as_members,
    as_object,
    as_string,
    as_struct,
    is_object,
    is_optional_string,
    let,
    parse_json,
)
from typetrail.functions.times import parse_iso_timestamp
from typetrail.schemas import (
    ENVELOPE_SCHEMA,
    METADATA_SCHEMA,
    WEB_CONTEXT_SCHEMA,
    Schema,
    to_ddl,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
    # Unknown fields are skipped, so long numbers or strings in them must not fail the parse.
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}
# Matches strings that ``from_json`` may have coerced from a non-string JSON value.
_MAYBE_NON_STRING_PATTERN = r'\A(?:["\[{]|(?:true|false|-?[\d.]++(?:[eE][+-]?\d++)?)\z)'
_FAST_PATH_EVENT_SQL = "get(_quick.items, 1)"


def with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but stop Spark from inlining an expensive expression into every filter that uses it."""
    return df.withColumn(name, value).withColumn(name, F.explode_outer(F.array(name)))


def parse_events(
    lines: DataFrame,
    fields: Collection[str] = METADATA_SCHEMA,
    null_sensitive_fields: Collection[str] = (),
) -> DataFrame:
    """Parse each ``line`` into event columns, using null for missing or unparseable values.

    Adds ``event_id``, ``session_id``, ``event_type``, ``time_text``, the parsed ``timestamp``,
    ``web_context``, and ``metadata`` with the given ``fields``. Fewer fields parse faster.
    Three more columns explain why a value is null:

    - ``is_object``: whether the line is a JSON object.
    - ``has_sound_context``: whether the context, if present, is an object of optional strings.
    - ``was_filled``: maps a payload field to true if its value was unparseable. A field listed
      in ``null_sensitive_fields`` maps to false if it was an explicit null.
    """
    payload_schema = {
        name: sql_type for name, sql_type in METADATA_SCHEMA.items() if name in fields
    }
    # Regions are often all digits, and only a variant distinguishes such a string from a number.
    fast_schema = _event_schema(
        WEB_CONTEXT_SCHEMA | {"region": "variant"},
        payload_schema | dict.fromkeys(null_sensitive_fields, "variant"),
    )
    # Wrap the line in hash sentinels it cannot forge. It is a single complete JSON value if both parse in place.
    wrapped_line = F.expr(
        """concat('{"items":[{"seal":', xxhash64(line), '},', line, ',{"seal":', xxhash64(line), '}]}')"""
    )
    wrapper_ddl = (
        f"items array<struct<{to_ddl(fast_schema)}, seal bigint>>, mismatch string"
    )
    can_use_fast_path = F.expr(
        " AND ".join(_fast_path_conditions(payload_schema, null_sensitive_fields))
    )
    parse_result = F.when(can_use_fast_path, _parse_fast(payload_schema)).otherwise(
        _parse_exact(payload_schema)
    )
    return (
        with_column_no_inline(
            lines.withColumn(
                "_quick", F.from_json(wrapped_line, wrapper_ddl, _STRICT_JSON_OPTIONS)
            ),
            "_reading",
            parse_result,
        )
        .select(
            *lines.columns,
            "_reading.event.*",
            F.isnotnull("_reading.event").alias("is_object"),
            "_reading.has_sound_context",
            "_reading.was_filled",
        )
        .withColumns(
            {
                "time_text": F.col("timestamp"),
                "timestamp": parse_iso_timestamp("timestamp"),
            }
        )
    )


def parse_times(lines: DataFrame) -> DataFrame:
    """Parse only the event time, adding ``sent_time`` (variant), ``time_text`` and the parsed ``timestamp``."""
    sent_time = F.expr(f"{as_object(parse_json('line'), ['timestamp'])}.timestamp")
    with_time_text = with_column_no_inline(lines, "sent_time", sent_time).withColumn(
        "time_text", F.expr(as_string("sent_time"))
    )
    return with_time_text.withColumn("timestamp", parse_iso_timestamp("time_text"))


def _event_schema(context_schema: Schema, payload_schema: Schema) -> Schema:
    nested = {
        "web_context": f"struct<{to_ddl(context_schema)}>",
        "metadata": f"struct<{to_ddl(payload_schema)}>",
    }
    return dict.fromkeys(ENVELOPE_SCHEMA, "string") | nested


def _fast_path_conditions(
    payload_schema: Schema, null_sensitive_fields: Collection[str]
) -> Iterator[str]:
    yield "_quick.mismatch IS NULL"
    yield "get(_quick.items, 0).seal <=> xxhash64(line) AND get(_quick.items, 2).seal <=> xxhash64(line)"
    yield is_optional_string(f"{_FAST_PATH_EVENT_SQL}.web_context.region")
    for name in (
        *ENVELOPE_SCHEMA,
        *(f"web_context.{name}" for name in WEB_CONTEXT_SCHEMA if name != "region"),
    ):
        yield f"({_FAST_PATH_EVENT_SQL}.{name} RLIKE r'{_MAYBE_NON_STRING_PATTERN}') IS NOT TRUE"
    for name, sql_type in payload_schema.items():
        value = f"{_FAST_PATH_EVENT_SQL}.metadata.{name}"
        if name in null_sensitive_fields:
            yield f"{value} IS NULL"
        elif sql_type == "string":
            yield f"({value} RLIKE r'{_MAYBE_NON_STRING_PATTERN}') IS NOT TRUE"
        elif sql_type == "array<string>":
            yield f"exists({value}, item -> item IS NULL OR item RLIKE r'{_MAYBE_NON_STRING_PATTERN}') IS NOT TRUE"


def _parse_fast(payload_schema: Schema) -> Column:
    event_schema = _event_schema(WEB_CONTEXT_SCHEMA, payload_schema)
    fields_sql = ", ".join(f"{_FAST_PATH_EVENT_SQL}.{name}" for name in event_schema)
    return F.expr(f"""named_struct(
        'event', IF({_FAST_PATH_EVENT_SQL} IS NULL, NULL, try_cast(struct({fields_sql}) AS struct<{to_ddl(event_schema)}>)),
        'has_sound_context', true,
        'was_filled', CAST(NULL AS map<string, boolean>))""")


def _parse_exact(payload_schema: Schema) -> Column:
    envelope_sql = ", ".join(
        f"'{name}', {as_string(f'sent.{name}')}" for name in ENVELOPE_SCHEMA
    )
    context_checks = (
        is_optional_string(f"try_variant_get(sent.web_context, '$.{name}')")
        for name in WEB_CONTEXT_SCHEMA
    )
    result_sql = f"""named_struct(
        'event', IF(sent IS NULL, NULL, named_struct(
            {envelope_sql},
            'web_context', {as_struct("sent.web_context", WEB_CONTEXT_SCHEMA)},
            'metadata', {as_struct("sent.metadata", payload_schema)})),
        'has_sound_context', sent.web_context IS NULL OR is_variant_null(sent.web_context)
            OR ({is_object("sent.web_context")} AND {" AND ".join(context_checks)}),
        'was_filled', transform_values({as_members("sent.metadata")}, (name, member) -> NOT is_variant_null(member)))"""
    return F.expr(
        let(
            "sent",
            as_object(
                parse_json("line"), _event_schema(WEB_CONTEXT_SCHEMA, payload_schema)
            ),
            result_sql,
        )
    )
