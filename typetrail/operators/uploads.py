"""Ingest browser uploads, given as rows of ``(upload_id, arrival_ts, country, region, body)``.

A body is accepted if it is a JSON array of one or more objects. Its events are neither validated nor
deduplicated here: the raw zone preserves what was sent, so that rules can be changed and reapplied.

Bodies are split in the JVM. Only those that the JVM parser would alter or reject fall back to a Python UDF,
which splits the raw JSON text.
"""

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typetrail.functions import json_text
from typetrail.functions.json_sql import (
    as_elements,
    as_members,
    as_string,
    is_object,
    may_change_as_variant,
    parse_json,
    with_members,
)
from typetrail.functions.times import day_partition_path
from typetrail.operators.parsing import parse_events, with_column_no_inline
from typetrail.schemas import UNKNOWN_LOCATION
from typetrail.shipping import distribute_package

ACCEPTED = "success"
EMPTY = "empty"
MALFORMED = "malformed"

_SPLIT_EVENT_FIELDS = ("line", "event_id", "claimed_country")
# Lines shorter than this never exceed the JVM parser's limits.
_SAFE_LINE_BYTES = 1000


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Add each upload's ``status``, ``events_received``, raw ``folder`` and the columns ``explode_uploads`` needs."""
    distribute_package(uploads.sparkSession)
    with_location = uploads.fillna(
        {"country": UNKNOWN_LOCATION, "region": UNKNOWN_LOCATION}
    )
    variants = F.expr(
        f"IF({may_change_as_variant('body')}, NULL, {as_elements(parse_json('body'))})"
    )
    split_udf = F.arrow_udf(
        _split_bodies,
        f"array<struct<{', '.join(f'{name} string' for name in _SPLIT_EVENT_FIELDS)}>>",
    )
    fallback_events = split_udf(
        F.when(F.isnull("variants"), F.col("body")), "country", "region"
    )

    event_count = F.coalesce(F.array_size("variants"), F.array_size("texts"))
    all_objects = F.isnotnull("texts") | F.expr(
        f"forall(variants, event -> {is_object('event')})"
    )
    is_accepted = F.col("status") == ACCEPTED
    return (
        with_column_no_inline(
            with_column_no_inline(with_location, "variants", variants),
            "texts",
            fallback_events,
        )
        .withColumn(
            "status",
            F.when(event_count == 0, EMPTY)
            .when(all_objects, ACCEPTED)
            .otherwise(MALFORMED),
        )
        .withColumn(
            "events_received",
            F.when(is_accepted, event_count).otherwise(0).cast("bigint"),
        )
        .withColumn(
            "folder", F.when(is_accepted, day_partition_path("raw", "arrival_ts"))
        )
    )


def build_upload_receipts(uploads: DataFrame) -> DataFrame:
    """Return each upload's ``status`` ('success', 'empty' or 'malformed'), event count and raw folder."""
    return validate_uploads(uploads).select(
        "upload_id", "status", "events_received", "folder"
    )


def explode_uploads(validated: DataFrame) -> DataFrame:
    """Explode accepted uploads into one row per event, with ``position``, ``event_id`` and ``claimed_country``.

    ``line`` is the event JSON for the raw zone. The request's country and region override the browser's values.
    """
    request_cols = "upload_id", "arrival_ts", "country", "region"
    zipped_events = F.arrays_zip(
        *(F.coalesce(name, F.array()).alias(name) for name in ("variants", "texts"))
    )
    events = validated.filter(F.col("status") == ACCEPTED).select(
        *request_cols, F.posexplode(zipped_events).alias("pos", "sent")
    )

    def variant_field_sql(path: str) -> str:
        return f"try_variant_get(sent.variants, '$.{path}')"

    context = with_members(
        as_members(variant_field_sql("web_context")), country="country", region="region"
    )
    variant_exprs = {
        "line": f"to_json({with_members(as_members('sent.variants'), web_context=context)})",
        "event_id": as_string(variant_field_sql("event_id")),
        "claimed_country": as_string(variant_field_sql("web_context.country")),
    }
    columns = (
        f"IF(sent.texts IS NULL, {variant_exprs[name]}, sent.texts.{name}) AS {name}"
        for name in _SPLIT_EVENT_FIELDS
    )
    return events.selectExpr(*request_cols, "pos + 1 AS position", *columns)


def compare_claimed_countries(uploads: DataFrame) -> DataFrame:
    """Compare each uploaded event's browser-reported country with the request's country."""
    events = explode_uploads(validate_uploads(uploads))
    is_overridden = "(claimed_country != country) IS TRUE AS is_overridden"
    return events.selectExpr(
        "upload_id", "position", "event_id", "country", "claimed_country", is_overridden
    )


def uploads_to_lines(uploads: DataFrame) -> DataFrame:
    """Convert uploads to raw zone lines, as ``(upload_id, position, arrival_ts, line)``."""
    return explode_uploads(validate_uploads(uploads)).select(
        "upload_id", "position", "arrival_ts", "line"
    )


def parse_landed_envelopes(lines: DataFrame) -> DataFrame:
    """Run ``parse_events`` without the payload, even on lines whose numbers or nesting exceed JVM parser limits."""
    distribute_package(lines.sparkSession)
    needs_fallback = (F.octet_length("line") >= _SAFE_LINE_BYTES) & F.isnull(
        F.try_parse_json("line")
    )
    simplified_line = F.arrow_udf(_outline_lines, "string")(
        F.when(needs_fallback, F.col("line"))
    )
    return parse_events(
        lines.withColumn("line", F.coalesce(simplified_line, "line")), fields=()
    ).drop("line")


def _split_bodies(bodies: pa.Array, countries: pa.Array, regions: pa.Array) -> pa.Array:
    events = map(
        _split_body, bodies.to_pylist(), countries.to_pylist(), regions.to_pylist()
    )
    return pa.array(
        events, pa.list_(pa.struct(dict.fromkeys(_SPLIT_EVENT_FIELDS, pa.string())))
    )


def _split_body(
    body: str | None, country: str, region: str
) -> list[tuple[str | None, ...]] | None:
    """Split a JSON array of objects into events. Return None for any other body."""
    tokens = body and json_text.tokenize(body)
    if not tokens or tokens[0] != "[":
        return None
    events = []
    for event in json_text.items(tokens):
        if event[0] != "{":
            return None
        context = json_text.get_member(event, "web_context")
        enriched_context = json_text.with_members(
            context, country=json.dumps(country), region=json.dumps(region)
        )
        reported_values = json_text.get_member(event, "event_id"), json_text.get_member(
            context, "country"
        )
        events.append(
            (
                json_text.with_members(event, web_context=enriched_context),
                *map(json_text.string_of, reported_values),
            )
        )
    return events


def _outline_lines(lines: pa.Array) -> pa.Array:
    tokenized = (line and json_text.tokenize(line) for line in lines.to_pylist())
    simplified = (
        tokens and json_text.simplify_json(tokens, depth=2, token_length=99)
        for tokens in tokenized
    )
    return pa.array(simplified, pa.string())
