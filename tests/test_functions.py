from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.building import make_df, collect_rows
from typetrail.functions import json_sql, matching, text, times


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression over column ``x`` maps each key of ``expected`` to its value."""

    def assert_expression_results(sql_type, expression, expected):
        input_df = make_df(spark, {"x": sql_type}, [(value,) for value in expected])
        assert (
            dict(collect_rows(input_df.select("x", expression.alias("y")))) == expected
        )

    return assert_expression_results


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_parses_iso_timestamps_and_returns_null_for_invalid_input(check):
    invalid_inputs = ["2026-02-30", "2026-02-01T24:00", "2026-02-01T10:00+18:01"]
    invalid_inputs += ["2026", "2026-2-3", " 2026-02-01", "2026-02-01\n"]
    expected = {
        "2026-01-27T08:15:02.417Z": utc(2026, 1, 27, 8, 15, 2, 417000),
        "2026-01-27": utc(2026, 1, 27),
        "2026-01-27 08:15": utc(2026, 1, 27, 8, 15),
        "2026-01-27T08:15+09:00": utc(2026, 1, 26, 23, 15),
        "2026-01-27T08:15:02.123456789-18:00": utc(2026, 1, 28, 2, 15, 2, 123456),
        "2026-03-08T02:30:00": utc(2026, 3, 8, 2, 30),
    }
    check(
        "string",
        times.parse_iso_timestamp("x"),
        expected | dict.fromkeys([*invalid_inputs, None]),
    )


def test_iso_format_uses_utc_and_truncates_to_milliseconds(check):
    check(
        "timestamp",
        times.format_iso_timestamp("x"),
        {utc(2026, 3, 8, 2, 30, 0, 999999): "2026-03-08T02:30:00.999Z", None: None},
    )


def test_epoch_values_up_to_ten_billion_are_parsed_as_seconds(check):
    expected = {
        1766313045: "Dec 21",
        1766313045000: "Dec 21",
        1e10: "Nov 20",
        1e10 + 1: "Apr 26",
        -1: "Dec 31",
    }
    check(
        "double",
        times.format_short_date(times.epoch_to_timestamp(F.col("x"))),
        expected | {1e300: "-", -1e12: "-", None: "-"},
    )


def test_short_date_uses_given_time_zone(check):
    check(
        "timestamp",
        times.format_short_date("x", "Asia/Seoul"),
        {utc(2026, 2, 2, 15): "Feb 3", None: "-"},
    )


def test_next_load_time_boundary_is_inclusive(check):
    boundary = utc(2026, 2, 3, 6)
    check(
        "timestamp",
        times.next_load_time("x"),
        {boundary: boundary, utc(2026, 2, 3, 6, 0, 0, 1): utc(2026, 2, 3, 12)},
    )


def test_parse_json_rejects_trailing_text_and_malformed_input(check):
    # Synthetic malformed inputs that a lenient parser would accept.
    invalid_inputs = ["{} x", "{}{}", "{},", "{}]", "{},1]", "", "{'a':1}", "NaN", None]
    parsed = F.to_json(F.expr(json_sql.parse_json("x")))
    check(
        "string",
        parsed,
        {" { } ": "{}", "null": "null"} | dict.fromkeys(invalid_inputs),
    )


def test_integer_coercion_depends_on_json_type(check):
    valid_cases = {
        "5": 5,
        "5.0": 5,
        "1e2": 100,
        '"-5"': -5,
        "true": 1,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_inputs = ["1.5", '"5.0"', '" 5"', str(2**63), "1e19", "[5]", "null"]
    check(
        "string",
        F.expr(json_sql.as_integer("parse_json(x)")),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_lower_case_follows_unicode_rules(check):
    check(
        "string",
        text.lower_case("x"),
        {word: word.lower() for word in ("RED", "I사", "İ", "ΟΔΟΣ", "ẞ")},
    )


def test_extracts_quoted_literals_outside_comments(check):
    expected = {
        """/* "no" */ ["a", ' b '] // "no"\n'c" """: ["a", " b ", "c"],
        "/* open 'a'": ["a"],
        "'', 'a'": [", "],
        "'a//b'\n": [],
        "/* " * 50_000 + "'end'": ["end"],
    }
    check("string", text.extract_quoted_literals("x"), expected)


def test_strips_unicode_whitespace(check):
    check(
        "string",
        text.strip_whitespace("x"),
        {" \t a b　\r\n": "a b", " \n": "", "​a": "​a"},
    )


def test_inserts_line_breaks_in_long_words(check):
    expected = {
        "a" * 16: "a" * 16,
        "🌧" * 17: "🌧" * 16 + "<br>🌧",
        "a" * 30: "a" * 18 + "<br>" + "a" * 12,
        "a" * 31: "a" * 18 + "<br>" + "a" * 12 + "<br>a",
    }
    check("string", text.with_line_breaks("x"), expected)


def test_percentages_round_half_up(check):
    expected = {
        Decimal("0.825"): "41.3%",
        Decimal("0.824999"): "41.2%",
        Decimal("-0.825"): "-41.3%",
        None: "0.0%",
    }
    sums = F.array(F.struct(F.col("x").alias("amount"), F.lit(0).alias("power")))
    check("decimal(20, 6)", text.format_mean_percent(sums, F.lit(2)), expected)


def test_ratios_round_by_their_exact_binary_value(check):
    ratios = {
        n_chars / length
        for length in (*range(1, 101), 200, 5000)
        for n_chars in range(min(length, 200) + 1)
    }
    expected = {
        ratio: float(Decimal(ratio).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for ratio in ratios
    }
    assert (expected[3 / 40], expected[1 / 8]) == (0.07, 0.13)
    check("double", matching.round_to_two_decimals(F.col("x")), expected)


def test_common_prefix_length_counts_code_points(check):
    expected = {"": 0, "x": 0, "🌧": 1, "🌧a": 2, "🌧ab": 3, "🌧abc": 3, "🌧xb": 1, "🌨ab": 0}
    check("string", matching.common_prefix_length(F.col("x"), F.lit("🌧ab")), expected)
