"""Text helpers for word packs, error lists and display."""

import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The second alternative preserves an unterminated comment and avoids rescanning from every later '/*'.
BLOCK_COMMENT_PATTERN = r"(?s)/\*.*?\*/|(/\*.*)"
LINE_COMMENT_PATTERN = r"//[^\n]*"
QUOTED_LITERAL_PATTERN = r"""["']([^"']++)["']"""
OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"

# Words longer than this are wrapped into lines of 12 to 18 characters.
MAX_UNWRAPPED_WORD_LENGTH = 16
LINE_WRAP_PATTERN = r"(?s).{12,18}(?=.)"


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules. Plain ``lower`` uses the JVM locale, which may not map 'I' to 'i'."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def extract_quoted_literals(script: Column | str) -> Column:
    """Extract the contents of a script's quoted literals in source order, ignoring comments."""
    code = F.regexp_replace(
        F.regexp_replace(script, BLOCK_COMMENT_PATTERN, "$1"), LINE_COMMENT_PATTERN, ""
    )
    return F.regexp_extract_all(code, F.lit(QUOTED_LITERAL_PATTERN))


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return F.regexp_replace(text, OUTER_WHITESPACE_PATTERN, "")


def with_line_breaks(word: Column | str) -> Column:
    """Insert '<br>' tags into a long word so that it wraps in a table cell."""
    text = F.col(word) if isinstance(word, str) else word
    wrapped = F.regexp_replace(text, LINE_WRAP_PATTERN, "$0<br>")
    return F.when(F.length(text) > MAX_UNWRAPPED_WORD_LENGTH, wrapped).otherwise(text)


def decompose_for_exact_sum(ratio: Column) -> tuple[Column, Column]:
    """Decompose a finite double, rounded to six decimal places, into ``amount * 2**power`` with a decimal amount.

    Amounts with the same power sum exactly, in any order. The power is 0 unless the value is too large for a decimal.
    """
    magnitude = F.when(F.abs(ratio) < math.inf, F.abs(ratio))
    power = F.when(magnitude >= 1e15, F.floor(F.log2(magnitude)) - 54).otherwise(0)
    mantissa = (
        (ratio / F.pow(F.lit(2), power)).try_cast("bigint").cast("decimal(25, 6)")
    )
    amount = F.when(magnitude >= 1e15, mantissa).otherwise(
        ratio.try_cast("decimal(25, 6)")
    )
    return amount.alias("amount"), power.alias("power")


def format_mean_percent(partial_sums: Column, count: Column) -> Column:
    """Compute the exact mean ratio from an array of ``(amount, power)`` and format it like '41.3%', rounded half up."""

    def format_percent(parts: list[dict], value_count: int) -> str:
        total = sum(
            Fraction(part["amount"] or 0) * Fraction(2) ** part["power"]
            for part in parts
        )
        tenths = (
            (abs(total) * 2000 + value_count) // (2 * value_count) if value_count else 0
        )
        return f"{'-' if total < 0 and tenths else ''}{tenths // 10}.{tenths % 10}%"

    @F.arrow_udf("string")
    def format_percent_udf(parts_batch: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.array(
            map(format_percent, parts_batch.to_pylist(), counts.to_pylist()),
            pa.string(),
        )

    return format_percent_udf(partial_sums, count)


def failed_checks(checks: dict[str, str]) -> Column:
    """Return the comma-separated names of the SQL conditions that are false or null, or '' if all pass."""
    failure_exprs = ", ".join(
        f"IF({condition}, NULL, '{name}')" for name, condition in checks.items()
    )
    return F.expr(f"concat_ws(',', {failure_exprs})")
