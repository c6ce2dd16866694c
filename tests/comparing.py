"""Helpers for comparing a DataFrame with a DuckDB query over the same files."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from typetrail.sources.exports import EXPORTED_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run an in-process DuckDB query against the exported tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in EXPORTED_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the SQL result.

    Doubles are compared with a tolerance because summation order can differ.
    """
    actual = _normalize_types(df.toArrow())
    expected = _normalize_types(run_sql(sql, data_dir))
    assert _columns(actual) == _columns(expected)
    actual_rows, expected_rows = (
        _to_comparable_rows(table, ordered) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_types(table: pa.Table) -> pa.Table:
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_comparable_rows(table: pa.Table, ordered: bool) -> list[tuple]:
    if not ordered:
        sort_fields = sorted(
            table.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    normalized_columns = (
        column.cast(pa.string()) if pa.types.is_temporal(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in normalized_columns)))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
