"""Helpers for comparing a job's output with the reference DuckDB query stored alongside its code."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from claimdesk.statements import load_statement


def run_duckdb_query(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_named_statement(name: str, data_dir: str | Path) -> pa.Table:
    """Load one of the library's SQL statements by name and run it in DuckDB."""
    return run_duckdb_query(load_statement(name), data_dir)


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples. Timestamps stay timezone-aware, so the system time zone has no effect."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def to_records(df: DataFrame) -> list[dict]:
    """Return the rows as dictionaries, preserving row order."""
    return df.toArrow().to_pylist()


def sort_rows(rows) -> list[tuple]:
    """Sort tuples that may contain nulls and NaN. Floats come last in the sort key, as they may differ slightly."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]
        float_key = [
            (math.isnan(v), 0.0 if math.isnan(v) else v)
            for v in row
            if isinstance(v, float)
        ]
        return exact_key, float_key

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a tolerance of 1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "instant" if getattr(f.type, "tz", None) else str(f.type))
        for f in table.schema
    ]


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
