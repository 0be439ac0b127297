"""Helpers for comparing results regardless of row order."""

import math

import duckdb

from tidemart.sources.inputs import INPUT_SCHEMAS


def sort_rows(rows):
    """Return the rows as sorted tuples, nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def values(df, *columns):
    """Collect SQL expressions as sorted tuples, or as sorted scalars for a single expression."""
    rows = sort_rows(df.selectExpr(*columns or "*").collect())
    return [value for (value,) in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, allowing for floating-point rounding error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _values_match(a, b):
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15)
    return a == b


def run_sql(data_dir, sql):
    """Run a DuckDB query on the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)
