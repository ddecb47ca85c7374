"""Helpers for comparing DataFrame results, ignoring row order."""

import math
from pathlib import Path

import duckdb


def create_duckdb_views(folder):
    """Return an in-memory DuckDB connection with one view per Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def _sort_key(row):
    exact_key = [
        repr(value) for value in row if not isinstance(value, float | list | None)
    ]
    approx_key = [
        f"{v + 0:.6g}" if isinstance(v, float) else str(v is None) for v in row
    ]
    return exact_key, approx_key


def _values_match(left, right):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def _to_python_value(value):
    return value.tolist() if hasattr(value, "tolist") else value


def assert_rows(df, expected):
    """Assert that ``df`` contains exactly the expected rows, within floating-point tolerance."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(
        (tuple(map(_to_python_value, row)) for row in expected), key=_sort_key
    )
    assert len(actual) == len(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _values_match(left, right)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"


def assert_matches_sql(df, connection, statement):
    """Assert that ``df`` has the same columns and rows as the result of the SQL statement."""
    relation = connection.sql(statement)
    assert df.columns == list(relation.columns)
    assert_rows(df, relation.fetchall())
