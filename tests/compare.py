"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from tallyworks.sources.tables import INPUT_SCHEMAS, get_input_path
from tallyworks.statements import load_statement


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def run_statement(
    name: str, data_dir: str, **views: str
) -> tuple[list[str], list[tuple]]:
    """Run a named SQL statement in DuckDB and return its columns and rows.

    `views` overrides input tables with custom queries.
    """
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            query = views.get(table, f"FROM '{get_input_path(data_dir, table)}'")
            connection.execute(f"CREATE VIEW {table} AS {query}")
        result = connection.execute(load_statement(name))
        return [column[0] for column in result.description], result.fetchall()


def fetch_statement_records(name: str, data_dir: str, **views: str) -> list[dict]:
    """Run a named SQL statement and return its rows as dicts keyed by column name."""
    columns, rows = run_statement(name, data_dir, **views)
    return [dict(zip(columns, row, strict=True)) for row in rows]


def _sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `df` contains exactly the expected rows, including duplicates, in any order."""
    actual_rows = sorted(
        (tuple(row.values()) for row in collect_records(df)), key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_statement(
    df: DataFrame,
    name: str,
    data_dir: str,
    extra_columns: Sequence[str] = (),
    **views: str,
) -> None:
    """Assert that `df` matches the SQL statement's columns and rows, excluding `extra_columns`."""
    columns, rows = run_statement(name, data_dir, **views)
    assert set(extra_columns) <= set(df.columns)
    assert df.drop(*extra_columns).columns == columns, f"{df.columns} != {columns}"
    assert_rows_equal(df.drop(*extra_columns), rows)
