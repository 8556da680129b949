"""Helpers for comparing job results with expected rows and reference SQL queries."""

import math
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb

from payment_insights.sql_definitions import load_sql_definition

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def run_reference_sql(query_name, data_dir):
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.sql(load_sql_definition(query_name))


def fetch_sql_records(query_name, data_dir):
    result = run_reference_sql(query_name, data_dir)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_values(df, *columns):
    """Collect columns in row order, converting decimals, dates and timestamps to strings.

    Return a list of tuples, or a list of scalars if only one column is selected.
    """
    rows = [
        tuple(
            str(value) if isinstance(value, Decimal | date) else value for value in row
        )
        for row in df.select(*columns).collect()
    ]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def _sort_key(row):
    return [
        (value is None, 0 if isinstance(value, float | None) else value)
        for value in row
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a small tolerance for floats only."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(query_name, data_dir, dtypes, rows):
    expected = run_reference_sql(query_name, data_dir)
    expected_types = [
        _SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(rows, expected.fetchall())
