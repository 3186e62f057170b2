"""Helpers for comparing Spark results with DuckDB results or with each other."""

import math
from datetime import UTC, datetime

import duckdb
import numpy as np

from vectormill.queries.inputs import SCHEMAS


def run_sql(query, data_dir):
    """Run a DuckDB query on the tables in `data_dir` and return column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        table = connection.sql(query).to_arrow_table()
    return table.column_names, _to_sorted_tuples(table)


def collect_sorted_rows(df):
    """Collect all rows as sorted tuples, with timestamps in UTC."""
    return _to_sorted_tuples(df.toArrow())


def assert_same_rows(actual, expected):
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def assert_matches_sql(df, query, data_dir):
    columns, expected = run_sql(query, data_dir)
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected)


def sql_arrays(query, data_dir):
    """Return each column of a query result as an array, ordered by the first column."""
    _, rows = run_sql(query, data_dir)
    return [np.array(column) for column in zip(*sorted(rows))]


def collect_arrays(df, *columns):
    """Collect each selected column as an array, ordered by the first selected column."""
    return [np.array(column) for column in zip(*sorted(df.select(*columns).collect()))]


def _to_sorted_tuples(table):
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns), key=_sort_key)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row):
    """Sort by exact values first, so that floating-point noise cannot misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, repr(row)


def _is_close(actual, expected):
    if isinstance(expected, list | tuple) and isinstance(actual, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(expected, float) and isinstance(actual, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
