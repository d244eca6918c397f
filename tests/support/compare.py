"""Helpers for comparing results regardless of row order, with a tolerance for floating-point sums."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result):
    """Collect a DataFrame or Arrow table into a list of dicts with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def collect_column(df, column):
    return [row[column] for row in collect_rows(df.select(column))]


def _sort_key(row):
    exact = [
        (value is None, value)
        for value in row.values()
        if not isinstance(value, (float, list))
    ]
    approximate = [
        math.inf if math.isnan(value) else value
        for value in row.values()
        if isinstance(value, float)
    ]
    return [value is None for value in row.values()], exact, approximate


def _values_match(left, right, tolerance):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both results have the same columns in the same order, and the same rows in any order."""
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"
