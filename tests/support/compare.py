"""Helpers for comparing results as multisets of rows."""

import math

from pyspark.sql import DataFrame


def collect_as_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(left) is type(right) and left == right


def assert_same_rows(df: DataFrame, expected, tolerance: float = 1e-9) -> None:
    """Assert that `df` contains exactly the expected rows (dicts or tuples), ignoring order but counting duplicates."""
    columns = df.columns
    expected_rows = [
        tuple(row[name] for name in columns) if isinstance(row, dict) else tuple(row)
        for row in expected
    ]
    actual_rows = [tuple(row) for row in df.collect()]
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        differences = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row)
            if not _values_match(*pair, tolerance)
        }
        assert (
            not differences
        ), f"(found, expected) differ in {differences!r:.1500} of row {actual_row!r:.300}"
    assert len(actual_rows) == len(expected_rows)
