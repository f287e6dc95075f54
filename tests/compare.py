"""Helpers for comparing job results with expected rows."""

import math
from datetime import datetime

import pyarrow as pa


def close(actual, expected, tolerance=1e-8):
    """Check equality within a floating-point tolerance. None matches only None, and NaN only NaN."""
    if isinstance(actual, list | tuple) and expected is not None:
        return len(actual) == len(expected) and all(
            close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 10
        )
    return actual == expected


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows_equal(table: pa.Table, expected) -> None:
    """Assert that the table's rows match the expected tuples, ignoring row order."""
    excluded_from_key = [
        pa.types.is_floating(dtype) or pa.types.is_nested(dtype)
        for dtype in table.schema.types
    ]

    def sort_key(row):
        values = (
            value for value, excluded in zip(row, excluded_from_key) if not excluded
        )
        return [
            (v is None, v.timestamp() if isinstance(v, datetime) else v) for v in values
        ]

    actual, expected = sorted(to_tuples(table), key=sort_key), sorted(
        expected, key=sort_key
    )
    mismatches = [(a, e) for a, e in zip(actual, expected) if not close(a, e)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; got {mismatches[0][0]}, expected {mismatches[0][1]}"
    assert len(actual) == len(expected)


def count_scanned_rows(collected_df) -> int:
    """Return the number of rows read by the first scan. Requires an already collected, non-adaptive plan."""
    scan = collected_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
