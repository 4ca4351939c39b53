"""Helpers for order-independent row comparison with floating-point tolerance."""

import math
from datetime import UTC, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame


def utc(iso_string):
    """Parse an ISO 8601 string as a timezone-aware UTC datetime."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def collect_sorted_rows(result):
    """Return the sorted rows of a DataFrame, Arrow table or list as tuples. Structs are also converted to tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    records = result.to_pylist() if isinstance(result, pa.Table) else result
    return sorted((_plain(record) for record in records), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows in any order, reporting the first mismatch."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for index, (got, wanted) in enumerate(zip(actual, expected, strict=False)):
        assert _is_close(
            got, wanted
        ), f"row {index} of {len(actual)} against {len(expected)}:\n{got}\n{wanted}"
    assert len(actual) == len(
        expected
    ), f"unmatched rows: {(actual[len(expected) :] or expected[len(actual) :])[:3]}"


def _plain(value):
    if isinstance(value, dict | tuple):
        return tuple(map(_plain, value.values() if isinstance(value, dict) else value))
    if isinstance(value, list):
        return list(map(_plain, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row):
    def format_value(value):
        if isinstance(value, list | tuple):
            return str([format_value(item) for item in value])
        return (
            f"{value + 0:.6f}"
            if isinstance(value, int | float | Decimal)
            else repr(value)
        )

    is_float_or_null = [isinstance(value, float | None) for value in row]
    return [
        format_value(value)
        for _, value in sorted(
            zip(is_float_or_null, row, strict=True), key=lambda pair: pair[0]
        )
    ]


def _is_close(got, wanted):
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
