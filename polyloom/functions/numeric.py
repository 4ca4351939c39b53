"""Numeric helpers for exact monetary arithmetic and safe handling of null, NaN and infinite values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from polyloom.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(38,2)"


def is_finite(value: ColumnOrName) -> Column:
    """Return true if the value is neither NaN nor infinite.

    Spark sorts NaN above infinity, so two comparisons suffice, and both support predicate pushdown.
    """
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full range of a long."""
    dividend = as_column(dividend)
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_money(value: ColumnOrName) -> Column:
    """Return the exact sum to two decimal places, or null if there are no non-null values."""
    return F.sum(value).cast(MONEY_TYPE)


def sum_money_or_zero(value: ColumnOrName) -> Column:
    """Return the exact sum to two decimal places, or 0 if there are no non-null values."""
    return sum_or_zero(value).cast(MONEY_TYPE)


def mean_money(value: ColumnOrName) -> Column:
    """Return the mean of a decimal column as a double. Spark's decimal `avg` adds only four digits of scale."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows that satisfy a condition, or null if there are no rows."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def in_sample(key: ColumnOrName, fraction: float, seed: int = 0) -> Column:
    """Return true for a deterministic, hash-based `fraction` of keys, regardless of row order and partitioning."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    num_buckets = 1 << 32
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(num_buckets)) < round(
        fraction * num_buckets
    )
