"""Helpers for building and combining column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false, so that its negation matches nulls."""
    return F.coalesce(condition, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def evaluate_once(column: Column) -> Column:
    """Wrap an expensive `withColumn` expression so that it is evaluated once per row.

    The optimizer otherwise inlines the expression into every filter that references it. It does not inline through
    a generator, so the value is wrapped in a single-element `explode`.
    """
    return F.explode(F.array(column))
