"""Predicates and updates for array, set and map columns. Inserts treat a null collection as empty."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from polyloom.functions.columns import (
    ColumnOrName,
    all_of,
    any_of,
    as_column,
    null_as_false,
)


def contains(array: ColumnOrName, value: Any) -> Column:
    """Return true if the array contains the value, otherwise false (never null)."""
    return null_as_false(F.array_contains(array, value))


def contains_any(array: ColumnOrName, values: Iterable[Any]) -> Column:
    """Return true if the array contains at least one of the values."""
    return any_of(contains(array, value) for value in values)


def contains_all(array: ColumnOrName, values: Iterable[Any]) -> Column:
    """Return true if the array contains all of the values."""
    return all_of(contains(array, value) for value in values)


def any_element(array: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Return true if at least one element satisfies the entire predicate."""
    return null_as_false(F.exists(array, predicate))


def has_size(array: ColumnOrName, size: int) -> Column:
    """Return true if the array has exactly `size` elements; false for a null array."""
    return null_as_false(F.array_size(array) == size)


def append(array: ColumnOrName, value: Any) -> Column:
    """Append a value to the array."""
    return F.coalesce(F.array_append(array, F.lit(value)), F.array(F.lit(value)))


def prepend(array: ColumnOrName, value: Any) -> Column:
    """Prepend a value to the array."""
    return F.coalesce(F.array_prepend(array, F.lit(value)), F.array(F.lit(value)))


def add_to_set(array: ColumnOrName, value: Any) -> Column:
    """Append a value unless it is already present, preserving order and existing duplicates."""
    return F.when(contains(array, value), as_column(array)).otherwise(
        append(array, value)
    )


def remove_all(array: ColumnOrName, value: Any) -> Column:
    """Remove every element equal to the value. A null array stays null."""
    return F.filter(array, lambda element: ~element.eqNullSafe(value))


def map_remove(entries: ColumnOrName, key: Any) -> Column:
    """Remove a key. A null map stays null."""
    return F.map_filter(entries, lambda entry_key, _: entry_key != key)


def map_put(entries: ColumnOrName, key: Any, value: Any) -> Column:
    """Set a key, overwriting any existing value."""
    new_entry = F.create_map(F.lit(key), F.lit(value))
    return F.coalesce(F.map_concat(map_remove(entries, key), new_entry), new_entry)


def sorted_entries(entries: ColumnOrName) -> Column:
    """Convert a map to an array of (key, value) structs sorted by key, for comparisons, grouping and joins."""
    return F.sort_array(F.map_entries(entries))
