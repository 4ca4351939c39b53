"""Hashing and ragged-array helpers for the numpy code inside tasks.

A ragged array is a flat array with `bounds`: its row `i` is `values[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """The bounds of rows with the given sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """For every value, the number of its row."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of all ranges from a start with a size, one range after the other."""
    bounds = sizes_to_bounds(sizes)
    numbers = np.repeat(starts - bounds[:-1], sizes)
    numbers += np.arange(bounds[-1])
    return numbers


def reduce_rows(
    values: np.ndarray, bounds: np.ndarray, operation: np.ufunc = np.add
) -> np.ndarray:
    """The sum, or another reduction, of every row. An empty row gives zero."""
    filled = bounds[:-1] < bounds[1:]
    reduced = operation.reduceat(values[: bounds[-1]], bounds[:-1][filled])
    result = np.zeros((len(filled), *values.shape[1:]), reduced.dtype)
    result[filled] = reduced
    return result


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the stretches in which none of the equally long `keys` changes."""
    edges = np.zeros(len(keys[0]) + 1, bool)
    edges[[0, -1]] = True
    for key in keys:
        edges[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(edges)


def count_per_row(
    values: np.ndarray, rows: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values of each row, their counts, and the bounds of both. Values must fit in 32 bits."""
    cells = np.sort(rows << 32 | values.astype(np.int64))
    runs = run_bounds(cells)
    cells = cells[runs[:-1]]
    return (
        cells & 0xFFFFFFFF,
        np.diff(runs),
        np.searchsorted(cells, np.arange(n_rows + 1) << 32),
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the union of half-open spans, in ascending order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > reach[:-1]
    return starts[gaps[:-1]], reach[gaps[1:]]


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A ragged array as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A ragged array as Arrow byte strings that share its memory."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def to_ragged(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of Arrow lists."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), sizes_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Equally long arrays as one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
