"""Numerical routines for the vector index: clustering into cells and top-k search within a tile."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_SCORES_PER_BATCH = 1 << 22
_KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class CellLayout:
    """Cell layout for one vector dimension. Rows are laid out contiguously from `first_row` and split into shards."""

    centroids: np.ndarray
    sizes: np.ndarray
    first_row: int

    def by_closeness(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the non-empty cells for each unit vector, nearest first."""
        non_empty = np.flatnonzero(self.sizes)
        for batch in batch_slices(len(vectors), len(non_empty)):
            yield from non_empty[
                np.argsort(-(vectors[batch] @ self.centroids[non_empty].T), axis=1)
            ]

    def visits(
        self, vectors: np.ndarray, probes: int, min_rows: int, shard_rows: int
    ) -> Iterator[list[dict]]:
        """Yield each unit vector's nearest `probes` cells, grouped by shard, adding more to reach `min_rows` rows."""
        row_ends = self.first_row + np.cumsum(self.sizes)
        shard_starts = (row_ends - self.sizes) // shard_rows
        shard_ends = -(-row_ends // shard_rows)
        for ranked_cells in self.by_closeness(vectors):
            min_cells = 1 + np.searchsorted(
                np.cumsum(self.sizes[ranked_cells[:min_rows]]), min_rows
            )
            cells = ranked_cells[: max(probes, min_cells)]
            starts, ends = shard_starts[cells], shard_ends[cells]
            shards = {
                shard
                for span in set(zip(starts.tolist(), ends.tolist(), strict=True))
                for shard in range(*span)
            }
            yield [
                {"shard": shard, "cells": cells[(starts <= shard) & (shard < ends)]}
                for shard in shards
            ]


def batch_slices(n_rows: int, n_cols: int) -> Iterator[slice]:
    """Return row slices that bound the size of each batch's score matrix."""
    batch_size = max(_MAX_SCORES_PER_BATCH // max(n_cols, 1), 1)
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))


def normalize_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group valid vectors by dimension, yielding each group's indices and a matrix of its L2-normalized rows."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            pc.list_flatten(vectors.take(indices))
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def closest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each unit vector."""
    batches = batch_slices(len(vectors), len(centroids))
    return np.concatenate(
        [(vectors[batch] @ centroids.T).argmax(axis=1) for batch in batches]
    )


def fit_centroids(vectors: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit centroids using spherical k-means (Dhillon and Modha, 2001) with a fixed seed."""
    centroids = vectors[
        np.random.default_rng(0).choice(len(vectors), n_centroids, replace=False)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, closest_centroids(vectors, centroids), vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def top_k_in_tile(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return the `k` most similar entries for each `query` within its `cells`. All vectors must share one dimension."""
    scores = np.full((len(queries), k), -np.inf)
    indices = np.zeros((len(queries), k), np.int64)
    entries = entries.sort_by([("cell", "ascending"), ("id", "ascending")])
    if len(queries) and len(entries):
        [(_, query_matrix)], [(_, entry_matrix)] = normalize_by_dimension(
            queries["vector"]
        ), normalize_by_dimension(entries["vector"])
        probed_cells = pc.list_flatten(queries["cells"]).to_numpy()
        order = np.argsort(probed_cells, kind="stable")
        probed_cells = probed_cells[order]
        query_indices = pc.list_parent_indices(queries["cells"]).to_numpy()[order]
        for cell, offset, size in zip(
            *np.unique(entries["cell"], return_index=True, return_counts=True),
            strict=True,
        ):
            cell_entries = np.arange(offset, offset + size)
            cell_queries = query_indices[
                slice(*np.searchsorted(probed_cells, [cell, cell + 1]))
            ]
            for batch in map(
                cell_queries.__getitem__, batch_slices(len(cell_queries), size)
            ):
                candidate_scores = np.hstack(
                    [scores[batch], query_matrix[batch] @ entry_matrix[cell_entries].T]
                )
                candidate_indices = np.hstack(
                    [indices[batch], np.broadcast_to(cell_entries, (len(batch), size))]
                )
                top_k = np.argpartition(candidate_scores, -k, axis=1)[:, -k:]
                scores[batch], indices[batch] = (
                    np.take_along_axis(arr, top_k, axis=1)
                    for arr in (candidate_scores, candidate_indices)
                )
    rows, cols = np.nonzero(np.isfinite(scores))
    matches = (
        entries.select(["id", "cell"])
        .take(indices[rows, cols])
        .rename_columns(["neighbour_id", "cell"])
    )
    return matches.append_column("query", queries["query"].take(rows)).append_column(
        "score", [scores[rows, cols]]
    )
