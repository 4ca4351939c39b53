"""Pack documents into training sequences with little padding, splitting only those longer than a sequence.

Best-fit packing (Ding et al., 2024) is sequential, so it runs on groups of bounded size. Each group finalises its
nearly full bins and passes underfull bins to the next level of a merge tree, where they are repacked as items.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyloom.llm.arrays import binary_array, sizes_to_bounds, bounds_to_row_indices
from polyloom.llm.corpus import (
    text_slices,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
)
from polyloom.llm.tokenizing import Encoder, Vocabulary
from polyloom.plans.ordered import number_rows
from polyloom.plans.workspace import materialize_with_metrics

_PLACEMENT_SCHEMA = "item long, bin long, offset long, open_fill long"


def tokenize_and_split(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece`, its `start` offset in the document, `length`, and `token_ids` as little-endian unsigned
    32-bit integers. A null or empty text produces only `end_id`. Each row is treated as a document, even if its id is
    null or duplicated. Other columns are neither read nor returned. Empty input produces empty output.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                token_ids, bounds = encoder.encode(batch["text"][row_slice], end_id)
                piece_bounds = sizes_to_bounds(-(-np.diff(bounds) // capacity))
                row_indices = bounds_to_row_indices(piece_bounds)
                piece_indices = np.arange(len(row_indices)) - piece_bounds[row_indices]
                split_offsets = np.append(
                    bounds[row_indices] + piece_indices * capacity, len(token_ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(row_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": np.diff(split_offsets),
                        "token_ids": binary_array(token_ids, split_offsets),
                    }
                )

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    fill_threshold: float = 0.99,
    group_items: int = 65_536,
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` in that sequence. `length` must be between 1 and `capacity`.

    Pieces in a sequence are contiguous from offset 0. Each task packs about `group_items` items at a time. Rows of
    equal length are placed in stored order, and duplicate rows are placed separately. Empty input produces empty
    output. Input columns are preserved unless an output column has the same name.
    """
    if group_items < 4:
        raise ValueError("group_items must be at least 4")
    item_col = temp_column_name(pieces)
    is_valid_length = F.col("length").between(1, capacity)
    indexed, metrics = materialize_with_metrics(
        pieces.withColumn(item_col, F.monotonically_increasing_id()),
        rows=F.count("*"),
        fitting=F.count_if(is_valid_length),
    )
    if metrics["fitting"] != metrics["rows"]:
        raise ValueError(
            f"{metrics['rows'] - metrics['fitting']} pieces do not have a length from 1 to {capacity}"
        )

    items = indexed.select(F.col(item_col).alias("item"), F.col("length").cast("long"))
    n_items = metrics["rows"]
    levels = []
    while True:
        n_groups = max(math.ceil(n_items / group_items), 1)
        pack = partial(_pack_group, capacity=capacity, full=capacity * fill_threshold)
        grouped = items.withColumn(
            "group", F.pmod(F.xxhash64("item"), F.lit(n_groups))
        ).groupBy("group")
        n_light_bins = F.count_if(2 * F.col("open_fill") <= capacity)
        packed, metrics = materialize_with_metrics(
            grouped.applyInArrow(lambda group: pack(group), _PLACEMENT_SCHEMA),
            light=n_light_bins,
        )
        levels.append(packed)
        if n_groups == 1 or not metrics["light"]:
            break
        items = _find_mergeable_bins(packed, metrics["light"])
        n_items = 2 * metrics["light"]

    placements = levels.pop().select(
        "item", F.col("bin").alias("sequence_id"), "offset"
    )
    for packed in reversed(levels):
        placements = packed.join(
            placements.toDF("bin", "outer_bin", "outer_offset"), "bin", "left"
        ).select(
            "item",
            F.coalesce("outer_bin", "bin").alias("sequence_id"),
            (F.col("offset") + F.coalesce("outer_offset", F.lit(0))).alias("offset"),
        )
    placement_col = temp_column_name(indexed)
    joined = indexed.join(
        placements.select("item", F.struct("sequence_id", "offset")).toDF(
            item_col, placement_col
        ),
        item_col,
    )
    return with_struct_fields(joined, F.col(placement_col)).drop(
        item_col, placement_col
    )


def best_fit(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int], list[int]]:
    """Assign each item, in order, to the fullest bin that fits it. Return item bins, item offsets and bin loads."""
    bins, offsets, loads = [], [], []
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    for length in lengths:
        position = bisect_left(free_sizes, length)
        if position < len(free_sizes):
            bin_index = bins_by_free_size[free_sizes[position]].pop()
            if not bins_by_free_size[free_sizes[position]]:
                del free_sizes[position]
        else:
            bin_index = len(loads)
            loads.append(0)
        bins.append(bin_index)
        offsets.append(loads[bin_index])
        loads[bin_index] += length
        if free_size := capacity - loads[bin_index]:
            if not bins_by_free_size[free_size]:
                insort(free_sizes, free_size)
            bins_by_free_size[free_size].append(bin_index)
    return bins, offsets, loads


def _find_mergeable_bins(packed: DataFrame, n_light_bins: int) -> DataFrame:
    """Return the underfull bins that could still reduce the sequence count, as items for the next level.

    Every merge needs a light bin (at most half full), and best fit leaves at most one per group. Anything that fits
    in a fuller bin also fits in an emptier one, so only the emptiest of the other bins are useful, and at most one
    per light bin.
    """
    underfull = packed.select("bin", "open_fill").dropna().toDF("item", "length")
    return (
        number_rows(underfull, [], ["length", "item"], "rank")
        .filter(F.col("rank") <= 2 * n_light_bins)
        .drop("rank")
    )


def _pack_group(group: pa.Table, capacity: int, full: float) -> pa.Table:
    """Pack one group using best-fit decreasing.

    Each bin takes the id of its first item, whose `open_fill` is set if the bin is underfull.
    """
    group = group.sort_by([("length", "descending"), ("item", "ascending")])
    items = group["item"].to_numpy()
    bins, offsets, loads = map(
        np.array, best_fit(group["length"].to_pylist(), capacity)
    )
    first_items = np.flatnonzero(offsets == 0)
    open_fills = pa.array(loads[bins], mask=(offsets > 0) | (loads[bins] >= full))
    return pa.table(
        {
            "item": items,
            "bin": items[first_items[bins]],
            "offset": offsets,
            "open_fill": open_fills,
        }
    )
