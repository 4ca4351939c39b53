"""Shingle sets and their SuperMinHash signatures (Ertl, 2017).

Standard MinHash generates an independent value for each element and slot. SuperMinHash generates a permutation of
the slots per element and uses `j + random fraction` as the candidate value for its `j`th slot. An element that is the
minimum in one slot is thus less likely to be the minimum in another, which reduces the variance. Once all slots of a
set are filled, no later candidate can be smaller, so the computation stops early.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import xxhash

from polyloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    mix64,
    bounds_to_row_indices,
    run_bounds,
)
from polyloom.llm.words import LOWER_CASE, WordBatch, gram_hashes

_FRACTION_BITS = 52
_EMPTY_SLOT = np.uint64(2**64 - 1)


def shingle_sets(
    texts: pa.Array, size: int, exact: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct `size`-word shingles, and the per-text bounds.

    ASCII letters are lowercased. A text with fewer than `size` words yields one shingle, or none if it has no words.
    With `exact`, shingles get collision-free IDs instead of hashes. These IDs are only comparable within one call.
    """
    words = WordBatch(texts, LOWER_CASE)
    word_ids, distinct = words.numbered()
    codes = (
        range(1, len(distinct) + 1)
        if exact
        else map(xxhash.xxh3_64_intdigest, distinct.to_numpy(False))
    )
    pad_counts = np.where(words.counts > 0, np.maximum(size - words.counts, 0), 0)
    padded = np.insert(
        np.fromiter(codes, np.uint64)[word_ids],
        np.repeat(words.bounds[1:], pad_counts),
        0,
    )
    ngrams = (_ngram_ids if exact else gram_hashes)(padded, size)
    offsets = sizes_to_bounds(words.counts + pad_counts).tolist()
    sets = [
        np.sort(ngrams[start : max(end - size + 1, start)])
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    shingles = np.concatenate(sets)
    bounds = sizes_to_bounds(np.fromiter(map(len, sets), np.int64, len(sets)))
    distinct = run_bounds(shingles, bounds_to_row_indices(bounds))[:-1]
    return shingles[distinct], np.searchsorted(distinct, bounds)


def super_min_hash(shingles: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Compute a SuperMinHash signature of `length` values for each set, one row per set.

    The probability that two signatures match at a given position equals the Jaccard similarity of their sets.

    Each element iterates over a prime number of slots with its own start and stride. The ranks of any two slots are
    then distributed as under a uniform permutation, which is all that the variance depends on, so no per-element
    permutation table is needed. The slots are returned shuffled to avoid correlation between adjacent positions.
    """
    num_slots = next(
        n for n in count(max(length, 2)) if all(n % divisor for divisor in range(2, n))
    )
    if num_slots >= 1 << 64 - _FRACTION_BITS:
        raise ValueError(f"a signature of {length} values is too long")
    signatures = np.full((len(bounds) - 1, num_slots), _EMPTY_SLOT)
    flat_signatures = signatures.reshape(-1)
    set_ids = bounds_to_row_indices(bounds)
    seeds = mix64(shingles)
    positions = ((seeds >> 32) * np.uint64(num_slots) >> 32).view(np.int64)
    strides = 1 + ((seeds & 0xFFFFFFFF) * np.uint64(num_slots - 1) >> 32).view(np.int64)
    has_empty_slots = np.diff(bounds) > 0
    for rank in range(num_slots):
        if not len(seeds):
            break
        seeds = mix64(seeds + GOLDEN_RATIO_64)
        np.minimum.at(
            flat_signatures,
            set_ids * num_slots + positions,
            seeds >> 64 - _FRACTION_BITS | np.uint64(rank << _FRACTION_BITS),
        )
        has_empty_slots[has_empty_slots] = (
            signatures[has_empty_slots] == _EMPTY_SLOT
        ).any(axis=1)
        active = has_empty_slots[set_ids]
        set_ids = set_ids[active]
        seeds = seeds[active]
        positions = positions[active]
        strides = strides[active]
        positions += strides
        positions -= num_slots * (positions >= num_slots)
    return signatures[
        :, np.argsort(mix64(np.arange(num_slots, dtype=np.uint64)))[:length]
    ]


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into equally sized LSH bands and return one hash per band."""
    keys = np.broadcast_to(
        np.arange(num_bands, dtype=np.uint64), (len(signatures), num_bands)
    )
    for values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys * GOLDEN_RATIO_64 + values)
    return keys


def _ngram_ids(numbers: np.ndarray, size: int) -> np.ndarray:
    """Compute n-gram IDs, as a collision-free alternative to `gram_hashes`.

    Pairs of IDs are repeatedly packed into one integer. IDs are dictionary-encoded again when they exceed 32 bits.
    """
    current_size = 1
    while current_size < size:
        if numbers.max(initial=0) >> 32:
            numbers = (
                pa.array(numbers)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.uint64)
            )
        step = min(current_size, size - current_size)
        numbers = numbers[:-step] * (numbers.max(initial=0) + 1) + numbers[step:]
        current_size += step
    return numbers
