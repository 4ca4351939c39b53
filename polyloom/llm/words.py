"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import xxhash

from polyloom.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    sizes_to_bounds,
    mix64,
    concat_ranges,
)


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    uppercase = string.ascii_uppercase if fold_case else ""
    return bytes.maketrans(
        (separators + uppercase).encode(),
        (" " * len(separators) + uppercase.lower()).encode(),
    )


# Normalization modes: which characters separate words, and whether ASCII letters are lowercased.
VERBATIM = _build_translation_table(string.whitespace, fold_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, fold_case=True)
UNPUNCTUATED = _build_translation_table(
    string.whitespace + string.punctuation, fold_case=True
)

_BYTES_PER_LOAD = 8
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_BYTES_PER_LOAD + 1)], np.uint64
)


class WordBatch:
    """The words of a batch of texts, indexed consecutively across the batch.

    `raw` holds the UTF-8 texts, each followed by a space, and `text_bounds` holds their byte offsets. Word `i` is
    `raw[starts[i]:ends[i]]`, and `bounds` holds the word offsets of each text.
    """

    def __init__(
        self, texts: pa.Array | list[bytes], translation_table: bytes = VERBATIM
    ):
        encoded = (
            texts
            if isinstance(texts, list)
            else texts.cast(pa.large_binary()).to_pylist()
        )
        self.raw = b" ".join([*encoded, b" " * _BYTES_PER_LOAD])
        self.text_bounds = sizes_to_bounds(
            np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        )
        self._spelt = self.raw.translate(translation_table)
        offsets = np.flatnonzero(
            np.diff(np.frombuffer(self._spelt, np.uint8) != ord(" "), prepend=False)
        )
        self.starts = offsets[0::2].copy()
        self.ends = offsets[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_bytes` bytes."""
        sizes = self.ends - self.starts
        if prefix_bytes:
            sizes = np.minimum(sizes, prefix_bytes)
        chunks = np.ndarray(
            len(self._spelt) - _BYTES_PER_LOAD + 1, "<u8", self._spelt, strides=1
        )
        hashes = mix64(
            (chunks[self.starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
            + sizes.view(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(sizes > _BYTES_PER_LOAD)
        for offset in range(_BYTES_PER_LOAD, _LONG_WORD_BYTES, _BYTES_PER_LOAD):
            remaining_bytes = sizes[pending] - offset
            chunk = chunks[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > _BYTES_PER_LOAD]
        for word_index, start in zip(pending, self.starts[pending], strict=True):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self._spelt[start : start + sizes[word_index]]
            )
        return hashes

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning indices and distinct words. Unlike hashes, indices cannot collide."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self._spelt))
        words_and_separators = binary_array(
            np.frombuffer(self._spelt, np.uint8), offsets
        )
        words = words_and_separators.take(
            np.arange(0, len(words_and_separators), 2)
        ).dictionary_encode()
        return words.indices.to_numpy(), words.dictionary

    def listed(self, start: int, end: int) -> list[bytes]:
        """Return the normalized words in the index range [start, end)."""
        return (
            self._spelt[self.starts[start] : self.ends[end - 1]].split()
            if start < end
            else []
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every n-gram of `size` words within a text, and the per-text n-gram offsets."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), sizes_to_bounds(counts)

    def passages(
        self, start_indices: np.ndarray, sizes: np.ndarray | int
    ) -> list[bytes]:
        """Return the raw bytes of each span of words, including the separators between them."""
        spans = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + sizes - 1].tolist(),
            strict=True,
        )
        return [self.raw[start:end] for start, end in spans]

    def count_bytes(self, target_bytes: bytes) -> np.ndarray:
        """Count the bytes of each text that are in `target_bytes`."""
        mask = self.raw.translate(bytes(byte in target_bytes for byte in range(256)))
        positions = np.flatnonzero(np.frombuffer(mask, bool))
        return np.searchsorted(positions, self.text_bounds[1:] - 1) - np.searchsorted(
            positions, self.text_bounds[:-1]
        )


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of `size` values. Each iteration doubles the window width, up to `size`."""
    width = 1
    while width < size:
        step = min(width, size - width)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        width += step
    return hashes
