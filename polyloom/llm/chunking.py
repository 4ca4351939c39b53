"""Content-defined chunking, which splits a passage into the same chunks regardless of its offset in a text.

A rolling gear hash (Xia et al., 2016) is computed over the bytes, and a chunk ends where the hash is below a threshold.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np

from polyloom.llm.arrays import sizes_to_bounds, mix64

# Window size of the rolling hash. Only a text's last chunk can be shorter than this.
WINDOW_BYTES = 32

_GEAR_TABLE = (mix64(np.arange(1, 257, dtype=np.uint64)) >> 32).astype(np.uint32)


class Chunk(NamedTuple):
    """The byte range `start:end` of a text. The digest is cryptographic, so equal digests imply equal content."""

    start: int
    end: int
    digest: bytes


def split_into_chunks(texts: list[bytes], mean_bytes: int) -> list[list[Chunk]]:
    """Split each UTF-8 text into chunks. Boundaries never split a character, but may split a word."""
    byte_values = np.frombuffer(b"".join(texts), np.uint8)
    text_bounds = sizes_to_bounds(np.fromiter(map(len, texts), np.int64, len(texts)))
    cut_points = 1 + np.flatnonzero(
        _rolling_hashes(byte_values)[:-1] < (1 << 32) // mean_bytes
    )
    text_indices = np.searchsorted(text_bounds, cut_points, side="right") - 1
    cut_points = cut_points[
        (cut_points - text_bounds[text_indices] >= WINDOW_BYTES)
        & (byte_values[cut_points] & 0xC0 != 0x80)
    ]
    # Enforce a minimum chunk size, since periodic text could otherwise be split every few bytes.
    cut_points = cut_points[np.diff(cut_points, prepend=0) >= WINDOW_BYTES]

    chunks = []
    cuts_per_text = np.split(cut_points, np.searchsorted(cut_points, text_bounds[1:]))
    for text, text_offset, text_cuts in zip(
        texts, text_bounds, cuts_per_text, strict=False
    ):
        chunk_bounds = (
            [0, *(text_cuts - text_offset).tolist(), len(text)] if text else []
        )
        spans = zip(chunk_bounds, chunk_bounds[1:], strict=False)
        chunks.append(
            [
                Chunk(start, end, hashlib.sha256(text[start:end]).digest()[:20])
                for start, end in spans
            ]
        )
    return chunks


def _rolling_hashes(byte_values: np.ndarray) -> np.ndarray:
    """Compute the gear hash of the last `WINDOW_BYTES` bytes at each position. Each pass doubles the window size."""
    hashes, window_size = _GEAR_TABLE[byte_values], 1
    while window_size < WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes
