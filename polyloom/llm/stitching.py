"""Assemble the token ids of a text from independently encoded chunks.

The ids at either end of a chunk may be wrong, because the tokenizer had no context beyond the chunk boundary. Only the
chunk's core (the chunk without its margins) is reused, and the gaps between cores are re-encoded. A boundary is valid
when the margin, encoded alone, reproduces the chunk's ids there, and the gap and the margin have the same id next to
the core. Every adjacent pair of ids has then occurred in a valid encoding, which for byte-pair encoding makes the whole
sequence valid. Margins that fail this check are doubled until they pass or the core is empty.

Margins end on word boundaries, across which common normalizers and pre-tokenizers keep no state.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa

from polyloom.llm.arrays import sizes_to_bounds
from polyloom.llm.tokenizing import Encoder, word_bounds

ID_BYTES = 4


@dataclass
class EncodedChunk:
    """Packed token ids for bytes `start:end` of a text, and the number of words to re-encode at either end."""

    start: int
    end: int
    ids: bytes
    margin_words: int = 2


def encode_packed(encoder: Encoder, texts: list[bytes]) -> list[bytes]:
    """Encode each text independently and pack its token ids as little-endian unsigned 32-bit integers."""
    ids, bounds = encoder.encode(pa.array(texts, pa.large_binary()))
    packed = ids.tobytes()
    return [packed[start:end] for start, end in pairwise((bounds * ID_BYTES).tolist())]


def merge_encoded_chunks(
    encoder: Encoder, texts: list[bytes], text_chunks: list[list[EncodedChunk]]
) -> list[bytes]:
    """Return each text's packed token ids, reusing its encoded chunks, which must be in order but may leave gaps."""
    text_bounds = sizes_to_bounds(np.fromiter(map(len, texts), np.int64, len(texts)))
    word_offsets = word_bounds(b"".join(texts), text_bounds)
    spans = pairwise(np.searchsorted(word_offsets, text_bounds).tolist())
    states = [
        _PendingText(text, chunks, word_offsets[first : last + 1] - word_offsets[first])
        for text, chunks, (first, last) in zip(texts, text_chunks, spans, strict=True)
    ]
    while pending := [state for state in states if state.ids is None]:
        requests = [state.stretches() for state in pending]
        encoded = iter(
            encode_packed(
                encoder, [segment for request in requests for segment in request]
            )
        )
        for state, request in zip(pending, requests, strict=True):
            state.join(islice(encoded, len(request)))
    return [state.ids for state in states]


@dataclass
class _PendingText:
    """Merge state for one text. `edges` holds its word boundaries; `ids` is set once all chunk boundaries are valid."""

    text: bytes
    chunks: list[EncodedChunk]
    edges: np.ndarray
    ids: bytes | None = None

    def stretches(self) -> list[bytes]:
        """Return the segments to encode: the leading gap, then each chunk's two margins and the following gap.

        Chunks with an empty core are dropped.
        """
        segments, usable_chunks, prev_end = [], [], 0
        for chunk in self.chunks:
            start, end = self._core(chunk)
            if start < end:
                segments += [
                    self.text[prev_end:start],
                    self.text[chunk.start : start],
                    self.text[end : chunk.end],
                ]
                usable_chunks.append(chunk)
                prev_end = end
        self.chunks = usable_chunks
        return [*segments, self.text[prev_end:]]

    def join(self, encoded: Iterator[bytes]) -> None:
        """Consume the encoded `stretches`. Set `ids` if all boundaries are valid, or widen the mismatched margins."""
        parts, all_valid = [next(encoded)], True
        for chunk in self.chunks:
            before = parts[-1]
            head = next(encoded)
            tail = next(encoded)
            after = next(encoded)
            at_start = chunk.start == 0
            at_end = chunk.end == len(self.text)
            core = chunk.ids[len(head) : max(len(chunk.ids) - len(tail), 0)]
            head_valid = at_start or (
                core
                and chunk.ids.startswith(head)
                and before[-ID_BYTES:] == head[-ID_BYTES:]
            )
            tail_valid = at_end or (
                core
                and chunk.ids.endswith(tail)
                and after[:ID_BYTES] == tail[:ID_BYTES]
            )
            if not (head_valid and tail_valid):
                chunk.margin_words *= 2
                all_valid = False
            parts += [core, after]
        if all_valid:
            self.ids = b"".join(parts)

    def _core(self, chunk: EncodedChunk) -> tuple[int, int]:
        """Return the chunk's byte range without its margins. No margin is needed at the start or end of the text."""
        first = (
            min(
                self.edges.searchsorted(chunk.start, side="right") + chunk.margin_words,
                len(self.edges),
            )
            - 1
        )
        last = max(self.edges.searchsorted(chunk.end) - chunk.margin_words, 0)
        return (
            int(self.edges[first]) if chunk.start > 0 else 0,
            int(self.edges[last]) if chunk.end < len(self.text) else chunk.end,
        )
