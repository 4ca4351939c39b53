"""Decode bytes one encoding layer at a time, tracking each byte's offsets in the source document."""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import zstandard

from polyloom.llm.arrays import merge_spans

# URL percent-encoding, string literal escapes and HTML entities.
ESCAPE_SEQUENCE_PATTERN = (
    r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2}|\\u\{[0-9A-Fa-f]{1,6}\}"
    "|&#[xX][0-9A-Fa-f]{1,6};|&#[0-9]{1,7};|&(?:amp|quot|apos);"
)
# Full-width ASCII forms and invisible characters. The bytes pattern matches them in UTF-8, plus the Latin-1 soft hyphen.
OBFUSCATION_PATTERN = "[\uff01-\uff5e\u00ad\u200b-\u200d\u2060\ufeff]"
_OBFUSCATION_BYTES_PATTERN = (
    rb"\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]|\xc2\xad|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf"
    rb"|\xad(?<![\x80-\xff]\xad)"
)
# 18 base64 characters encode 13 bytes, one fewer than the shortest secret.
BASE64_START_PATTERN = "[A-Za-z0-9+/_-]{18}"

# Decompressed data is scanned in overlapping chunks to keep memory bounded regardless of its size.
PART_BYTES = 16 << 20
OVERLAP_BYTES = 1 << 20

_ESCAPE = re.compile(
    ESCAPE_SEQUENCE_PATTERN.encode() + b"|" + _OBFUSCATION_BYTES_PATTERN
)
_BASE64 = re.compile(
    rf"{BASE64_START_PATTERN}[A-Za-z0-9+/_-]*(?:(?<=[A-Za-z0-9+/]{{60}})\r?\n[A-Za-z0-9+/]+)*(=*)".encode()
)
_STANDARD_ALPHABET = bytes.maketrans(b"-_", b"+/")
_ENTITIES = {"&amp;": b"&", "&quot;": b'"', "&apos;": b"'"}
# A secret has spaces only around its equals sign, so this many words of context on each side always cover it.
_CONTEXT_WORDS = 2

# Magic bytes for gzip, zlib (four compression levels), bzip2, xz and Zstandard.
_DECOMPRESSORS = {
    (b"\x1f\x8b\x08", b"x\x01", b"x^", b"x\x9c", b"x\xda"): lambda: zlib.decompressobj(
        32 + zlib.MAX_WBITS
    ),
    (b"BZh",): lambda: bz2.BZ2Decompressor(),
    (b"\xfd7zXZ\x00",): lambda: lzma.LZMADecompressor(memlimit=1 << 27),
    (b"(\xb5/\xfd",): lambda: zstandard.ZstdDecompressor().decompressobj(),
}
_COMPRESSION_MAGIC = re.compile(
    b"|".join(
        re.escape(signature)
        for signatures in _DECOMPRESSORS
        for signature in signatures
    )
)
_DECOMPRESS_STEP_BYTES = 64


@dataclass(frozen=True)
class Layer:
    """Decoded bytes, where byte `i` maps to code points `starts[i]:ends[i]` of the source document.

    `path` lists the decodings applied so far. `is_cut` means the data is truncated at a decompression chunk boundary.
    `is_opaque` means it was decompressed from such truncated data, so the rest of the stream cannot be read.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    path: tuple[str, ...] = ()
    is_cut: bool = False
    is_opaque: bool = False

    @classmethod
    def of_document(cls, text: str) -> Layer:
        """Build the outermost layer from a document's text."""
        data = text.encode(errors="surrogatepass")
        ends = np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, dtype=np.int32)
        return cls(data, ends - 1, ends)

    def origin(self, start: int = 0, end: int = 0) -> tuple[int, int]:
        """Map a span of this layer (the whole layer by default) to its span in the source document."""
        return int(self.starts[start]), int(self.ends[end - 1])

    def is_cut_at(self, end: int) -> bool:
        """Return whether a span ending at `end` may be truncated, allowing for a trailing partial escape sequence."""
        return self.is_cut and len(self.data) - end <= 10


def decode_inner_layers(layer: Layer) -> Iterator[Layer]:
    """Yield every layer produced by one more step of unescaping, base64 decoding or decompression."""
    yield from _unescape_layer(layer)
    yield from _decode_base64_layers(layer)
    yield from _decompress_layer(layer)


def _unescape_layer(layer: Layer) -> Iterator[Layer]:
    """Yield the unescaped words around each escape sequence, without copying the rest of the layer."""
    escape_offsets = np.fromiter(
        (match.start() for match in _ESCAPE.finditer(layer.data)), np.int64
    )
    if not len(escape_offsets):
        return
    word_bounds = np.flatnonzero(
        np.diff(
            np.frombuffer(layer.data, np.uint8) != ord(" "), prepend=False, append=False
        )
    )
    word_indices = np.searchsorted(word_bounds[0::2], escape_offsets, side="right") - 1
    context_starts = word_bounds[0::2].take(word_indices - _CONTEXT_WORDS, mode="clip")
    context_ends = word_bounds[1::2].take(word_indices + _CONTEXT_WORDS, mode="clip")
    for start, end in zip(*merge_spans(context_starts, context_ends), strict=True):
        if (unescaped := _unescape_span(layer, start, end)).data:
            yield unescaped


def _unescape_span(layer: Layer, start: int, end: int) -> Layer:
    starts = layer.starts[start:end].copy()
    ends = layer.ends[start:end].copy()
    keep_mask = np.ones(end - start, bool)
    encodings = set()

    def replace_escape(match: re.Match) -> bytes:
        decoded, (match_start, match_end) = (
            _decode_escape(match[0].decode(errors="replace")),
            match.span(),
        )
        encodings.add("url" if match[0].startswith(b"%") else "unicode")
        starts[match_start:match_end], ends[match_start:match_end] = (
            starts[match_start],
            ends[match_end - 1],
        )
        keep_mask[match_start + len(decoded) : match_end] = False
        return decoded

    data = _ESCAPE.sub(replace_escape, layer.data[start:end])
    return Layer(
        data,
        starts[keep_mask],
        ends[keep_mask],
        (*layer.path, "+".join(sorted(encodings))),
        layer.is_cut_at(end),
    )


def _decode_escape(escape: str) -> bytes:
    """Decode one escape sequence. Values below 256 become a single byte, so escaped binary data stays intact."""
    if len(escape) == 1:
        return bytes([ord(escape) - 0xFEE0]) if "\uff01" <= escape <= "\uff5e" else b""
    if escape in _ENTITIES:
        return _ENTITIES[escape]
    is_decimal = escape[1] == "#" and escape[2].isdigit()
    code_point = int(escape.strip("%\\uUxX&#{};"), 10 if is_decimal else 16)
    return (
        bytes([code_point])
        if code_point < 256
        else chr(min(code_point, 0x10FFFF)).encode(errors="surrogatepass")
    )


def _decode_base64_layers(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 run (also line-wrapped or URL-safe) at all four alignments, since a prefix can shift it."""
    for match in _BASE64.finditer(layer.data):
        span = slice(match.start(), match.start(1))
        path = (*layer.path, "base64")
        codes = np.frombuffer(layer.data[span].translate(_STANDARD_ALPHABET), np.uint8)
        is_base64 = codes > ord(" ")
        encoded = codes[is_base64].tobytes()
        starts = layer.starts[span][is_base64]
        ends = layer.ends[span][is_base64]
        ends[-1] = layer.ends[match.end() - 1]
        for offset in range(4):
            # In each group of four characters, a byte starts in each of the first three and ends in the next character.
            is_byte_start = np.resize(
                [True, True, True, False], len(encoded) - offset - 1
            )
            data = base64.b64decode(
                encoded[offset:] + b"A" * ((offset - len(encoded)) % 4)
            )[: is_byte_start.sum()]
            source_offsets = (
                starts[offset:-1][is_byte_start],
                ends[offset + 1 :][is_byte_start],
            )
            yield Layer(data, *source_offsets, path, layer.is_cut_at(match.end()))


def _decompress_layer(layer: Layer) -> Iterator[Layer]:
    """Decompress each embedded stream as far as it is readable. Every output byte maps to the whole stream's span."""
    offset, path = 0, (*layer.path, "compressed")
    while magic := _COMPRESSION_MAGIC.search(layer.data, offset):
        # The first pass finds the end of the stream, which every chunk needs for its source offsets.
        size = end = 0
        for block, end in _decompress_members(layer.data, magic.start()):
            size += len(block)
        offset = end if size else magic.end()
        if size:
            for chunk, is_truncated in _split_with_overlap(
                block for block, _ in _decompress_members(layer.data, magic.start())
            ):
                source_offsets = (
                    np.broadcast_to(np.int32(bound), len(chunk))
                    for bound in layer.origin(magic.start(), end)
                )
                yield Layer(
                    chunk, *source_offsets, path, is_truncated, layer.is_cut_at(end)
                )


def _decompress_members(data: bytes, offset: int) -> Iterator[tuple[bytes, int]]:
    """Decompress consecutive members starting at `offset`, yielding each output block and the input offset reached."""
    while magic := _COMPRESSION_MAGIC.match(data, offset):
        decompressor = next(
            factory
            for signatures, factory in _DECOMPRESSORS.items()
            if magic[0] in signatures
        )()
        while not decompressor.eof and (
            compressed := data[offset : offset + _DECOMPRESS_STEP_BYTES]
        ):
            try:
                block = decompressor.decompress(compressed)
            except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
                return
            offset += len(compressed) - len(decompressor.unused_data)
            yield block, offset


def _split_with_overlap(blocks: Iterator[bytes]) -> Iterator[tuple[bytes, bool]]:
    """Split a byte stream into overlapping chunks, yielding (chunk, has_more) pairs."""
    buffer = bytearray()
    for block in blocks:
        buffer += block
        while len(buffer) > PART_BYTES:
            yield bytes(buffer[:PART_BYTES]), True
            del buffer[: PART_BYTES - OVERLAP_BYTES]
    yield bytes(buffer), False
