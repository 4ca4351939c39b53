"""Detect and redact secrets, including those inside nested URL, Unicode, base64 and compressed encodings.

Starting from the document, a worklist scans each layer and decodes it into further layers until no new ones appear.
Matches in any layer are reported as spans of the original document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from polyloom.llm.arrays import struct_array
from polyloom.llm.corpus import map_text_batches, with_struct_fields
from polyloom.llm.layers import (
    BASE64_START_PATTERN,
    OBFUSCATION_PATTERN,
    ESCAPE_SEQUENCE_PATTERN,
    Layer,
    decode_inner_layers,
)

# Secret kinds: a value assigned to a sensitive key name, a cloud access key, and a long hexadecimal string.
PATTERNS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
}
MIN_ASSIGNED_CHARS = 8

# Reported for spans that may hide a secret: nested compressed data that crosses a chunk boundary.
OPAQUE_KIND = "opaque"
KINDS = (*PATTERNS, OPAQUE_KIND)

_COMPILED_PATTERNS = {
    kind: re.compile(pattern.encode()) for kind, pattern in PATTERNS.items()
}
_PREFILTER_PATTERN = "|".join(
    [
        *PATTERNS.values(),
        ESCAPE_SEQUENCE_PATTERN,
        OBFUSCATION_PATTERN,
        BASE64_START_PATTERN,
    ]
)
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "encoding": pa.string(),
    }
)


class Finding(NamedTuple):
    """A detected span in code points, end exclusive. `encoding` is a chain like `url>base64`, or empty for plain text."""

    kind: str
    start: int
    end: int
    encoding: str


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Add `secrets`, an array of `Finding`s sorted by start, kind and end. It is empty for null or empty texts.

    Rows are scanned independently and without truncation, so ids may be null or duplicated. Empty input produces empty
    output. Input columns are preserved, except that an existing `secrets` is replaced. No shuffle is required.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return struct_array(
            secrets=pa.array(_scan_batch(texts), pa.list_(_FINDING_TYPE))
        )

    scan_result = map_text_batches(
        scan,
        "secrets array<struct<kind string, start long, end long, encoding string>>",
    )
    return with_struct_fields(documents, scan_result)


def redact_secrets(documents: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Replace each secret in `text` with `mask` and add `n_secrets`. Overlapping secrets share a single mask.

    Null texts and texts without secrets are unchanged. Rows and columns are handled as in `scan_secrets`.
    """

    def redact(texts: pa.Array, is_null: pa.Array) -> pa.Array:
        findings = _scan_batch(texts)
        has_secrets = pa.array(list(map(bool, findings)))
        masked = [
            _mask_findings(texts[row].as_py(), row_findings, mask)
            for row, row_findings in enumerate(findings)
            if row_findings
        ]
        redacted = pc.replace_with_mask(
            texts, has_secrets, pa.array(masked, texts.type)
        )
        return struct_array(
            text=pc.if_else(is_null, None, redacted),
            n_secrets=pa.array(list(map(len, findings))),
        )

    return with_struct_fields(
        documents,
        map_text_batches(
            redact, "text string, n_secrets long", documents["text"].isNull()
        ),
    )


def find_secrets(text: str) -> list[Finding]:
    """Find secrets in all layers of a text. For duplicate matches of a span, report the shortest encoding chain."""
    # Each entry lazily yields the inner layers of one layer, so only one chain of layers is in memory at a time.
    worklist = [iter([Layer.of_document(text)] if text else [])]
    visited = set()
    paths_by_span = {}
    while worklist:
        if (layer := next(worklist[-1], None)) is None:
            worklist.pop()
            continue
        # Skip visited layers: cycles and reordered decodings produce the same bytes at the same source span.
        if (
            layer_key := (hashlib.sha256(layer.data).digest(), layer.origin())
        ) in visited:
            continue
        visited.add(layer_key)
        for kind, start, end in _match_patterns(layer):
            span = (kind, *layer.origin(start, end))
            paths_by_span[span] = min(
                paths_by_span.get(span, layer.path), layer.path, key=len
            )
        worklist.append(decode_inner_layers(layer))
    findings = (Finding(*span, ">".join(path)) for span, path in paths_by_span.items())
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def _scan_batch(texts: pa.Array) -> list[list[Finding]]:
    """Return the findings for each text. A single-pass regex prefilter skips texts with nothing to match or decode."""
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        find_secrets(texts[row].as_py()) if is_candidate else []
        for row, is_candidate in enumerate(candidate_mask)
    ]


def _match_patterns(layer: Layer) -> Iterator[tuple[str, int, int]]:
    if layer.is_opaque:
        yield OPAQUE_KIND, 0, len(layer.data)
    for kind, pattern in _COMPILED_PATTERNS.items():
        for match in pattern.finditer(layer.data):
            if kind != "assign" or len(match[2]) >= MIN_ASSIGNED_CHARS:
                yield kind, *match.span()


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], mask]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])
