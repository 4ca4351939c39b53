"""Reference implementations of the operators, written for clarity rather than performance."""

import base64
import gzip
import html
import os
import re
import string
import struct
from collections import Counter
from contextlib import suppress
from functools import cache
from itertools import combinations
from pathlib import Path
from urllib.parse import unquote

from tokenizers import Tokenizer

_TO_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


@cache
def tokenizer(name):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def token_ids(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def shingles(text, size):
    words = split_words((text or "").translate(_TO_LOWER_CASE))
    return set(get_ngrams(words, min(size, len(words)))) if words else set()


def find_near_duplicate_groups(rows, size, min_jaccard_pct=80):
    shingle_sets = [(doc_id, shingles(text, size)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        overlap = len(left & right)
        if (
            100 * overlap >= min_jaccard_pct * (len(left) + len(right) - overlap)
            and right_id not in groups[left_id]
        ):
            merged_group = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged_group, merged_group))
    return [
        (doc_id, len(doc_shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, doc_shingles in shingle_sets
    ]


def without_repeated_passages(rows, window_size):
    """Yield (doc_id, original word count, retained words) per row, removing n-grams that occur in a lower doc_id."""
    min_doc_ids = {}
    for doc_id, text in sorted((row for row in rows if None not in row), reverse=True):
        min_doc_ids.update(
            dict.fromkeys(get_ngrams(split_words(text), window_size), doc_id)
        )
    for doc_id, text in rows:
        words = split_words(text)
        ngrams = [] if doc_id is None else get_ngrams(words, window_size)
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if min_doc_ids[ngram] < doc_id
            for offset in range(window_size)
        }
        yield doc_id, len(words), [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(ngrams := get_ngrams(words, 5))
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def find_secrets_reference(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    findings = [
        (secret_type, *match.span())
        for secret_type, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def all_decodings(text):
    """Return the text and every variant produced by chaining standard library decoders in any order."""
    decoders = [
        lambda encoded: [unquote(encoded), html.unescape(encoded)],
        lambda encoded: [
            re.sub(r"\\u([0-9a-f]{4})", lambda match: chr(int(match[1], 16)), encoded)
        ],
        lambda encoded: [
            base64.b64decode(max(encoded.split(), key=len), validate=True).decode()
        ],
        lambda encoded: [
            gzip.decompress(
                base64.b64decode(max(encoded.split(), key=len), validate=True)
            ).decode()
        ],
    ]
    variants = [text]
    for variant in variants:
        for decode in decoders:
            with suppress(ValueError, OSError, EOFError):
                variants += set(decode(variant)) - set(variants)
    return variants


def compute_passage_distances(query_words, words):
    """For each end position in `words`, return the minimum edit distance from the query to a passage ending there."""
    row = [0] * (len(words) + 1)
    for i, query_word in enumerate(query_words, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(prev_row[j] + (word != query_word), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row


def assert_valid_packing(segments, capacity):
    """Assert that each sequence fits `capacity` with no gaps or overlaps, and return the number of sequences."""
    sequence_lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert segment["offset"] == sequence_lengths[segment["sequence_id"]]
        sequence_lengths[segment["sequence_id"]] += segment["length"]
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)
