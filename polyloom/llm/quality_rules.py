"""Document quality filtering using heuristic rules and similarity to a trusted corpus.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets models the trusted documents and
another the raw corpus, as in importance resampling (Xie et al., 2023). A document's score is the mean log-likelihood
ratio of its n-grams, and documents are selected by a fixed threshold rather than by random sampling.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyloom.llm.arrays import (
    count_per_row,
    merge_spans,
    mix64,
    reduce_rows,
    bounds_to_row_indices,
    struct_array,
)
from polyloom.llm.corpus import (
    map_text_batches,
    text_slices,
    sanitized_text,
    with_struct_fields,
)
from polyloom.llm.words import WordBatch, gram_hashes

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# Bytes excluded when counting word characters: whitespace and UTF-8 continuation bytes.
_NON_WORD_CHAR_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_RESULT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, log_ratio double"""


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, buckets: int = 1 << 18, smoothing: float = 4.0
) -> np.ndarray:
    """Return log(trusted probability / raw probability) per bucket, estimated from all rows of both corpora.

    `smoothing` is added to the trusted counts and a proportional amount to the raw counts, so rare buckets have
    negligible weight at any corpus size. If either corpus has no words, all log ratios are zero.
    """
    trusted_counts = _count_ngram_buckets(trusted, buckets)
    raw_counts = _count_ngram_buckets(raw, buckets)
    if not trusted_counts.any() or not raw_counts.any():
        return np.zeros(buckets)
    return np.log(trusted_counts + smoothing) - np.log(
        raw_counts * (trusted_counts.sum() / raw_counts.sum()) + smoothing
    )


def evaluate_quality(
    documents: DataFrame, log_ratios: np.ndarray, threshold: float = -0.25
) -> DataFrame:
    """Add quality metrics, `log_ratio`, and the `base_failed` and `kept` flags to each row.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words covered by 5-grams that occur more than once in the text).
    A text fails the base rules if it has too few words or too many repeated words. It is kept if it passes them and
    its `log_ratio` is at least `threshold`. Null or empty texts get zero for every metric and fail.

    Rows are evaluated independently and without truncation, so ids may be null or duplicated. Empty input produces
    empty output. Input columns are preserved unless an output column has the same name.
    """

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        words = WordBatch(texts)
        hashes = words.hashes()
        total = sum(
            reduce_rows(log_ratios[bucket_ids], bounds)
            for bucket_ids, bounds in _iter_ngram_buckets(
                words, hashes, len(log_ratios)
            )
        )
        log_ratio = total / np.maximum(2 * words.counts - 1, 1)
        n_repeat_words = _count_repeated_words(words, hashes)
        base_failed = (words.counts < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * words.counts
        )
        return struct_array(
            n_words=words.counts,
            word_chars=np.diff(words.text_bounds)
            - 1
            - words.count_bytes(_NON_WORD_CHAR_BYTES),
            n_symbols=words.count_bytes(SYMBOLS),
            n_dup_lines=_count_duplicate_lines(texts),
            n_repeat_words=n_repeat_words,
            base_failed=base_failed,
            kept=~base_failed & (log_ratio >= threshold),
            log_ratio=log_ratio,
        )

    return with_struct_fields(
        documents, map_text_batches(evaluate_batch, _RESULT_SCHEMA)
    )


def _iter_ngram_buckets(
    words: WordBatch, hashes: np.ndarray, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket ids and per-text bounds, first for unigrams and then for bigrams."""
    starts, bigram_bounds = words.windows(2)
    for ngram_hashes, bounds in (
        (hashes, words.bounds),
        (gram_hashes(hashes, 2)[starts], bigram_bounds),
    ):
        yield ((ngram_hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64), bounds


def _count_ngram_buckets(documents: DataFrame, buckets: int) -> np.ndarray:
    """Count n-grams per bucket by building one dense vector per partition and summing the vectors blockwise."""
    block_size = min(buckets, 64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(-(-buckets // block_size) * block_size, np.int64)
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                words = WordBatch(batch["text"][row_slice])
                for bucket_ids, _ in _iter_ngram_buckets(
                    words, words.hashes(), buckets
                ):
                    np.add.at(counts, bucket_ids, 1)
        blocks = counts.reshape(-1, block_size)
        nonzero_blocks = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch(
            [nonzero_blocks, *np.ascontiguousarray(blocks[nonzero_blocks].T)],
            ["block", *count_cols],
        )

    count_cols = [f"count_{offset}" for offset in range(block_size)]
    schema = ", ".join(f"{name} long" for name in ["block", *count_cols])
    partial_counts = documents.select(sanitized_text().alias("text")).mapInArrow(
        count_partition, schema
    )
    totals = (
        partial_counts.groupBy("block")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .toArrow()
    )
    counts = np.zeros((-(-buckets // block_size), block_size), np.int64)
    counts[totals["block"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in count_cols]
    )
    return counts.ravel()[:buckets]


def _count_repeated_words(words: WordBatch, hashes: np.ndarray) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text. Candidates are found by hash, then compared exactly."""
    starts, bounds = words.windows(REPEAT_WINDOW)
    row_indices = bounds_to_row_indices(bounds)
    keys = gram_hashes(hashes, REPEAT_WINDOW)[starts] + mix64(
        row_indices.view(np.uint64)
    )
    candidates = _find_duplicate_rows(np.argsort(keys), [keys])
    word_ids, _ = words.numbered()
    exact_keys = [
        row_indices[candidates],
        *(word_ids[starts[candidates] + offset] for offset in range(REPEAT_WINDOW)),
    ]
    repeat_starts = starts[
        candidates[_find_duplicate_rows(np.lexsort(exact_keys), exact_keys)]
    ]
    span_starts, span_ends = merge_spans(repeat_starts, repeat_starts + REPEAT_WINDOW)
    coverage_deltas = np.zeros(len(hashes) + 1, np.int8)
    coverage_deltas[span_starts], coverage_deltas[span_ends] = 1, -1
    return reduce_rows(np.cumsum(coverage_deltas), words.bounds)


def _find_duplicate_rows(order: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
    """Return the indices of rows that match another row on all columns. `order` must make equal rows adjacent."""
    equals_previous = np.zeros(len(order) + 1, bool)
    equals_previous[1:-1] = np.all(
        [np.diff(column[order]) == 0 for column in columns], axis=0
    )
    return order[equals_previous[:-1] | equals_previous[1:]]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    line_ids = (
        lines.flatten().filter(is_non_blank).dictionary_encode().indices.to_numpy()
    )
    row_indices = (
        pc.list_parent_indices(lines).filter(is_non_blank).to_numpy().astype(np.int64)
    )
    _, counts, bounds = count_per_row(line_ids, row_indices, len(texts))
    return reduce_rows(counts - 1, bounds)
