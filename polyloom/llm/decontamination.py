"""Detect benchmark contamination in documents, allowing for word substitutions, insertions and deletions.

Benchmark items and item-sized document windows are embedded with random walks, then hashed by sampling the embeddings.
Windows that share a hash key with an item are candidates, verified by exact edit distance to the surrounding passages.
Word comparison ignores case and ASCII punctuation. The corpus is scanned in place and is never rewritten.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyloom.llm.arrays import merge_spans, concat_ranges, run_bounds
from polyloom.llm.corpus import (
    map_text_batches,
    materialize_lookup,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
)
from polyloom.llm.edit_distance import PADDING, RandomWalks, find_closest_passage
from polyloom.llm.words import UNPUNCTUATED, WordBatch, gram_hashes
from polyloom.operators.relational import union_tables
from polyloom.plans.skew import join_lookup
from polyloom.plans.workspace import materialize

# Longer items are split into equal chunks. By the pigeonhole principle, one chunk has at most its share of the edits.
MAX_WINDOW_WORDS = 64

_EMBEDDING_CELLS = 1 << 21
_MATCH_FIELDS = ("item_id", "edits", "start", "end")
_MATCHES_SCHEMA = (
    f"array<struct<{', '.join(f'{name} long' for name in _MATCH_FIELDS)}>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy match settings. A passage matches if it is within `edit_percent` edits per 100 words of the item.

    `recall` is the minimum probability of finding a passage with that many edits at random positions. Closer passages
    have higher recall, and exact matches are always found. The benchmark is indexed in blocks of `block_words` words,
    and each block requires one scan of the corpus.
    """

    edit_percent: int = 20
    recall: float = 0.99
    block_words: int = 500_000

    def __post_init__(self) -> None:
        if not (0 <= self.edit_percent <= 25 and self.recall < 1):
            raise ValueError("edit_percent must be from 0 to 25, and recall below 1")


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a `matches` column with the closest passage for each `benchmark` item (`item_id`, `text`) found in the text.

    Each match holds the `item_id`, the number of `edits`, and the passage's `start` and `end` word offsets. Null or
    empty texts and items never match, and duplicate items count once. Rows are searched independently, so ids may be
    null or duplicated. There is no length limit on texts or items, so filter out items too short to indicate
    contamination. Empty input gives empty output. Input columns are preserved, but an existing `matches` is replaced.
    """
    searches = (
        map_text_batches(ItemIndex(block, config).search, _MATCHES_SCHEMA)
        for block in _blocks(benchmark, config)
    )
    raw_matches = next(searches, F.array().cast(_MATCHES_SCHEMA))
    # For the remaining blocks, materialize only the matches, keyed by text digest.
    digest = F.sha2(sanitized_text(), 256)
    join_key = temp_column_name(documents) + "key"
    extra_col = temp_column_name(documents) + "more"
    if block_dfs := [
        materialize(
            documents.select(digest.alias(join_key), F.explode(search).alias(extra_col))
        )
        for search in searches
    ]:
        matches_by_digest = (
            union_tables(block_dfs)
            .groupBy(join_key)
            .agg(F.collect_set(extra_col).alias(extra_col))
        )
        documents = join_lookup(
            documents.withColumn(join_key, digest),
            materialize_lookup(matches_by_digest, 8 + 4 * F.size(extra_col)),
            [join_key],
        )
        raw_matches = F.concat(raw_matches, F.coalesce(extra_col, F.array()))
    matches = F.array_sort(F.array_distinct(raw_matches)).alias("matches")
    return with_struct_fields(documents, F.struct(matches)).drop(join_key, extra_col)


class ItemIndex:
    """Locality-sensitive hash index over a block of (id, text) items. Each text must contain at least one word."""

    def __init__(self, texts: list[tuple[int | None, str]], config: MatchConfig):
        normalized = _normalize_words(
            pa.array([text for _, text in texts], pa.string())
        )
        self._ids = [item_id for item_id, _ in texts]
        self._items = [
            b" ".join(normalized.listed(start, end))
            for start, end in pairwise(normalized.bounds)
        ]
        item_hashes = np.split(normalized.hashes(), normalized.bounds[1:-1])
        self._edits = [len(words) * config.edit_percent // 100 for words in item_hashes]
        entries_by_size = defaultdict(list)
        for item_index, words in enumerate(item_hashes):
            n_chunks = -(-len(words) // MAX_WINDOW_WORDS)
            chunk_length = len(words) // n_chunks
            # Round lengths down to four significant bits so there are at most 32 distinct window sizes.
            size = chunk_length - chunk_length % (
                1 << max(chunk_length.bit_length() - 4, 0)
            )
            for offset in range(0, n_chunks * chunk_length, chunk_length):
                entries_by_size[size].append(
                    (
                        item_index,
                        offset,
                        self._edits[item_index] // n_chunks,
                        words[offset : offset + size],
                    )
                )
        self._tables = [
            _WindowTable(entries, config.recall) for entries in entries_by_size.values()
        ]

        self._pair_bits = max(16 * sum(map(len, item_hashes)), 1).bit_length()
        self._pair_sizes = np.zeros(1 << self._pair_bits, np.uint32)
        for bit, entries in enumerate(entries_by_size.values()):
            for *_, window in entries:
                self._pair_sizes[self._pair_cells(window)] |= 1 << bit

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each text."""
        words = _normalize_words(texts)
        hashes = words.hashes()
        size_masks = self._pair_sizes[self._pair_cells(hashes)]
        bigram_hits = np.flatnonzero(size_masks)
        size_masks = size_masks[bigram_hits]
        candidates = [np.zeros((3, 0), np.int64)]
        for bit, table in enumerate(self._tables):
            starts = table.possible_starts(
                bigram_hits[size_masks & 1 << bit != 0], words.bounds
            )
            candidates += table.look_up(hashes, words.bounds, starts)

        matches = [[] for _ in texts]
        rows, items, starts = np.unique(np.hstack(candidates), axis=1)
        group_bounds = run_bounds(rows, items).tolist()
        for first, end in zip(group_bounds, group_bounds[1:], strict=False):
            if match := min(
                self._verify(items[first], words, rows[first], starts[first:end]),
                default=None,
            ):
                matches[rows[first]].append((self._ids[items[first]], *match))
        return pa.array(
            matches, pa.list_(pa.struct(dict.fromkeys(_MATCH_FIELDS, pa.int64())))
        )

    def _pair_cells(self, hashes: np.ndarray) -> np.ndarray:
        return (gram_hashes(hashes, 2) >> 64 - self._pair_bits).view(np.int64)

    def _verify(
        self, item_index: int, words: WordBatch, row: int, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (edits, start, end) for the matching passages near the item's candidate start positions."""
        item = self._items[item_index].split()
        max_edits = self._edits[item_index]
        row_start, row_end = words.bounds[row : row + 2]
        margin = max_edits + min(len(item), MAX_WINDOW_WORDS)
        for span_start, span_end in zip(
            *merge_spans(np.maximum(starts - margin, 0), starts + len(item) + margin),
            strict=True,
        ):
            span_words = words.listed(
                row_start + span_start, min(row_start + span_end, row_end)
            )
            if sum(map(set(span_words).__contains__, item)) < len(item) - max_edits:
                continue
            edits, end = find_closest_passage(item, span_words)
            if edits <= max_edits:
                _, length = find_closest_passage(item[::-1], span_words[:end][::-1])
                yield edits, int(span_start) + end - length, int(span_start) + end


class _WindowTable:
    """Sorted hash keys for all item windows of one size."""

    def __init__(self, entries: list[tuple[int, int, int, np.ndarray]], recall: float):
        self._items, self._offsets, edits, windows = map(
            np.array, zip(*entries, strict=True)
        )
        self._size = windows.shape[1]
        self._edits = int(edits.max())
        self._walks = RandomWalks.for_recall(self._size, self._edits, recall)
        keys = np.hstack(
            [self._walks.keys(windows[batch]) for batch in self._portions(len(windows))]
        ).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._entries = (order % len(windows)).astype(np.int32)

    def possible_starts(
        self, bigram_hits: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Prefilter window starts by bigram count. No match is lost, because an edit breaks at most two bigrams."""
        min_bigrams = self._size - 1 - 2 * self._edits
        max_span = self._size - 2 + self._edits
        if min_bigrams <= 0:
            return np.arange(bounds[-1])
        last = bigram_hits[min_bigrams - 1 :]
        within_span = np.flatnonzero(last - bigram_hits[: len(last)] <= max_span)
        first = bigram_hits[within_span]
        last = last[within_span]
        rows = np.searchsorted(bounds, first, side="right") - 1
        in_same_row = last + 1 < bounds[rows + 1]
        starts, ends = merge_spans(
            np.maximum(last - max_span, bounds[rows])[in_same_row],
            first[in_same_row] + 1,
        )
        return concat_ranges(starts, ends - starts)

    def look_up(
        self, hashes: np.ndarray, bounds: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the text row, item index and estimated item start for windows that share a hash key with an item."""
        for batch_starts in map(starts.__getitem__, self._portions(len(starts))):
            rows = np.searchsorted(bounds, batch_starts, side="right") - 1
            positions = batch_starts[:, None] + np.arange(self._size)
            windows = np.where(
                positions < bounds[rows + 1, None],
                hashes.take(positions, mode="clip"),
                PADDING,
            )
            keys = self._walks.keys(windows).ravel()
            bucket_starts = np.searchsorted(self._keys, keys)
            key_hits = np.flatnonzero(
                self._keys.take(bucket_starts, mode="clip") == keys
            )
            counts = (
                np.searchsorted(self._keys, keys[key_hits], side="right")
                - bucket_starts[key_hits]
            )
            entries = self._entries[
                concat_ranges(bucket_starts[key_hits], counts)
            ].astype(np.int64)
            pairs = np.unique(
                entries * len(batch_starts)
                + np.repeat(key_hits % len(batch_starts), counts)
            )
            entries, window_indices = np.divmod(pairs, len(batch_starts))
            yield np.stack(
                [
                    rows[window_indices],
                    self._items[entries],
                    (batch_starts - bounds[rows])[window_indices]
                    - self._offsets[entries],
                ]
            )

    def _portions(self, n_windows: int) -> Iterator[slice]:
        batch_size = max(_EMBEDDING_CELLS // self._walks.seeds.size, 1)
        return (
            slice(start, start + batch_size)
            for start in range(0, n_windows, batch_size)
        )


def _normalize_words(texts: pa.Array) -> WordBatch:
    return WordBatch(pc.utf8_lower(texts), UNPUNCTUATED)


def _blocks(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield blocks of items, ending each once it reaches `block_words` words. Only one block is in memory at a time."""
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()
    block, total_words = [], 0
    for item_id, text in items.orderBy("item_id", "text").toLocalIterator():
        if n_words := _normalize_words(pa.array([text])).counts[0]:
            block.append((item_id, text))
            total_words += n_words
        if total_words >= config.block_words:
            yield block
            block, total_words = [], 0
    if block:
        yield block
