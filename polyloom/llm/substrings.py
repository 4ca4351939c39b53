"""Deduplicate passages across documents using super-k-mer partitioning (Li et al., 2013).

A window is a fixed-length sequence of words, and its minimiser is the smallest hash among its short n-grams.
Identical windows share a minimiser, as do most adjacent windows. Adjacent windows are therefore shuffled to their
minimiser's bucket as one compressed segment, which moves each word about three times instead of once per window. Within
a bucket, sorting groups identical windows, and their bytes are compared before any is marked as a duplicate.

Frequent n-grams would skew the buckets, so they are never used as minimisers. A window with only frequent n-grams is
keyed by its own hash and shuffled once per task: the task marks copies in later documents as duplicates locally, and
copies in the same text share the result of the shuffled one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyloom.llm.arrays import (
    count_per_row,
    list_array,
    merge_spans,
    to_ragged,
    concat_ranges,
    bounds_to_row_indices,
    run_bounds,
    struct_array,
)
from polyloom.llm.corpus import (
    IdSet,
    map_text_batches,
    materialize_lookup,
    estimate_num_partitions,
    text_slices,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
)
from polyloom.llm.words import WordBatch, gram_hashes
from polyloom.plans.workspace import materialize_with_metrics

# One row in `PROBE_ONE_IN` is sampled to find the top `MAX_FREQUENT_NGRAMS` n-grams seen in at least
# `MIN_SAMPLE_FREQUENCY` sampled rows. The sample also provides excerpts for the compression dictionary and a corpus
# size estimate for the partition count. It affects how windows are partitioned, but not the result.
PROBE_ONE_IN = 64
MIN_SAMPLE_FREQUENCY = 3
MAX_FREQUENT_NGRAMS = 1 << 20
_EXCERPTS = 4096
_EXCERPT_CHARS = 512
_DICTIONARY_BYTES = 1 << 15

_MAX_SEGMENT_WINDOWS = 256
_WINDOW_CACHE_SIZE = 200_000

# A run of adjacent windows in one version of a document. `places` holds the word offsets at which the run starts.
_REPEAT_RUN_SCHEMA = "doc_id long, version long, places array<long>, windows long"
_SPANS_TYPE = "array<struct<start long, end long>>"


@dataclass(frozen=True)
class _RoutingConfig:
    """Partitioning and compression settings that must be identical across tasks."""

    window: int
    minimiser_words: int
    frequent: np.ndarray
    dictionary: bytes


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, minimiser_words: int = 5
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs in a document with a smaller id.

    Adds `n_words`, `n_removed`, and `removed`, the spans of removed word indices. Words are compared exactly, ignoring
    the whitespace between them, and all matching is done on the original input. Removing a word also removes its
    trailing whitespace. A null text stays null and, like an empty text, has no words. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. Texts are never truncated,
    and empty input gives empty output. Input columns are preserved unless an added column has the same name.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    ).dropna()
    sample_plan = texts.select("text").sample(1 / PROBE_ONE_IN, seed=0)
    sample_df, estimates = materialize_with_metrics(
        sample_plan, size=F.sum(F.octet_length("text")) * PROBE_ONE_IN
    )
    routing = _plan_routing(sample_df, window, min(minimiser_words, window))
    n_partitions = estimate_num_partitions(documents.sparkSession, estimates["size"])
    # A task's output depends on row order, so sort to keep task retries deterministic.
    versions = texts.withColumn("version", F.xxhash64("text")).sortWithinPartitions(
        "doc_id", "version"
    )
    segments = versions.mapInArrow(
        partial(_emit_segments, routing=routing),
        f"{_REPEAT_RUN_SCHEMA}, minimiser long, packed binary",
    )
    buckets = segments.repartition(n_partitions, "minimiser").sortWithinPartitions(
        "minimiser", "doc_id"
    )
    duplicates = buckets.mapInArrow(
        partial(_find_duplicate_windows, routing=routing), _REPEAT_RUN_SCHEMA
    ).withColumn("start", F.explode("places"))

    span = F.struct(
        "start", (F.col("start") + F.col("windows") + (window - 1)).alias("end")
    )
    spans_df = duplicates.groupBy("doc_id", "version").agg(
        F.collect_set(span).alias("spans")
    )
    return _remove_spans(
        documents,
        spans_df.withColumn("spans", F.arrow_udf(_merge_spans, _SPANS_TYPE)("spans")),
    )


def _remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove each document version's `spans`. If they are too large to broadcast, only affected texts are shuffled."""
    spans = materialize_lookup(spans, 2 + 2 * F.size("spans"))
    temp_col = temp_column_name(documents)
    affected_ids = IdSet(spans)
    same_text = (F.col("doc_id") == F.col(temp_col)["doc_id"]) & (
        F.xxhash64(sanitized_text()) == F.col(temp_col)["version"]
    )
    df = affected_ids.members(documents).join(
        spans.select(F.struct("*").alias(temp_col)), same_text, "left"
    )
    df = df.union(affected_ids.others(documents).withColumn(temp_col, F.lit(None)))
    removed = F.coalesce(F.col(temp_col)["spans"], F.array())
    stripped = map_text_batches(
        _strip_spans,
        "text string, n_words long, n_removed long",
        removed,
        F.col("text").isNull(),
    )
    return (
        with_struct_fields(df, stripped).withColumn("removed", removed).drop(temp_col)
    )


def _plan_routing(
    sample_df: DataFrame, window: int, minimiser_words: int
) -> _RoutingConfig:
    def hash_ngrams(batch: pa.Array) -> pa.Array:
        words = WordBatch(batch)
        starts, bounds = words.windows(minimiser_words)
        return list_array(
            gram_hashes(words.hashes(), minimiser_words)[starts].view(np.int64), bounds
        )

    ngrams = sample_df.select(
        F.explode(F.array_distinct(map_text_batches(hash_ngrams, "array<long>"))).alias(
            "run"
        )
    )
    ngram_counts = (
        ngrams.groupBy("run").count().filter(F.col("count") >= MIN_SAMPLE_FREQUENCY)
    )
    frequent = (
        ngram_counts.orderBy(F.desc("count"), "run")
        .limit(MAX_FREQUENT_NGRAMS)
        .toArrow()["run"]
        .to_numpy()
    )

    excerpts = sample_df.select(
        F.substring("text", 1, _EXCERPT_CHARS).cast("binary").alias("excerpt")
    )
    excerpts = (
        excerpts.orderBy(F.xxhash64("excerpt"))
        .limit(_EXCERPTS)
        .toArrow()["excerpt"]
        .to_pylist()
    )
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, excerpts, k=200, d=6, level=1
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little text to train a dictionary, in which case the shuffle size is negligible anyway.
        dictionary = b""
    return _RoutingConfig(
        window, minimiser_words, np.sort(frequent.view(np.uint64)), dictionary
    )


def _emit_segments(
    batches: Iterator[pa.RecordBatch], routing: _RoutingConfig
) -> Iterator[pa.RecordBatch]:
    """Split texts into compressed segments of adjacent windows. `packed` is null for known duplicates."""
    dictionary = zstandard.ZstdCompressionDict(routing.dictionary)
    compress = zstandard.ZstdCompressor(
        level=1, dict_data=dictionary, write_dict_id=False
    ).compress
    cache = _SentWindowCache()
    for rows in (
        batch[part] for batch in batches for part in text_slices(batch["text"])
    ):
        words = _normalize_whitespace(rows["text"])
        starts, bounds = words.windows(routing.window)
        keys, is_frequent = _minimisers(words.hashes(), starts, routing)
        runs = run_bounds(keys, row_ids := bounds_to_row_indices(bounds))
        runs = np.union1d(
            runs,
            np.flatnonzero(
                concat_ranges(0 * runs[1:], np.diff(runs)) % _MAX_SEGMENT_WINDOWS == 0
            ),
        )
        row_ids, starts, keys, is_frequent = (
            arr[runs[:-1]]
            for arr in (row_ids, starts, keys.view(np.int64), is_frequent)
        )
        doc_ids, versions = (
            rows[name].to_numpy()[row_ids] for name in ("doc_id", "version")
        )
        offsets = starts - words.bounds[row_ids]
        segments = words.passages(starts, np.diff(runs) + routing.window - 1)
        is_duplicate, canonical = cache.settle(
            np.flatnonzero(is_frequent), segments, doc_ids, versions
        )

        # Merge adjacent duplicates into one record, with a partition key derived from their document.
        merged_bounds = run_bounds(
            row_ids, np.where(is_duplicate, -1, np.arange(len(is_duplicate)))
        )
        should_emit = canonical[merged_bounds[:-1]] >= 0
        indices = merged_bounds[:-1][should_emit]
        n_windows = np.diff(runs[merged_bounds])[should_emit]
        is_canonical = canonical[indices] == indices
        heads = indices[is_canonical]
        all_offsets, _, offset_bounds = count_per_row(
            offsets[indices], np.searchsorted(heads, canonical[indices]), len(heads)
        )
        compressed = [
            None if is_duplicate[i] else compress(segments[i]) for i in heads.tolist()
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[heads],
                "version": versions[heads],
                "places": list_array(all_offsets, offset_bounds),
                "windows": n_windows[is_canonical],
                "minimiser": np.where(is_duplicate, doc_ids ^ versions ^ offsets, keys)[
                    heads
                ],
                "packed": pa.array(compressed, pa.binary()),
            }
        )


class _SentWindowCache:
    """Track the lowest-id document from which a task emitted each frequent window.

    Evicting an entry only costs one extra shuffled segment.
    """

    def __init__(self) -> None:
        self._origins: dict[bytes, tuple[int, int]] = {}

    def settle(
        self,
        frequent_indices: np.ndarray,
        segments: list[bytes],
        doc_ids: np.ndarray,
        versions: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's known-duplicate flag and its canonical segment's index, or -1 if already emitted."""
        if len(self._origins) > _WINDOW_CACHE_SIZE:
            self._origins.clear()
        is_duplicate = np.zeros(len(segments), bool)
        canonical = np.arange(len(segments))
        pending = {}
        origins = zip(
            doc_ids[frequent_indices].tolist(),
            versions[frequent_indices].tolist(),
            strict=True,
        )
        for i, origin in zip(frequent_indices.tolist(), origins, strict=True):
            cached_origin = self._origins.get(segments[i])
            if cached_origin == origin:
                canonical[i] = pending.get(segments[i], -1)
            elif cached_origin and cached_origin[0] < origin[0]:
                is_duplicate[i] = True
            else:
                self._origins[segments[i]], pending[segments[i]] = origin, i
        return is_duplicate, canonical


def _normalize_whitespace(texts: pa.Array) -> WordBatch:
    return WordBatch(
        [b" ".join(text.split()) for text in texts.cast(pa.large_binary()).to_pylist()]
    )


def _minimisers(
    hashes: np.ndarray, starts: np.ndarray, routing: _RoutingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket key of the window at each start, and whether it fell back to the full window's hash."""
    sentinel = np.uint64(2**64 - 1)
    min_hashes = gram_hashes(hashes, routing.minimiser_words)
    if len(routing.frequent):
        nearest = routing.frequent.take(
            np.searchsorted(routing.frequent, min_hashes), mode="clip"
        )
        min_hashes = np.where(nearest == min_hashes, sentinel, min_hashes)
    covered = routing.minimiser_words
    while covered < routing.window:
        step = min(covered - routing.minimiser_words + 1, routing.window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    keys = min_hashes[starts]
    is_frequent = keys == sentinel
    if is_frequent.any():
        keys[is_frequent] = gram_hashes(hashes, routing.window)[starts[is_frequent]]
    return keys, is_frequent


def _find_duplicate_windows(
    batches: Iterator[pa.RecordBatch], routing: _RoutingConfig
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows in segments sorted by minimiser and document id.

    When a bucket spans batches, only the segments containing a first occurrence are carried over.
    """
    decompress = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(routing.dictionary)
    ).decompress
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        yield batch.filter(batch["packed"].is_null()).drop_columns(
            ["minimiser", "packed"]
        )
        segments = batch.filter(batch["packed"].is_valid())
        for new_rows in map(segments.__getitem__, text_slices(segments["packed"])):
            rows = pa.concat_batches([*carryover, new_rows])
            doc_ids = rows["doc_id"].to_numpy()
            bucket_bounds = run_bounds(rows["minimiser"].to_numpy())
            is_candidate = doc_ids[bucket_bounds[:-1]] < doc_ids[bucket_bounds[1:] - 1]
            is_candidate[-1] = True
            rows = rows.filter(np.repeat(is_candidate, np.diff(bucket_bounds)))

            words = WordBatch(list(map(decompress, rows["packed"].to_pylist())))
            starts, bounds = words.windows(routing.window)
            row_ids = bounds_to_row_indices(bounds)
            doc_ids = rows["doc_id"].to_numpy()
            first_row_ids = row_ids[_first_occurrences(words, starts, routing.window)]
            is_duplicate = doc_ids[first_row_ids] < doc_ids[row_ids]
            runs = run_bounds(row_ids, is_duplicate)
            heads = runs[:-1][is_duplicate[runs[:-1]]]
            n_windows = np.diff(runs)[is_duplicate[runs[:-1]]]
            duplicates = rows.select(["doc_id", "version", "places"]).take(
                row_ids[heads]
            )
            offsets, offset_bounds = to_ragged(duplicates["places"])
            offsets = list_array(
                offsets
                + np.repeat(heads - bounds[row_ids[heads]], np.diff(offset_bounds)),
                offset_bounds,
            )
            yield duplicates.set_column(2, "places", offsets).append_column(
                "windows", pa.array(n_windows)
            )

            last_bucket_start = len(rows) - (bucket_bounds[-1] - bucket_bounds[-2])
            carryover = [
                rows.take(np.unique(first_row_ids[bounds[last_bucket_start] :]))
            ]


def _first_occurrences(words: WordBatch, starts: np.ndarray, window: int) -> np.ndarray:
    """Return, for each window, the index of the first window with identical bytes.

    Windows are grouped by sorting their hashes. Each run of adjacent windows that matches another run is then verified
    as a single string. On a hash collision, falls back to matching windows by their bytes.
    """
    hashes = gram_hashes(words.hashes(), window)[starts]
    order = np.argsort(hashes)
    runs = run_bounds(hashes[order])
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(
        np.minimum.reduceat(order, runs[:-1]), np.diff(runs)
    )

    duplicate_indices = np.flatnonzero(first_indices != np.arange(len(first_indices)))
    duplicate_starts = starts[duplicate_indices]
    original_starts = starts[first_indices[duplicate_indices]]
    match_bounds = run_bounds(
        duplicate_starts - np.arange(len(duplicate_starts)),
        duplicate_starts - original_starts,
    )
    heads = match_bounds[:-1]
    sizes = np.diff(match_bounds) + window - 1
    if words.passages(duplicate_starts[heads], sizes) == words.passages(
        original_starts[heads], sizes
    ):
        return first_indices
    seen: dict[bytes, int] = {}
    return np.array(
        [
            seen.setdefault(text, i)
            for i, text in enumerate(words.passages(starts, window))
        ]
    )


def _merge_spans(spans: pa.Array) -> pa.Array:
    """Return the union of each row's spans. Rows are offset into disjoint ranges so that one pass merges them all."""
    row_offsets = pc.list_parent_indices(spans).to_numpy().astype(np.int64) << 32
    starts, ends = merge_spans(
        *(row_offsets + endpoints.to_numpy() for endpoints in spans.flatten().flatten())
    )
    bounds = np.searchsorted(starts, np.arange(len(spans) + 1) << 32)
    return list_array(
        struct_array(start=starts & 0xFFFFFFFF, end=ends & 0xFFFFFFFF), bounds
    )


def _strip_spans(texts: pa.Array, spans: pa.Array, missing: pa.Array) -> pa.Array:
    words = WordBatch(texts)
    has_spans = spans.value_lengths().to_numpy() > 0
    n_removed = np.zeros(len(texts), np.int64)
    stripped = []
    for row in np.flatnonzero(has_spans):
        starts, ends = (
            endpoints.to_numpy() for endpoints in spans[row].values.flatten()
        )
        n_removed[row] = (ends - starts).sum()
        offsets = np.append(
            words.starts[words.bounds[row] : words.bounds[row + 1]],
            words.text_bounds[row + 1] - 1,
        )
        retained_ranges = zip(
            [words.text_bounds[row], *offsets[ends]],
            [*offsets[starts], offsets[-1]],
            strict=True,
        )
        stripped.append(
            b"".join(words.raw[start:stop] for start, stop in retained_ranges).decode()
        )
    text = pc.if_else(
        missing,
        None,
        pc.replace_with_mask(texts, has_spans, pa.array(stripped, texts.type)),
    )
    return struct_array(text=text, n_words=words.counts, n_removed=n_removed)
