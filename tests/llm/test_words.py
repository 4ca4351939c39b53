"""Test vectorised word splitting and hashing against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from polyloom.llm import corpus as corpus_module
from polyloom.llm.arrays import merge_spans, reduce_rows
from polyloom.llm.corpus import (
    BATCH_BYTES,
    materialize_lookup,
    text_slices,
    sanitized_text,
)
from polyloom.llm.words import WordBatch, gram_hashes
from polyloom.session import session_settings
from tests.llm.plain import get_ngrams, split_words
from tests.support.plans import get_query_plan

FRAGMENTS = [
    "a",
    "A",
    "é",
    "\0",
    " ",
    "\n",
    "\x0b",
    "\x1f",
    "\u00a0",
    "abcdefgh",
    "x" * 63,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)


@given(TEXTS, st.integers(1, 7))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, size):
    words = WordBatch(pa.array(texts))
    starts, offsets = words.windows(size)
    ngrams = [get_ngrams(split_words(text), size) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, ngrams))
    pairs = set(
        zip(
            sum(ngrams, []),
            gram_hashes(words.hashes(), size)[starts].tolist(),
            strict=True,
        )
    )
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    starts, sizes = np.array(spans, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + sizes)
    covered = [
        position
        for span in zip(merged_starts, merged_ends, strict=True)
        for position in range(*span)
    ]
    assert covered == sorted(
        {start + offset for start, size in spans for offset in range(size)}
    )
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_empty_rows_sum_to_zero():
    assert reduce_rows(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_text_slices_cover_each_row_once_within_batch_limits():
    texts = pa.array(["x" * 100_000] * 30 + ["y" * 3 * BATCH_BYTES] + [""] * 20_000)
    batches = [texts[row_slice].to_pylist() for row_slice in text_slices(texts)]
    assert sum(batches, []) == texts.to_pylist()
    assert all(
        sum(map(len, batch[1:])) <= BATCH_BYTES and len(batch) < 5000
        for batch in batches
    )


def test_invalid_utf8_bytes_are_replaced(frame):
    malformed_df = frame("text binary", (b"a\xffb",)).select(
        F.col("text").cast("string")
    )
    assert (
        malformed_df.select(sanitized_text()).first()[0]
        == "a\N{REPLACEMENT CHARACTER}b"
    )


def test_lookup_table_is_broadcast_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(corpus_module, "BROADCAST_NUMBERS", 10)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plans = [
            get_query_plan(
                spark.range(5).join(materialize_lookup(spark.range(n_rows), 2), "id")
            )
            for n_rows in (5, 6)
        ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]
