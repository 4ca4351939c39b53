"""Test substring deduplication against a reference implementation that indexes every window."""

import random

import numpy as np
import pyarrow as pa
import pytest

from polyloom.llm import substrings
from polyloom.llm.substrings import remove_repeated_passages
from polyloom.llm.words import WordBatch, gram_hashes
from polyloom.session import session_settings
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_ROWS, generate_words, text, with_clashing_columns
from tests.support.compare import assert_same_rows


def assert_matches_reference(result, rows, window):
    actual = [
        (row.doc_id, row.n_words, row.n_removed, plain.split_words(row.text))
        for row in result.collect()
    ]
    expected = plain.without_repeated_passages(rows, window)
    assert_same_rows(
        actual,
        [
            (doc_id, n_words, n_words - len(retained), retained)
            for doc_id, n_words, retained in expected
        ],
    )


def make_rows_with_repeats(rng, window):
    """Generate rows that mix random words, slices of shared passages and repeated phrases of one to three words."""
    shared_passages = [generate_words(seed, 3 * window) for seed in range(3)]

    def make_chunk():
        start = rng.randrange(2 * window)
        repeated = generate_words(0, rng.randint(1, 3)) * rng.randrange(2 * window)
        return rng.choice(
            [
                generate_words(rng.random(), 5),
                rng.choice(shared_passages)[start : start + rng.randrange(3 * window)],
                repeated,
            ]
        )

    texts = (
        "".join(
            word + rng.choice([" ", "\n", " \t"])
            for word in make_chunk() + make_chunk() + make_chunk()
        )
        for _ in range(150)
    )
    return list(zip(rng.sample(range(100, 1000), 150), texts, strict=True))


def route_texts(texts, frequent_hashes=()):
    config = substrings._RoutingConfig(
        50, 5, np.unique(np.array(frequent_hashes, np.uint64)), b""
    )
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": texts, "version": [0] * len(texts)}
    )
    return pa.Table.from_batches(substrings._emit_segments(iter([batch]), config))


@pytest.mark.parametrize(
    ("window", "probe_one_in"), [(50, 1), (50, 10**9), (7, 4), (3, 1)]
)
def test_removal_matches_reference_regardless_of_routing(
    spark, corpus, monkeypatch, window, probe_one_in
):
    monkeypatch.setattr(substrings, "PROBE_ONE_IN", probe_one_in)
    rows = EDGE_CASE_ROWS + make_rows_with_repeats(random.Random(window), window)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        assert_matches_reference(
            remove_repeated_passages(with_clashing_columns(corpus(rows)), window),
            rows,
            window,
        )


def test_keeps_passage_in_first_document_and_preserves_whitespace_in_others(corpus):
    passage = text("passage", 50)
    rows = [
        (2, f" Head\n\n{passage}\ttail.\n"),
        (1, f"{passage} {passage}"),
        (3, text("passage", 49)),
        (4, None),
    ]
    deduplicated = remove_repeated_passages(corpus(rows)).select(
        "doc_id", "text", "removed"
    )
    assert_same_rows(
        deduplicated,
        [(2, " Head\n\ntail.\n", [(1, 51)]), *((*row, []) for row in rows[1:])],
    )


def test_empty_corpus_returns_no_rows(corpus):
    assert remove_repeated_passages(corpus([])).count() == 0


def test_adjacent_windows_are_grouped_into_segments():
    segments = route_texts([text(1, 5000)])
    assert sum(segments["windows"].to_pylist()) == 4951 > 20 * len(segments)


def test_frequent_passage_does_not_skew_buckets():
    passage = text("everywhere", 120)
    texts = [
        f"{text(i, 60)} a{i} {passage} z{i} {text(-i - 0.5, 60)}" for i in range(300)
    ]
    frequent_hashes = gram_hashes(WordBatch(pa.array([passage])).hashes(), 5)
    skewed_counts, balanced_counts = (
        route_texts(texts, hashes)["minimiser"].value_counts().field("counts")
        for hashes in ((), frequent_hashes)
    )
    assert (
        max(skewed_counts.to_pylist()) >= 300 and max(balanced_counts.to_pylist()) <= 3
    )


def test_periodic_text_emits_each_distinct_window_once():
    periodic = "tick tock " * 1000
    segments = route_texts(
        [periodic, periodic], gram_hashes(WordBatch(pa.array([periodic])).hashes(), 5)
    ).to_pylist()
    sizes = [(row["doc_id"], len(row["places"]), row["windows"]) for row in segments]
    assert sizes == [(0, 976, 1), (0, 975, 1), (1, 1, 1951)]


def test_hash_collisions_are_not_treated_as_duplicates(monkeypatch):
    monkeypatch.setattr(
        WordBatch, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    words = WordBatch([b"a b c", b"x b c"])
    assert substrings._first_occurrences(words, words.windows(2)[0], 2).tolist() == [
        0,
        1,
        2,
        1,
    ]


def test_partition_count_scales_with_corpus_size(corpus, monkeypatch):
    rows = [(doc_id, text(doc_id % 5, 60)) for doc_id in range(10)]
    repartition_calls = []
    documents = corpus(rows)
    repartition = type(documents).repartition

    def spy_repartition(df, n_partitions, *keys):
        repartition_calls.append((n_partitions, *keys))
        return repartition(df, n_partitions, *keys)

    monkeypatch.setattr(type(documents), "repartition", spy_repartition)
    monkeypatch.setattr(substrings, "PROBE_ONE_IN", 1)
    monkeypatch.setattr("polyloom.llm.corpus.parallelism", lambda _: 2)
    monkeypatch.setattr(
        "polyloom.llm.corpus.TASK_BYTES",
        sum(len(value.encode()) for _, value in rows) // 12,
    )
    assert_matches_reference(remove_repeated_passages(documents), rows, 50)
    assert repartition_calls == [(12, "minimiser")]
