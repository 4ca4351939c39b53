"""Test indexing, ranking, term expansion and facets."""

import random
import re

import pyarrow.parquet as pq
import pytest

from polyloom.operators.search.facets import facets, histogram_facet, range_facet
from polyloom.operators.search.terms import fuzzy_terms, suggest
from polyloom.sources import files
from tests.jobs.plain_python.matching import edit_distance, compute_bm25_scores
from tests.support.compare import assert_same_rows
from tests.support.plans import get_query_plan

TEXTS = {1: "red apple", 2: "green apple pie", 3: "red red wine", 4: None}


@pytest.fixture
def documents(frame):
    return frame("id long, text string", *TEXTS.items())


@pytest.fixture
def writes(monkeypatch):
    """Record the query plan and task count of each write."""
    recorded_writes = []
    original_writer = files.writer

    def writer_spy(rows, *args, **kwargs):
        recorded_writes.append((get_query_plan(rows), rows.rdd.getNumPartitions()))
        return original_writer(rows, *args, **kwargs)

    monkeypatch.setattr(files, "writer", writer_spy)
    return recorded_writes


def compute_expected_scores(*terms):
    return compute_bm25_scores(
        {doc_id: (text or "").split() for doc_id, text in TEXTS.items()}, terms
    )


def test_fuzzy_terms_finds_all_matches_across_term_lengths(frame):
    rng = random.Random(4)

    def apply_random_edit(word):
        position = rng.randrange(len(word) + 1)
        return (
            word[:position]
            + rng.choice(["", "a", "😀"])
            + word[position + rng.randint(0, 1) :]
        )

    terms = {
        "".join(rng.choices("ab😀", k=length))
        for length in [*range(1, 24), 60]
        for _ in range(3)
    }
    words = {
        word
        for term in sorted(terms)
        for word in (
            apply_random_edit(term),
            apply_random_edit(apply_random_edit(term)),
        )
        if word
    }
    candidates = (
        (word, term)
        for word in words
        for term in terms
        if abs(len(word) - len(term)) <= 2
    )
    expected = [
        (*pair, edits) for pair in candidates if (edits := edit_distance(*pair)) <= 2
    ]
    actual = fuzzy_terms(
        frame("word string", *zip(words)), frame("term string", *zip(terms)), edits=2
    )
    assert_same_rows(actual, expected)


def test_facets_include_empty_buckets(frame):
    ranges = {"negative": (None, 0), "small": (0, 5), "any": (None, None)}
    facet_specs = {
        "range": range_facet("n", ranges),
        "histogram": histogram_facet("n", 5),
    }
    counts = facets(frame("n int", (-1,), (5,), (None,)), facet_specs).drop("facet")
    assert_same_rows(
        counts,
        [("negative", 1), ("small", 0), ("any", 2), ("-5", 1), ("0", 0), ("5", 1)],
    )


def test_suggest_avoids_all_pairs_comparison_for_short_terms(frame):
    letters = [chr(0x4E00 + offset) for offset in range(20_000)]
    vocabulary = frame(
        "term string, doc_count long",
        *(("a" + letter, n) for n, letter in enumerate(letters)),
    )
    suggestion_counts = (
        suggest(frame("word string", *zip(letters)), vocabulary, limit=2)
        .groupBy("rank", "term")
        .count()
    )
    assert_same_rows(
        suggestion_counts,
        [(1, "a" + letters[-1], 20_000), (2, "a" + letters[-2], 20_000)],
    )
