"""Test indexed phrase search and snippets against a full scan of the texts."""

import random

import pytest

from polyloom.operators.search import phrases
from polyloom.operators.search.phrases import PhraseIndex
from polyloom.sources.records import from_records
from polyloom.sources.table import BatchId
from tests.jobs.plain_python.matching import find_phrase_hits
from tests.support.compare import assert_same_rows
from tests.support.plans import get_query_plan, count_scanned_rows, count_shuffles

RNG = random.Random(3)
TEXTS = [
    None,
    "",
    "?!",
    "A",
    "(a a, a)",
    "İstanbul FÜR_der für  Der.",
    "a b " * 30,
    "c " * 20_000 + "a b c a",
]
TEXTS += [
    "".join(RNG.choice("abcAB") + RNG.choice([" ", ", ", "\n"]) for _ in range(70))
    for _ in range(40)
]
PHRASES = [
    "a",
    "a a",
    "a a",
    "A-b c",
    "a b c a",
    "b a b a b",
    "für der",
    "İstanbul für",
    "a b " * 11,
    "x",
    "",
    None,
]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("phrases"))
    rows = list(enumerate(TEXTS))
    for batch_number in (0, 1, 1):
        documents = from_records(
            spark, rows[batch_number::2], "doc_id long, text string"
        )
        PhraseIndex(spark, "phrases", path).add(
            documents, BatchId("part", batch_number)
        )
    return PhraseIndex(spark, "phrases", path)


@pytest.mark.parametrize("bound", [0, 10**6])
def test_phrase_search_matches_full_scan(index, frame, monkeypatch, bound):
    monkeypatch.setattr(phrases, "BROADCAST_BYTES", bound)
    monkeypatch.setattr(phrases, "PUSHED_PROBES", bound)
    expected = list(find_phrase_hits(enumerate(TEXTS), set(PHRASES) - {"", None}))
    assert ("a a", 4, 2, 1, "<em>a</em> <em>a</em>, <em>a</em>") in expected
    assert_same_rows(index.search(frame("phrase string", *zip(PHRASES))), expected)


def test_search_pushes_down_bigram_filters_and_avoids_shuffle(index, frame):
    hits = index.search(frame("phrase string", ("für der",)))
    assert count_shuffles(
        hits
    ) == 0 and "EqualTo(term,für), EqualTo(next_term,der)" in get_query_plan(hits)


def test_search_skips_other_bigrams_of_query_terms(spark, frame, tmp_path):
    documents = frame(
        "doc_id long, text string", (1, "a d c b " * 20_000), (2, "a b c d")
    )
    index = PhraseIndex(spark, "combinations", str(tmp_path), buckets=1).add(documents)
    hits = index.search(frame("phrase string", ("a b",), ("c d",)))
    scanned = count_scanned_rows(hits)
    assert scanned["term"] <= 4096 and scanned.keys() == {"term", "doc_id"}
    assert_same_rows(hits.drop("snippet"), [("a b", 2, 1, 1), ("c d", 2, 1, 3)])


@pytest.mark.parametrize("pairs", [0, 20])
def test_pushdown_preserves_results_for_null_empty_and_duplicate_rows(
    spark, frame, tmp_path, monkeypatch, pairs
):
    rows = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, "a b c"),
        (4, "a b"),
        (4, "c d"),
        (5, "a b"),
        (5, "a b"),
    ]
    index = PhraseIndex(spark, "odd_rows", str(tmp_path), buckets=2).add(
        frame("doc_id long, text string", *rows)
    )
    queries = frame("phrase string", *zip(["a b", "a b", "c d", "c", "", None]))
    monkeypatch.setattr(phrases, "PUSHED_PAIRS", pairs)
    pushdown_hits = index.search(queries).collect()
    assert ("c", 3, 1, 3, "<em>c</em>") in pushdown_hits and index.search(
        queries.limit(0)
    ).collect() == []
    monkeypatch.setattr(phrases, "PUSHED_PROBES", 0)
    assert_same_rows(pushdown_hits, index.search(queries))


def test_postings_are_presorted_in_write_order(frame):
    texts = frame(
        "doc_id long, text string", (1, "Über b, A b"), (2, None), (3, "?!"), (4, "b a")
    ).coalesce(1)
    a_postings = [("a", None, 4, 2), ("a", "b", 1, 3)]
    b_postings = [("b", None, 1, 4), ("b", "a", 1, 2), ("b", "a", 4, 1)]
    assert phrases.build_postings(texts).collect() == [
        *a_postings,
        *b_postings,
        ("über", "b", 1, 1),
    ]
    assert phrases.build_postings(texts.filter("doc_id IN (2, 3)")).collect() == []
