"""Test ranked phrase search and proximity search on the index against a full scan of the texts."""

import random
import re

import pytest

from polyloom.operators.search import phrases
from polyloom.operators.search.positional import RankedPhraseIndex, near, text_search
from polyloom.sources.records import from_records
from polyloom.sources.table import BatchId
from tests.jobs.plain_python.matching import rank_search_hits, words_of
from tests.support.compare import assert_same_rows
from tests.support.plans import get_query_plan, count_shuffles

RNG = random.Random(4)
TEXTS = [None, "", "?!", "A", "a b", "a b", "c " * 5000 + "a b c a"]
TEXTS += [" ".join(RNG.choices("abcdeA", k=RNG.randrange(25))) for _ in range(60)]
# Maps each query to its (required, optional, excluded) phrases.
QUERIES = {
    '"a b" c -e': (["a b"], ["c"], ["e"]),
    'a-b d -"c c"': ([], ["a b", "d"], ["c c"]),
    '"a a" a,a "d"': (["a a", "d"], [], []),
    '"a x" b': (["a x"], ["b"], []),
    'b -x "" "c': ([], ["b", "c"], ["x"]),
    "a -a": ([], ["a"], ["a"]),
    "-a": ([], [], ["a"]),
    None: ([], [], []),
}


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    index = RankedPhraseIndex(spark, "ranked", str(tmp_path_factory.mktemp("ranked")))
    rows = list(enumerate(TEXTS))
    for batch_number in (0, 1, 1):
        index.add(
            from_records(spark, rows[batch_number::2], "doc_id long, text string"),
            BatchId("part", batch_number),
        )
    return index


@pytest.mark.parametrize("bound", [0, 10**6])
def test_quoted_phrases_are_required_and_exclusions_take_precedence(
    index, frame, monkeypatch, bound
):
    monkeypatch.setattr(phrases, "BROADCAST_BYTES", bound)
    expected = list(rank_search_hits(enumerate(TEXTS), QUERIES, size=7))
    assert len({row[0] for row in expected}) == 4
    assert_same_rows(
        text_search(index, frame("query string", *zip([*QUERIES] * 2)), size=7),
        expected,
    )


def test_near_finds_shortest_window_with_all_terms_without_shuffle(index, frame):
    queries = ["a", "b A a", "c, b; a", "e d c b a", "a x"]
    expected = []
    for query in queries:
        for doc_id, words in enumerate(map(words_of, TEXTS)):
            windows = (
                (offset + 1, span)
                for span in range(1, 7)
                for offset in range(len(words))
            )
            matches = (
                window
                for window in windows
                if set(words_of(query)) <= set(words[window[0] - 1 : sum(window) - 1])
            )
            if shortest := next(matches, None):
                expected.append((query, doc_id, *shortest))
    actual = near(
        index, frame("query string", *zip([*queries, "a", "", None])), within=6
    )
    assert count_shuffles(actual) == 0
    assert_same_rows(actual, expected)


def test_snippet_extraction_reads_only_buckets_with_hits(index, frame):
    hits = text_search(index, frame("query string", ('"a b"',)), size=1)
    assert re.findall(r"SelectedBucketsCount: (\d+)", get_query_plan(hits)) == [
        "1",
        "1",
    ]
    assert_same_rows(
        hits,
        list(rank_search_hits(enumerate(TEXTS), {'"a b"': (["a b"], [], [])}, size=1)),
    )
