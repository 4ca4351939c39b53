"""Test a positional index with upserts and deletes against a full scan of the latest texts."""

import random

import pytest

from polyloom.operators.search.live import LivePhraseIndex
from polyloom.operators.search.positional import near, text_search
from polyloom.sources.table import BatchId
from tests.jobs.plain_python.matching import find_phrase_hits, rank_search_hits
from tests.support.compare import assert_same_rows
from tests.support.plans import get_query_plan, count_shuffles

WRITE_SCHEMA = "doc_id long, text string, version long"
PHRASES = ["a", "a a", "b c a", "a b a b"]
QUERIES = {'"a b" c -"c c c"': (["a b"], ["c"], ["c c c"])}


def get_latest_texts(writes):
    sorted_writes = sorted(writes, key=lambda write: write[2])
    return {
        doc_id: text for doc_id, text, _ in sorted_writes if doc_id is not None
    }.items()


@pytest.fixture
def open_index(spark, tmp_path):
    return lambda: LivePhraseIndex(spark, "live", str(tmp_path))


def test_hits_and_scores_reflect_latest_texts_after_out_of_order_writes(
    frame, open_index
):
    rng = random.Random(8)
    doc_ids = [None, *range(40), *[7] * 20]
    texts = [
        None,
        None,
        "",
        "?!",
        *(" ".join(rng.choices("abcA", k=size)) for size in range(1, 30, 2)),
    ]
    writes = [
        (rng.choice(doc_ids), rng.choice(texts), version) for version in range(-9, 201)
    ]
    rng.shuffle(writes)
    for batch_number, end in enumerate([70, 140, 210]):
        index = open_index()
        index.apply(
            frame(WRITE_SCHEMA, *writes[max(end - 90, 0) : end]),
            BatchId("writes", batch_number),
        )
        expected = find_phrase_hits(get_latest_texts(writes[:end]), PHRASES)
        assert_same_rows(
            index.search(frame("phrase string", *zip(PHRASES))), list(expected)
        )
        if batch_number == 1:
            index.compact()
    expected_ranking = list(rank_search_hits(get_latest_texts(writes), QUERIES))
    assert expected_ranking
    assert_same_rows(
        text_search(index, frame("query string", *zip(QUERIES))), expected_ranking
    )


def test_uncommitted_batch_is_invisible_and_delete_survives_compaction(
    spark, frame, open_index, monkeypatch
):
    index = open_index()
    phrase = frame("phrase string", ("red fox",))
    updates = frame(WRITE_SCHEMA, (1, "a Red fox", 3), (2, None, 4))
    index.apply(
        frame(WRITE_SCHEMA, (1, "red fox", None), (2, "red fox", None)),
        BatchId("writes", 0),
    )
    monkeypatch.setattr(index.tables["versions"], "append", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        index.apply(updates, BatchId("writes", 1))
    index = open_index()
    assert_same_rows(
        index.occurrences(phrase).select("doc_id", "start"), [(1, 1), (2, 1)]
    )

    index.apply(updates, BatchId("writes", 1))
    hits = index.search(phrase)
    assert count_shuffles(
        hits
    ) == 0 and "EqualTo(term,red), EqualTo(next_term,fox)" in get_query_plan(hits)
    assert_same_rows(hits, [("red fox", 1, 1, 2, "<em>Red</em> <em>fox</em>")])

    assert count_shuffles(index.read_postings()) == 0 and index.compact().endswith(
        "copy-000001"
    )
    index.apply(frame(WRITE_SCHEMA, (2, "red fox", 2)), BatchId("writes", 2))
    assert_same_rows(
        spark.table("live_postings").select("doc_id", "term"),
        [(1, "a"), (1, "red"), (1, "fox")],
    )
    assert_same_rows(
        near(index, frame("query string", ("fox a",)), within=3), [("fox a", 1, 1, 3)]
    )
