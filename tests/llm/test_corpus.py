"""Test filtering documents by ID and joining spans back to them, above and below the broadcast threshold."""

import pytest

from polyloom.llm.corpus import IdSet
from polyloom.llm.substrings import remove_repeated_passages
from polyloom.session import session_settings
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_ROWS, with_clashing_columns
from tests.support.compare import assert_same_rows
from tests.support.plans import get_query_plan


@pytest.fixture
def broadcast_up_to(spark, monkeypatch):
    """Disable automatic broadcast joins and yield a setter for the lookup broadcast threshold."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield lambda threshold: monkeypatch.setattr(
            "polyloom.llm.corpus.BROADCAST_NUMBERS", threshold
        )


@pytest.mark.parametrize("bound", [0, 100])
def test_id_set_splits_documents_by_membership(corpus, broadcast_up_to, bound):
    broadcast_up_to(bound)
    member_ids = [-(2**63), -64, -1, 0, 0, 31, 63, 64, 2**63 - 1]
    other_ids = [None, -65, -2, 1, 1, 32, 127, 128, 2**63 - 2]
    documents = with_clashing_columns(
        corpus([(doc_id, "") for doc_id in member_ids + other_ids])
    )
    id_set = IdSet(corpus([(doc_id, "") for doc_id in [*member_ids, None]]))
    for result, expected in [
        (id_set.members(documents), member_ids),
        (id_set.others(documents), other_ids),
    ]:
        assert result.columns == documents.columns and (
            "BroadcastHashJoin" in get_query_plan(result)
        ) == (bound > 0)
        assert_same_rows(result.select("doc_id"), [(doc_id,) for doc_id in expected])


def test_dense_ids_above_broadcast_threshold_avoid_shuffle(spark, broadcast_up_to):
    broadcast_up_to(200)
    documents = spark.range(6400).selectExpr("int(id) AS doc_id")
    members = IdSet(documents.filter("doc_id % 2 = 0")).members(documents)
    assert "hashpartitioning" not in get_query_plan(members) and members.count() == 3200


def test_empty_id_set_has_no_members(odd_corpus, corpus):
    empty_set = IdSet(corpus([]))
    assert (
        empty_set.members(odd_corpus).count(),
        empty_set.others(odd_corpus).count(),
    ) == (0, len(EDGE_CASE_ROWS))


def test_removes_spans_above_broadcast_threshold(odd_corpus, broadcast_up_to):
    broadcast_up_to(4)
    result = remove_repeated_passages(odd_corpus).select(
        "doc_id", "n_words", "n_removed"
    )
    assert "SortMergeJoin" in get_query_plan(
        result
    ) and "BroadcastHashJoin" in get_query_plan(result)
    expected = plain.without_repeated_passages(EDGE_CASE_ROWS, 50)
    assert_same_rows(
        result,
        [
            (doc_id, n_words, n_words - len(retained))
            for doc_id, n_words, retained in expected
        ],
    )
