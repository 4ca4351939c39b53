"""Test benchmark contamination detection against a full edit distance matrix."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from polyloom.llm.decontamination import ItemIndex, MatchConfig, find_benchmark_items
from polyloom.llm.edit_distance import RandomWalks, find_closest_passage
from tests.llm.plain import compute_passage_distances
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    generate_words,
    text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import count_shuffles


def search(items, documents, config=MatchConfig()):
    index = ItemIndex(list(enumerate(map(" ".join, items))), config)
    return index.search(pa.array(map(" ".join, documents), pa.string())).to_pylist()


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=12),
    st.lists(st.integers(0, 3), max_size=30),
)
def test_closest_passage_has_minimum_edit_distance(item, words):
    distances = compute_passage_distances(item, words)
    assert find_closest_passage(item, words) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_embedding_is_robust_to_one_word_shift():
    rng = np.random.default_rng(0)
    original, unrelated = rng.integers(1, 2**64, size=(2, 61), dtype=np.uint64)
    embeddings = RandomWalks.draw(60, 300, rng).embed(
        np.stack([original[:-1], original[1:], unrelated[1:]])
    )
    assert (embeddings[..., 0] != embeddings[..., 1]).mean() < 0.25
    assert (embeddings[..., 0] != embeddings[..., 2]).mean() > 0.9


def test_walk_count_increases_with_edits_and_recall():
    counts = [
        len(RandomWalks.for_recall(40, *params).places)
        for params in [(1, 0.9), (8, 0.9), (8, 0.999)]
    ]
    assert counts[0] < counts[1] < counts[2]


def test_meets_target_recall_at_max_edit_distance():
    rng = random.Random(4)
    items = [
        generate_words(seed, rng.choice([8, 10, 15, 23, 39, 59, 64, 65, 150]))
        for seed in range(400)
    ]
    documents = [
        generate_words(-1, rng.randrange(20))
        + apply_random_edits(item, len(item) // 5, rng)
        + generate_words(-2, 9)
        for item in items
    ]
    results = search(items, documents)
    assert sum(map(bool, results)) >= 0.99 * len(items)
    for words, matches in zip(documents, results, strict=True):
        for match in matches:
            item = items[match["item_id"]]
            assert match["edits"] == min(compute_passage_distances(item, words))
            assert (
                match["edits"]
                == compute_passage_distances(
                    item, words[match["start"] : match["end"]]
                )[-1]
            )


def test_search_matches_brute_force_across_item_lengths():
    rng = random.Random(6)
    items = [generate_words(length, length) for length in range(1, 31)]
    leaks = [
        apply_random_edits(item, rng.choice([0, len(item) // 8, len(item) // 2]), rng)
        for item in items * 2
    ]
    documents = [
        generate_words(i + 100, 15) + leak + generate_words(i + 200, 5)
        for i, leak in enumerate(leaks)
    ]
    for words, matches in zip(documents, search(items, documents), strict=True):
        distances = {
            item_id: min(compute_passage_distances(item, words))
            for item_id, item in enumerate(items)
        }
        expected = {
            item_id: edits
            for item_id, edits in distances.items()
            if edits <= len(items[item_id]) // 5
        }
        assert {match["item_id"]: match["edits"] for match in matches} == expected


def test_hash_collision_does_not_match():
    assert search([["twvrmckcabaaaaaa"]], [["ywctpweymckzoxif"]]) == [[]]


def test_rejects_excess_edits_partial_items_and_cross_document_matches():
    item = generate_words("item", 40)
    edited = [
        [
            "new" if position in range(1, 4 * n, 4) else word
            for position, word in enumerate(item)
        ]
        for n in (8, 9)
    ]
    results = search(
        [item],
        [*edited, item[:20], item[20:], item[::-1], generate_words("clean", 5000)],
    )
    assert list(map(len, results)) == [1, 0, 0, 0, 0, 0]


@pytest.mark.parametrize("block_words", [10**6, 30])
def test_finds_all_matches_regardless_of_block_size(corpus, frame, block_words):
    first = text("first item", 30)
    second = text("second item", 12)
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, second),
        (3, None),
        (4, ""),
        (5, "one"),
        (6, "again " * 9),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (50, f"{text(5, 40_000)} {first.upper().replace(' ', ',  ')}"),
        (None, f"{second} {first.partition(' ')[2]} {second}"),
    ]
    documents = with_clashing_columns(corpus(rows))
    benchmark = frame("item_id long, text string", *items)
    result = find_benchmark_items(
        documents, benchmark, MatchConfig(block_words=block_words)
    )
    assert (
        result.columns == [*documents.columns, "matches"]
        and count_shuffles(result) == 0
    )
    edge_case_matches = {3: [(5, 0, 0, 1)], 4: [(5, 0, 0, 1)], 10: [(6, 0, 0, 9)]}
    expected = [
        (doc_id, edge_case_matches.get(doc_id, [])) for doc_id, _ in EDGE_CASE_ROWS
    ]
    expected += [
        (50, [(1, 0, 40_000, 40_030)]),
        (None, [(None, 0, 0, 12), (1, 1, 12, 41), (2, 0, 0, 12)]),
    ]
    assert_same_rows(result.select("doc_id", "matches"), expected)


def test_empty_benchmark_or_corpus_has_no_matches(corpus, frame):
    schema = "item_id long, text string"
    assert_same_rows(find_benchmark_items(corpus(["a"]), frame(schema)), [(0, "a", [])])
    assert (
        find_benchmark_items(corpus([]), frame(schema, (1, text(1, 20)))).count() == 0
    )
