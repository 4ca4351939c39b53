"""Test splitting tokenized documents into pieces and bin packing them into sequences."""

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from polyloom.llm.jobs import WORD_TOKENIZER
from polyloom.llm.packing import best_fit, tokenize_and_split, pack_pieces
from tests.llm.plain import assert_valid_packing, packed, token_ids
from tests.llm.texts import EDGE_CASE_ROWS, with_clashing_columns
from tests.support.compare import assert_same_rows


@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_selects_fullest_bin_with_capacity(lengths):
    bins, offsets, loads = best_fit(lengths, 20)
    running_loads = [0] * len(loads)
    for length, bin_id, offset in zip(lengths, bins, offsets, strict=True):
        assert (
            offset
            == running_loads[bin_id]
            == max(load for load in running_loads if load + length <= 20)
        )
        running_loads[bin_id] += length
    assert running_loads == loads


def test_splits_only_documents_exceeding_sequence_length(corpus, word_vocabulary):
    rows = [*EDGE_CASE_ROWS, (50, "a " * 511), (51, "a " * 512)]
    expected = [
        (
            doc_id,
            start // 512,
            start,
            len(ids[start : start + 512]),
            packed(ids[start : start + 512]),
        )
        for doc_id, ids in (
            (doc_id, [*token_ids(WORD_TOKENIZER, text), 1]) for doc_id, text in rows
        )
        for start in range(0, len(ids), 512)
    ]
    pieces = tokenize_and_split(
        with_clashing_columns(corpus(rows)), word_vocabulary, 1, 512
    )
    result = pack_pieces(with_clashing_columns(pieces), 512).toArrow()
    assert result.column_names == [
        *with_clashing_columns(pieces).columns,
        "sequence_id",
        "offset",
    ]
    assert_same_rows(result.select(pieces.columns), expected)
    assert_valid_packing(result.to_pylist(), 512)


def test_merging_underfull_bins_reduces_fragmentation_from_small_groups(frame):
    rng = random.Random(1)
    lengths = [rng.randint(1, 40) for _ in range(1200)]
    pieces = frame("length int", *zip(lengths))
    unmerged, merged = (
        pack_pieces(pieces, 500, fill_threshold, group_items=30).collect()
        for fill_threshold in (0, 0.99)
    )
    assert sorted(row.length for row in merged) == sorted(lengths)
    min_bins = math.ceil(sum(lengths) / 500)
    assert (
        assert_valid_packing(merged, 500)
        <= min_bins + 2
        < 1.2 * min_bins
        < assert_valid_packing(unmerged, 500)
    )


def test_unmergeable_bins_do_not_accumulate_at_merge_tree_root(frame):
    result = pack_pieces(
        frame("length int", *[(6,)] * 200), 10, group_items=16
    ).collect()
    assert assert_valid_packing(result, 10) == 200


def test_empty_corpus_returns_no_rows(corpus, word_vocabulary):
    assert (
        pack_pieces(tokenize_and_split(corpus([]), word_vocabulary, 1, 8), 8).count()
        == 0
    )


def test_rejects_invalid_piece_lengths(frame):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(frame("length int", (0,), (9,), (None,), (8,)), 8)
