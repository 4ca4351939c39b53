"""Test SuperMinHash signatures, and check near-duplicate groups against an all-pairs comparison."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from polyloom.llm import crowds, near_duplicates
from polyloom.llm.near_duplicates import (
    SimilarityConfig,
    UnionFind,
    drop_near_duplicates,
    near_duplicate_groups,
)
from polyloom.llm.signatures import band_keys, shingle_sets, super_min_hash
from polyloom.plans.workspace import materialize
from polyloom.session import session_settings
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows


def make_signature_pairs(n_shared, n_extra, n_pairs, length):
    """Return signatures for pairs of random sets, where the second set is the first plus `n_extra` elements."""
    elements = np.random.default_rng(0).integers(
        2**64, size=(n_pairs, n_shared + n_extra), dtype=np.uint64
    )
    sides = (elements[:, :n_shared], elements)
    return [
        super_min_hash(side.ravel(), np.arange(n_pairs + 1) * side.shape[1], length)
        for side in sides
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_min_hash():
    first, second = make_signature_pairs(15, 15, 2000, 127)
    estimates = (first == second).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / 127


def test_early_stopping_does_not_change_signature():
    elements = np.random.default_rng(1).integers(2**64, size=400, dtype=np.uint64)
    singleton_signatures = super_min_hash(elements, np.arange(401), 60)
    assert (
        super_min_hash(elements, np.array([0, 400]), 60)[0]
        == singleton_signatures.min(axis=0)
    ).all()


@pytest.mark.parametrize("shared", [4, 40, 400])
def test_pairs_at_threshold_share_an_lsh_band(shared):
    config = SimilarityConfig()
    signatures = make_signature_pairs(
        shared, shared // 4, 2000, config.bands * config.band_rows
    )
    first, second = (band_keys(side, config.bands) for side in signatures)
    assert (first == second).any(axis=1).all()


@pytest.mark.parametrize("size", [1, 2, 5])
def test_exact_shingle_ids_preserve_intersection_sizes(size):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        text("long", 200),
        "a b c d e f",
        "A b c d e",
        "a b c",
    ]
    shingle_ids, offsets = shingle_sets(pa.array(texts), size, exact=True)
    sets = [
        (set(ids), plain.shingles(value, size))
        for ids, value in zip(np.split(shingle_ids, offsets[1:]), texts)
    ]
    assert all(
        len(ids_a & ids_b) == len(shingles_a & shingles_b)
        for ids_a, shingles_a in sets
        for ids_b, shingles_b in sets
    )


def test_union_find_uses_min_id_as_root():
    groups = UnionFind()
    for members in ([5, 6], [3, 4], [6, 4, 4], [9]):
        groups.union(members)
    assert sorted(groups.forest()) == [(4, 3), (5, 3), (6, 3)]


def test_groups_are_transitive_and_respect_exact_threshold(corpus):
    chain_words = generate_words("chain", 400)
    distinct_words = [f"w{i}" for i in range(101)]
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (200 - step, " ".join(chain_words[8 * step : 8 * step + 100]))
            for step in range(20)
        ),
        (300, " ".join(distinct_words)),
        (301, "\n".join(distinct_words[:81]).upper()),
        (302, " ".join(distinct_words[21:])),
        (303, "É"),
        (304, "é"),
        # These two words collide under the fast hash.
        (305, "twvrmckcabaaaaaa"),
        (306, "ywctpweymckzoxif"),
    ]
    groups = near_duplicate_groups(
        with_clashing_columns(corpus(rows)), SimilarityConfig(shingle_words=2)
    ).collect()
    assert_same_rows(groups, plain.find_near_duplicate_groups(rows, 2))
    component_ids = {row.doc_id: row.component_id for row in groups}
    assert [component_ids[doc_id] for doc_id in (1, 4, 200, 301, 302, 304)] == [
        1,
        3,
        181,
        300,
        302,
        304,
    ]


def test_large_cluster_split_across_blocks_matches_reference(corpus):
    rng = random.Random(3)
    versions = [generate_words("crowd", 120)]
    for _ in range(240):
        versions.append(
            apply_random_edits(rng.choice(versions[:40]), rng.randint(0, 9), rng)
        )
    rows = list(
        zip(
            rng.sample(range(1000), len(versions)), map(" ".join, versions), strict=True
        )
    )
    expected = plain.find_near_duplicate_groups(rows, 2)
    assert 5 < sum(is_retained for *_, is_retained in expected) < 100
    assert_same_rows(
        near_duplicate_groups(
            corpus(rows), SimilarityConfig(shingle_words=2, block_bytes=20_000)
        ),
        expected,
    )


def test_single_component_cluster_and_templated_pages_skip_tiled_text_comparison(
    corpus, monkeypatch
):
    tiles = []
    original_crowd_tiles = near_duplicates._crowd_tiles

    def spy_crowd_tiles(*args):
        tiles.append(original_crowd_tiles(*args))
        return tiles[-1]

    monkeypatch.setattr(near_duplicates, "_crowd_tiles", spy_crowd_tiles)
    variants = [f"{text('visit', 300)} visit{i}" for i in range(400)]
    pages = [f"{text('template', 240)} {text(seed, 60)}" for seed in range(1000)]
    groups = near_duplicate_groups(
        corpus(variants + pages), SimilarityConfig(shingle_words=2, block_bytes=100_000)
    )
    assert_same_rows(
        groups.groupBy("component_id").count(),
        [(0, 400), *((page, 1) for page in range(400, 1400))],
    )
    assert [df.count() for df in tiles] == [0]


def test_candidate_pairs_exclude_pages_with_too_few_remaining_shingles(
    frame, monkeypatch
):
    join_results = []
    original_tiled_join = crowds.tiled_join

    def spy_tiled_join(*args):
        join_results.append(original_tiled_join(*args))
        return join_results[-1]

    def make_text(prefix, count):
        return " ".join(f"{prefix}-{i}" for i in range(count))

    monkeypatch.setattr(crowds, "tiled_join", spy_tiled_join)
    threshold_pair = [make_text("pair", 100), make_text("pair", 80)]
    pages = [
        f"{make_text('template', 170)} {make_text(page, 30)}" for page in range(100)
    ]
    rows = [(i, i, 0, value) for i, value in enumerate(threshold_pair + pages)]
    pairs = crowds.find_candidate_pairs(
        frame("member long, component long, block long, text string", *rows), 1, 80
    )
    assert [(left.member, right.member) for left, right in pairs.collect()] == [(0, 1)]
    assert join_results[0].count() < len(pages)


def test_texts_are_shuffled_once_before_tiling_with_nulls_and_duplicates(
    frame, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr(near_duplicates, "materialize", explain_and_materialize)
    rows = [
        *EDGE_CASE_ROWS,
        (60, text("one", 200)),
        (62, text("two", 200)),
        (None, text("one", 198)),
    ]
    rows += [
        (61, text("one", 199)),
        (61, text("one", 199)),
        (61, text("two", 199)),
        (61, None),
    ]
    documents = frame("doc_id long, text string", *rows)
    with session_settings(
        documents.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert_same_rows(
            near_duplicate_groups(documents), plain.find_near_duplicate_groups(rows, 5)
        )
    # In the deduplication shuffle, the text column appears as the `first` aggregate.
    assert (
        len(
            re.findall(r"\) Exchange\nInput .*\b(text|first)#", capsys.readouterr().out)
        )
        == 2
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(corpus):
    rows = [*EDGE_CASE_ROWS, (60, text("near", 200)), (61, text("near", 199))]
    documents = with_clashing_columns(corpus(rows).select("text", "doc_id"))
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    expected = {
        row
        for row, (*_, is_retained) in zip(
            rows, plain.find_near_duplicate_groups(rows, 5), strict=True
        )
        if is_retained
    }
    assert_same_rows(deduplicated.select("doc_id", "text"), list(expected))


def test_empty_corpus_returns_no_rows(corpus):
    assert drop_near_duplicates(corpus([])).count() == 0
