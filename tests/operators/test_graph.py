"""Test graph pattern matching, traversals and algorithms on chains, cycles and hubs."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from polyloom.operators.graph import traversal
from polyloom.operators.graph.centrality import pagerank
from polyloom.operators.graph.communities import connected_components
from polyloom.operators.graph.model import Hop, PropertyGraph, to_undirected
from polyloom.operators.graph.peers import peer_traits
from polyloom.operators.graph.reach import seed_reach
from polyloom.operators.graph.suggestions import (
    overlap_candidates,
    recommend,
    similar_nodes,
)
from polyloom.operators.graph.traversal import find_paths, shortest_paths, within_hops
from polyloom.operators.graph.triangles import (
    links_and_degrees,
    match_triangle,
    forward_adjacency_lists,
    triangles,
)
from polyloom.plans import products
from polyloom.session import session_settings
from tests.support.compare import assert_same_rows
from tests.support.plans import get_max_partition_size

EDGE_SCHEMA = "src long, dst long"


def test_pattern_match_does_not_reuse_edges(frame):
    schema = "edge_id int, rel_type string, src_id int, dst_id int, since int"
    edges = frame(
        schema,
        (1, "WORKS_FOR", 1, 9, 2020),
        (2, "WORKS_FOR", 2, 9, 2024),
        (3, "KNOWS", 3, 9, 2020),
    )
    graph = PropertyGraph(frame("label string, id int"), edges)
    assert_same_rows(
        graph.match([Hop("WORKS_FOR"), Hop("WORKS_FOR", reverse=True)]),
        [(1, 9, 2), (2, 9, 1)],
    )
    assert_same_rows(
        graph.match([Hop("WORKS_FOR", where=F.col("since") > 2022)]), [(2, 9)]
    )


def test_traversals_terminate_on_cycles_and_break_path_ties_by_node_id(frame):
    cycle = to_undirected(
        frame(
            EDGE_SCHEMA,
            (1, 10),
            (10, 2),
            (2, 4),
            (4, 30),
            (30, 9),
            (9, 1),
            (1, 1),
            (7, 8),
        )
    )
    reachable = within_hops(cycle, 4, frame("id long", (1,))).select("dst", "hops")
    assert_same_rows(reachable, [(9, 1), (10, 1), (2, 2), (30, 2), (4, 3)])
    paths = find_paths(cycle, frame("source long, id long", (1, 4), (1, 7)))
    assert_same_rows(paths, [(1, 4, 3, [1, 9, 30, 4]), (1, 7, None, None)])


def test_long_shuffled_chain_is_one_connected_component(frame):
    chain = random.Random(1).sample(range(600), 600)
    components = connected_components(
        frame("id long", (999,)),
        frame(EDGE_SCHEMA, *zip(chain, chain[1:], strict=False)),
    )
    assert_same_rows(components, [*((node, 0) for node in chain), (999, 999)])


def test_pagerank_propagates_to_all_neighbours_of_multi_block_hub(spark):
    size = 10_001
    ranks = pagerank(
        spark.range(1, size).selectExpr("0L AS src", "id AS dst"), iterations=1
    )
    base_rank = (0.15 + 0.85 * (size - 1) / size) / size
    rank_stats = ranks.agg(
        F.sum("rank"), F.min("rank"), F.min(F.when(F.col("id") > 0, F.col("rank")))
    ).first()
    assert tuple(rank_stats) == pytest.approx(
        (1, base_rank, base_rank + 0.85 / size / (size - 1)), rel=1e-9
    )


def test_shortest_paths_traverse_all_adjacency_blocks_of_hub(spark, frame):
    edges = (
        spark.range(2, 10_000)
        .selectExpr("1L AS src", "id AS dst")
        .union(frame(EDGE_SCHEMA, (0, 1)))
    )
    assert_same_rows(
        shortest_paths(edges, frame("id long", (0,)), 2).groupBy("hops").count(),
        [(1, 1), (2, 9998)],
    )


def test_recommend_avoids_pairing_all_buyers_of_hot_product(spark):
    buyers = spark.range(30_000).withColumnRenamed("id", "src")
    purchases = buyers.select("src", F.explode(F.array(F.lit(-1), "src")).alias("dst"))
    recommendation_counts = recommend(purchases, 1).groupBy("dst", "score").count()
    assert_same_rows(recommendation_counts, [(0, 1, 29_999), (1, 1, 1)])


@pytest.mark.parametrize("few_groups", [2, 10])
def test_peers_are_deduplicated_across_shared_groups(frame, few_groups):
    rng = random.Random(6)
    groups = {
        person: set(rng.sample(range(6), rng.randint(0, 4))) for person in range(25)
    }
    traits = {(person, rng.randrange(8)) for person in groups for _ in range(2)}
    expected = []
    for person, group_ids in groups.items():
        for trait in range(8):
            if peers := [
                peer
                for peer, value in traits
                if value == trait and peer != person and groups[peer] & group_ids
            ]:
                expected.append((person, trait, len(peers), min(peers)))
    memberships = frame(
        EDGE_SCHEMA,
        *[
            (person, group)
            for person, group_ids in groups.items()
            for group in group_ids
        ]
        * 2,
    )
    assert_same_rows(
        peer_traits(memberships, frame(EDGE_SCHEMA, *traits), few_groups), expected
    )


def test_similar_nodes_is_exact_with_popular_and_rare_products(frame):
    rng = random.Random(8)
    baskets = [
        {int(rng.paretovariate(0.4)) % 300 for _ in range(rng.randint(1, 14))}
        for _ in range(300)
    ]
    expected = []
    for buyer, basket in enumerate(baskets):
        overlaps = [
            (-len(basket & other) / len(basket | other), peer, len(basket & other))
            for peer, other in enumerate(baskets)
        ]
        top_peers = sorted(
            entry for entry in overlaps if entry[2] and entry[1] != buyer
        )[:3]
        expected += [
            (buyer, peer, shared, -score, rank)
            for rank, (score, peer, shared) in enumerate(top_peers, 1)
        ]
    purchases = frame(
        EDGE_SCHEMA,
        *(
            (buyer, product)
            for buyer, basket in enumerate(baskets)
            for product in basket
        ),
    )
    assert_same_rows(similar_nodes(purchases, 3), expected)


def test_overlap_candidates_are_bounded_for_popular_products(spark):
    purchases = spark.range(6 * 4000).selectExpr(
        "id DIV 6 AS src", "pmod(hash(id), 100) AS dst"
    )
    assert overlap_candidates(purchases, 10).count() <= 4000 * 2**6 * 11


@pytest.mark.usefixtures("everything_is_hot")
@pytest.mark.parametrize("max_hops", [1, 3])
def test_seed_reach_matches_aggregated_seed_node_pairs(frame, max_hops):
    rng = random.Random(9)
    edges = to_undirected(
        frame(
            EDGE_SCHEMA,
            *(
                (rng.randrange(150), int(rng.paretovariate(0.3)) % 150)
                for _ in range(200)
            ),
        )
    )
    seeds = frame("id long", *zip(range(1, 150, 5)), (1,), (999,))
    pairs = within_hops(edges, max_hops, seeds).groupBy("dst")
    expected = pairs.agg(
        F.min("hops"), F.min_by("src", F.struct("hops", "src")), F.count("*")
    )
    assert_same_rows(seed_reach(edges, seeds, max_hops), expected)


def test_find_paths_respects_edge_direction_and_max_hops(frame):
    chain = frame(EDGE_SCHEMA, *((node, node + 1) for node in range(9)))
    paths = find_paths(
        chain, frame("source long, id long", (0, 4), (0, 5), (4, 0), (2, 2)), max_hops=4
    )
    assert_same_rows(
        paths,
        [
            (0, 4, 4, [0, 1, 2, 3, 4]),
            (0, 5, None, None),
            (4, 0, None, None),
            (2, 2, 0, [2]),
        ],
    )


def test_triangles_are_listed_once_without_pairing_hub_neighbours(spark):
    spokes = spark.range(1, 5001).selectExpr("0L AS src", "id AS dst")
    rim = spark.range(1, 5000).selectExpr("id + 1", "id")
    duplicates_and_loops = spokes.selectExpr("dst", "dst % 2 * dst")
    edges = spokes.union(rim).union(duplicates_and_loops)
    actual = triangles(edges).selectExpr("sort_array(array(*))")
    assert_same_rows(actual, [([0, node, node + 1],) for node in range(1, 5000)])
    assert (
        forward_adjacency_lists(*links_and_degrees(edges))
        .selectExpr("max(size(onward))")
        .first()[0]
        <= 3
    )


def test_match_triangle_respects_edge_types_directions_and_predicates(frame):
    choice = random.Random(2).choice
    rows = [
        (
            edge_id,
            choice("XY"),
            choice(range(12)),
            choice(range(12)),
            choice([None, 1, 2]),
        )
        for edge_id in range(160)
    ]
    edges = frame(
        "edge_id int, rel_type string, src_id int, dst_id int, since int", *rows
    )
    x, y = (
        {(src, dst) for _, rel_type, src, dst, _ in rows if rel_type == target_type}
        for target_type in "XY"
    )
    recent = {
        (src, dst)
        for _, rel_type, src, dst, since in rows
        if (rel_type, since) == ("X", 2)
    }
    expected = [
        (a, b, c)
        for a, b, c in permutations(range(12), 3)
        if (a, b) in x and (c, b) in y and (c, a) in recent
    ]
    actual = match_triangle(
        edges, Hop("X"), Hop("Y", reverse=True), Hop("X", where=F.col("since") > 1)
    )
    assert len(expected) > 20
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("broadcast_paths", [0, 1000])
def test_find_paths_prunes_resolved_pairs_from_frontier(
    spark, frame, monkeypatch, broadcast_paths
):
    expanded_sources = []
    original_follow = traversal._TraversalLinks.follow

    def follow_spy(links, frontier, rows):
        expanded_sources.extend(row.source for row in frontier.collect())
        return original_follow(links, frontier, rows)

    monkeypatch.setattr(traversal._TraversalLinks, "follow", follow_spy)
    monkeypatch.setattr(traversal, "BROADCAST_PATHS", broadcast_paths)
    chain = spark.range(30).selectExpr("id AS src", "id + 1 AS dst")
    paths = find_paths(
        chain, frame("source long, id long", (0, 1), (10, 13)), max_hops=9
    )
    assert_same_rows(paths, [(0, 1, 1, [0, 1]), (10, 13, 3, [10, 11, 12, 13])])
    assert len(expanded_sources) == 1 + 3


def test_candidate_scoring_bounds_partition_size_with_many_buyers(spark, monkeypatch):
    score_dfs = []

    def candidate_scores_spy(*args):
        score_dfs.append(products.candidate_scores(*args))
        return score_dfs[-1]

    monkeypatch.setattr(products, "TASK_ROWS", 200)
    monkeypatch.setattr(
        "polyloom.operators.graph.suggestions.candidate_scores", candidate_scores_spy
    )
    purchases = spark.range(1000).selectExpr(
        "id AS src", "explode(array(id, (id + 1) % 1000)) AS dst"
    )
    expected = [
        (src, (src + offset) % 1000, 1) for src in range(1000) for offset in (-1, 2)
    ]
    assert_same_rows(recommend(purchases, 3).select("src", "dst", "score"), expected)
    assert get_max_partition_size(score_dfs[0]) < 200


@pytest.mark.parametrize("saving", [0, 10**9], ids=["with shortlists", "without"])
def test_recommendations_are_exact_when_joins_span_many_tasks(
    spark, frame, monkeypatch, saving
):
    monkeypatch.setattr(products, "TASK_ROWS", 2000)
    monkeypatch.setattr(products, "_is_small", lambda *_: False)
    rng = random.Random(9)
    baskets = [{buyer % 2, *rng.sample(range(2, 200), 2)} for buyer in range(150)] + [
        set(range(2, 60))
    ]
    expected = []
    for buyer, basket in enumerate(baskets):
        scores = Counter(
            product
            for other in baskets
            for _ in basket & other
            for product in other - basket
        )
        top_products = sorted((-score, product) for product, score in scores.items())[
            :3
        ]
        expected += [
            (buyer, product, -score, rank)
            for rank, (score, product) in enumerate(top_products, 1)
        ]
    purchases = frame(
        EDGE_SCHEMA,
        *(
            (buyer, product)
            for buyer, basket in enumerate(baskets)
            for product in basket
        ),
    )
    with session_settings(spark, {products.HUB_MIN_ROWS_SAVED_SETTING: saving}):
        assert_same_rows(recommend(purchases, 3), expected)
