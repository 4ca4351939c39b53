"""Triangle enumeration, triangle pattern matching and clustering coefficients.

Each edge is oriented from its lower-degree to its higher-degree endpoint (Chiba and Nishizeki, 1985). This bounds
out-degree by sqrt(2m) for m edges and leaves hubs with very few outgoing edges. Each triangle is found once, by
intersecting the adjacency lists of its two lowest-ranked nodes. Pairs of a hub's neighbours are never enumerated.
"""

from __future__ import annotations

from itertools import combinations, pairwise, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyloom.functions.columns import all_of, evaluate_once, alias_columns
from polyloom.operators.graph.model import Hop
from polyloom.operators.relational import union_tables
from polyloom.plans.skew import join_lookup
from polyloom.plans.workspace import materialize


def triangles(pairs: DataFrame) -> DataFrame:
    """Return each triangle in the (src, dst) pairs once, as `first`, `second` and `third` by ascending degree and id.

    Ignores edge direction, duplicates and self-loops.
    """
    triangle_links = _triangle_links(forward_adjacency_lists(*links_and_degrees(pairs)))
    return triangle_links.select("first", "second", F.explode("thirds").alias("third"))


def match_triangle(
    edges: DataFrame, first_hop: Hop, second_hop: Hop, closing_hop: Hop
) -> DataFrame:
    """Return all cycles of three distinct nodes (`node_0`, `node_1`, `node_2`) that match the given hops.

    Parallel edges produce a single match. Joining hop by hop would enumerate all pairs of a hub's neighbours before the
    last hop filters most out. Instead, list the triangles of all matching edges and test each one's six permutations.
    """
    is_descending = (F.col("src") > F.col("dst")).cast("int")
    hop_edges = union_tables(
        hop.steps(edges).withColumn("bit", (1 + is_descending) * (1 << 2 * hop_index))
        for hop_index, hop in enumerate((first_hop, second_hop, closing_hop))
    )
    # Each edge has a bitmask with two bits per hop: one for a match from lower to higher id, one for the reverse.
    endpoints = alias_columns(src=F.least("src", "dst"), dst=F.greatest("src", "dst"))
    links = materialize(
        hop_edges.filter(F.col("src") != F.col("dst"))
        .groupBy(*endpoints)
        .agg(F.bit_or("bit").alias("fits"))
    )
    sorted_ids = F.sort_array(F.array("first", "second", "third"))
    candidates = triangles(links).select(
        *(sorted_ids[index].alias(name) for index, name in enumerate("abc"))
    )
    for edge_keys in combinations("abc", 2):
        candidates = join_lookup(
            candidates, links.toDF(*edge_keys, "".join(edge_keys)), edge_keys, "inner"
        )

    def matches_hop(hop_index: int, src_col: str, dst_col: str) -> Column:
        return (
            F.bit_get(
                "".join(sorted([src_col, dst_col])),
                F.lit(2 * hop_index + (src_col > dst_col)),
            )
            == 1
        )

    def match_permutation(order: tuple[str, ...]) -> Column:
        is_match = all_of(
            matches_hop(hop_index, *edge)
            for hop_index, edge in enumerate(pairwise([*order, order[0]]))
        )
        return F.when(
            is_match,
            F.struct(
                *(
                    F.col(name).alias(f"node_{index}")
                    for index, name in enumerate(order)
                )
            ),
        )

    return candidates.select(
        F.inline(F.array_compact(F.array(*map(match_permutation, permutations("abc")))))
    )


def clustering_coefficients(pairs: DataFrame) -> DataFrame:
    """Return the `degree`, `triangle_count` and local `clustering` coefficient of each non-isolated `id`."""
    links, degrees = links_and_degrees(pairs)
    triangle_nodes = F.posexplode(F.concat(F.array("first", "second"), "thirds")).alias(
        "place", "id"
    )
    triangle_links = _triangle_links(
        forward_adjacency_lists(links, degrees)
    ).withColumn("closed", F.array_size("thirds"))
    contribution = F.when(F.col("place") < 2, F.col("closed")).otherwise(1)
    counts = (
        triangle_links.select("closed", triangle_nodes)
        .groupBy("id")
        .agg(F.sum(contribution).alias("found"))
    )
    triangle_count = F.coalesce("found", F.lit(0))
    degree = F.col("degree")
    coefficient = F.coalesce(
        F.try_divide(2 * triangle_count, degree.cast("double") * (degree - 1)),
        F.lit(0.0),
    )
    return degrees.join(counts, "id", "left").select(
        "id",
        degree,
        *alias_columns(triangle_count=triangle_count, clustering=coefficient),
    )


def links_and_degrees(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated undirected edges (src, dst) and node degrees (id, degree), excluding self-loops."""
    without_self_loops = pairs.filter(F.col("src") != F.col("dst"))
    links = materialize(
        without_self_loops.select(F.least("src", "dst"), F.greatest("src", "dst"))
        .toDF("src", "dst")
        .distinct()
    )
    endpoints = links.select(F.explode(F.array("src", "dst")).alias("id"))
    return links, materialize(endpoints.groupBy("id").agg(F.count("*").alias("degree")))


def forward_adjacency_lists(links: DataFrame, degrees: DataFrame) -> DataFrame:
    """For each `id`, collect the neighbours that rank higher by (degree, id) into `onward`, sorted in that order."""
    for endpoint in ("src", "dst"):
        links = join_lookup(
            links, degrees.toDF(endpoint, f"{endpoint}_degree"), [endpoint], "inner"
        )
    sort_keys = [
        F.struct(
            F.col(f"{endpoint}_degree").alias("degree"), F.col(endpoint).alias("id")
        )
        for endpoint in ("src", "dst")
    ]
    by_lower_endpoint = links.groupBy(F.least(*sort_keys)["id"].alias("id"))
    return materialize(
        by_lower_endpoint.agg(
            F.sort_array(F.collect_list(F.greatest(*sort_keys)))["id"].alias("onward")
        )
    )


def _triangle_links(adjacency_lists: DataFrame) -> DataFrame:
    """Return edges (`first`, `second`) with their common forward neighbours as `thirds`, omitting edges with none."""
    links = adjacency_lists.select(
        F.col("id").alias("first"),
        "onward",
        F.posexplode("onward").alias("place", "second"),
    )
    later_neighbours = F.slice(
        "onward", F.col("place") + 2, F.array_size("onward")
    ).alias("later")
    candidates = links.filter(F.col("place") + 1 < F.array_size("onward")).select(
        "first", "second", later_neighbours
    )
    joined = join_lookup(
        candidates, adjacency_lists.toDF("second", "onward"), ["second"], "inner"
    )
    intersections = joined.select(
        "first",
        "second",
        evaluate_once(F.array_intersect("onward", "later")).alias("thirds"),
    )
    return intersections.filter(F.array_size("thirds") > 0)
