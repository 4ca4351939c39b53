"""Exact top-N recommendations and node similarity, without enumerating all pairs of a hub's neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyloom.functions.columns import alias_columns
from polyloom.functions.nested import contains
from polyloom.functions.numeric import sum_or_zero
from polyloom.operators.graph.model import reverse_links, to_undirected
from polyloom.plans.products import bounded_join, candidate_scores, get_hub_size
from polyloom.plans.skew import (
    join_lookup,
    explode_subsets,
    repartition_small_scan,
    tiled_join,
    top_n_per_key,
    with_group_totals,
)
from polyloom.plans.workspace import materialize, materialize_with_metrics

_MAX_POPULAR_TARGETS = 14


def recommend(purchases: DataFrame, limit: int) -> DataFrame:
    """Recommend the top unpurchased items `dst` for each buyer `src` using collaborative filtering.

    `score` is the number of paths buyer -> shared item -> other buyer -> item.
    """
    distinct_purchases = materialize(purchases.distinct())
    return _top_by_score(
        _count_paths_to_non_neighbours(
            distinct_purchases, reverse_links(distinct_purchases), limit
        ),
        limit,
    )


def suggest_links(pairs: DataFrame, limit: int) -> DataFrame:
    """Return the top non-neighbours `dst` of each `src`, ranked by number of undirected two- and three-hop paths.

    `score` counts all such paths and `mutual` only the two-hop ones. Between non-neighbours, these walks cannot
    revisit a node. A two-hop path is counted as a three-hop path with a self-loop in the middle.
    """
    links = materialize(to_undirected(pairs))
    self_loops = links.select("src", F.col("src").alias("dst")).distinct()
    candidates = _count_paths_to_non_neighbours(
        links, links.union(self_loops), limit + 1
    ).filter(F.col("src") != F.col("dst"))
    suggestions = materialize(_top_by_score(candidates, limit))
    first_hops = join_lookup(
        links.toDF("src", "via"), suggestions.select("src", "dst"), ["src"], "inner"
    )
    mutual_counts = (
        first_hops.join(links.toDF("via", "dst"), ["via", "dst"])
        .groupBy("src", "dst")
        .agg(F.count("*").alias("mutual"))
    )
    return suggestions.join(mutual_counts, ["src", "dst"], "left").fillna({"mutual": 0})


def similar_nodes(pairs: DataFrame, limit: int) -> DataFrame:
    """Return the top `other` sources per `src` by `jaccard` similarity of target sets, with the `shared` count."""
    shared = F.col("shared")
    jaccard = shared / (F.col("node.size") + F.col("peer.size") - shared)
    scored = (
        overlap_candidates(pairs, limit)
        .groupBy("node", "peer")
        .agg(F.max(shared).alias("shared"))
    )
    scored = scored.select(
        *alias_columns(
            src=F.col("node.id"), other=F.col("peer.id"), shared=shared, jaccard=jaccard
        )
    )
    return top_n_per_key(scored, ["src"], [F.desc("jaccard"), "other"], limit)


def overlap_candidates(pairs: DataFrame, limit: int) -> DataFrame:
    """Return (`node`, `peer`) candidates with lower bounds on `shared`, including the exact count for the top peers.

    Sources are joined directly only on rare targets. Among sources that share just a set of popular targets, those
    with the fewest targets are the most similar. Each subset of a source's popular targets therefore keeps only its
    `limit + 1` lowest-degree sources, so the row count per source does not grow with the number of sources.
    """
    with_source_counts = with_group_totals(
        pairs.distinct(), ["dst"], holders=F.count("*")
    )
    node = F.struct("size", F.col("src").alias("id")).alias("node")
    node_targets = materialize(
        with_group_totals(with_source_counts, ["src"], size=F.count("*")).select(
            node, "dst", "holders"
        )
    )
    hub_targets = node_targets.filter(
        F.col("holders") > get_hub_size(pairs.sparkSession)
    )
    ranked = top_n_per_key(
        hub_targets, ["node"], [F.desc("holders"), "dst"], _MAX_POPULAR_TARGETS
    )
    # Each extra target doubles the subset count, so include it only if that is cheaper than joining to its sources.
    eligible_targets = ranked.filter(F.col("holders") > F.pow(2, F.col("rank") + 1))
    popular_targets = materialize(
        eligible_targets.groupBy("node").agg(
            F.sort_array(F.collect_list("dst")).alias("popular")
        )
    )

    subsets = explode_subsets(
        repartition_small_scan(popular_targets), "popular", "subset"
    )
    lowest_degree_peers = top_n_per_key(
        subsets, ["subset"], ["node"], limit + 1
    ).select("subset", F.col("node").alias("peer"))
    subset_candidates = join_lookup(
        subsets, lowest_degree_peers, ["subset"], "inner"
    ).select("node", "peer", F.size("subset").alias("shared"))

    with_popular = join_lookup(node_targets, popular_targets, ["node"]).select(
        "dst", "node", "popular"
    )
    rare_targets = with_popular.filter(~contains("popular", F.col("dst")))
    joined = tiled_join(
        rare_targets, with_popular.toDF("dst", "peer", "peer_popular"), "dst"
    )
    forward_pair = F.struct("node", "peer")
    reverse_pair = F.struct(*alias_columns(node=F.col("peer"), peer=F.col("node")))
    # Emit the reverse pair when the target is popular for the peer, since the join does not produce it.
    directions = F.array_compact(
        F.array(
            forward_pair, F.when(contains("peer_popular", F.col("dst")), reverse_pair)
        )
    )
    popular_overlap = F.coalesce(
        F.array_size(F.array_intersect("popular", "peer_popular")), F.lit(0)
    ).alias("in_common")
    rare_candidates = (
        joined.select(F.inline(directions), popular_overlap)
        .groupBy("node", "peer")
        .agg(F.count("*") + F.max("in_common"))
    )
    return subset_candidates.union(rare_candidates).filter(
        F.col("node.id") != F.col("peer.id")
    )


def _top_by_score(scores: DataFrame, limit: int) -> DataFrame:
    return top_n_per_key(scores, ["src"], [F.desc("score"), "dst"], limit)


def _count_paths_to_non_neighbours(
    links: DataFrame, middle_links: DataFrame, limit: int
) -> DataFrame:
    """Count `links` -> `middle_links` -> `links` paths to at least the top `limit` non-neighbours of each `src`.

    Each middle edge is pre-joined to the edges of its lower-degree endpoint. The other endpoint's edges remain a
    single list, so the cost of a hub at either endpoint is bounded by its degree.
    """
    in_degrees = links.groupBy(F.col("dst").alias("first")).agg(
        F.count("*").alias("arriving")
    )
    out_degrees = links.groupBy(F.col("src").alias("second")).agg(
        F.count("*").alias("leaving")
    )
    with_degrees = join_lookup(
        join_lookup(middle_links.toDF("first", "second"), in_degrees, ["first"]),
        out_degrees,
        ["second"],
    )
    ends_at_hub = F.col("leaving") > F.greatest(
        "arriving", F.lit(get_hub_size(links.sparkSession))
    )
    fan_out = F.when(ends_at_hub, F.col("arriving")).otherwise(F.col("leaving"))
    materialized, join_sizes = materialize_with_metrics(
        with_degrees.select(
            "first", "second", *alias_columns(to_hub=ends_at_hub, fan_out=fan_out)
        ),
        two_steps=sum_or_zero(F.when(~F.col("to_hub"), F.col("fan_out"))),
        to_hubs=sum_or_zero(F.when(F.col("to_hub"), F.col("fan_out"))),
    )
    middle_hops = repartition_small_scan(materialized.drop("fan_out"))
    hub_in_links = middle_hops.filter("to_hub")
    last_hops = links.toDF("second", "dst")

    first_node_key = F.struct(
        *alias_columns(node=F.col("first"), is_hub=F.lit(False))
    ).alias("via")
    hub_key = F.struct(*alias_columns(node=F.col("second"), is_hub=F.lit(True))).alias(
        "via"
    )
    two_hop_paths = bounded_join(
        middle_hops.filter(~F.col("to_hub")),
        last_hops,
        "second",
        join_sizes["two_steps"],
    )
    hub_out_links = join_lookup(
        last_hops, hub_in_links.select("second").distinct(), ["second"], "left_semi"
    )
    suffixes = two_hop_paths.select(first_node_key, "dst").union(
        hub_out_links.select(hub_key, "dst")
    )
    first_hops = links.toDF("src", "first")
    paths_to_hubs = bounded_join(
        first_hops, hub_in_links, "first", join_sizes["to_hubs"]
    )
    prefixes = first_hops.select("src", first_node_key).union(
        paths_to_hubs.select("src", hub_key)
    )

    suffix_counts = materialize(
        suffixes.groupBy("via", "dst").agg(F.count("*").alias("value"))
    )
    weights = materialize(
        prefixes.groupBy("src", "via").agg(F.count("*").alias("weight"))
    )
    # Existing neighbours may rank highest, so extend each source's ranking depth by its degree.
    depths = links.groupBy("src").agg((F.count("*") + limit).alias("depth"))
    return candidate_scores(weights, suffix_counts, depths, links)
