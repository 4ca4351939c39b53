"""Trait counts over each person's peers, defined as the other members of any of their groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyloom.operators.relational import union_tables
from polyloom.plans.skew import (
    join_lookup,
    explode_subsets,
    repartition_small_scan,
    tiled_join,
    top_n_per_key,
    with_group_totals,
)
from polyloom.plans.workspace import materialize, materialize_with_metrics


def peer_traits(
    memberships: DataFrame, traits: DataFrame, max_subset_size: int = 10
) -> DataFrame:
    """Return the distinct `peer_count` and minimum peer id (`first_peer`) per `person` and `trait`.

    The inputs are (person, group) and (person, trait). To avoid a self-join within groups, traits are counted for
    every subset of a person's groups, and inclusion-exclusion over those subsets counts each peer once. This covers
    each person's `max_subset_size` largest groups. People are joined directly to their peers only through any
    remaining, smaller groups.
    """
    traits = materialize(traits.toDF("person", "trait").distinct())
    with_sizes = materialize(
        with_group_totals(
            memberships.toDF("person", "group").distinct(), ["group"], size=F.count("*")
        )
    )
    ranked = top_n_per_key(
        with_sizes, ["person"], [F.desc("size"), "group"], max_subset_size + 1
    ).groupBy("person")
    largest_groups = F.sort_array(
        F.collect_list(F.when(F.col("rank") <= max_subset_size, F.col("group")))
    ).alias("groups")
    people, metrics = materialize_with_metrics(
        ranked.agg(largest_groups, F.max("rank").alias("rank")), most=F.max("rank")
    )
    people = people.drop("rank")

    terms = _overlapping_group_terms(people, traits)
    if (metrics["most"] or 0) > max_subset_size:
        members = join_lookup(with_sizes, people, ["person"]).select(
            "person", "group", "groups"
        )
        remaining_memberships = members.filter(
            ~F.array_contains("groups", F.col("group"))
        )
        candidates = tiled_join(
            remaining_memberships, members.toDF("peer", "group", "peer_groups"), "group"
        )
        candidates = candidates.filter(~F.arrays_overlap("groups", "peer_groups"))
        pairs = (
            candidates.select("person", "peer")
            .union(candidates.select("peer", "person"))
            .distinct()
        )
        terms.append(
            join_lookup(
                pairs, traits.toDF("peer", "trait"), ["peer"], "inner"
            ).withColumn("peers", F.lit(1))
        )
    totals = union_tables(terms).groupBy("person", "trait")
    return totals.agg(
        F.sum("peers").alias("peer_count"), F.min("peer").alias("first_peer")
    ).filter("peer_count > 0")


def _overlapping_group_terms(people: DataFrame, traits: DataFrame) -> list[DataFrame]:
    """Return inclusion-exclusion terms (person, trait, peers, peer) for people whose `groups` overlap."""
    combinations = materialize(explode_subsets(people, "groups", "combination"))

    member_traits = join_lookup(combinations, traits, ["person"], "inner")
    sign = F.when(F.size("combination") % 2 == 1, 1).otherwise(-1)
    signed_counts = member_traits.groupBy("combination", "trait").agg(
        F.sum(sign).alias("peers")
    )
    # Keep the two smallest ids per group and trait, since the smallest may be the person's own.
    first_members = top_n_per_key(
        member_traits.filter(F.size("combination") == 1),
        ["combination", "trait"],
        ["person"],
        2,
    )
    smallest_ids = first_members.groupBy("combination", "trait").agg(
        F.sort_array(F.collect_list("person")).alias("least")
    )
    trait_stats = signed_counts.join(smallest_ids, ["combination", "trait"], "left")

    first_peer = F.coalesce(
        F.nullif(F.get("least", 0), F.col("person")), F.get("least", 1)
    ).alias("peer")
    terms = join_lookup(
        repartition_small_scan(combinations), trait_stats, ["combination"], "inner"
    )
    own_traits = join_lookup(traits, people.select("person"), ["person"], "left_semi")
    return [
        terms.select("person", "trait", "peers", first_peer),
        own_traits.withColumn("peers", F.lit(-1)),
    ]
