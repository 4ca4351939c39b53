"""Community detection: connected components and label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyloom.operators.graph.adjacency import Adjacency
from polyloom.operators.graph.model import to_undirected
from polyloom.plans.skew import join_lookup
from polyloom.plans.workspace import IterationCheckpointer


def connected_components(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the `id` and `component` of every node and edge endpoint, labelling components by their minimum id.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is a star centred on
    its minimum id. Converges in a logarithmic number of iterations, even on long chains, and never adds edges.
    """
    checkpointer = IterationCheckpointer(pairs.sparkSession)
    ordered = pairs.select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    edges = ordered.filter(F.col("high") != F.col("low"))
    previous_fingerprint = None
    while True:
        contracted = _small_star(_large_star(edges))
        edges, fingerprint = checkpointer.save(
            contracted, size=F.count("*"), digest=F.bit_xor(F.xxhash64("high", "low"))
        )
        if fingerprint == previous_fingerprint:
            break
        previous_fingerprint = fingerprint
    ids = nodes.select("id").union(pairs.select(F.explode(F.array("src", "dst"))))
    return (
        ids.select("id", F.col("id").alias("low"))
        .union(edges)
        .groupBy("id")
        .agg(F.min("low").alias("component"))
    )


def label_propagation(pairs: DataFrame, iterations: int = 10) -> DataFrame:
    """Assign a community `label` to each non-isolated `id`, using a deterministic variant of Raghavan et al. (2007).

    Nodes synchronously adopt the most frequent label among themselves and their neighbours; ties go to the smallest.
    """
    checkpointer = IterationCheckpointer(pairs.sparkSession)
    with Adjacency(to_undirected(pairs)) as graph:
        labels = graph.nodes.withColumn("label", F.col("id"))
        for _ in range(iterations):
            neighbour_labels = graph.send(labels).select(
                F.col("dst").alias("id"), "label"
            )
            grouped_labels = labels.unionByName(
                neighbour_labels, allowMissingColumns=True
            ).groupBy("id", "label")
            label_counts = grouped_labels.agg(
                F.max("degree").alias("degree"), F.count("*").alias("votes")
            )
            top_label = F.min(F.struct(-F.col("votes"), "label"))["label"]
            labels, _ = checkpointer.save(
                label_counts.groupBy("id").agg(
                    F.max("degree").alias("degree"), top_label.alias("label")
                )
            )
    return labels.select("id", "label")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher-id neighbours to the minimum id among the node and its neighbours."""
    parents = (
        edges.groupBy("high").agg(F.min("low").alias("parent")).toDF("low", "parent")
    )
    return join_lookup(edges, parents, ["low"]).select(
        "high", F.coalesce("parent", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id among them."""
    with_parent = join_lookup(
        edges, edges.groupBy("high").agg(F.min("low").alias("parent")), ["high"]
    )
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_parent.select(
        child.alias("high"), F.col("parent").alias("low")
    ).distinct()
