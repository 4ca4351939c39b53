"""Property graph of labelled nodes and typed, directed edges. Additional columns are treated as properties."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.columns import all_of, alias_columns
from polyloom.operators.changes import delete_where
from polyloom.operators.documents import update_many
from polyloom.operators.relational import union_tables
from polyloom.plans.skew import join_lookup, tiled_join
from polyloom.sources.exports import Export
from polyloom.sources.filesystem import join_path

_ENDPOINTS = ("src", "dst")


class Hop(NamedTuple):
    """One edge in a path pattern, with an optional `where` predicate. Traversed backwards if `reverse` is set."""

    rel_type: str
    reverse: bool = False
    where: Column | None = None

    def steps(self, edges: DataFrame) -> DataFrame:
        """Return matching edges as `src`, `dst` and `edge_id`, oriented in the traversal direction."""
        matching_edges = edges.filter(F.col("rel_type") == self.rel_type)
        if self.where is not None:
            matching_edges = matching_edges.filter(self.where)
        endpoint_cols = [
            f"{endpoint}_id"
            for endpoint in (reversed(_ENDPOINTS) if self.reverse else _ENDPOINTS)
        ]
        return matching_edges.select(*endpoint_cols, "edge_id").toDF(
            *_ENDPOINTS, "edge_id"
        )


@dataclass(frozen=True)
class PropertyGraph:
    """`nodes` has `label` and `id`; `edges` has `edge_id`, `rel_type`, `src_label`, `src_id`, `dst_label`, `dst_id`."""

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def build(
        cls, node_tables: Mapping[str, DataFrame], edges: DataFrame
    ) -> PropertyGraph:
        """Build a graph from one node table per label, each with an `id` column.

        Endpoints whose label has no table become nodes without properties. Edges referencing an id that is missing
        from its label's table are dropped.
        """
        endpoints = F.array(
            *(
                F.struct(
                    *alias_columns(
                        label=F.col(f"{endpoint}_label"), id=F.col(f"{endpoint}_id")
                    )
                )
                for endpoint in _ENDPOINTS
            )
        )
        inferred_nodes = (
            edges.select(F.inline(endpoints))
            .filter(~F.col("label").isin(*node_tables))
            .distinct()
        )
        explicit_nodes = union_tables(
            table.select(F.lit(label).alias("label"), "*")
            for label, table in node_tables.items()
        )
        for endpoint in _ENDPOINTS:
            joined = join_lookup(
                edges,
                _as_endpoint(explicit_nodes, endpoint).withColumn(
                    "_known", F.lit(True)
                ),
                _endpoint_keys(endpoint),
            )
            edges = joined.filter(
                F.col("_known") | ~F.col(f"{endpoint}_label").isin(*node_tables)
            ).drop("_known")
        return cls(union_tables([explicit_nodes, inferred_nodes]), edges)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PropertyGraph:
        """Load the graph stored under `path`."""
        return cls(
            *(
                Export(spark, join_path(path, name)).read()
                for name in ("nodes", "edges")
            )
        )

    def save(self, path: str) -> PropertyGraph:
        """Write nodes sorted by label and edges by type to enable data skipping, and return the reloaded graph."""
        spark = self.nodes.sparkSession
        Export(spark, join_path(path, "nodes"), sort_by=["label", "id"]).replace(
            self.nodes
        )
        Export(spark, join_path(path, "edges"), sort_by=["rel_type", "src_id"]).replace(
            self.edges
        )
        return self.load(spark, path)

    def find_nodes(self, label: str, **properties: Any) -> DataFrame:
        """Return the nodes with the given label and property values."""
        return self.nodes.filter(
            all_of(
                F.col(name) == value
                for name, value in (properties | {"label": label}).items()
            )
        )

    def set_properties(self, where: Column, **properties: Column) -> PropertyGraph:
        """Set properties on the matching nodes; new properties are null on all other nodes."""
        return PropertyGraph(
            update_many(self.nodes, where, properties).drop("matched", "modified"),
            self.edges,
        )

    def detach_delete(self, where: Column) -> PropertyGraph:
        """Delete the matching nodes and their incident edges."""
        edges = self.edges
        for endpoint in _ENDPOINTS:
            edges = join_lookup(
                edges,
                _as_endpoint(self.nodes.filter(where), endpoint),
                _endpoint_keys(endpoint),
                "left_anti",
            )
        return PropertyGraph(delete_where(self.nodes, where), edges)

    def edge_counts(self, label: str) -> DataFrame:
        """Return `edge_count` per `id` with this label, over all edge types and directions. Self-loops count once."""
        endpoints = F.array_distinct(
            F.array(
                *(
                    F.when(F.col(f"{endpoint}_label") == label, F.col(f"{endpoint}_id"))
                    for endpoint in _ENDPOINTS
                )
            )
        )
        endpoint_ids = self.edges.select(F.explode(endpoints).alias("id")).dropna()
        return endpoint_ids.groupBy("id").agg(F.count("*").alias("edge_count"))

    def aggregate_incoming(
        self, label: str, rel_types: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        """Aggregate incoming edges of the given types per node with this label, omitting nodes that have none."""
        incoming = self.edges.filter(F.col("rel_type").isin(*rel_types)).groupBy(
            F.col("dst_id").alias("id")
        )
        return self.find_nodes(label).join(
            incoming.agg(*alias_columns(**aggregates)), "id"
        )

    def match(self, hops: Sequence[Hop], start: DataFrame | None = None) -> DataFrame:
        """Return all paths that match `hops` without reusing an edge, as id columns `node_0`, `node_1` and so on.

        `start` restricts `node_0` to its `id` values. Pass it whenever possible, because paths fan out at hubs.
        """
        paths = (
            None
            if start is None
            else start.select(F.col("id").alias("node_0")).distinct()
        )
        for index, hop in enumerate(hops, 1):
            hop_edges = hop.steps(self.edges).toDF(
                f"node_{index - 1}", f"node_{index}", f"edge_{index}"
            )
            paths = (
                hop_edges
                if paths is None
                else tiled_join(paths, hop_edges, f"node_{index - 1}")
            )
            paths = paths.filter(
                all_of(
                    F.col(f"edge_{index}") != F.col(f"edge_{prev_index}")
                    for prev_index in range(1, index)
                )
            )
        return paths.select(*(f"node_{index}" for index in range(len(hops) + 1)))

    def statistics(self) -> DataFrame:
        """Return `item_count` per `kind` (node or edge) and `name` (label or type)."""
        nodes = self.nodes.select(
            F.lit("node").alias("kind"), F.col("label").alias("name")
        )
        items = nodes.union(self.edges.select(F.lit("edge"), "rel_type"))
        return items.groupBy("kind", "name").agg(F.count("*").alias("item_count"))


def edge_pairs(edges: DataFrame, *rel_types: str) -> DataFrame:
    """Return edges of the given types (default: all) as (src, dst), keeping duplicates and self-loops."""
    filtered = edges.filter(F.col("rel_type").isin(*rel_types)) if rel_types else edges
    return filtered.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))


def reverse_links(links: DataFrame) -> DataFrame:
    """Reverse each edge by swapping `src` and `dst`."""
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def to_undirected(pairs: DataFrame) -> DataFrame:
    """Return each edge in both directions, dropping duplicates and self-loops."""
    both_directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return (
        pairs.filter(F.col("src") != F.col("dst"))
        .select(F.inline(both_directions))
        .distinct()
    )


def _endpoint_keys(endpoint: str) -> list[str]:
    return [f"{endpoint}_label", f"{endpoint}_id"]


def _as_endpoint(nodes: DataFrame, endpoint: str) -> DataFrame:
    return nodes.select("label", "id").toDF(*_endpoint_keys(endpoint))
