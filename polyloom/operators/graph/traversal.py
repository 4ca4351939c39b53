"""Breadth-first traversals over distinct (src, dst) edges. Apply `to_undirected` first to ignore direction."""

from __future__ import annotations

from contextlib import ExitStack
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyloom.operators.graph.adjacency import Adjacency
from polyloom.operators.graph.model import reverse_links
from polyloom.operators.relational import union_tables
from polyloom.plans.skew import join_lookup, tiled_join
from polyloom.plans.workspace import materialize, materialize_with_metrics

# Maximum frontier size, in paths, for a broadcast join.
BROADCAST_PATHS = 200_000


def within_hops(
    links: DataFrame, max_hops: int, sources: DataFrame | None = None
) -> DataFrame:
    """Return every `dst` within `max_hops` of each `src`, with the minimum number of `hops`.

    Starts from the `id` values of `sources` (default: all nodes). A hub's neighbours are all within two hops of each
    other, so the all-pairs result is quadratic in hub degree; a tiled join distributes the work evenly.
    """
    links = materialize(links.filter(F.col("src") != F.col("dst")))
    first_hops = (
        links
        if sources is None
        else join_lookup(
            links, sources.select(F.col("id").alias("src")), ["src"], "left_semi"
        )
    )
    reached = first_hops.withColumn("hops", F.lit(1))
    for hops in range(2, max_hops + 1):
        if hops > 2:
            reached = materialize(reached)
        frontier = reached.filter(F.col("hops") == hops - 1).select(
            "src", F.col("dst").alias("via")
        )
        expanded = tiled_join(
            frontier, links.withColumnRenamed("src", "via"), "via"
        ).filter(F.col("src") != F.col("dst"))
        candidates = reached.union(expanded.select("src", "dst", F.lit(hops)))
        reached = candidates.groupBy("src", "dst").agg(F.min("hops").alias("hops"))
    return reached


def shortest_paths(
    links: DataFrame, sources: DataFrame, max_hops: int = 5
) -> DataFrame:
    """Return a shortest `path` and its `hops` from each `source` (`sources.id`) to every other `id` within `max_hops`.

    Ties go to the lexicographically smallest path. Only one path per node is ever extended, so the cost matches a
    plain breadth-first search.
    """
    with ExitStack() as exit_stack:
        search = _BreadthFirstSearch(
            _TraversalLinks(links, exit_stack), sources.select("id")
        )
        while search.depth < max_hops and search.frontier_rows:
            search.advance()
    return search.reached.select("source", "id", _hop_count(), "path").filter(
        F.col("hops") > 0
    )


def find_paths(
    links: DataFrame, requests: DataFrame, max_hops: int = 5, symmetric: bool = False
) -> DataFrame:
    """Return a shortest `path` and its `hops` for each requested (source, id), or null if none is within `max_hops`.

    Runs a bidirectional search, always expanding the smaller frontier. A pair is resolved when its frontiers meet, and
    an endpoint is pruned once all its pairs are resolved. Set `symmetric` if `links` contains the reverse of every
    edge, so both searches can share the same adjacency lists.
    """
    requests = materialize(requests)
    pending = requests.select("source", "id").distinct()
    with ExitStack() as exit_stack:
        forward = _TraversalLinks(links, exit_stack)
        backward = (
            forward if symmetric else _TraversalLinks(reverse_links(links), exit_stack)
        )
        searches = {
            "source": _BreadthFirstSearch(forward, pending.select("source")),
            "id": _BreadthFirstSearch(backward, pending.select("id")),
        }
        resolved = [
            pending.filter(F.col("source") == F.col("id")).withColumn(
                "path", F.array("id")
            )
        ]
        pending = pending.filter(F.col("source") != F.col("id"))
        for _ in range(max_hops):
            endpoint = min(searches, key=lambda name: searches[name].frontier_rows)
            searches[endpoint].advance(
                only=pending.select(F.col(endpoint).alias("source"))
            )
            results = pending.join(
                _join_frontiers(pending, searches), ["source", "id"], "left"
            )
            results, metrics = materialize_with_metrics(
                results, unsolved=F.count_if(F.col("path").isNull())
            )
            resolved.append(results.dropna(subset="path"))
            pending = results.filter(F.col("path").isNull()).drop("path")
            if not (metrics["unsolved"] and searches[endpoint].frontier_rows):
                break
    return requests.join(
        union_tables(resolved).select("source", "id", _hop_count(), "path"),
        ["source", "id"],
        "left",
    )


class _TraversalLinks:
    """Edges for a traversal. Small frontiers are broadcast; adjacency lists are built lazily for large ones."""

    def __init__(self, links: DataFrame, exit_stack: ExitStack):
        self._links = materialize(links)
        self._cleanup = exit_stack

    def follow(self, frontier: DataFrame, rows: int) -> DataFrame:
        """Emit each frontier row once per neighbour `dst` of its `id`. `rows` is an upper bound on frontier size."""
        if rows <= BROADCAST_PATHS:
            return self._links.withColumnRenamed("src", "id").join(
                F.broadcast(frontier), "id"
            )
        return self._layout.follow(frontier)

    @cached_property
    def _layout(self) -> Adjacency:
        return self._cleanup.enter_context(Adjacency(self._links))


class _BreadthFirstSearch:
    """Multi-source BFS that tracks the lexicographically smallest shortest `path` from each `source` to each `id`."""

    def __init__(self, links: _TraversalLinks, starts: DataFrame):
        self._links, self.depth = links, 0
        self._enter(
            starts.toDF("id")
            .distinct()
            .select(F.col("id").alias("source"), "id", F.array("id").alias("path"))
        )
        self.reached = self.frontier

    def advance(self, only: DataFrame | None = None) -> None:
        """Expand the frontier one hop for all sources, or just those in `only`. Excluded sources cannot be resumed."""
        frontier = (
            self.frontier
            if only is None
            else self.frontier.join(only, "source", "left_semi")
        )
        expanded = self._links.follow(frontier, self.frontier_rows).select(
            "source", F.col("dst").alias("id"), "path"
        )
        # Mark visited nodes with an empty path, which sorts first and is then filtered out.
        candidates = expanded.union(
            self.reached.select("source", "id", F.array())
        ).groupBy("source", "id")
        unvisited = candidates.agg(F.min("path").alias("path")).filter(
            F.array_size("path") > 0
        )
        self._enter(unvisited.withColumn("path", F.array_append("path", F.col("id"))))
        self.reached, self.depth = (
            self.reached.unionByName(self.frontier),
            self.depth + 1,
        )

    def _enter(self, frontier: DataFrame) -> None:
        self.frontier, metrics = materialize_with_metrics(frontier, rows=F.count("*"))
        self.frontier_rows = metrics["rows"]


def _join_frontiers(
    pairs: DataFrame, searches: dict[str, _BreadthFirstSearch]
) -> DataFrame:
    """Return the minimum `path` for each pair whose frontiers intersect, joining the smaller frontier first."""
    extra_join_keys = []
    for endpoint in sorted(searches, key=lambda name: searches[name].frontier_rows):
        pairs = join_lookup(
            pairs,
            searches[endpoint].frontier.toDF(endpoint, "middle", f"from_{endpoint}"),
            [endpoint, *extra_join_keys],
            "inner",
        )
        extra_join_keys = ["middle"]
    full_path = F.concat(
        "from_source", F.reverse(F.slice("from_id", 1, F.array_size("from_id") - 1))
    )
    return pairs.groupBy("source", "id").agg(F.min(full_path).alias("path"))


def _hop_count() -> Column:
    return (F.array_size("path") - 1).alias("hops")
