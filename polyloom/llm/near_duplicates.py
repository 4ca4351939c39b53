"""Near-duplicate detection by Jaccard similarity of shingle sets, using locality-sensitive hashing (LSH).

1. Compute the LSH bands of each document's SuperMinHash signature in a single pass. Exact duplicates are linked
   immediately, and only one representative continues to the next steps.
2. The minimum id in an LSH bucket is its pivot. Buckets that share a pivot are merged into a star, so a document is
   shuffled to a few stars instead of dozens of buckets, and any two documents that share a band still share a star.
3. Split large stars into overlapping blocks of bounded size. Each task compares the exact shingle sets in a block,
   merges similar documents with union-find, and emits only a spanning forest. The forests are then merged.
4. For multi-block stars that still span several components, the exact filters in `crowds` generate the remaining
   candidate pairs, and only those texts are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyloom.functions.columns import alias_columns
from polyloom.functions.numeric import sum_or_zero
from polyloom.llm.arrays import (
    list_array,
    bounds_to_row_indices,
    run_bounds,
    struct_array,
)
from polyloom.llm.corpus import IdSet, map_text_batches, text_slices, sanitized_text
from polyloom.llm.crowds import find_candidate_pairs
from polyloom.llm.signatures import band_keys, shingle_sets, super_min_hash
from polyloom.operators.graph.communities import connected_components
from polyloom.plans.skew import join_lookup, with_group_totals
from polyloom.plans.workspace import materialize, materialize_with_metrics
from polyloom.session import parallelism
from polyloom.sources.records import create_empty_df

# Per-member overhead added to the text size when sizing blocks, so the member count is bounded too.
_MEMBER_BYTES = 1024
_MATRIX_CELLS = 1 << 22
_TASK_BYTES = 64 << 20
_TEXT_KEY = ["doc_id", "member"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their `shingle_words`-word shingle sets have a Jaccard similarity of at least `percent`.

    The false negative rate for a pair with similarity s is about (1 - s ** band_rows) ** bands: by default three in a
    million at the threshold, and far lower above it. Each task compares about `block_bytes` of text at a time.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_rows: int = 6
    block_bytes: int = 1 << 20


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the component's minimum id) and `kept` (true if the row has that id).

    Null texts and texts without words never match. Rows that share an id are treated as one document with the matches
    of all its texts. Rows with a null id never match, get a null component and are kept. Texts are never truncated.
    Other columns are neither read nor returned. Empty input produces empty output.
    """
    sketch = map_text_batches(
        partial(_compute_sketches, similarity=similarity),
        "n_shingles long, bands array<long>",
    ).alias("sketch")
    digest = F.substring(F.unhex(F.sha2(sanitized_text(), 256)), 1, 20).alias("digest")
    weight = (F.octet_length(sanitized_text()) + _MEMBER_BYTES).alias("weight")
    sketched = documents.select(*_text_key(), weight, digest, sketch)
    sketches = materialize(sketched.select(*_TEXT_KEY, "weight", "digest", "sketch.*"))
    eligible = sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    duplicate_digests = _find_shared_keys(eligible, ["digest"], "first_copy")
    eligible = materialize(
        join_lookup(eligible, duplicate_digests, ["digest"]).select(
            "doc_id", "first_copy", "bands"
        )
    )
    is_duplicate = F.coalesce(F.col("first_copy") < F.col("doc_id"), F.lit(False))

    components = _find_components(
        documents,
        sketches,
        _build_star_edges(eligible.filter(~is_duplicate)),
        similarity,
    )
    groups = _merge_forests(
        components.union(eligible.filter(is_duplicate).select("doc_id", "first_copy"))
    )
    component = F.coalesce("component", "doc_id")
    return sketches.join(materialize(groups), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        *alias_columns(
            component_id=component, kept=component.eqNullSafe(F.col("doc_id"))
        ),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each group, with all its columns. Repeated rows are deduplicated."""
    groups = near_duplicate_groups(documents, similarity).filter(
        F.col("doc_id").isNotNull()
    )
    affected = materialize(
        groups.groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    duplicate_id_rows = IdSet(affected.filter("kept")).members(documents)
    return (
        IdSet(affected)
        .others(documents)
        .union(duplicate_id_rows.dropDuplicates(["doc_id", "text"]))
    )


class UnionFind:
    """Disjoint sets of ids, each represented by its minimum id."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def find(self, member: int) -> int:
        """Return the root (minimum id) of the set containing `member`."""
        root = member
        while root in self._parents:
            root = self._parents[root]
        while member != root:
            self._parents[member], member = root, self._parents[member]
        return root

    def union(self, members: list[int]) -> None:
        """Merge the sets containing `members`."""
        min_root, *other_roots = sorted({self.find(member) for member in members})
        self._parents.update(dict.fromkeys(other_roots, min_root))

    def forest(self) -> list[tuple[int, int]]:
        """Return an (id, root) pair for every non-root id."""
        return [(member, self.find(member)) for member in self._parents]


def _text_key() -> list[Column]:
    """Return the key columns `doc_id` and `member`, a hash that distinguishes texts sharing an id."""
    doc_id = F.col("doc_id").cast("long")
    return alias_columns(doc_id=doc_id, member=F.xxhash64(doc_id, sanitized_text()))


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    shingles, bounds = shingle_sets(texts, similarity.shingle_words)
    keys = band_keys(
        super_min_hash(shingles, bounds, similarity.bands * similarity.band_rows),
        similarity.bands,
    )
    bands = list_array(
        keys.ravel().view(np.int64), similarity.bands * np.arange(len(bounds))
    )
    return struct_array(n_shingles=np.diff(bounds), bands=bands)


def _find_shared_keys(rows: DataFrame, keys: list[str], min_id_col: str) -> DataFrame:
    """Return keys shared by multiple documents, with the minimum id for each. Aggregates map-side before the shuffle."""
    id_ranges = rows.groupBy(*keys).agg(
        F.min("doc_id").alias(min_id_col), F.max("doc_id").alias("greatest")
    )
    return id_ranges.filter(F.col(min_id_col) < F.col("greatest")).drop("greatest")


def _build_star_edges(sketches: DataFrame) -> DataFrame:
    """Return an edge from each `pivot` to every `doc_id` in its buckets, including itself."""
    buckets = sketches.select("doc_id", F.explode("bands").alias("band"))
    members = join_lookup(
        buckets, _find_shared_keys(buckets, ["band"], "pivot"), ["band"], "inner"
    )
    return materialize(members.select("pivot", "doc_id").distinct())


def _find_components(
    documents: DataFrame,
    sketches: DataFrame,
    star_edges: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the `component` of each `doc_id` that has a verified match within a star."""
    candidates = IdSet(star_edges)
    weights = candidates.members(sketches.select(*_TEXT_KEY, "weight")).distinct()
    n_blocks = F.ceil(F.sum("weight") / similarity.block_bytes)
    members = with_group_totals(
        star_edges.join(weights, "doc_id"), ["pivot"], blocks=n_blocks
    )
    members, metrics = materialize_with_metrics(
        members, blocks=F.max("blocks"), weight=sum_or_zero("weight")
    )

    # Assign each member of a large star to two half-size blocks, so the overlap connects components across blocks.
    assignments = members.withColumn(
        "tile", F.explode(F.array_distinct(F.array(_block(0), _block(1))))
    )
    assignments = assignments.groupBy(*_TEXT_KEY).agg(
        F.collect_list("tile").alias("tiles")
    )
    # Deduplicate on the join key so that both operations share a single shuffle of the texts.
    texts = candidates.members(
        documents.select(*_text_key(), sanitized_text().alias("text"))
    )
    texts = materialize(texts.dropDuplicates(_TEXT_KEY).join(assignments, _TEXT_KEY))

    def verify_candidates(rows: DataFrame, total_bytes: int) -> DataFrame:
        n_partitions = max(
            parallelism(documents.sparkSession), total_bytes // _TASK_BYTES
        )
        rows = (
            rows.select("tile", "component", "text")
            .repartition(n_partitions, "tile")
            .sortWithinPartitions("tile")
        )
        return rows.mapInArrow(
            partial(_verify_tiles, similarity=similarity), "doc_id long, component long"
        )

    tiled_texts = texts.withColumns(
        {"component": F.col("doc_id"), "tile": F.explode("tiles")}
    )
    forests = verify_candidates(tiled_texts, metrics["weight"])
    if (metrics["blocks"] or 0) <= 1:
        return forests

    components = materialize(_merge_forests(forests))
    large_stars = members.filter(F.col("blocks") > 1)
    texts = IdSet(large_stars).members(texts.drop("tiles"))
    large_stars = large_stars.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    tiles, metrics = materialize_with_metrics(
        _crowd_tiles(large_stars, texts, similarity), weight=sum_or_zero("weight")
    )
    return components.union(
        verify_candidates(tiles.join(texts, _TEXT_KEY), metrics["weight"])
    )


def _block(replica_index: int) -> Column:
    """Return the block id for a member's first (0) or second (1) assignment within its star."""
    n_half_blocks = F.when(F.col("blocks") > 1, 4 * F.col("blocks")).otherwise(1)
    return F.xxhash64(
        "pivot",
        F.pmod(F.xxhash64("pivot", "member", F.lit(replica_index)), n_half_blocks),
    )


def _crowd_tiles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per member and `tile` for the remaining candidate pairs in stars that span several components.

    A tile is a pair of blocks, so its size is bounded. Each text is sent to a tile once, regardless of how many
    candidate pairs it has there.
    """
    split_stars = (
        members.groupBy("pivot")
        .agg((F.min("component") < F.max("component")).alias("divided"))
        .filter("divided")
    )
    candidates = join_lookup(members, split_stars, ["pivot"], "left_semi").groupBy(
        "doc_id", "member", "component", "weight"
    )
    candidates = materialize(
        candidates.agg(F.min_by(_block(0), "pivot").alias("block"))
    )
    with_texts = candidates.join(texts, _TEXT_KEY).drop("doc_id", "weight")
    pairs = find_candidate_pairs(
        with_texts, similarity.shingle_words, similarity.percent
    )
    tile = F.xxhash64(
        F.least("one.block", "other.block"), F.greatest("one.block", "other.block")
    ).alias("tile")
    assignments = pairs.select(
        tile, F.explode(F.array("one.member", "other.member")).alias("member")
    )
    return assignments.distinct().join(candidates, "member")


def _merge_forests(forests: DataFrame) -> DataFrame:
    """Merge the per-task union-find forests into global connected components."""
    edges = materialize(forests.toDF("src", "dst"))
    return connected_components(
        create_empty_df(edges.sparkSession, "id long"), edges
    ).toDF("doc_id", "component")


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        shingles, bounds = shingle_sets(
            batch["text"], similarity.shingle_words, exact=True
        )
        components = batch["component"].to_numpy()
        union_find = UnionFind()
        tile_bounds = run_bounds(batch["tile"].to_numpy()).tolist()
        for start, end in zip(tile_bounds, tile_bounds[1:], strict=False):
            labels = components[start:end].copy()
            offsets = bounds[start : end + 1]
            is_similar = _similarity_mask(
                shingles[offsets[0] : offsets[-1]],
                offsets - offsets[0],
                similarity.percent,
            )
            for match_mask in is_similar[is_similar.sum(axis=1) > 1]:
                if (matched_labels := labels[match_mask]).min() < matched_labels.max():
                    union_find.union(list(set(matched_labels.tolist())))
                    labels[match_mask] = matched_labels.min()
        if forest := union_find.forest():
            yield pa.record_batch(
                list(np.array(forest).T.copy()), ["doc_id", "component"]
            )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into small batches aligned to tile boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            rows = pa.concat_batches([*pending, batch[row_slice]])
            last_tile_start = run_bounds(rows["tile"].to_numpy())[-2]
            if last_tile_start:
                yield rows[:last_tile_start]
            pending = [rows[last_tile_start:]]
    yield from pending


def _similarity_mask(
    shingles: np.ndarray, bounds: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Return a pairwise mask of the sets that meet the Jaccard threshold.

    Intersection sizes are dot products of indicator vectors over the shared shingles.
    """
    sizes = np.diff(bounds)
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_bounds(shingles[order]))
    is_shared = doc_freqs > 1
    rows = bounds_to_row_indices(bounds)[order[np.repeat(is_shared, doc_freqs)]]
    columns = np.repeat(np.arange(is_shared.sum()), doc_freqs[is_shared])
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_width = max(min(_MATRIX_CELLS // len(sizes), is_shared.sum()), 1)
    for chunk_start in range(0, is_shared.sum(), chunk_width):
        entries = slice(
            *np.searchsorted(columns, [chunk_start, chunk_start + chunk_width])
        )
        indicators = np.zeros((len(sizes), chunk_width), np.float32)
        indicators[rows[entries], columns[entries] - chunk_start] = 1
        intersections += (indicators @ indicators.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return (intersections > 0) & (
        100 * intersections
        >= threshold_percent * (sizes[:, None] + sizes - intersections)
    )
