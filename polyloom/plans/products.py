"""Top-k entries per row of a sparse matrix product, without the join explosion caused by hubs.

Recommendations and batch search both compute

    score(src, dst) = sum over via of weights(src, via) * postings(via, dst)

and keep the top k `dst` per `src`. A hub is a `via` with many sources and a long posting list, which makes a plain
join quadratic. Pruning avoids this with exact results: a `dst` that a source reaches only through a subset of its
posting lists can be in its top k only if it is in the top k of that subset. Each source's hubs are therefore ordered
into a chain, longest list first, and every distinct chain prefix gets one candidate shortlist, built from the previous
prefix's shortlist and the next hub's posting list. That list is scanned in descending value order until no entry can
still qualify (the threshold algorithm; Fagin et al., 2001). Hub contributions to all other candidates are looked up
rather than enumerated. As in MaxScore (Turtle and Flood, 1995), hubs whose combined upper bound is below the source's
guaranteed top-k score need no shortlist.

The remaining pairs still far outnumber the input rows. They are counted up front to size the partitions that generate
and aggregate them, and they stream through the lookup joins without a sort. Pairs are colocated by source, so a
downstream ranking can discard all but the top k before its shuffle.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from polyloom.functions.columns import null_as_false, alias_columns
from polyloom.functions.numeric import sum_or_zero
from polyloom.plans.ordered import number_rows
from polyloom.plans.skew import (
    MAP_SIDE_LIMIT,
    join_lookup,
    latest_per_key,
    repartition_small_scan,
    top_n_per_key,
)
from polyloom.plans.workspace import materialize, materialize_with_metrics

# A `via` is a hub if both its source count and its posting list length exceed this threshold. Joining the non-hubs
# yields at most this many rows per input row.
HUB_SIZE_SETTING = "spark.polyloom.hubSize"
DEFAULT_HUB_SIZE = 16
# Shortlists add several stages, so they are only built when they save more than this many joined rows.
HUB_MIN_ROWS_SAVED_SETTING = "spark.polyloom.hubSavingRows"
DEFAULT_HUB_MIN_ROWS_SAVED = 5_000_000
SCORE_DIGITS = 6
# Target number of joined rows that one task generates or aggregates.
TASK_ROWS = 500_000

_MAX_BROADCAST_ROWS = 100_000
_MAX_HASH_JOIN_ROWS_PER_TASK = 5_000_000
_PARTS_PER_TASK = 100
_MAX_CHAIN_LENGTH = 8
_NUM_TOP_VALUES = 32
_TIERS_PER_DOUBLING = 4


def get_hub_size(spark: SparkSession) -> int:
    """Return the session's value of `HUB_SIZE_SETTING`."""
    return int(spark.conf.get(HUB_SIZE_SETTING, str(DEFAULT_HUB_SIZE)))


def candidate_scores(
    weights: DataFrame,
    postings: DataFrame,
    depths: DataFrame,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return exact (src, dst, score) rows for a superset of each source's top `depth` pairs.

    `weights` is (src, via, weight) and `postings` is (via, dst, value), each with one row per pair and positive values.
    Both are scanned several times, so materialize them first. `depths` is (src, depth). Pairs are ranked by descending
    score, rounded to `SCORE_DIGITS`, then by `dst`. The (src, dst) pairs in `excluded` count towards `depth` but are
    omitted from the result.
    """
    min_rows_saved = int(
        weights.sparkSession.conf.get(
            HUB_MIN_ROWS_SAVED_SETTING, str(DEFAULT_HUB_MIN_ROWS_SAVED)
        )
    )
    via_stats_df, path_count, hub_path_count = _compute_via_stats(weights, postings)
    num_levels = max_depth = 0
    if hub_path_count > min_rows_saved:
        top_values_by_via = top_n_per_key(
            postings.select("via", "value"), ["via"], [F.desc("value")], _NUM_TOP_VALUES
        ).groupBy("via")
        via_bounds_df = via_stats_df.join(
            top_values_by_via.agg(
                F.sort_array(F.collect_list("value"), asc=False).alias("best")
            ),
            "via",
        )
        chains_df = materialize(
            _build_hub_chains(
                join_lookup(
                    weights.join(depths, "src"), via_bounds_df, ["via"], "inner"
                )
            )
        )
        num_levels, max_depth = _get_level_and_depth_limits(chains_df, min_rows_saved)
    if not num_levels:
        terms = _compute_path_terms(weights, postings, path_count)
        return _sum_terms(
            _repartition_by_source(
                terms, path_count, _get_path_counts(weights, via_stats_df), excluded
            ),
            F.sum("score"),
        )

    chains_df = chains_df.filter(F.col("level") <= num_levels)
    hub_postings_df, posting_count = _materialize_with_count(
        join_lookup(postings, chains_df.select("via").distinct(), ["via"], "left_semi")
    )
    reader = _TieredHubLists(hub_postings_df, posting_count, max_depth)
    shortlists = []
    for level in range(1, num_levels + 1):
        # Treat each distinct chain prefix as one source, using the maximum depth of the sources that share it.
        prefixes_df = latest_per_key(
            chains_df.filter((F.col("level") == level) & F.col("needed")),
            ["chain"],
            ["depth"],
        )
        prefixes_df = prefixes_df.withColumns(
            {"src": F.col("chain"), "chain": F.col("shorter_chain")}
        )
        scores_df = reader.chain_scores(
            prefixes_df, level, shortlists[-1] if shortlists else None
        )
        shortlists.append(
            _top_candidates_per_chain(
                scores_df.withColumnRenamed("src", "chain"), max_depth
            )
        )

    candidates_df = _get_requested_candidates(
        latest_per_key(chains_df, ["src"], ["level"]),
        reduce(DataFrame.union, shortlists),
    )
    remaining_weights_df = materialize(
        weights.join(chains_df, ["src", "via"], "left_anti")
    )
    candidate_count = sum_or_zero(F.when(F.col("level") == 1, F.col("depth")))
    chain_row_count, rows_saved = chains_df.agg(
        F.count("*"), F.sum(F.col("length").cast("double")) - candidate_count
    ).first()
    remaining_count = path_count - rows_saved
    terms = _compute_path_terms(
        remaining_weights_df, postings, remaining_count
    ).unionByName(candidates_df.select("src", "dst", F.lit(0).alias("score")))
    scores_df = (
        _repartition_by_pair(terms, remaining_count)
        .groupBy("src", "dst")
        .agg(F.sum("score").alias("score"))
    )
    terms, total = _build_lookup_terms(
        scores_df,
        _with_join_hint(chains_df, chain_row_count),
        _with_join_hint(hub_postings_df, posting_count),
    )
    counts_df = _get_path_counts(remaining_weights_df, via_stats_df).union(
        depths.select("src", "depth")
    )
    counts_df = counts_df.withColumn("count", F.col("count") * num_levels)
    return _sum_terms(
        _repartition_by_source(
            terms, remaining_count * num_levels, counts_df, excluded
        ),
        total,
    )


def bounded_join(
    left: DataFrame, right: DataFrame, key: str, count: float
) -> DataFrame:
    """Run a null-safe inner join with about `count` output rows, targeting `TASK_ROWS` per task.

    Adaptive query execution (AQE) sizes tasks by their input, so tasks end up buffering a much larger output. To
    avoid this, hot keys are salted into tiles as in `tiled_join`. Both sides are scanned twice, so materialize them first.
    """
    spark = left.sparkSession
    if _is_small(spark, count):
        return join_lookup(left, right, [key], "inner")
    tile_rows = math.isqrt(TASK_ROWS // 4)
    keys_df = left.select(key, F.lit("_rows").alias("_side")).union(
        right.select(key, F.lit("_columns"))
    )
    salt_counts = {
        side: F.ceil(F.count_if(F.col("_side") == side) / tile_rows)
        for side in ("_rows", "_columns")
    }
    salt_counts_df = _with_join_hint(
        *_materialize_with_count(
            keys_df.groupBy(key)
            .agg(*alias_columns(**salt_counts))
            .filter(F.greatest(*salt_counts) > 1)
        )
    )
    # The join key must have exactly the same type on both sides, or an implicit cast triggers another shuffle.
    salted_key = F.struct(key, *salt_counts).cast(
        StructType([keys_df.schema[key]]).add("_rows", "long").add("_columns", "long")
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        matched_df = (
            join_lookup(df, salt_counts_df, [key])
            .fillna(1, [salt_col, replica_col])
            .filter(F.col(replica_col) > 0)
        )
        salted_df = matched_df.withColumn(
            salt_col, F.pmod(F.xxhash64(*df.columns), F.col(salt_col))
        )
        replicated_df = salted_df.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(replica_col) - 1)),
        )
        return (
            replicated_df.withColumn("_tile", salted_key)
            .drop(key, *salt_counts)
            .repartition(_get_num_partitions(spark, count), "_tile")
        )

    joined_df = salt_and_replicate(left, "_rows", "_columns").join(
        salt_and_replicate(right, "_columns", "_rows").hint("merge"), "_tile"
    )
    return joined_df.withColumn(key, F.col("_tile")[key]).drop("_tile")


class _TieredHubLists:
    """Reads hub posting lists in two phases: the top `depth` entries, then whole tiers bucketed by value."""

    def __init__(self, postings: DataFrame, entries: int, depth: int):
        self._lists = _with_join_hint(postings, entries)
        self._heads = _top_candidates_per_chain(
            postings.select(
                F.col("via").alias("chain"), "dst", F.col("value").alias("score")
            ),
            depth,
        )
        self._tiered = postings.withColumn(
            "tier", F.floor(F.log2("value") * _TIERS_PER_DOUBLING)
        )
        aggs = alias_columns(ceiling=F.max("value"), entries=F.count("*"))
        self._tiers = materialize(self._tiered.groupBy("via", "tier").agg(*aggs))

    def chain_scores(
        self, starts: DataFrame, level: int, prev_shortlist_df: DataFrame | None
    ) -> DataFrame:
        """Return exact scores for a superset of the top candidates of each chain prefix in `starts`.

        `prev_shortlist_df` holds the shortlists of those prefixes without their last hub.
        """
        starts, prefix_count = _materialize_with_count(starts)
        hubs_df = starts.select(
            "src", F.inline(F.array_append("earlier", F.struct("via", "weight")))
        )

        def score_pairs(pairs_df: DataFrame, count: int) -> DataFrame:
            zero_scores_df = (
                pairs_df.select("src", "dst").distinct().withColumn("score", F.lit(0))
            )
            terms, total = _build_lookup_terms(
                zero_scores_df,
                _with_join_hint(hubs_df, prefix_count * level),
                self._lists,
            )
            return (
                _repartition_by_pair(terms, count * level)
                .groupBy("src", "dst")
                .agg(total.alias("score"))
            )

        top_postings_df = _get_requested_candidates(
            starts.withColumn("chain", F.col("via")), self._heads
        ).withColumn("score", F.lit(0))
        seed_df, seed_count = _materialize_with_count(
            top_postings_df
            if prev_shortlist_df is None
            else top_postings_df.unionByName(
                _get_requested_candidates(starts, prev_shortlist_df)
            )
        )
        seed_scores_df = materialize(
            score_pairs(_repartition_by_pair(seed_df, seed_count), seed_count)
        )

        # For an entry outside the previous shortlist, the preceding hubs contribute at most that shortlist's lowest
        # score. The last hub must cover the gap to the score that `depth` entries are already known to reach.
        rank = F.row_number().over(Window.partitionBy("src").orderBy(F.desc("score")))
        terms = seed_scores_df.withColumn("place", rank).unionByName(
            seed_df.withColumn("score", -F.col("score"))
        )
        cutoff_terms_df = terms.join(
            starts.select("src", F.col("depth").alias("place")), ["src", "place"]
        )
        thresholds_df = starts.join(
            cutoff_terms_df.groupBy("src").agg(F.sum("score").alias("rest")),
            "src",
            "left",
        )
        tiers_df, posting_count = self.tiers_worth(thresholds_df)
        new_candidates_df = _repartition_by_pair(
            self.entries_worth(tiers_df), posting_count
        ).join(seed_scores_df, ["src", "dst"], "left_anti")
        return seed_scores_df.union(score_pairs(new_candidates_df, posting_count))

    def tiers_worth(self, thresholds_df: DataFrame) -> tuple[DataFrame, int]:
        """Return the tiers that can reach the `rest` threshold of each (src, via, weight), and their total entry count.

        A null threshold keeps all tiers.
        """
        is_below_threshold = F.col("weight") * F.col(
            "ceiling"
        ) + 4 * 10.0**-SCORE_DIGITS < F.col("rest")
        tiers_df = join_lookup(
            thresholds_df.select("src", "via", "weight", "rest"),
            self._tiers,
            ["via"],
            "inner",
        )
        materialized_df, metrics = materialize_with_metrics(
            tiers_df.filter(~null_as_false(is_below_threshold)),
            entries=sum_or_zero("entries"),
        )
        return materialized_df, metrics["entries"]

    def entries_worth(self, tiers_df: DataFrame) -> DataFrame:
        """Return the postings in the tiers that `tiers_worth` selected for each source."""
        return join_lookup(
            repartition_small_scan(tiers_df),
            repartition_small_scan(self._tiered),
            ["via", "tier"],
            "inner",
        )


def _compute_via_stats(
    weights: DataFrame, postings: DataFrame
) -> tuple[DataFrame, float, float]:
    """Return per-`via` statistics (`sources`, `length`, `is_hub`) and the join cardinality overall and for hubs."""
    keys_df = weights.select("via", F.lit(False).alias("listed")).union(
        postings.select("via", F.lit(True))
    )
    source_count = F.count_if(~F.col("listed"))
    posting_count = F.count_if("listed")
    is_hub = F.least(source_count, posting_count) > get_hub_size(weights.sparkSession)
    stats_df = keys_df.groupBy("via").agg(
        source_count.alias("sources"),
        posting_count.alias("length"),
        is_hub.alias("is_hub"),
    )
    path_count = F.col("sources").cast("double") * F.col("length")
    aggs = {
        "paths": sum_or_zero(path_count),
        "hub_paths": sum_or_zero(F.when(F.col("is_hub"), path_count)),
    }
    materialized_df, metrics = materialize_with_metrics(
        stats_df.filter(F.col("sources") > 0), **aggs
    )
    return materialized_df, metrics["paths"], metrics["hub_paths"]


def _build_hub_chains(enriched_weights_df: DataFrame) -> DataFrame:
    """Return each source's hubs that cost more to expand than to look up, ranked by `level`.

    `chain` is a 128-bit fingerprint of the hubs and weights up to this level, and `earlier` lists the preceding ones.
    A chain is `needed` unless its score upper bound is below the top-k score guaranteed by a single posting list.
    """
    non_hub_path_count = sum_or_zero(F.when(~F.col("is_hub"), F.col("length"))).alias(
        "plain_paths"
    )
    lower_bound = F.max(
        F.col("weight") * F.get("best", (F.col("depth") - 1).cast("int"))
    ).alias("floor")
    hubs_df = join_lookup(
        enriched_weights_df.filter("is_hub"),
        enriched_weights_df.groupBy("src").agg(non_hub_path_count, lower_bound),
        ["src"],
        "inner",
    )
    expensive_hubs_df = hubs_df.filter(
        F.col("length") > F.col("plain_paths") + F.col("depth")
    )
    longest_first = [F.desc("length"), "via"]
    source_window = Window.partitionBy("src").orderBy(*longest_first)
    hub = F.struct("via", "weight")

    def fingerprint(chain: Column) -> Column:
        return F.struct(
            *(F.xxhash64(F.lit(half), chain).alias(half) for half in ("high", "low"))
        )

    ranked_df = top_n_per_key(
        expensive_hubs_df, ["src"], longest_first, _MAX_CHAIN_LENGTH, "level"
    )
    prefixes_df = ranked_df.withColumn(
        "earlier",
        F.collect_list(hub).over(
            source_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    fingerprint_cols = {
        "chain": fingerprint(F.array_append("earlier", hub)),
        "shorter_chain": fingerprint(F.col("earlier")),
    }
    upper_bound = F.sum(F.col("weight") * F.col("best")[0]).over(source_window)
    is_needed = ~null_as_false(upper_bound + 2 * 10.0**-SCORE_DIGITS < F.col("floor"))
    chains_df = prefixes_df.select(
        "src",
        "via",
        "weight",
        "length",
        "depth",
        "level",
        "earlier",
        is_needed.alias("needed"),
    )
    return chains_df.withColumns(fingerprint_cols)


def _get_level_and_depth_limits(
    chains_df: DataFrame, min_rows_saved: int
) -> tuple[int, int]:
    """Return the last level where shared shortlists save more than `min_rows_saved` rows, and the maximum depth."""
    cost = F.max(F.when(F.col("needed"), F.col("level")).otherwise(0))
    prefixes_df = chains_df.groupBy("level", "chain", "length").agg(
        *alias_columns(spared=F.count("*") - cost, depth=F.max("depth"))
    )
    rows_saved = F.sum(F.col("spared").cast("double") * F.col("length"))
    level_stats = prefixes_df.groupBy("level").agg(rows_saved, F.max("depth")).collect()
    max_level = max(
        (level for level, saved, _ in level_stats if saved > min_rows_saved), default=0
    )
    return max_level, max((depth for _, _, depth in level_stats), default=0)


def _top_candidates_per_chain(scores_df: DataFrame, depth: int) -> DataFrame:
    """Return the top `depth` candidates per chain as (chain, place, dst, score)."""
    keys = ["chain"]
    order = [-F.round("score", SCORE_DIGITS), "dst"]
    if depth <= MAP_SIDE_LIMIT:
        top_df = top_n_per_key(scores_df, keys, order, depth, "place")
    else:
        top_df = number_rows(materialize(scores_df), keys, order, "place").filter(
            F.col("place") <= depth
        )
    return materialize(
        top_df.select("chain", F.col("place").cast("long"), "dst", "score")
    )


def _get_requested_candidates(
    requests_df: DataFrame, shortlist_df: DataFrame
) -> DataFrame:
    """Return the top `depth` shortlist entries for each (src, chain, depth) request as (src, place, dst, score)."""
    ranks = F.explode(
        F.sequence(F.lit(1).cast("long"), F.col("depth").cast("long"))
    ).alias("place")
    return join_lookup(
        requests_df.select("src", "chain", ranks),
        shortlist_df,
        ["chain", "place"],
        "inner",
    ).drop("chain")


def _compute_path_terms(
    weights: DataFrame, postings: DataFrame, count: float
) -> DataFrame:
    paths_df = bounded_join(
        repartition_small_scan(weights), repartition_small_scan(postings), "via", count
    )
    return paths_df.select(
        "src", "dst", (F.col("weight") * F.col("value")).alias("score")
    )


def _get_path_counts(weights: DataFrame, via_stats_df: DataFrame) -> DataFrame:
    # Use a sort-merge join: a table that is small on disk can take up much of a task's memory once broadcast.
    return join_lookup(weights, via_stats_df.hint("merge"), ["via"], "inner").select(
        "src", F.col("length").alias("count")
    )


def _build_lookup_terms(
    scores_df: DataFrame, weights: DataFrame, postings: DataFrame
) -> tuple[DataFrame, Column]:
    """Return one row per pair and hub of its source, plus the aggregate expression for the pair's total score."""
    joined_df = join_lookup(
        join_lookup(scores_df, weights.select("src", "via", "weight"), ["src"]),
        postings,
        ["via", "dst"],
    )
    terms = joined_df.select(
        "src", "dst", "score", (F.col("weight") * F.col("value")).alias("added")
    )
    return terms, F.max("score") + sum_or_zero("added")


def _sum_terms(partitioned_df: DataFrame, total: Column) -> DataFrame:
    """Compute `total` per pair from the output of `_repartition_by_source`, dropping excluded pairs."""
    aggs = alias_columns(score=total, wanted=F.bool_and(F.col("score").isNotNull()))
    return (
        partitioned_df.groupBy("src", "part", "dst")
        .agg(*aggs)
        .filter("wanted")
        .select("src", "dst", "score")
    )


def _repartition_by_source(
    terms: DataFrame, count: float, counts_df: DataFrame, excluded: DataFrame | None
) -> DataFrame:
    """Repartition about `count` terms by source and salt (`part`), adding a null-score marker per excluded pair.

    The (src, count) rows of `counts_df` sum to each source's term count. Only sources with many terms are split.
    """
    spark = terms.sparkSession
    if excluded is not None:
        terms = terms.unionByName(
            excluded.select("src", "dst").dropna(), allowMissingColumns=True
        )
    salt = F.xxhash64("dst")
    if not _is_small(spark, count):
        # Use larger salt buckets when there would otherwise be too many salted sources to broadcast.
        rows_per_salt = max(TASK_ROWS / _PARTS_PER_TASK, count / _MAX_BROADCAST_ROWS)
        salt_counts_df = counts_df.groupBy("src").agg(
            F.ceil(F.sum("count") / rows_per_salt).alias("parts")
        )
        terms = join_lookup(
            terms,
            _with_join_hint(
                *_materialize_with_count(salt_counts_df.filter(F.col("parts") > 1))
            ),
            ["src"],
        )
        salt = F.pmod(salt, F.coalesce("parts", F.lit(1)))
    return (
        terms.withColumn("part", salt)
        .drop("parts")
        .repartition(_get_num_partitions(spark, count), "src", "part")
    )


def _repartition_by_pair(rows: DataFrame, count: float) -> DataFrame:
    """Repartition about `count` rows by (src, dst), targeting `TASK_ROWS` per task."""
    return rows.repartition(_get_num_partitions(rows.sparkSession, count), "src", "dst")


def _get_num_partitions(spark: SparkSession, count: float) -> int:
    return max(spark.sparkContext.defaultParallelism, math.ceil(count / TASK_ROWS))


def _is_small(spark: SparkSession, count: float) -> bool:
    """Return whether one task per core is enough for `count` rows."""
    return count <= spark.sparkContext.defaultParallelism * TASK_ROWS


def _with_join_hint(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast or shuffle hash join hint based on the row count.

    Hash tables cannot spill, so oversized inputs get no hint and fall back to a sort-merge join.
    """
    if count <= _MAX_BROADCAST_ROWS:
        return F.broadcast(rows)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.hint("shuffle_hash")
        if count <= num_partitions * _MAX_HASH_JOIN_ROWS_PER_TASK
        else rows
    )


def _materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_with_metrics(rows, count=F.count("*"))
    return materialized_df, metrics["count"]
