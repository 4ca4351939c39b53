"""Joins and per-key selections that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polyloom.functions.columns import ColumnOrName, all_of, as_column, alias_columns
from polyloom.session import parallelism

# The largest per-key limit that Spark pushes down before the shuffle by default.
MAP_SIDE_LIMIT = 1000

_RANGE_BLOCK_SIZE = 4096


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with few rows per key onto potentially skewed rows, using null-safe equality.

    Adaptive query execution (AQE) broadcasts `lookup` if it is small and otherwise splits the hot keys of `rows`.
    Skew join optimization requires both sides to come directly from a shuffle, which a freshly aggregated `lookup`
    does not. Null-safe join keys hash differently from plain ones, so this join always gets its own shuffles.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], /, **aggs: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this does not shuffle a whole group to one task."""
    return join_lookup(rows, rows.groupBy(*keys).agg(*alias_columns(**aggs)), keys)


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    /,
    **aggs: Column,
) -> DataFrame:
    """Return the row with the maximum `order` per key, plus any per-key aggregates. Uses map-side aggregation."""
    return _select_row_per_key(rows, keys, F.max_by, order, aggs)


def earliest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    /,
    **aggs: Column,
) -> DataFrame:
    """Return the row with the minimum `order` per key, plus any per-key aggregates. Uses map-side aggregation."""
    return _select_row_per_key(rows, keys, F.min_by, order, aggs)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `limit` rows per key, ranked from 1.

    For limits up to `MAP_SIDE_LIMIT`, each map task emits only its local top rows, so a hot key is never shuffled
    in full.
    """
    ranked_df = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_col) <= limit)


def top_n(
    rows: DataFrame, order: Sequence[ColumnOrName], limit: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `limit` rows overall, ranked from 1. The limit is applied before the unpartitioned window."""
    return (
        rows.orderBy(*order)
        .limit(limit)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 512
) -> DataFrame:
    """Run a many-to-many inner join that balances tasks by output size rather than input size.

    AQE detects skew from input sizes, so it misses a key with a few thousand rows on each side. Salting both sides
    splits each key's matches into tiles of about `tile_rows` by `tile_rows`, which are joined independently.
    """
    num_partitions = parallelism(left.sparkSession)

    def get_salt_counts(df: DataFrame, output_col: str) -> DataFrame:
        return (
            df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.ceil(F.count("*") / tile_rows).alias(output_col))
        )

    salt_counts_df = get_salt_counts(left, "_rows").join(
        get_salt_counts(right, "_columns"), key
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted_df = join_lookup(df, salt_counts_df, [key], "inner").withColumn(
            salt_col, F.pmod(F.xxhash64(*df.columns), F.col(salt_col))
        )
        replicated_df = salted_df.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(replica_col) - 1)),
        )
        return replicated_df.repartition(num_partitions, key, "_rows", "_columns")

    joined_df = salt_and_replicate(left, "_rows", "_columns").join(
        salt_and_replicate(right, "_columns", "_rows"), [key, "_rows", "_columns"]
    )
    return joined_df.drop("_rows", "_columns")


def explode_range(
    rows: DataFrame, start: ColumnOrName, end: ColumnOrName, output_col: str
) -> DataFrame:
    """Emit one row per integer from `start` to `end` inclusive, in blocks to avoid building one large array."""
    start = as_column(start).cast("long")
    end = as_column(end).cast("long")
    block_starts = F.when(
        start <= end, F.sequence(start, end, F.lit(_RANGE_BLOCK_SIZE).cast("long"))
    )
    block = F.sequence(
        F.col("_block"), F.least(F.col("_block") + (_RANGE_BLOCK_SIZE - 1), end)
    )
    return (
        rows.withColumn("_block", F.explode(block_starts))
        .withColumn(output_col, F.explode(block))
        .drop("_block")
    )


def explode_subsets(rows: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Emit one row per non-empty subset of a short array, preserving element order."""
    bitmasks_df = rows.withColumn(
        "_choice",
        F.explode(F.sequence(F.lit(1), F.expr(f"shiftleft(1, size({array_col})) - 1"))),
    )
    subset = F.filter(array_col, lambda _, index: F.bit_get("_choice", index) == 1)
    return bitmasks_df.withColumn(output_col, subset).drop("_choice", array_col)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan to one partition per core before expensive per-row work. Large scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    select_fn: Callable,
    order: Sequence[ColumnOrName],
    aggs: dict[str, Column],
) -> DataFrame:
    value_struct = F.struct(*(name for name in rows.columns if name not in keys))
    selected_df = rows.groupBy(*keys).agg(
        select_fn(value_struct, F.struct(*order)).alias("_row"), *alias_columns(**aggs)
    )
    return selected_df.select(
        *(name if name in keys else f"_row.`{name}`" for name in rows.columns), *aggs
    )
