"""Facet aggregations over search results, for navigation and dashboards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyloom.functions.columns import ColumnOrName, as_column, alias_columns
from polyloom.functions.temporal import Duration, bucket_number, bucket_start
from polyloom.operators.relational import union_tables
from polyloom.plans.skew import join_lookup, explode_range, top_n_per_key
from polyloom.plans.workspace import materialize


@dataclass(frozen=True)
class Facet:
    """A facet definition, where `buckets` is the array of a row's bucket keys. Build one with a `*_facet` function."""

    buckets: Column
    size: int | None = None
    always: Sequence[str] = ()
    interval: float | None = None


def terms_facet(value: ColumnOrName, size: int | None = 10) -> Facet:
    """Build a facet of the `size` most frequent values, or of all values if `size` is None."""
    return Facet(F.array(as_column(value).cast("string")), size)


def elements_facet(values: ColumnOrName, size: int | None = None) -> Facet:
    """Build a terms facet over an array column, counting each row once per distinct element."""
    return Facet(F.array_distinct(as_column(values).cast("array<string>")), size)


def range_facet(
    value: ColumnOrName, ranges: Mapping[str, tuple[float | None, float | None]]
) -> Facet:
    """Build a facet of named [low, high) ranges, which may be unbounded or overlap. Empty buckets are included."""
    value = as_column(value)

    def in_range(low: float | None, high: float | None) -> Column:
        return (
            value.isNotNull()
            & (True if low is None else value >= low)
            & (True if high is None else value < high)
        )

    return Facet(
        F.array(*(F.when(in_range(*bounds), name) for name, bounds in ranges.items())),
        always=list(ranges),
    )


def histogram_facet(value: ColumnOrName, interval: float) -> Facet:
    """Build a facet of fixed-width buckets keyed by lower bound. Gaps are filled with empty buckets."""
    return Facet(
        F.array(F.floor(as_column(value) / interval).cast("string")), interval=interval
    )


def facets(
    hits: DataFrame, facet_specs: Mapping[str, Facet], **measures: Column
) -> DataFrame:
    """Compute `hit_count` and the measures per `facet` and `bucket`, with one scan and aggregation for all facets."""
    bucket_map = F.create_map(
        *(
            col
            for name, facet in facet_specs.items()
            for col in (F.lit(name), facet.buckets)
        )
    )
    per_facet = hits.select("*", F.explode(bucket_map).alias("facet", "_buckets"))
    per_bucket = per_facet.withColumn("bucket", F.explode("_buckets"))
    grouped = per_bucket.filter(F.col("bucket").isNotNull()).groupBy("facet", "bucket")
    counts = materialize(
        grouped.agg(*alias_columns(hit_count=F.count("*"), **measures))
    )

    def finalize_facet(name: str, facet: Facet) -> DataFrame:
        result = counts.filter(F.col("facet") == name).drop("facet")
        if facet.size is not None:
            result = result.orderBy(F.desc("hit_count"), "bucket").limit(facet.size)
        if facet.always:
            required_buckets = hits.sparkSession.range(1).select(
                F.explode(F.lit(facet.always)).alias("bucket")
            )
            result = required_buckets.join(result, "bucket", "left")
        if facet.interval is not None:
            result = result.withColumn("bucket", F.col("bucket").cast("long"))
            result = _expand_full_range(result, "bucket").join(result, "bucket", "left")
            result = result.withColumn(
                "bucket", (F.col("bucket") * facet.interval).cast("string")
            )
        return result.fillna({"hit_count": 0}).select(F.lit(name).alias("facet"), "*")

    return union_tables(
        finalize_facet(name, facet) for name, facet in facet_specs.items()
    )


def top_terms(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    size: int = 10,
    **measures: Column,
) -> DataFrame:
    """Return the `size` most frequent values per group, with `hit_count`, `rank` and the measures."""
    grouped = df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col)
    counts = grouped.agg(*alias_columns(hit_count=F.count("*"), **measures))
    return top_n_per_key(counts, keys, [F.desc("hit_count"), value_col], size)


def fill_empty_periods(
    counts: DataFrame, width: Duration, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Fill gaps in a date histogram so every key spans the full `bucket` range, with 0 for missing counts."""
    indexed = counts.withColumn("bucket", bucket_number("bucket", width))
    filled = join_lookup(
        _expand_full_range(indexed, "bucket", keys), indexed, ["bucket", *keys]
    ).fillna({count_col: 0})
    return filled.withColumn("bucket", bucket_start("bucket", width))


def _expand_full_range(
    df: DataFrame, index_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    bounds = df.agg(
        F.struct(F.min(index_col).alias("first"), F.max(index_col).alias("last")).alias(
            "extent"
        )
    )
    keys_with_bounds = (
        df.select(*keys).distinct().withColumn("extent", bounds.scalar())
        if keys
        else bounds
    )
    return explode_range(
        keys_with_bounds, "extent.first", "extent.last", index_col
    ).select(index_col, *keys)
