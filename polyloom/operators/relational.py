"""Relational operators that take more than one call in Spark. Filters, plain joins and sorts need no wrapper."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from polyloom.functions.columns import ColumnOrName, as_column, alias_columns
from polyloom.plans.skew import join_lookup, latest_per_key


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns. Unlike `DataFrame.drop`, raise on an unknown name so that a typo cannot leak sensitive data."""
    _require_columns(df, names)
    return df.drop(*names)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns, raising `KeyError` if a column does not exist."""
    _require_columns(df, new_names)
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_values(
    df: DataFrame, column: ColumnOrName, output_col: str = "value"
) -> DataFrame:
    """Return the distinct values of a column, exploding it first if it is an array."""
    values = df.select(as_column(column).alias(output_col))
    if isinstance(values.schema[output_col].dataType, ArrayType):
        values = values.select(F.explode(output_col).alias(output_col))
    return values.distinct()


def enrich(
    facts: DataFrame, dimension: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a dimension by foreign key. Null keys never match, and hot keys are split to reduce skew."""
    return join_lookup(facts, dimension.dropna(subset=list(join_keys)), join_keys, how)


def semi_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose join key appears at least once in `right`."""
    return enrich(left, right.select(*join_keys).distinct(), join_keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose join key does not appear in `right`. Rows with a null key are kept."""
    return enrich(left, right.select(*join_keys).distinct(), join_keys, "left_anti")


def lookup_with_fallback(
    requests: DataFrame, join_keys: Sequence[str], sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Look up each request in the first source that contains its key, such as a cache and then its backing table.

    The `source` column names the matching source, or is null if none matches. Each source must have one row per key,
    and value column names must not overlap between sources.
    """
    result = requests.withColumn("source", F.lit(None).cast("string"))
    for name, source in sources.items():
        value_cols = [column for column in source.columns if column not in join_keys]
        is_first_match = F.col("source").isNull() & F.col("_found")
        joined = enrich(result, source.withColumn("_found", F.lit(True)), join_keys)
        value_exprs = {
            column: F.when(is_first_match, F.col(column)) for column in value_cols
        }
        result = joined.withColumns(
            {
                **value_exprs,
                "source": F.coalesce("source", F.when(is_first_match, name)),
            }
        ).drop("_found")
    return result


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    join_keys: Sequence[str],
    output_col: str,
    fields: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add each parent's children as a sorted array of structs, or an empty array if it has none.

    The array must fit in a single row, so use a join instead if a parent can have too many children.
    """
    entry = F.struct(
        F.struct(*order).alias("position"), F.struct(*fields).alias("child")
    )
    matched_children = semi_join(children, parents, join_keys)
    child_arrays = matched_children.groupBy(*join_keys).agg(
        F.sort_array(F.collect_list(entry))["child"].alias(output_col)
    )
    empty_array = F.array().cast(child_arrays.schema[output_col].dataType)
    return parents.join(child_arrays, list(join_keys), "left").withColumn(
        output_col, F.coalesce(output_col, empty_array)
    )


def diff(old_df: DataFrame, new_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the keys whose row was `added`, `removed` or `changed`, with both versions as the structs `old` and `new`."""
    value_cols = [name for name in old_df.columns if name not in join_keys]
    before = old_df.select(
        F.struct(*join_keys).alias("_key"), F.struct(*value_cols).alias("old")
    )
    after = new_df.select(
        F.struct(*join_keys).alias("_key"), F.struct(*value_cols).alias("new")
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    changes = before.join(after, "_key", "full_outer").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    return changes.select("_key.*", change_type.alias("change_type"), "old", "new")


def group_with_total(df: DataFrame, key: str, /, **aggregates: Column) -> DataFrame:
    """Aggregate by key in one pass, with a grand total row flagged `is_total`. The total is returned even for empty input."""
    grouped = df.rollup(key).agg(
        *alias_columns(
            is_total=F.grouping(key) == 1, **aggregates, _of_rows=F.lit(True)
        )
    )
    fallback_total = df.limit(0).agg(
        *alias_columns(is_total=F.lit(True), **aggregates, _of_rows=F.lit(False))
    )
    totals = latest_per_key(
        union_tables([grouped, fallback_total]), ["is_total", key], ["_of_rows"]
    )
    return totals.select("is_total", key, *aggregates)


def pivot(
    df: DataFrame,
    group_cols: Sequence[str],
    pivot_col: Column,
    aliases: Mapping[object, str],
    agg_expr: Column,
    other: str = "",
) -> DataFrame:
    """Pivot long to wide in one pass. `aliases` maps `pivot_col` values to column names; `other` collects unmapped values."""
    pivot_label = F.coalesce(
        *(F.when(pivot_col == value, name) for value, name in aliases.items()),
        F.lit(other),
    )
    output_cols = [*aliases.values(), *([other] if other else [])]
    return (
        df.withColumn("_heading", pivot_label)
        .groupBy(*group_cols)
        .pivot("_heading", output_cols)
        .agg(agg_expr)
    )


def _require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise KeyError(
            f"no column named {', '.join(missing)}; there are {', '.join(df.columns)}"
        )
