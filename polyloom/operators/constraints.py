"""Integrity constraint checks. Each returns the violating rows as `row_id` and `bad_value`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyloom.operators.relational import union_tables, anti_join
from polyloom.plans.skew import join_lookup


def find_null_violations(df: DataFrame, id_col: str, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return _format_violations(df.filter(F.col(column).isNull()), id_col, column)


def unique(df: DataFrame, id_col: str, column: str) -> DataFrame:
    """Return all rows with a duplicate value in `column`. Nulls are ignored."""
    non_null = df.filter(F.col(column).isNotNull())
    duplicates = non_null.groupBy(column).count().filter(F.col("count") > 1)
    return _format_violations(
        join_lookup(non_null, duplicates, [column], "left_semi"), id_col, column
    )


def find_foreign_key_violations(
    df: DataFrame, id_col: str, column: str, parent_df: DataFrame
) -> DataFrame:
    """Return the rows whose `column` value has no match in the same column of `parent_df`. Nulls are ignored."""
    return _format_violations(
        anti_join(df.filter(F.col(column).isNotNull()), parent_df, [column]),
        id_col,
        column,
    )


def violations(rule_results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the violations of several rules into one report, labelled by `rule_name`."""
    return union_tables(
        df.select(F.lit(name).alias("rule_name"), "*")
        for name, df in rule_results.items()
    )


def _format_violations(df: DataFrame, id_col: str, column: str) -> DataFrame:
    return df.select(
        F.col(id_col).alias("row_id"), F.col(column).cast("string").alias("bad_value")
    )
