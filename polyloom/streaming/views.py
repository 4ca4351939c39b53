"""Grouped aggregates maintained incrementally from a change feed, including updates, deletes and feed corrections.

Each change becomes weighted rows that retract the old row and insert the new one, so counts and sums can be merged in
any order. A maximum is not invertible, so row counts per key and value are stored alongside the totals. Those counts
are read only for keys whose maximum may have changed in a batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyloom.functions.columns import null_as_false
from polyloom.functions.numeric import sum_or_zero
from polyloom.operators.relational import union_tables
from polyloom.operators.rollups import MergedTable
from polyloom.plans.skew import join_lookup
from polyloom.plans.workspace import materialize, materialize_with_metrics
from polyloom.sources.filesystem import join_path
from polyloom.sources.table import BatchId, Table
from polyloom.streaming.aggregates import LiveTable


def to_weighted_rows(changes_df: DataFrame) -> DataFrame:
    """Explode the non-null `old` and `new` structs of each weighted change into a `row` column.

    `is_new` marks rows that came from `new`. Rows from `old` have their `weight` negated.
    """
    exploded_df = changes_df.select(
        "*", F.posexplode(F.array("old", "new")).alias("is_new", "row")
    ).dropna(subset="row")
    weight = F.col("weight") * (2 * F.col("is_new") - 1)
    return exploded_df.withColumns({"weight": weight, "is_new": F.col("is_new") == 1})


class IncrementalAggregates:
    """Maintains `row_count`, the sums of `sum_cols` and the maximum of `max_col` for each key.

    State is stored under `path`. Input rows have the columns of `template_df`, including an integer `weight`. Null
    values are ignored. A key whose rows have all been retracted is kept, with zero totals and a null maximum.
    """

    def __init__(
        self,
        path: str,
        template_df: DataFrame,
        keys: Sequence[str],
        sum_cols: Sequence[str],
        max_col: str,
    ):
        self._keys = list(keys)
        self._sums = ["row_count", *sum_cols]
        self._peak = max_col
        aggregated_df = self._per_value(template_df)
        self._types = dict(aggregated_df.dtypes)
        self._table = Table(template_df.sparkSession, join_path(path, "totals"))
        self._totals = LiveTable(self._table, aggregated_df.schema, keys)
        counts_table = Table(
            template_df.sparkSession,
            join_path(path, "values"),
            sort_by=[*keys, max_col],
        )
        self._values = MergedTable(
            counts_table.create(aggregated_df.drop(*sum_cols).schema), self._held_values
        )

    def apply(self, df: DataFrame, batch_id: BatchId) -> None:
        """Apply a batch of weighted rows. Batch numbers must increase; a replayed batch is skipped without being read."""
        if self._table.has_batch(batch_id):
            return
        keys, max_col = self._keys, F.col(self._peak)
        changes_df = materialize(self._per_value(df))
        has_count_change = max_col.isNotNull() & (F.col("row_count") != 0)
        self._values.add(
            changes_df.filter(has_count_change).select(*keys, max_col, "row_count"),
            batch_id,
        )

        previous_df = join_lookup(
            self._totals.read(), changes_df.select(*keys), keys, "left_semi"
        )
        combined_df = union_tables(
            [
                previous_df,
                changes_df.withColumn(
                    "_touched", F.when(has_count_change, max_col)
                ).drop(self._peak),
            ]
        )
        is_stale = null_as_false(
            F.max("_touched") >= F.coalesce(F.max(max_col), F.max("_touched"))
        )
        merged_df = combined_df.groupBy(*keys).agg(
            is_stale.alias("_stale"), F.max(max_col).alias(self._peak), *self._summed()
        )
        merged_df, metrics = materialize_with_metrics(
            merged_df, stale=F.count_if("_stale")
        )
        if metrics["stale"]:
            counts_df = join_lookup(
                self._values.table.read(),
                merged_df.filter("_stale").select(*keys),
                keys,
                "left_semi",
            )
            active_values_df = self._held_values(counts_df).filter(
                F.col("row_count") > 0
            )
            merged_df = join_lookup(
                merged_df,
                active_values_df.groupBy(*keys).agg(F.max(max_col).alias("_peak")),
                keys,
            )
            merged_df = merged_df.withColumn(
                self._peak, F.when(F.col("_stale"), F.col("_peak")).otherwise(max_col)
            )
        self._totals.update(merged_df.select(*self._types), batch_id)

    def read(self) -> DataFrame:
        """Return the current aggregates."""
        return self._totals.read()

    def _per_value(self, df: DataFrame) -> DataFrame:
        weighted_sums = (
            sum_or_zero(F.col("weight") * F.col(name)).alias(name)
            for name in self._sums
        )
        return (
            df.withColumn("row_count", F.lit(1))
            .groupBy(*self._keys, self._peak)
            .agg(*weighted_sums)
        )

    def _summed(self) -> list[Column]:
        return [F.sum(name).cast(self._types[name]).alias(name) for name in self._sums]

    def _held_values(self, counts_df: DataFrame) -> DataFrame:
        totals_df = counts_df.groupBy(*self._keys, self._peak).agg(
            F.sum("row_count").alias("row_count")
        )
        return totals_df.filter(F.col("row_count") != 0)
