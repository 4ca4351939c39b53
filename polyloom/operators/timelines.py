"""Time-range lookups on tables sorted by key and timestamp."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polyloom.functions.temporal import TimestampLike, moment
from polyloom.operators.relational import union_tables
from polyloom.plans.ordered import KeyedOrder, running_sum
from polyloom.plans.skew import join_lookup, explode_range, top_n
from polyloom.plans.workspace import materialize, materialize_with_metrics
from polyloom.sources.keyed import KeyedTable, apply_per_key


@dataclass(frozen=True)
class TimelineTable:
    """A table sorted by its key, the timestamp `ts` and the numeric tiebreaker `tie`.

    A lookup returns a key's latest rows that fall within an inclusive time range and match an optional filter. Results
    are ranked by `hit_position`.
    """

    table: KeyedTable
    ts: str
    tie: str

    def lookup(
        self,
        key: object,
        start: TimestampLike,
        end: TimestampLike,
        where: Column | None = None,
        limit: int = 10,
    ) -> DataFrame:
        """Look up a single key. The key and time range are pushed down to the scan for data skipping."""
        matches = self.table.lookup(key).filter(
            self._between(moment(start), moment(end), where)
        )
        return top_n(
            matches, [F.desc(self.ts), F.desc(self.tie)], limit, "hit_position"
        )

    def lookup_many(
        self,
        requests: DataFrame,
        start_col: str,
        end_col: str,
        where: Column | None = None,
        limit: int = 10,
    ) -> DataFrame:
        """Run a lookup for each row of `requests`, whose non-key column names must not collide with the table's.

        Requests are routed to the table's buckets, which are scanned only over the overall requested time range. To
        avoid joining a request to every row of its key, rows are numbered in time order. Each request finds the last
        row number at or before its end time, then fetches only the row numbers it needs.
        """
        key = self.table.key
        is_stored = F.col(self.tie).isNotNull()
        bound_aggs = {
            "first": F.min(F.unix_micros(start_col)),
            "last": F.max(F.unix_micros(end_col)),
        }
        requests, bounds = materialize_with_metrics(
            requests.dropna(subset=[key, start_col, end_col]), **bound_aggs
        )
        scan_filter = self._between(
            *(
                F.timestamp_micros(F.lit(bounds[name]).cast("long"))
                for name in bound_aggs
            ),
            where,
        )
        sort_cols = [
            F.unix_micros(self.ts),
            ~is_stored,
            self.tie,
            F.xxhash64(*requests.columns),
        ]

        def union_with_requests(
            table_df: DataFrame, requests_df: DataFrame
        ) -> DataFrame:
            row_struct = F.struct(
                *(name for name in table_df.columns if name != key)
            ).alias("_row")
            stored = table_df.filter(scan_filter).select(
                key, self.ts, self.tie, row_struct
            )
            return union_tables(
                [stored, requests_df.withColumn(self.ts, F.col(end_col))]
            )

        def assign_row_numbers(combined: DataFrame, order: KeyedOrder) -> DataFrame:
            """Assign each stored row a `_number`, and explode each request into one row per number to fetch."""
            numbered = order.running(
                combined, _number=running_sum(is_stored.cast("int"))
            )
            n_copies = F.when(is_stored, 1).otherwise(F.least("_number", F.lit(limit)))
            exploded = explode_range(numbered, F.lit(1), n_copies, "hit_position")
            return exploded.withColumn(
                "_number", F.col("_number") + 1 - F.col("hit_position")
            )

        def select_hits(matched: DataFrame) -> DataFrame:
            hits = matched.select(
                *requests.columns, F.col("hit_position").cast("int"), "_row.*"
            )
            return hits.filter(F.col(self.ts) >= F.col(start_col))

        def lookup_with_window(
            table_df: DataFrame, requests_df: DataFrame
        ) -> DataFrame:
            combined = assign_row_numbers(
                union_with_requests(table_df, requests_df),
                KeyedOrder.uncut([key], sort_cols),
            )
            window = (
                Window.partitionBy(key, "_number")
                .orderBy(~is_stored)
                .rowsBetween(Window.unboundedPreceding, 0)
            )
            return select_hits(
                combined.withColumn("_row", F.first("_row").over(window)).filter(
                    ~is_stored
                )
            )

        def lookup_skewed(table_df: DataFrame, requests_df: DataFrame) -> DataFrame:
            combined = union_with_requests(table_df, requests_df)
            combined = materialize(
                assign_row_numbers(combined, KeyedOrder.fit(combined, [key], sort_cols))
            )
            stored = combined.filter(is_stored).select(key, "_number", "_row")
            return select_hits(
                join_lookup(
                    combined.filter(~is_stored).drop("_row"),
                    stored,
                    [key, "_number"],
                    "inner",
                )
            )

        return apply_per_key(
            lookup_with_window, self.table, requests, if_heavy=lookup_skewed
        )

    def _between(self, start: object, end: object, condition: Column | None) -> Column:
        in_range = F.col(self.ts).between(start, end)
        return in_range if condition is None else in_range & condition
