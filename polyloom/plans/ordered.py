"""Ordered window calculations per key, where a skewed key may be too large for one task.

A plain window sends all rows of a key to one task. `KeyedOrder` samples the input, range-partitions large keys into
consecutive slices, and evaluates windows per slice. Aggregates from preceding slices are propagated through a
summary table with one row per slice. Sampling only affects partitioning, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType

from polyloom.functions.columns import ColumnOrName, any_of, as_column, alias_columns
from polyloom.functions.variants import to_json_text
from polyloom.plans.skew import join_lookup
from polyloom.plans.workspace import materialize
from polyloom.session import parallelism

SLICE_COLUMN = "_slice"
# Keys with fewer rows than this threshold are never split.
LARGE_KEY_SETTING = "spark.polyloom.largeKeyRows"
DEFAULT_LARGE_KEY_ROWS = 10_000

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 24


def get_large_key_threshold(spark: SparkSession) -> int:
    """Return the session's value of `LARGE_KEY_SETTING`."""
    return int(spark.conf.get(LARGE_KEY_SETTING, str(DEFAULT_LARGE_KEY_ROWS)))


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of `value` per key. Ignores nulls and is null until the first non-null value.

    `extend` merges the aggregate of the preceding slices with the running aggregate of the current slice.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    extend: Callable[[Column, Column], Column]
    picks_last: bool = False
    include_current: bool = True

    def before(self) -> RunningAggregate:
        """Return a copy of this aggregate that excludes the current row."""
        return replace(self, include_current=False)


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Build a cumulative sum."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda prior, current: F.coalesce(prior + current, prior, current),
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Build a cumulative maximum."""
    return RunningAggregate(as_column(value), F.max, F.greatest)


def running_last(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate that forward-fills the last non-null value."""
    last = partial(F.last, ignorenulls=True)
    return RunningAggregate(
        as_column(value),
        last,
        lambda prior, current: F.coalesce(current, prior),
        picks_last=True,
    )


@dataclass(frozen=True)
class KeyedOrder:
    """The sort order within each key and the range boundaries that split large keys into slices.

    Methods keep `SLICE_COLUMN` in their output so that successive calls share one shuffle. The column is null for
    keys that are not split.
    """

    keys: tuple[str, ...]
    order: tuple[Column, ...]
    slice_of_row: Column
    cuts: int

    @classmethod
    def uncut(cls, keys: Sequence[str], order: Sequence[ColumnOrName]) -> KeyedOrder:
        """Create an ordering without sampling or splitting, for keys that are known to be small."""
        return cls(
            tuple(keys), tuple(map(as_column, order)), F.lit(None).cast("int"), 0
        )

    @classmethod
    def fit(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> KeyedOrder:
        """Sample `rows` in one pass and choose at most four range boundaries per shuffle partition.

        `order` holds ascending sort expressions that uniquely identify a row within its key. Negate a numeric
        expression to sort descending.
        """
        order = tuple(as_column(expr) for expr in order)
        key_hash = F.xxhash64(*keys) if keys else F.lit(0).cast("long")
        sort_cols = alias_columns(
            key=key_hash, **{f"order_{i}": expr for i, expr in enumerate(order)}
        )
        sort_keys_df = rows.select(*sort_cols)
        boundaries = _sample_range_boundaries(
            sort_keys_df, get_large_key_threshold(rows.sparkSession) if keys else 0
        )
        if not boundaries:
            return cls.uncut(keys, order)

        boundary_array = _array_literal(
            [json_text for _, json_text in boundaries], sort_keys_df.schema
        )
        is_large = F.array_contains(
            _array_literal(sorted({key for key, _ in boundaries}), LongType()), key_hash
        )
        slice_id = F.when(
            is_large,
            _bisect_right(boundary_array, len(boundaries), F.struct(*sort_cols)),
        )
        return cls(tuple(keys), order, slice_id, len(boundaries))

    def within(self, *extra_keys: str) -> KeyedOrder:
        """Subdivide each key into contiguous groups, such as the rows between two resets, reusing the same slices."""
        return replace(self, keys=(*self.keys, *extra_keys))

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN` if it is missing."""
        return (
            rows
            if SLICE_COLUMN in rows.columns
            else rows.withColumn(SLICE_COLUMN, self.slice_of_row)
        )

    def prepared(self, rows: DataFrame) -> DataFrame:
        """Like `sliced`, but materialize the split keys for multiple `running` calls, each of which rereads them."""
        rows = self.sliced(rows)
        if not self.cuts:
            return rows
        unsplit_df = rows.filter(F.col(SLICE_COLUMN).isNull()).withColumn(
            SLICE_COLUMN, F.lit(None).cast("int")
        )
        return unsplit_df.union(
            materialize(rows.filter(F.col(SLICE_COLUMN).isNotNull()))
        )

    @property
    def window(self) -> WindowSpec:
        """The ordered window over a single slice."""
        return Window.partitionBy(
            *self.keys, *([SLICE_COLUMN] if self.cuts else [])
        ).orderBy(*self.order)

    def running(self, rows: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add running aggregates as columns."""
        rows = self.sliced(rows)

        def accumulate_within_slice(agg: RunningAggregate) -> Column:
            frame = self.window.rowsBetween(
                Window.unboundedPreceding, 0 if agg.include_current else -1
            )
            return agg.aggregate(agg.value).over(frame)

        partial_df = rows.withColumns(
            {name: accumulate_within_slice(agg) for name, agg in aggs.items()}
        )
        if not self.cuts:
            return partial_df
        # Safe to broadcast: at most one row per boundary, and the boundary count scales with cluster size, not data size.
        prefix_df = F.broadcast(materialize(self._carried_into_slices(rows, aggs)))
        merged_cols = {
            name: agg.extend(F.col(f"_earlier_{name}"), F.col(name))
            for name, agg in aggs.items()
        }
        joined_df = join_lookup(partial_df, prefix_df, [*self.keys, SLICE_COLUMN])
        return joined_df.withColumns(merged_cols).drop(
            *(f"_earlier_{name}" for name in aggs)
        )

    def nearby(
        self,
        rows: DataFrame,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add bounded window columns, such as lags or moving averages.

        The expressions may read at most `before` preceding and `after` following rows. Rows near a slice boundary
        are recomputed in a second window over the key's boundary rows, which are few.
        """
        rows = self.sliced(rows)
        if not self.cuts:
            return rows.withColumns(dict(build_columns(self.window)))

        def is_near_boundary(start_margin: int, end_margin: int) -> Column:
            near_start = F.row_number().over(self.window) <= start_margin
            near_end = F.lead(SLICE_COLUMN, end_margin).over(self.window).isNull()
            return F.col(SLICE_COLUMN).isNotNull() & (near_start | near_end)

        margin = before + after
        flags = {
            "_incomplete": is_near_boundary(before, after),
            "_edge": is_near_boundary(margin, margin),
        }
        partial_df = rows.withColumns({**flags, **build_columns(self.window)})
        key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        boundary_df = partial_df.filter(
            F.col(SLICE_COLUMN).isNotNull() & F.col("_edge")
        )
        recomputed_df = boundary_df.withColumns(dict(build_columns(key_window))).filter(
            "_incomplete"
        )
        return (
            partial_df.filter(~F.col("_incomplete"))
            .unionByName(recomputed_df)
            .drop(*flags)
        )

    def _carried_into_slices(
        self, rows: DataFrame, aggs: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        def aggregate_slice(agg: RunningAggregate) -> Column:
            if agg.picks_last:
                return F.max_by(
                    agg.value, F.when(agg.value.isNotNull(), F.struct(*self.order))
                )
            return agg.aggregate(agg.value)

        summary_df = (
            rows.filter(F.col(SLICE_COLUMN).isNotNull())
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(*(aggregate_slice(agg).alias(name) for name, agg in aggs.items()))
        )
        prefix_window = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_cols = {
            f"_earlier_{name}": agg.aggregate(F.col(name)).over(prefix_window)
            for name, agg in aggs.items()
        }
        return (
            summary_df.withColumns(prefix_cols)
            .drop(*aggs)
            .filter(any_of(F.col(name).isNotNull() for name in prefix_cols))
        )


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, or a global one if `keys` is empty. Scans `rows` up to three times."""
    keyed_order = KeyedOrder.fit(rows, keys, order)
    if keys or not keyed_order.cuts:
        return keyed_order.running(rows, **{output_col: running_sum(F.lit(1))}).drop(
            SLICE_COLUMN
        )
    sliced_df = keyed_order.sliced(rows)
    slice_sizes = dict(sliced_df.groupBy(SLICE_COLUMN).count().collect())
    offsets = list(
        accumulate(
            (slice_sizes.get(slice_id, 0) for slice_id in range(keyed_order.cuts)),
            initial=0,
        )
    )
    offset = _array_literal(offsets, LongType())[F.col(SLICE_COLUMN)]
    return sliced_df.withColumn(
        output_col, offset + F.row_number().over(keyed_order.window)
    ).drop(SLICE_COLUMN)


def _sample_range_boundaries(
    sort_keys_df: DataFrame, min_key_rows: int
) -> list[tuple[int, str]]:
    """Return evenly spaced boundaries for the large keys in ascending order, as (key hash, JSON sort key) pairs."""
    # Taking one pseudo-random row from each of a fixed number of hash buckets gives a uniform sample of bounded size.
    num_buckets = (
        parallelism(sort_keys_df.sparkSession) * _SLICES_PER_TASK * _SAMPLES_PER_SLICE
    )
    sort_cols = sort_keys_df.columns
    sample_df = (
        sort_keys_df.withColumn("draw", F.xxhash64(*sort_cols))
        .groupBy(F.pmod("draw", F.lit(num_buckets)))
        .agg(
            F.count("*").alias("stands_for"),
            *(F.min_by(name, "draw").alias(name) for name in sort_cols),
        )
    )
    key_window = Window.partitionBy("key")
    numbered_df = sample_df.withColumns(
        {
            "number": F.row_number().over(key_window.orderBy(*sort_cols)),
            "key_rows": F.sum("stands_for").over(key_window),
        }
    )
    boundaries_df = numbered_df.filter(
        (F.col("number") % _SAMPLES_PER_SLICE == 0)
        & (F.col("key_rows") >= min_key_rows)
    )
    boundaries = boundaries_df.select(
        "key", "number", to_json_text(*sort_cols)
    ).collect()
    return [(key, json_text) for key, _, json_text in sorted(boundaries)]


def _array_literal(json_values: Sequence[object], element_type: DataType) -> Column:
    """Build an array from a single JSON literal to avoid one JVM call per element."""
    return F.from_json(
        F.lit(f"[{','.join(map(str, json_values))}]"), ArrayType(element_type)
    )


def _bisect_right(boundaries: Column, size: int, value: Column) -> Column:
    """Use binary search to count how many of the `size` sorted boundaries are less than or equal to `value`."""
    strides = F.lit([1 << power for power in reversed(range(size.bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)
