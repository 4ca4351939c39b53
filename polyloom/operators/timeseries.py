"""Bucketing, gap filling, smoothing and downsampling of time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from polyloom.functions.columns import null_as_false, alias_columns
from polyloom.functions.numeric import finite_or_null
from polyloom.functions.temporal import (
    Duration,
    TimestampLike,
    bucket_number,
    bucket_start,
    duration,
    in_period,
    moment,
    time_bucket,
)
from polyloom.operators.rollups import Summary
from polyloom.plans.ordered import (
    SLICE_COLUMN,
    KeyedOrder,
    get_large_key_threshold,
    running_last,
)
from polyloom.plans.skew import join_lookup, explode_range
from polyloom.plans.workspace import materialize


def bucket_aggregate(
    rows: DataFrame,
    ts: str,
    width: Duration,
    keys: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Aggregate by key and time `bucket`. Filter the time range beforehand with `in_period`."""
    return rows.groupBy(time_bucket(ts, width).alias("bucket"), *keys).agg(
        *alias_columns(**aggregates)
    )


def fill_gaps(
    rows: DataFrame,
    keys: Sequence[str],
    ts: str,
    width: Duration,
    value_cols: Sequence[str],
    start: TimestampLike,
    end: TimestampLike,
    whole_range: bool = False,
    series: DataFrame | None = None,
) -> DataFrame:
    """Resample each series to a regular grid within [start, end), from its first non-empty bucket to its last.

    Each value column produces three columns: `_avg`, the mean of the bucket's finite values or null; `_locf`, the
    forward-filled mean; and `_linear`, interpolated between the nearest means. `whole_range` extends every series
    to the bounds, in which case `series` may list the keys to report, including those without data. Only bucket means
    are sorted, so a series needs slicing only on a very fine grid.
    """
    means = (
        rows.filter(in_period(ts, start, end))
        .groupBy(*keys, bucket_number(ts, width).alias("_slot"))
        .agg(
            F.count("*").alias("row_count"),
            *(F.avg(finite_or_null(name)).alias(name) for name in value_cols),
        )
    )
    if series is not None:
        if not whole_range:
            raise ValueError(
                "a series without rows can only be filled over the whole range"
            )
        requested = join_lookup(series.select(*keys).distinct(), means, keys).fillna(
            {"row_count": 0}
        )
        means = requested.withColumn(
            "_slot", F.coalesce("_slot", bucket_number(F.lit(moment(start)), width))
        )
    is_fine_grid = (moment(end) - moment(start)) / duration(
        width
    ) > get_large_key_threshold(rows.sparkSession)
    means = materialize(means) if is_fine_grid else means
    slot, grid_slot = F.col("_slot"), F.col("_filled")
    points = {
        name: F.when(
            F.col(name).isNotNull(), F.struct(*alias_columns(x=slot, y=F.col(name)))
        )
        for name in value_cols
    }

    # Attach the previous and next points to each non-empty bucket, then explode it to cover the following gap.
    with_neighbours = means
    for direction, sort_col in (("previous", slot), ("next", -slot)):
        order = (
            KeyedOrder.fit(means, keys, [sort_col])
            if is_fine_grid
            else KeyedOrder.uncut(keys, [sort_col])
        )
        nearest = {
            f"_{direction}_{name}": running_last(point).before()
            for name, point in points.items()
        }
        with_neighbours = order.running(
            with_neighbours, **nearest, **{f"_{direction}": running_last(slot).before()}
        ).drop(SLICE_COLUMN)
    range_first = bucket_number(F.lit(moment(start)), width) if whole_range else slot
    range_last = (
        bucket_number(F.lit(moment(end) - timedelta.resolution), width)
        if whole_range
        else slot
    )
    first_slot = F.when(F.col("_previous").isNull(), range_first).otherwise(slot)
    grid = explode_range(
        with_neighbours,
        first_slot,
        F.coalesce(F.col("_next") - 1, range_last),
        "_filled",
    )

    output_cols = {
        "row_count": F.when(grid_slot == slot, F.col("row_count")).otherwise(0)
    }
    for name, point in points.items():
        left = F.coalesce(F.when(slot <= grid_slot, point), f"_previous_{name}")
        right = F.coalesce(F.when(slot > grid_slot, point), f"_next_{name}")
        mean = F.when(grid_slot == slot, F.col(name))
        interpolated = left["y"] + (right["y"] - left["y"]) * (
            grid_slot - left["x"]
        ) / (right["x"] - left["x"])
        output_cols |= {
            f"{name}_avg": mean,
            f"{name}_locf": left["y"],
            f"{name}_linear": F.coalesce(mean, interpolated),
        }
    return grid.select(
        *keys,
        bucket_start(grid_slot, width).alias("bucket"),
        *alias_columns(**output_cols),
    )


def moving_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    window_size: int = 3,
    baseline_of: int = 20,
    threshold: float = 3.0,
) -> DataFrame:
    """Add `moving_avg` over the last `window_size` rows, plus `z_score` and `is_anomaly` against a trailing baseline.

    The baseline is the preceding `baseline_of` rows. The z-score is null if it is incomplete or has zero variance.
    """

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        baseline = window.rowsBetween(-baseline_of, -1)
        z_score = F.try_divide(
            F.col(value_col) - F.avg(value_col).over(baseline),
            F.stddev_samp(value_col).over(baseline),
        )
        return {
            "moving_avg": F.avg(value_col).over(window.rowsBetween(1 - window_size, 0)),
            "z_score": F.when(
                F.count(value_col).over(baseline) == baseline_of, z_score
            ),
        }

    scored = KeyedOrder.fit(rows, keys, order_by).nearby(
        rows, build_columns, before=max(window_size - 1, baseline_of)
    )
    return scored.withColumn(
        "is_anomaly", null_as_false(F.abs("z_score") > threshold)
    ).drop(SLICE_COLUMN)


def change_from_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the difference between each row's value and the previous row's. Scans `rows` more than once."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {output_col: F.col(value_col) - F.lag(value_col).over(window)}

    return (
        KeyedOrder.fit(rows, keys, order_by)
        .nearby(rows, build_columns, before=1)
        .drop(SLICE_COLUMN)
    )


def ohlcv(
    bars: DataFrame, keys: Sequence[str], ts: str, tiebreaker: str, width: Duration
) -> DataFrame:
    """Roll up price bars to a coarser interval: first open, highest high, lowest low, last close and total volume."""
    sort_key = F.struct(ts, tiebreaker)
    return bucket_aggregate(
        bars,
        ts,
        width,
        keys,
        open=F.min_by("open", sort_key),
        high=F.max("high"),
        low=F.min("low"),
        close=F.max_by("close", sort_key),
        volume=F.sum("volume"),
        bar_count=F.count("*"),
    )


def downsample(summaries: DataFrame, summary: Summary, width: Duration) -> DataFrame:
    """Merge per-`bucket` summaries into coarser buckets. Merging sums and counts avoids averaging averages."""
    return summary.merge(summaries.withColumn("bucket", time_bucket("bucket", width)))
