"""Descriptive statistics, feature scaling and experiment analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polyloom.functions.columns import ColumnOrName, as_column, alias_columns
from polyloom.functions.numeric import finite_or_null, is_finite
from polyloom.functions.temporal import Duration, to_micros
from polyloom.plans.ordered import SLICE_COLUMN, KeyedOrder, running_sum
from polyloom.plans.skew import join_lookup
from polyloom.plans.workspace import materialize

_SKETCH_ENTRIES_LOG2 = 14
# In microseconds, about 146,000 years ago.
_MIN_EVENT_TIME = -(1 << 62)


def percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute exact interpolated percentiles and the `value_count` of the finite values in each group.

    Spark's `percentile` holds all distinct values of a group in one buffer. This function counts each distinct value
    first and derives ranks from a running sum, so a group of any size is distributed across the cluster.
    """
    counts = (
        df.filter(is_finite(value_col))
        .groupBy(*keys, F.col(value_col).cast("double").alias("value"))
        .count()
    )
    return _percentiles_from_counts(materialize(counts), keys, fractions)


def profile(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Profile numeric columns in one scan: counts, nulls, mean, stddev, range and exact quartiles per `column_name`."""
    keys = [*by, "column_name"]
    values = df.select(
        *by,
        *(finite_or_null(F.col(name).cast("double")).alias(name) for name in columns),
    )
    counts = (
        values.unpivot(list(by), list(columns), "column_name", "value")
        .groupBy(*keys, "value")
        .count()
    )
    if not by:
        placeholder_rows = df.sparkSession.range(1).select(
            F.explode(F.lit(list(columns))), F.lit(None), F.lit(0)
        )
        counts = counts.union(placeholder_rows)
    counts = materialize(counts)

    value, weight = F.col("value"), F.col("count")
    value_count = F.sum(F.when(value.isNotNull(), weight).otherwise(0))
    means = counts.groupBy(*keys).agg(
        F.try_divide(F.sum(value * weight), value_count).alias("mean")
    )
    sum_of_squares = F.sum(F.pow(value - F.col("mean"), 2) * weight)
    counts_with_mean = join_lookup(counts, means, keys)
    moments = counts_with_mean.groupBy(*keys).agg(
        value_count.alias("value_count"),
        (F.sum(weight) - value_count).alias("null_count"),
        F.first("mean").alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, value_count - 1)).alias("stddev"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    quartiles = _percentiles_from_counts(
        counts.filter(value.isNotNull()), keys, {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    )
    return join_lookup(moments, quartiles.drop("value_count"), keys).select(
        *keys,
        "value_count",
        "null_count",
        "mean",
        "stddev",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    )


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    value_col: str,
    fractions: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute `sample_count`, `total` and quantiles, using a mergeable sketch sized independently of the group."""
    estimates = F.percentile_approx(
        F.col(value_col).cast("double"), list(fractions.values()), round(1 / rank_error)
    )
    quantiles = (estimates[i].alias(name) for i, name in enumerate(fractions))
    grouped = df.filter(F.col(value_col).isNotNull()).groupBy(*keys)
    return grouped.agg(
        F.count("*").alias("sample_count"), F.sum(value_col).alias("total"), *quantiles
    )


def trailing_distinct(
    df: DataFrame, day: Column, value_col: str, days: int
) -> DataFrame:
    """Estimate distinct counts for each `day` (`daily`) and for the window of `days` days ending on it (`trailing`).

    The input is scanned once into daily theta sketches, and only those are merged. They retain the smallest hashes, so
    the estimate is independent of row order, exact for small counts and typically within 1% for large ones.
    """
    sketches = df.groupBy(day.alias("day")).agg(
        F.theta_sketch_agg(value_col, _SKETCH_ENTRIES_LOG2).alias("sketch")
    )
    exploded = sketches.select(
        "sketch", "day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("age")
    )
    estimates = exploded.groupBy(F.date_add("day", "age").alias("day")).agg(
        F.max(F.when(F.col("age") == 0, F.theta_sketch_estimate("sketch"))).alias(
            "daily"
        ),
        F.theta_sketch_estimate(
            F.theta_union_agg("sketch", _SKETCH_ENTRIES_LOG2)
        ).alias("trailing"),
    )
    return estimates.filter(F.col("daily").isNotNull())


def normalize(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """For each {name: column}, add the z-score as name_z and the min-max scaled value as name_scaled.

    Nulls stay null, and a constant feature becomes 0.
    """
    values = {name: F.col(column).cast("double") for name, column in features.items()}
    feature_stats = {
        name: F.struct(
            *(
                agg_fn(finite_or_null(value))
                for agg_fn in (F.avg, F.stddev_samp, F.min, F.max)
            )
        )
        for name, value in values.items()
    }
    scaled = {}
    for name, (mean, stddev, min_val, max_val) in (
        df.agg(*alias_columns(**feature_stats)).first().asDict().items()
    ):
        value = values[name]
        zero_or_null = F.when(value.isNotNull(), 0.0)
        scaled[f"{name}_z"] = (
            zero_or_null if min_val == max_val else (value - mean) / stddev
        )
        scaled[f"{name}_scaled"] = (
            zero_or_null
            if min_val == max_val
            else (value - min_val) / (max_val - min_val)
        )
    return df.withColumns(scaled)


def compare_variants(
    observations: DataFrame, variant_col: str, metric: ColumnOrName, control: str
) -> DataFrame:
    """Compute `size`, `mean` and `variance` per variant, plus `lift` and Welch's t (`welch_t`) against the control."""
    stats = observations.groupBy(variant_col).agg(
        F.count(metric).alias("size"),
        F.avg(metric).alias("mean"),
        F.var_samp(metric).alias("variance"),
    )
    is_control = F.col(variant_col) == control
    control_stats = stats.agg(
        F.max(F.when(is_control, F.struct("size", "mean", "variance")))
    ).scalar()
    standard_error = F.sqrt(
        F.try_divide("variance", "size")
        + F.try_divide("_control.variance", "_control.size")
    )
    comparison = {
        "lift": F.try_divide("mean", "_control.mean") - 1,
        "welch_t": F.try_divide(F.col("mean") - F.col("_control.mean"), standard_error),
    }
    return (
        stats.withColumn("_control", F.when(~is_control, control_stats))
        .withColumns(comparison)
        .drop("_control")
    )


def funnel(
    events: DataFrame,
    user_col: str,
    ts: ColumnOrName,
    event_type_col: str,
    steps: Sequence[str],
    within: Duration,
) -> DataFrame:
    """Count users who reach each of `steps` in order, at strictly increasing times, within the conversion window.

    For each step, a running maximum tracks the latest start time of any path that has reached it. The latest start
    leaves the most time to convert, so event combinations are never enumerated. A skewed user's events are split into
    slices that are scanned once in parallel; paths that span slices are then resolved from one summary per slice.
    """
    step_numbers = F.array(
        *(
            F.when(F.col(event_type_col) == name, step_no)
            for step_no, name in enumerate(steps, 1)
        )
    )
    step_events = (
        events.filter(
            F.col(user_col).isNotNull()
            & F.col(event_type_col).isin(*steps)
            & as_column(ts).isNotNull()
        )
        .select(
            user_col,
            F.unix_micros(ts).alias("at"),
            F.explode(step_numbers).alias("step"),
        )
        .filter(F.col("step").isNotNull())
    )
    # Break timestamp ties by descending step, so simultaneous events cannot advance the same path.
    order = KeyedOrder.fit(step_events, [user_col], ["at", -F.col("step")])
    slices = _funnel_slices(
        step_events.distinct(), order, len(steps), to_micros(within)
    )
    cross_slice_step = _furthest_step_across_slices(
        F.sort_array(F.collect_list("summary")), len(steps)
    )
    max_steps = slices.groupBy(user_col).agg(
        F.greatest(F.max("step"), cross_slice_step).alias("step")
    )
    user_counts = F.array(*(F.count_if(F.col("step") > i) for i in range(len(steps))))
    totals = max_steps.agg(user_counts.alias("users")).select(
        "users", F.posexplode("users").alias("place", "user_count")
    )
    return totals.select(
        (F.col("place") + 1).alias("step_no"),
        F.lit(list(steps))[F.col("place")].alias(event_type_col),
        "user_count",
        F.try_divide("user_count", F.col("users")[0]).alias("conversion"),
    )


def _funnel_slices(
    df: DataFrame, order: KeyedOrder, n_steps: int, window_micros: int
) -> DataFrame:
    """Return each slice's furthest `step` among paths that start in it, plus a `summary` if its user is sliced.

    A path that completed its first n steps in earlier slices gets the sentinel start time `_MIN_EVENT_TIME` - n.
    The summary holds `starts`, the latest start time at each step, and `crossings`, the minimum start time that lets
    a path entering with `taken` completed steps reach a later `step` within the conversion window.
    """
    step_numbers = range(1, n_steps + 1)
    step = F.col("step")
    required_start = F.col("at") - window_micros
    running_window = order.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = order.sliced(df).withColumn("start", F.when(step == 1, F.col("at")))
    for completed in step_numbers[:-1]:
        latest = F.max(F.when(step == completed, F.col("start"))).over(running_window)
        path_start = F.coalesce(latest, F.lit(_MIN_EVENT_TIME - completed))
        df = df.withColumn(
            "start", F.when(step == completed + 1, path_start).otherwise(F.col("start"))
        )

    def get_latest_start(step_no: int) -> Column:
        return F.max(
            F.when(step == step_no, F.col("start")).otherwise(_MIN_EVENT_TIME - step_no)
        )

    def build_crossing(completed: int, step_no: int) -> Column:
        min_start = F.min(
            F.when(
                (step == step_no) & (F.col("start") == _MIN_EVENT_TIME - completed),
                required_start,
            )
        )
        return F.struct(
            *alias_columns(
                taken=F.lit(completed), step=F.lit(step_no), needed_start=min_start
            )
        )

    crossings = F.array(
        *(build_crossing(*pair) for pair in combinations(step_numbers, 2))
    )
    crossings = crossings.cast("array<struct<taken int, step int, needed_start long>>")
    summary = F.struct(
        SLICE_COLUMN,
        *alias_columns(
            starts=F.array(*map(get_latest_start, step_numbers)), crossings=crossings
        ),
    )
    return df.groupBy(*order.keys, SLICE_COLUMN).agg(
        F.max(F.when(F.col("start") >= required_start, step)).alias("step"),
        F.when(F.col(SLICE_COLUMN).isNotNull(), summary).alias("summary"),
    )


def _furthest_step_across_slices(summaries: Column, n_steps: int) -> Column:
    """Reduce a user's ordered summaries to the furthest step. Their count depends on cluster size, not data volume."""

    def merge_summary(state: Column, summary: Column) -> Column:
        def get_previous_start(completed: Column) -> Column:
            return F.get(state["starts"], completed.cast("int") - 1)

        def get_reached_step(crossing: Column) -> Column:
            return F.when(
                get_previous_start(crossing["taken"]) >= crossing["needed_start"],
                crossing["step"],
            )

        def resolve_start(start: Column) -> Column:
            return F.when(
                start < _MIN_EVENT_TIME, get_previous_start(_MIN_EVENT_TIME - start)
            ).otherwise(start)

        step = F.greatest(
            state["step"],
            F.array_max(F.transform(summary["crossings"], get_reached_step)),
        )
        return F.struct(
            *alias_columns(
                step=step, starts=F.transform(summary["starts"], resolve_start)
            )
        )

    initial_state = F.struct(
        *alias_columns(
            step=F.lit(0), starts=F.array_repeat(F.lit(None).cast("long"), n_steps)
        )
    )
    return F.aggregate(summaries, initial_state, merge_summary)["step"]


def _percentiles_from_counts(
    counts: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    ranked = KeyedOrder.fit(counts, keys, ["value"]).running(
        counts, reached=running_sum("count")
    )
    totals = counts.groupBy(*keys).agg(F.sum("count").alias("value_count"))
    with_totals = (
        join_lookup(ranked, totals, keys)
        if keys
        else ranked.withColumn("value_count", totals.scalar())
    )

    def interpolate(fraction: float) -> Column:
        position = (F.col("value_count") - 1) * fraction
        lower, upper = (
            F.min(F.when(F.col("reached") > fn(position), F.col("value")))
            for fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (position - F.floor(position))

    percentile_cols = {
        name: interpolate(fraction) for name, fraction in fractions.items()
    }
    return with_totals.groupBy(*keys, "value_count").agg(
        *alias_columns(**percentile_cols)
    )
