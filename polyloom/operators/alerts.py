"""Evaluate a table of alert rules over metric samples to produce episodes that fire and resolve.

A rule is a row of `RULE_SCHEMA`. It applies to the series of its metric whose tags have the values in `equal` and fully
match the regular expressions in `patterns`; a missing tag never matches. At every step it checks whether its `measure`
over the trailing window exceeds its `threshold`, and it fires once that condition has held for `wait_seconds`.

Rules are matched against series, not samples, and each measure is computed once per series and shared across rules.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polyloom.functions.columns import null_as_false, alias_columns
from polyloom.functions.temporal import Duration, to_micros, shift_timestamp
from polyloom.operators import metrics
from polyloom.operators.relational import union_tables
from polyloom.plans.skew import join_lookup
from polyloom.plans.workspace import materialize_with_metrics

RULE_SCHEMA = """
    rule_name string, metric_name string, equal map<string,string>, patterns map<string,string>, measure string,
    threshold double, wait_seconds int"""

# Maps each measure name to the function that evaluates points over a window at every step, and its output column.
MEASURES: dict[
    str, tuple[Callable[[DataFrame, Duration, Duration], DataFrame], str]
] = {
    "newest": (
        lambda points, window, step: metrics.value_at_steps(points, step, window),
        "val",
    ),
    "rate": (metrics.rate, "rate"),
    "increase": (metrics.rate, "increase"),
    "mean": (metrics.over_time, "avg_value"),
    "max": (metrics.over_time, "max_value"),
}

_SERIES_KEYS = ["metric_name", "series"]


def alert_episodes(
    samples: DataFrame,
    rules: DataFrame,
    window: Duration = "5 minutes",
    step: Duration = "1 minute",
) -> DataFrame:
    """Return `fired_at` and `resolved_at` per `rule_name`, `series` and run of breaches lasting at least `wait_seconds`.

    Rules are evaluated up to the latest row's timestamp; a step with too few samples is not a breach. `resolved_at` is
    the step after the run, or null if it has not been evaluated yet. `peak_value` is the maximum measure in the run.
    """
    scraped = metrics.scraped(samples).withColumn("series", metrics.series_name())
    matched_rules, rule_stats = materialize_with_metrics(
        _match_rules_to_series(scraped, rules), measures=F.collect_set("measure")
    )
    if unknown := set(rule_stats["measures"]) - MEASURES.keys():
        raise ValueError(
            f"unknown measures {sorted(unknown)}; choose from {list(MEASURES)}"
        )

    def find_breaches(measure: str) -> DataFrame:
        evaluate, column = MEASURES[measure]
        measure_rules = matched_rules.filter(F.col("measure") == measure)
        matched_samples = join_lookup(
            scraped, measure_rules.select(*_SERIES_KEYS), _SERIES_KEYS, "left_semi"
        )
        points = matched_samples.groupBy(*_SERIES_KEYS, "ts").agg(
            F.max_by("val", "sample_id").alias("val")
        )
        values = evaluate(points, window, step).select(
            *_SERIES_KEYS, "step_ts", F.col(column).alias("value")
        )
        return join_lookup(values, measure_rules, _SERIES_KEYS, "inner").filter(
            F.col("value") > F.col("threshold")
        )

    end_ts = F.timestamp_micros(
        F.lit(samples.agg(F.unix_micros(F.max("ts"))).first()[0]).cast("long")
    )
    breaches = union_tables(
        map(find_breaches, sorted(rule_stats["measures"]) or ["newest"])
    ).filter(F.col("step_ts") <= end_ts)

    # Gaps and islands: step_ts - step * rank is constant within a run. A series has at most one row per step.
    alert_keys = ["rule_name", "wait_seconds", *_SERIES_KEYS]
    step_rank = (
        F.dense_rank()
        .over(Window.partitionBy(*alert_keys).orderBy("step_ts"))
        .cast("long")
    )
    run_aggs = alias_columns(
        first=F.min(F.unix_micros("step_ts")),
        last=F.max("step_ts"),
        peak_value=F.max("value"),
    )
    runs = (
        breaches.withColumn(
            "run", F.unix_micros("step_ts") - to_micros(step) * step_rank
        )
        .groupBy(*alert_keys, "run")
        .agg(*run_aggs)
    )
    wait_steps = F.ceil(F.coalesce("wait_seconds", F.lit(0)) * 1e6 / to_micros(step))
    fired_at = F.timestamp_micros(F.col("first") + wait_steps * to_micros(step))
    next_step_ts = shift_timestamp("last", step)
    timestamps = alias_columns(
        fired_at=fired_at, resolved_at=F.when(next_step_ts <= end_ts, next_step_ts)
    )
    return runs.filter(fired_at <= F.col("last")).select(
        "rule_name", "series", *timestamps, "peak_value"
    )


def alert_notifications(episodes: DataFrame) -> DataFrame:
    """Return a notification with `state` firing per episode, plus a resolved one if it ended; `at` is the timestamp."""
    state_timestamps = F.create_map(
        F.lit("firing"), "fired_at", F.lit("resolved"), "resolved_at"
    )
    return episodes.select(
        "rule_name",
        "series",
        "fired_at",
        F.explode(state_timestamps).alias("state", "at"),
    ).dropna(subset="at")


def _match_rules_to_series(scraped: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per rule and matching `series`, without the matcher columns."""

    def all_tags_match(
        matchers: str, predicate: Callable[[Column, Column], Column]
    ) -> Column:
        all_match = F.forall(
            F.map_entries(matchers),
            lambda entry: null_as_false(
                predicate(F.col("tags")[entry["key"]], entry["value"])
            ),
        )
        return F.coalesce(all_match, F.lit(True))

    def is_full_match(value: Column, pattern: Column) -> Column:
        return F.regexp_like(value, F.concat(F.lit(r"\A(?s:"), pattern, F.lit(r")\z")))

    candidate_samples = scraped.join(
        rules.select("metric_name"), "metric_name", "left_semi"
    )
    series = candidate_samples.select(
        "metric_name", F.map_entries("tags").alias("tags")
    ).distinct()
    candidate_pairs = join_lookup(
        series.withColumn("tags", F.map_from_entries("tags")),
        rules,
        ["metric_name"],
        "inner",
    )
    matched_rules = candidate_pairs.filter(
        all_tags_match("equal", operator.eq) & all_tags_match("patterns", is_full_match)
    )
    return (
        matched_rules.withColumn("series", metrics.series_name())
        .drop("tags", "equal", "patterns")
        .distinct()
    )
