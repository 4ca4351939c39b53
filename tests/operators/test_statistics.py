"""Test percentiles, data profiling, feature scaling, A/B comparisons and funnels."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from polyloom.operators import statistics
from tests.support.compare import assert_same_rows, utc


@pytest.mark.usefixtures("everything_is_hot")
def test_global_percentiles_match_numpy(frame):
    values = [float(value) for value in random.Random(1).choices(range(700), k=2000)]
    df = frame("value double", *((value,) for value in [*values, None, math.nan]))
    result = statistics.percentiles(
        df, [], "value", {"least": 0.0, "third": 0.333, "greatest": 1.0}
    )
    assert_same_rows(result, [(2000, *np.quantile(values, [0, 0.333, 1]))])


def test_profile_by_group(frame):
    df = frame(
        "kind string, n int", ("a", 1), ("a", 3), ("a", None), (None, 7), ("b", None)
    )
    assert_same_rows(
        statistics.profile(df, ["n"], by=["kind"]),
        [
            ("a", "n", 2, 1, 2.0, math.sqrt(2), 1.0, 1.5, 2.0, 2.5, 3.0),
            (None, "n", 1, 0, 7.0, None, *[7.0] * 5),
            ("b", "n", 0, 1, *[None] * 7),
        ],
    )


def test_constant_feature_scales_to_zero(frame):
    scaled = statistics.normalize(frame("n int", (5,), (5,), (None,)), {"n": "n"})
    assert_same_rows(scaled, [(5, 0.0, 0.0), (5, 0.0, 0.0), (None, None, None)])


def test_compare_variants_returns_nulls_without_usable_control(frame):
    df = frame(
        "variant string, value int", ("control", 0), ("control", 0), ("b", 2), ("b", 2)
    )
    for control in ("control", "absent"):
        comparison = statistics.compare_variants(df, "variant", "value", control)
        assert_same_rows(comparison.select("lift", "welch_t"), [(None, None)] * 2)


def test_funnel_allows_reentry_and_repeated_steps_but_requires_increasing_timestamps(
    frame,
):
    histories = {
        "second view starts the chain": [
            ("view", 0),
            ("view", 20),
            ("buy", 30),
            ("view", 44),
        ],
        "simultaneous": [("view", 0), ("buy", 0)],
        "too slow": [("view", 0), ("buy", 1), ("view", 25)],
        "never viewed": [("buy", 0)],
    }
    events = [
        (user, kind, utc("2025-01-01") + timedelta(hours=h))
        for user, history in histories.items()
        for kind, h in history
    ]
    df = frame("user string, kind string, ts timestamp", *events)
    actual = statistics.funnel(
        df, "user", "ts", "kind", ["view", "buy", "view"], "24 hours"
    )
    assert_same_rows(
        actual, [(1, "view", 3, 1.0), (2, "buy", 2, 2 / 3), (3, "view", 1, 1 / 3)]
    )


@pytest.mark.usefixtures("everything_is_hot")
@pytest.mark.parametrize(
    ("steps", "hours"), [("a", 1), ("abcd", 500), ("abab", 900), ("abcdab", 1500)]
)
def test_funnel_progress_carries_across_time_slices_of_hot_keys(frame, steps, hours):
    rng = random.Random(hours)
    kinds = [*steps, *steps[-1] * 600]
    histories = [
        sorted((rng.randrange(2000), rng.choice(kinds)) for _ in range(1500))
        for _ in range(6)
    ]

    def count_steps(start, history):
        completed, last_hour = 1, start
        for hour, kind in history:
            if (
                last_hour < hour <= start + hours
                and steps[completed : completed + 1] == kind
            ):
                completed, last_hour = completed + 1, hour
        return completed

    depths = [
        max(
            (count_steps(h, history) for h, kind in history if kind == steps[0]),
            default=0,
        )
        for history in histories
    ]
    base_ts = utc("1969-12-01")
    events = [
        (user, kind, base_ts + timedelta(hours=h))
        for user, history in enumerate(histories)
        for h, kind in history
    ]
    df = frame("user int, kind string, ts timestamp", *events)
    actual = statistics.funnel(df, "user", "ts", "kind", list(steps), f"{hours} hours")
    expected = [
        (step_no, sum(depth >= step_no for depth in depths))
        for step_no in range(1, len(steps) + 1)
    ]
    assert_same_rows(actual.select("step_no", "user_count"), expected)
