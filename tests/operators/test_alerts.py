"""Test alert rules defined as DataFrame rows."""

from datetime import timedelta

import pytest

from polyloom.jobs.shop import SCHEMAS
from polyloom.operators.alerts import RULE_SCHEMA, alert_episodes, alert_notifications
from tests.support.compare import assert_same_rows, utc


def timestamp_at_minute(minute):
    return utc("2025-01-01") + timedelta(minutes=minute)


@pytest.fixture
def samples(frame):
    values_by_zone = {"east-1": [1, 9, 9, 1, 9, 9, 9, 8], "north-east-1": [9] * 8}
    rows = [
        (zone, minute, value)
        for zone, series in values_by_zone.items()
        for minute, value in enumerate(series)
    ]
    records = [
        (n, timestamp_at_minute(minute), "load", {"zone": zone}, "sample", value)
        for n, (zone, minute, value) in enumerate(rows)
    ]
    return frame(SCHEMAS["metric_samples"], *records)


def test_rule_fires_after_pending_period_and_resolves_only_on_observed_recovery(
    frame, samples
):
    rules = [
        ("at once", "load", None, {"zone": "east-."}, "newest", 5.0, 0),
        ("patient", "load", {"zone": "east-1"}, {}, "newest", 5.0, 90),
        ("on average", "load", {"zone": "north-east-1"}, None, "mean", 8.0, None),
        ("absent tag", "load", None, {"env": ".*"}, "max", 0.0, 0),
    ]
    episodes = alert_episodes(samples, frame(RULE_SCHEMA, *rules)).cache()
    expected = [
        ("at once", "zone=east-1", timestamp_at_minute(1), timestamp_at_minute(3), 9.0),
        ("at once", "zone=east-1", timestamp_at_minute(4), None, 9.0),
        ("patient", "zone=east-1", timestamp_at_minute(6), None, 9.0),
        ("on average", "zone=north-east-1", timestamp_at_minute(0), None, 9.0),
    ]
    assert_same_rows(episodes, expected)
    assert_same_rows(
        alert_notifications(episodes).groupBy("state").count(),
        [("firing", 4), ("resolved", 1)],
    )


def test_unknown_measure_raises_value_error(frame, samples):
    with pytest.raises(ValueError, match="median"):
        alert_episodes(
            samples, frame(RULE_SCHEMA, ("odd", "load", None, None, "median", 0.0, 0))
        )
