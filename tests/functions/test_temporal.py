"""Tests for time bucketing and date parts."""

from datetime import date

import pytest

from polyloom.functions.temporal import (
    date_parts,
    floor_timestamp,
    in_period,
    is_recent,
    shift_timestamp,
    time_bucket,
    utc_date,
)
from tests.support.compare import utc


@pytest.mark.parametrize(
    ("width", "moment", "start"),
    [
        ("10 minutes", "2025-01-01T10:09:59.999999", "2025-01-01T10:00"),
        ("10 minutes", "2025-01-01T10:10", "2025-01-01T10:10"),
        ("1 day", "1969-12-31T23:59:59", "1969-12-31"),
        ("7 days", "2025-01-05T23:00", "2024-12-30"),
        ("1 month", "2024-03-01T00:30", "2024-03-01"),
        ("1 quarter", "1999-12-31T23:59", "1999-10-01"),
        ("2 years", "2025-07-01", "2024-01-01"),
    ],
)
def test_time_bucket(evaluate, width, moment, start):
    assert evaluate(time_bucket("x", width), [utc(moment), None], "timestamp") == [
        utc(start),
        None,
    ]


def test_floor_timestamp_matches_time_bucket(evaluate):
    timestamp = utc("2025-01-05T23:00")
    assert evaluate(time_bucket("x", "5 hours"), [timestamp], "timestamp") == [
        floor_timestamp(timestamp, "5 hours")
    ]


def test_date_parts_use_utc(evaluate):
    assert evaluate(utc_date("x"), [utc("1969-12-31T23:59:59.5")], "timestamp") == [
        date(1969, 12, 31)
    ]
    [parts] = evaluate(date_parts("x"), [utc("2025-01-01T00:30")], "timestamp")
    assert list(parts.values()) == [date(2025, 1, 1), 2025, 1, 3, 0, 202501, 20250101]


def test_one_day_shift_is_24_hours_across_dst_transition(evaluate):
    assert evaluate(
        shift_timestamp("x", "1 day"), [utc("2025-03-08T12:00")], "timestamp"
    ) == [utc("2025-03-09T12:00")]


def test_periods_are_half_open_intervals(evaluate):
    bounds = [utc("2025-01-01"), utc("2025-01-02")]
    assert evaluate(in_period("x", *bounds), bounds, "timestamp") == [True, False]
    assert evaluate(
        is_recent("x", "1 day", "2025-01-02T01:00+01:00"), bounds, "timestamp"
    ) == [False, True]
