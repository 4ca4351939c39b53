"""Tests for sessionization using mergeable time spans."""

from datetime import timedelta

from pyspark.sql import functions as F

from polyloom.streaming.activity import Sessions
from tests.support.compare import assert_same_rows, utc


def at(offset_minutes):
    return utc("2025-01-01") + timedelta(minutes=offset_minutes)


def test_late_event_merges_sessions_and_exact_gap_splits_them(frame):
    sessions = Sessions(["user"], "30 minutes")

    def make_spans(*minutes):
        return sessions.spans_of(
            frame("user int, ts timestamp", *((1, at(m)) for m in minutes)),
            "ts",
            events=F.lit(1),
        )

    initial_df = sessions.merge(make_spans(0, 20, 45, 100, 130))
    assert_same_rows(
        initial_df,
        [(1, at(0), at(45), 3), (1, at(100), at(100), 1), (1, at(130), at(130), 1)],
    )
    assert_same_rows(
        sessions.merge(initial_df.union(make_spans(31, 72))),
        [(1, at(0), at(100), 6), (1, at(130), at(130), 1)],
    )
