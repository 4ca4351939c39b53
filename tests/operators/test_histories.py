"""Test histories of expiring events against a plain filter over all appended events."""

import random
from datetime import timedelta

import pytest

from polyloom.operators.histories import KeyedHistory
from polyloom.sources.keyed import KeyedTable
from polyloom.sources.table import BatchId
from tests.support.compare import assert_same_rows, utc
from tests.support.plans import get_query_plan, count_shuffles

EVENT_SCHEMA = "user long, time timestamp, event long, expires_at timestamp"


def day(offset):
    return None if offset is None else utc("2025-03-01") + timedelta(days=offset)


def live(events, as_of):
    valid_events = (
        row for row in set(events) if row[0] is not None and row[1] is not None
    )
    return [
        row
        for row in valid_events
        if row[1] <= as_of and (row[3] is None or as_of < row[3])
    ]


@pytest.fixture
def open_history(spark, tmp_path):
    return lambda: KeyedHistory(
        spark, "visits", str(tmp_path), EVENT_SCHEMA, "user", "time"
    )


def test_duplicate_late_and_replayed_events_count_once_across_compaction(
    frame, open_history, everything_is_hot
):
    choice = random.Random(7).choice
    days = [None, *range(10)]
    users = [None, *range(10), *[99] * 20]
    events = [
        (choice(users), day(choice(days)), event_id, day(choice(days)))
        for event_id in range(400)
    ]
    first_batch = frame(EVENT_SCHEMA, *events[:250])
    second_batch = frame(EVENT_SCHEMA, *events[150:], *events[150:200])
    history = open_history()
    history.append(first_batch, BatchId("clicks", 0))
    history.append(second_batch, BatchId("clicks", 1))
    assert_same_rows(history.read(day(2)), live(events, day(2)))

    history.compact(day(5))
    retained = [
        row
        for row in events
        if row[0] is not None and (row[3] is None or row[3] > day(5))
    ]
    assert_same_rows(history.events.read(), retained)
    assert history.events.batch_count == 1 and history.events.heavy_keys() == {"99"}

    history = open_history()
    history.append(second_batch, BatchId("clicks", 1))
    for as_of in (day(5), day(8)):
        assert_same_rows(history.read(as_of), live(events, as_of))
    expected = [
        row
        for row in live(events, day(6))
        if row[0] == 99 and day(1) <= row[1] < day(4)
    ]
    assert expected
    assert_same_rows(history.lookup(99, day(6), day(1), day(4)), expected)
    with pytest.raises(ValueError, match="compacted away"):
        history.read(day(4))


def test_summarize_avoids_shuffle_and_failed_compaction_preserves_data(
    frame, open_history, monkeypatch
):
    history = open_history()
    history.append(
        frame(
            EVENT_SCHEMA,
            (1, day(0), 1, day(1)),
            (1, day(0), 2, None),
            (2, day(1), 3, day(2)),
        ),
        BatchId("clicks"),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "append", lambda *_, **__: 1 / 0)
        history.compact(day(1))
    counts = open_history().summarize(
        lambda events: events.groupBy("user").count(), day(1)
    )
    assert count_shuffles(counts) == 0 and "Bucketed: true" in get_query_plan(counts)
    assert_same_rows(counts, [(1, 1), (2, 1)])
