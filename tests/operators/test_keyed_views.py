"""Test a re-keyed materialized view against a replay of its writes."""

import random

import pytest
from pyspark.sql import functions as F

from polyloom.operators.keyed_views import KeyedView
from polyloom.session import session_settings
from polyloom.sources.table import BatchId
from tests.support.compare import assert_same_rows
from tests.support.plans import get_query_plan, count_shuffles

ROW_SCHEMA = "item long, shelf string, stock int, seq long"
WRITE_SCHEMA = f"{ROW_SCHEMA}, present boolean"


@pytest.fixture
def open_view(spark, tmp_path):
    in_stock = F.col("stock") > 0
    return lambda: KeyedView(
        spark,
        "shelves",
        str(tmp_path),
        ROW_SCHEMA,
        "shelf",
        "item",
        "seq",
        in_stock,
        buckets=4,
    )


def replay_writes(writes):
    latest_by_item = {
        write[0]: write for write in sorted(writes, key=lambda write: write[3])
    }
    return [
        row[:4]
        for item, row in latest_by_item.items()
        if None not in (item, row[1]) and row[2] and row[4]
    ]


def test_out_of_order_and_duplicate_writes_match_ordered_replay(
    frame, open_view, everything_is_hot
):
    choice = random.Random(5).choice
    items = [None, *range(40)]
    shelves = [None, "a", "b", *["crowded"] * 8]
    writes = [
        (choice(items), choice(shelves), choice([None, 0, 1, 2, 3]), seq, seq % 7 > 0)
        for seq in range(-9, 200)
    ]
    random.Random(6).shuffle(writes)
    for batch_number, end in enumerate([70, 140, 210]):
        view = open_view()
        view.apply(
            frame(WRITE_SCHEMA, *writes[max(end - 90, 0) : end]),
            BatchId("writes", batch_number),
        )
        if batch_number == 1:
            view.compact()
        assert_same_rows(view.read(), replay_writes(writes[:end]))
    assert "crowded" in view.entries.heavy_keys()
    assert_same_rows(
        view.lookup("a"), [row for row in replay_writes(writes) if row[1] == "a"]
    )


def test_key_change_survives_partial_write_and_delete_survives_compaction(
    spark, frame, open_view, monkeypatch, tmp_path
):
    view = open_view()
    updates = frame(WRITE_SCHEMA, (1, "b", 5, 3, True), (2, None, None, 4, False))
    view.apply(
        frame(WRITE_SCHEMA, (1, "a", 5, None, True), (2, "a", 5, None, True)),
        BatchId("writes", 0),
    )
    monkeypatch.setattr(view.places, "append", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        view.apply(updates, BatchId("writes", 1))
    view = open_view()
    view.apply(updates, BatchId("writes", 1))
    files = set(tmp_path.rglob("*.parquet"))
    assert view.entries.read().count() == 5 and view.compact().endswith("copy-000001")

    view.apply(frame(WRITE_SCHEMA, (2, "a", 9, 2, True)), BatchId("writes", 2))
    assert_same_rows(
        spark.table("shelves_entries").select("item", "shelf", "present"),
        [(1, "b", True)],
    )
    assert files < set(tmp_path.rglob("*.parquet"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        changes = view.changes(updates)
        assert count_shuffles(view.read()) == 0 and "Bucketed: true" in get_query_plan(
            changes
        )
        # One shuffle finds the latest write for each row; the second aligns the writes with the buckets.
        assert count_shuffles(changes) == 2
