"""Tests for gap filling, smoothing, chunked tables and continuous aggregates."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from polyloom.operators.chunks import ChunkedTable, ContinuousAggregate
from polyloom.operators.timeseries import fill_gaps, moving_statistics
from tests.support.compare import assert_same_rows, utc


def hour(offset):
    return utc("2025-01-01") + timedelta(hours=offset)


@pytest.fixture
def readings(frame):
    return lambda *hours: frame("ts timestamp", *((hour(offset),) for offset in hours))


def test_fill_gaps_over_whole_range_does_not_extrapolate(frame):
    values = {1: 0.0, 1.5: 20.0, 3: math.nan, 5: 50.0, 7: 99.0}
    df = frame(
        "key int, ts timestamp, v double",
        *((1, hour(offset), value) for offset, value in values.items())
    )
    filled_df = fill_gaps(
        df, ["key"], "ts", "1 hour", ["v"], hour(0), hour(7), whole_range=True
    )
    expected = [
        (0, None, None, None),
        (2, 10.0, 10.0, 10.0),
        (0, None, 10.0, 20.0),
        (1, None, 10.0, 30.0),
        (0, None, 10.0, 40.0),
        (1, 50.0, 50.0, 50.0),
        (0, None, 50.0, None),
    ]
    assert_same_rows(
        filled_df, [(1, hour(offset), *row) for offset, row in enumerate(expected)]
    )


def test_z_score_is_null_for_constant_baseline(frame):
    df = frame(
        "key int, n int, v double",
        *((1, n, value) for n, value in enumerate([0.1, 0.1, 0.1, 0.7, 9.0]))
    )
    scored_rows = (
        moving_statistics(df, ["key"], ["n"], "v", baseline_of=3).orderBy("n").collect()
    )
    assert [row.z_score is None for row in scored_rows] == [True] * 4 + [False]
    assert [row.is_anomaly for row in scored_rows] == [False] * 4 + [True]


def test_time_range_read_prunes_chunks(spark, readings, tmp_path):
    table = ChunkedTable(spark, str(tmp_path), "ts")
    table.append(readings(23, 24, 30, 48))
    result_df = table.read(hour(25), hour(48))
    assert_same_rows(result_df, [(hour(30),)])
    assert len(result_df.inputFiles()) == 1


def test_retention_and_compression_apply_to_whole_chunks_and_detect_late_data(
    spark, readings, tmp_path
):
    table = ChunkedTable(spark, str(tmp_path), "ts")
    second_day_chunks = ["chunk_date=2025-01-02"]
    table.append(readings(1, 25, 49))
    assert table.drop_expired("1 day", hour(60)) == ["chunk_date=2025-01-01"]
    assert [table.compress_cold("12 hours", hour(60)) for _ in range(2)] == [
        second_day_chunks,
        [],
    ]
    table.append(readings(26))
    assert table.compress_cold("12 hours", hour(60)) == second_day_chunks
    table.decompress()
    assert_same_rows(
        table.statistics().select("row_count", "is_compressed"),
        [(2, False), (1, False)],
    )


def test_chunked_table_rejects_partial_day_intervals_and_null_timestamps(
    spark, frame, tmp_path
):
    with pytest.raises(ValueError, match="whole number of days"):
        ChunkedTable(spark, str(tmp_path), "ts", "6 hours")
    with pytest.raises(Exception, match="ts must not be null"):
        ChunkedTable(spark, str(tmp_path), "ts").append(frame("ts timestamp", (None,)))


def test_refresh_recomputes_complete_buckets_and_drops_empty_buckets(
    spark, readings, tmp_path
):
    view = ChunkedTable(spark, str(tmp_path), "bucket")
    hourly_aggregate = ContinuousAggregate(
        view, "ts", "1 hour", [], {"n": F.count("*")}
    )
    hourly_aggregate.refresh(readings(1, 25, 26, 50))
    unchanged_piece = view.table.pieces()[0]

    updated_df = readings(1, 1, 25, 25.7, 26, 26)
    hourly_aggregate.refresh(updated_df, hour(25.5), hour(60))
    assert_same_rows(view.read(), [(hour(1), 1), (hour(25), 1), (hour(26), 2)])
    assert unchanged_piece in view.table.pieces()
    hourly_aggregate.refresh(updated_df, start=hour(26))
    assert_same_rows(view.read(), [(hour(1), 2), (hour(25), 2), (hour(26), 2)])
