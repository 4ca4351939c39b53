"""Tests that sliced windows match a standard window partitioned by key."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from polyloom.plans.ordered import (
    SLICE_COLUMN,
    KeyedOrder,
    number_rows,
    running_last,
    running_max,
    running_sum,
)
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("everything_is_hot")

NUM_ROWS = 6000
ORDER_COLUMNS = ["ts", "id"]


@pytest.fixture
def rows(spark):
    """Return skewed rows (one third hot key, one third null key) with many tied timestamps and null values."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 200) END AS key",
        "timestamp_micros(nullif(pmod(hash(id), 4), 0)) AS ts",
        "IF(pmod(hash(id, 1), 300) < 3 OR id % 3 = 1, hash(id) % 100, NULL) AS value",
    )


def make_key_window():
    return Window.partitionBy("key").orderBy(*ORDER_COLUMNS)


def test_only_hot_keys_are_split_into_balanced_slices(rows):
    slices = (
        KeyedOrder.fit(rows, ["key"], ORDER_COLUMNS)
        .sliced(rows)
        .groupBy("key", SLICE_COLUMN)
        .count()
        .collect()
    )
    assert {key for key, slice_id, _ in slices if slice_id is not None} == {"hot", None}
    assert max(size for _, _, size in slices) < NUM_ROWS / 12


def test_running_aggregates_span_slice_boundaries(rows):
    inclusive, exclusive = (
        make_key_window().rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    aggregates = {
        "sum": running_sum("value"),
        "max": running_max("value"),
        "last": running_last("value").before(),
    }
    expected = [
        F.sum("value").over(inclusive),
        F.max("value").over(inclusive),
        F.last("value", True).over(exclusive),
    ]
    result_df = KeyedOrder.fit(rows, ["key"], ORDER_COLUMNS).running(rows, **aggregates)
    assert_same_rows(result_df.drop(SLICE_COLUMN), rows.select("*", *expected))


@pytest.mark.parametrize(("before", "after"), [(1, 0), (0, 2), (3, 2), (400, 0)])
def test_window_frames_span_slice_boundaries_even_when_larger_than_slice(
    rows, before, after
):
    def build_columns(window):
        return {"total": F.sum("id").over(window.rowsBetween(-before, after))}

    result_df = KeyedOrder.fit(rows, ["key"], ORDER_COLUMNS).nearby(
        rows, build_columns, before, after
    )
    assert_same_rows(
        result_df.drop(SLICE_COLUMN), rows.withColumns(build_columns(make_key_window()))
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_number_rows(rows, keys):
    expected_df = rows.withColumn(
        "number", F.row_number().over(Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS))
    )
    assert_same_rows(number_rows(rows, keys, ORDER_COLUMNS, "number"), expected_df)
