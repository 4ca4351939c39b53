"""Test lookups by key and time range."""

import pytest
from pyspark.sql import functions as F

from polyloom.operators.timelines import TimelineTable
from polyloom.plans.skew import top_n_per_key
from polyloom.session import session_settings
from polyloom.sources.keyed import KeyedTable
from tests.support.compare import assert_same_rows
from tests.support.plans import get_query_plan, count_shuffles


@pytest.fixture
def store(spark, tmp_path):
    def create_timeline(df):
        table = KeyedTable(
            spark, "timelines", str(tmp_path), df.schema, "key", ["key", "ts", "id"]
        )
        return TimelineTable(table.append(df), "ts", "id")

    return create_timeline


def test_lookup_skips_files_outside_key_and_time_range(spark, store):
    timeline = store(
        spark.range(80_000).selectExpr(
            "id % 2 AS key", "timestamp_seconds(id) AS ts", "id"
        )
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        hits = timeline.lookup(
            1, "1970-01-01T00:00:03", "1970-01-01T00:00:09", F.col("id") != 7, limit=5
        )
        assert_same_rows(
            [(row.hit_position, row.id) for row in hits.collect()],
            [(1, 9), (2, 5), (3, 3)],
        )
    scan = hits._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 20_000


@pytest.mark.parametrize("key", ["id % 50", "IF(id % 3 = 0, id % 50, 7)"])
def test_lookup_many_matches_plain_join_and_shuffles_only_requests(spark, store, key):
    df = spark.range(30_000).selectExpr(
        f"{key} AS key", "timestamp_seconds(id DIV 200) AS ts", "id"
    )
    time_bounds = ["timestamp_seconds(id - 2) AS start", "timestamp_seconds(id) AS end"]
    requests = spark.range(120).selectExpr(
        "id AS request", "nullif(id % 60, 0) AS key", *time_bounds
    )
    timeline = store(df)
    predicate = F.col("id") % 7 != 0
    joined = requests.join(df.filter(predicate), "key").filter(
        F.col("ts").between(F.col("start"), F.col("end"))
    )
    expected = top_n_per_key(
        joined, ["request"], [F.desc("ts"), F.desc("id")], 10, "hit_position"
    )
    hits = timeline.lookup_many(requests, "start", "end", predicate)
    if not timeline.table.heavy_keys():
        assert count_shuffles(hits) == 1 and "Bucketed: true" in get_query_plan(hits)
    assert timeline.table.heavy_keys() == ({"7"} if "IF" in key else set())
    assert_same_rows(hits.select(*expected.columns), expected)
