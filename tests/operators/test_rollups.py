"""Test aggregates that are merged incrementally, one batch at a time."""

import pytest
from pyspark.sql import functions as F

from polyloom.operators.counters import CounterStore
from polyloom.operators.rollups import (
    MergedTable,
    Summary,
    counted,
    greatest,
    least,
    quantile_sketch,
    sketch_quantile,
    sum_measure,
)
from polyloom.sources.table import BatchId, Table
from tests.support.compare import assert_same_rows


def test_merge_matches_full_aggregation_and_rewrites_only_fragmented_partitions(
    spark, tmp_path
):
    df = spark.range(40).selectExpr(
        "id", "IF(id = 0, 'quiet', 'busy') AS part", "decimal(id) AS value"
    )
    summary = Summary(
        ["part"],
        {
            "n": counted(),
            "sum": sum_measure("value"),
            "min": least("id"),
            "max": greatest("id"),
        },
    )
    merged = MergedTable(
        Table(spark, str(tmp_path), partition_by=["part"]), summary.merge, max_pieces=2
    )
    for batch_number in (0, 3, 1, 3, 2):
        merged.merge(
            summary.of(df.filter(F.col("id") % 4 == batch_number)),
            BatchId(f"file {batch_number}"),
        )
    assert_same_rows(merged.read(), summary.of(df))
    assert_same_rows(merged.settle().table.read(), summary.of(df))
    [quiet_fragment] = [
        fragment
        for fragment in merged.table.pieces()
        if fragment.partition == "part=quiet"
    ]
    assert quiet_fragment.write.startswith("write_id=000001")


def test_merged_quantile_sketches_stay_small_with_rank_error_within_half_a_percent(
    spark,
):
    summary = Summary(["part"], {"sketch": quantile_sketch("id")})
    partials = summary.of(
        spark.range(2_000_000).selectExpr("id", "int(sqrt(id)) % 200 AS part")
    )
    quantiles = [0.01, 0.5, 0.95, 0.99]
    merged = summary.merge(
        summary.merge(partials.withColumn("part", F.col("part") % 7)).withColumn(
            "part", F.lit(0)
        )
    )
    size, *estimates = merged.select(
        F.length("sketch"), *(sketch_quantile("sketch", q) for q in quantiles)
    ).first()
    assert size < 60_000 and estimates == pytest.approx(
        [q * 2_000_000 for q in quantiles], abs=10_000
    )


def test_late_delete_resets_counter_at_its_sequence_number(spark, frame, tmp_path):
    counters = CounterStore(spark, str(tmp_path))
    batches = [
        [(1, 10), (5, 500), (9, 9000)],
        [(4, None), (5, 500)],
        [(2, 20), (3, None), (7, 7)],
    ]
    for batch_number, changes in enumerate(batches):
        df = frame(
            "kv_key string, kv_field string, seq long, change long",
            *(("k", None, *change) for change in changes),
        )
        counters.merge(df, BatchId("stream", batch_number))
    assert_same_rows(counters.read(), [("k", None, 9507, 3)])


def test_small_batches_do_not_rewrite_large_base_fragment(spark, tmp_path):
    summary = Summary(["id"], {"n": counted()})
    merged = MergedTable(Table(spark, str(tmp_path)), summary.merge, max_pieces=4)
    merged.add(summary.of(spark.range(100_000)), BatchId("stream", 0))
    [base_fragment] = merged.table.pieces()
    for batch_number in range(1, 13):
        merged.add(summary.of(spark.range(2)), BatchId("stream", batch_number))
    assert base_fragment in merged.table.pieces() and len(merged.table.pieces()) <= 4
    assert_same_rows(merged.read().groupBy("n").count(), [(1, 99_998), (13, 2)])
