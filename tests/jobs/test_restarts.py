"""Test that streaming and batch loads produce consistent results across batches, restarts and crashes."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest

from polyloom.jobs.run import read_report
from polyloom.jobs.streams.monitoring import (
    OFFLINE_NOTICE_SCHEMA,
    error_burst_alerts,
    missed_heartbeats,
)
from polyloom.operators.replicas import Replica
from polyloom.sources.table import Table
from polyloom.streaming.runner import Pacing
from polyloom.streaming.topics import FileTopic
from tests.jobs.expected import JOBS, assert_expected_result
from tests.jobs.plain_python.storage import get_objects_before
from tests.support.compare import assert_same_rows, utc
from tests.support.shops import append_parquet_file, read_table


def test_backdated_file_with_lower_ids_is_loaded_after_batch_count_changes(
    spark, tmp_path
):
    shop = str(tmp_path / "shop")
    output = str(tmp_path / "output")
    orders = [
        {"order_id": order_id, "order_time": utc("2025-01-01")} for order_id in range(4)
    ]
    append_parquet_file(shop, "shop_orders", orders[2:])
    JOBS["daily_sales_rollup"](spark, shop, output, batches=2)
    append_parquet_file(shop, "shop_orders", orders[:2])
    os.utime(f"{shop}/shop_orders.parquet/part-001.parquet", (10**9, 10**9))
    assert (
        JOBS["daily_sales_rollup"](spark, shop, output, batches=1).first().order_count
        == 4
    )


def test_category_table_applies_out_of_order_writes_after_compaction(
    spark, sample_shop, tmp_path
):
    name = "stocked_products_by_category"
    source = Path(sample_shop).with_name("sf0.001")
    shop = str(tmp_path / "shop")
    output = str(tmp_path / "output")
    writes = sorted(
        read_table(source, "product_writes"), key=lambda write: write["seq"]
    )
    append_parquet_file(shop, "products", read_table(source, "products"))
    append_parquet_file(shop, "product_writes", writes[len(writes) // 2 :])
    JOBS[name](spark, shop, output, batches=1, compact_after=1)
    append_parquet_file(shop, "product_writes", writes)
    assert_expected_result(name, shop, JOBS[name](spark, shop, output).toArrow())
    assert read_report(spark, output)["retired_copy"].endswith("copy-000001")


def test_order_deduplication_keeps_lowest_message_id_when_it_arrives_last(
    spark, tmp_path
):
    payload = '{"order_id": "A", "total": %d}'
    for message_id in (3, 2, 4, 1):
        append_parquet_file(
            tmp_path,
            "broker_messages",
            [
                {
                    "message_id": message_id,
                    "topic": "orders",
                    "payload": payload % message_id,
                }
            ],
        )
    outcomes_df = JOBS["order_stream_load"](
        spark, str(tmp_path), pacing=Pacing(files_per_batch=1)
    )
    expected = [
        (1, "inserted", None),
        *((message_id, "duplicate", payload % message_id) for message_id in (2, 3, 4)),
    ]
    assert_same_rows(
        outcomes_df.select("message_id", "outcome", "raw_payload"), expected
    )


def test_change_feed_emits_corrections_when_daily_change_is_updated_or_reverted(
    spark, tmp_path
):
    shop = str(tmp_path / "shop")
    output = str(tmp_path / "output")
    product = {"product_id": 1, "product_name": "Desk", "stock": 1}
    append_parquet_file(shop, "products", [product])
    for seq, (stock, expected) in enumerate(
        [(5, [(5,)]), (9, [(9,)]), (9, [(9,)]), (1, []), (9, [(9,)])]
    ):
        write = {"seq": seq, "ts": utc("2025-01-01"), "op": "replace", "stock": stock}
        append_parquet_file(shop, "product_writes", [product | write])
        assert_same_rows(
            JOBS["product_change_feed"](spark, shop, output).select("stock"), expected
        )
    changelog_df = spark.read.parquet(f"{output}/product-changes/*").select(
        "revision", "stock", "withdrawn"
    )
    assert_same_rows(
        changelog_df, [(1, 5, False), (2, 9, False), (3, 9, True), (4, 9, False)]
    )


def test_later_batch_triggers_offline_notice_for_previously_online_device(
    spark, tmp_path
):
    for device, time in [
        ("quiet", "10:00"),
        ("other", "10:01"),
        ("other", "15:00"),
        ("late", "08:00"),
    ]:
        heartbeat = {
            "message_id": 0,
            "ts": utc(f"2025-01-01T{time}"),
            "topic": f"devices/{device}/heartbeat",
        }
        append_parquet_file(tmp_path, "broker_messages", [heartbeat])
    missed_heartbeats(
        spark, str(tmp_path), str(tmp_path / "output"), Pacing(files_per_batch=1)
    )
    notices_df = FileTopic(
        spark, f"{tmp_path}/output/offline-notices", OFFLINE_NOTICE_SCHEMA
    ).read()
    assert_same_rows(
        notices_df.select("device_id"), [("late",), ("other",), ("quiet",)]
    )


def test_emits_one_alert_per_window_across_updates(spark, tmp_path):
    shop = str(tmp_path / "shop")
    output = str(tmp_path / "output")
    for log_id in range(3):
        append_parquet_file(
            shop,
            "app_logs",
            [
                {
                    "log_id": log_id,
                    "ts": utc("2025-01-01T10:04:59"),
                    "log_level": "ERROR",
                }
            ],
        )
    windows_df = error_burst_alerts(
        spark, shop, output, Pacing(files_per_batch=1), more_than=1
    )
    window_starts = [utc(f"2025-01-01T10:0{minute}") for minute in range(5)]
    assert_same_rows(
        windows_df.select("window_start", "error_count"),
        [(start, 3) for start in window_starts],
    )
    alerts_df = FileTopic(spark, f"{output}/alerts", windows_df.schema).read()
    assert_same_rows(
        alerts_df.select("window_start", "error_count"),
        [(start, 2) for start in window_starts],
    )


def test_watermark_drops_late_events(spark, tmp_path):
    shop = str(tmp_path / "shop")
    output = str(tmp_path / "output")
    error = {"log_id": 1, "ts": utc("2025-01-10"), "log_level": "ERROR"}
    append_parquet_file(shop, "app_logs", [error])
    error_burst_alerts(spark, shop, output, horizon="1 day")
    append_parquet_file(
        shop,
        "app_logs",
        [error, error | {"log_id": 2}, error | {"log_id": 3, "ts": utc("2025-01-01")}],
    )
    assert_same_rows(
        error_burst_alerts(spark, shop, output, horizon="1 day").select("error_count"),
        [(2,)] * 5,
    )


def test_offline_notices_are_published_immediately_and_late_heartbeat_closes_gap(
    spark, tmp_path
):
    shop = str(tmp_path / "shop")
    output = str(tmp_path / "output")

    def make_heartbeat(device, time):
        return {
            "message_id": 0,
            "ts": utc(f"2025-01-01T{time}"),
            "topic": f"devices/{device}/heartbeat",
        }

    append_parquet_file(
        shop,
        "broker_messages",
        [
            make_heartbeat("a", "10:00:00"),
            make_heartbeat("a", "10:03:00"),
            make_heartbeat("gone", "10:00:00"),
        ],
    )
    assert missed_heartbeats(spark, shop, output).count() == 2
    append_parquet_file(
        shop,
        "broker_messages",
        [make_heartbeat("a", "10:01:30"), make_heartbeat("", "09:00:00")],
    )
    gaps_df = missed_heartbeats(spark, shop, output)
    assert_same_rows(
        gaps_df, [("gone", utc("2025-01-01T10:00"), utc("2025-01-01T10:01:30"), None)]
    )
    notices_df = FileTopic(
        spark, f"{output}/offline-notices", OFFLINE_NOTICE_SCHEMA
    ).read()
    assert_same_rows(notices_df.select("device_id"), [("a",), ("gone",)])


def test_replica_syncs_incrementally_and_serves_objects(spark, sample_shop, tmp_path):
    action_counts = Counter(
        row.action
        for row in JOBS["bucket_replication"](
            spark, sample_shop, str(tmp_path)
        ).collect()
    )
    second_run_ts = "2025-02-01T00:00:00+00:00"
    expected = {
        "copied": action_counts["added"] + action_counts["updated"],
        "deleted": action_counts["deleted"],
    }
    assert (
        read_report(spark, str(tmp_path))[second_run_ts] == expected
        and action_counts["unchanged"] > 0
    )
    rerun_df = JOBS["bucket_replication"](spark, sample_shop, str(tmp_path))
    assert Counter(row.action for row in rerun_df.collect()) == action_counts
    assert read_report(spark, str(tmp_path))[second_run_ts] == {
        "copied": 0,
        "deleted": 0,
    }
    replica = Replica(spark, "reopened_replica", f"{tmp_path}/replica")
    object_id, content = get_objects_before(sample_shop, "2025-02-01").popitem()
    assert (
        replica.get(*object_id) == content
        and replica.get(object_id[0], "absent") is None
    )
