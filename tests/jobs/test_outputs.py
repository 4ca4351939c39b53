"""Tests for job output files and run reports."""

import csv
import gzip
import io
import json
import tarfile
import zipfile
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from polyloom.jobs.run import StepFailed, read_report
from polyloom.sources.table import Table
from polyloom.streaming.topics import FileTopic
from tests.jobs.expected import JOBS
from tests.jobs.plain_python.files import sheet_rows
from tests.jobs.plain_python.replays import apply_product_writes
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.shops import read_table, write_shop_dataset

# A sales file with deliberately malformed records.
SALES_CSV = b"""order_id,sale_date,customer_id,product,quantity,revenue,region
1,2025-01-01,7,Desk,1,2000.00,"North, East"
2,2025-02-30,7,Desk,1,1500.00,
3,2025-01-01,7,Desk,1,1000.00,South

4,too,few
"""


@pytest.fixture
def small_shop(sample_shop):
    return str(Path(sample_shop).with_name("sf0.001"))


@pytest.fixture
def output(tmp_path):
    return tmp_path / "job output"


@pytest.fixture
def run_job(spark, small_shop, output):
    """Return a function that runs a job, writing to `output`, and returns its DataFrame and report."""

    def run(name, shop=small_shop, **kwargs):
        return JOBS[name](spark, shop, str(output), **kwargs), read_report(
            spark, str(output)
        )

    return run


@pytest.fixture
def stored(spark, output):
    return lambda name: Table(spark, str(output / name))


@pytest.fixture
def exported(spark, output):
    """Return a function that loads an output directory with the standard Spark reader, bypassing this library."""
    return lambda name, file_format="parquet": spark.read.load(
        str(output / name), file_format, header=True, inferSchema=True
    )


def write_sales_shop(folder, *contents):
    files = [
        {
            "version_id": i,
            "bucket_name": "raw-sales",
            "object_key": f"{i}.csv.gz",
            "content": content,
        }
        for i, content in enumerate(contents)
    ]
    return write_shop_dataset(folder, stored_objects=files)


def test_region_report_counts_rejects_and_writes_sorted_workbook(
    run_job, tmp_path, output
):
    _, report = run_job(
        "csv_region_revenue_report",
        write_sales_shop(tmp_path, gzip.compress(SALES_CSV), b"not gzip"),
    )
    assert report == {"rejected_files": 1, "rejected_records": 1}
    [workbook] = output.glob("reports/*/*.xlsx")
    assert sheet_rows(workbook.read_bytes(), "Report") == [
        {"A": "region", "B": "sale_count", "C": "revenue", "D": "report_rank"},
        {"A": "North, East", "B": 1, "C": Decimal("2000.00"), "D": 1},
        {"B": 1, "C": Decimal("1500.00"), "D": 2},
    ]


def test_region_report_reads_directory_source(run_job, tmp_path):
    (tmp_path / "inbox").mkdir()
    files = {
        "sales.csv": SALES_CSV,
        "_late.csv": SALES_CSV,
        "old.csv.gz": gzip.compress(SALES_CSV),
    }
    for name, content in (files | {"bad.csv.gz": b"not gzip"}).items():
        (tmp_path / "inbox" / name).write_bytes(content)
    ranking_df, report = run_job(
        "csv_region_revenue_report", threshold=1999.99, source=str(tmp_path / "inbox")
    )
    assert_same_rows(ranking_df, [("North, East", 3, Decimal("6000.00"), 1)])
    assert report == {"rejected_files": 1, "rejected_records": 3}


def test_rerun_overwrites_customer_totals(run_job, exported, tmp_path):
    run_job("raw_sales_customer_totals")
    _, report = run_job(
        "raw_sales_customer_totals",
        write_sales_shop(tmp_path, gzip.compress(SALES_CSV)),
    )
    assert report["rejected_records"] == 2
    assert_same_rows(
        exported("processed/customer_totals", "csv").select(
            "customer_id", "sale_count"
        ),
        [(7, 2)],
    )


def test_upload_manifest_lists_files_and_sizes(run_job, exported, output):
    run_job("csv_filter_upload")
    manifest = {
        key.rpartition("/")[2]: size
        for key, size in collect_sorted_rows(exported("written_files", "csv"))
    }
    assert (
        manifest
        == {
            path.name: path.stat().st_size
            for path in output.glob("reports/large_sales/*.csv")
        }
        != {}
    )


def test_cleaned_customer_files_have_no_email(run_job, output):
    run_job("csv_customer_cleanup")
    headers = {
        path.read_text().splitlines()[0] for path in output.glob("customers/*.csv")
    }
    assert headers == {"customer_id,name,age,country,revenue"}


def test_writes_one_workbook_per_region(run_job, sample_shop, output):
    totals_df, _ = run_job("workbook_region_reports", sample_shop)
    sheets = [
        sheet_rows(path.read_bytes(), "Report")[1:]
        for path in output.glob("reports/*/*.xlsx")
    ]
    workbook_counts = [
        (*{cells.get("A") for cells in sheet}, len(sheet)) for sheet in sheets
    ]
    assert_same_rows(workbook_counts, totals_df.groupBy("region").count())


def test_backups_open_with_standard_tools(run_job, sample_shop, output):
    restored_df, report = run_job(
        "folder_backup_restore", sample_shop, increment="30 days"
    )
    zip_members = [
        name
        for path in output.glob("backups/full/*/*.zip")
        for name in zipfile.ZipFile(path).namelist()
    ]
    tar_members = [
        name
        for path in output.glob("backups/incremental/*/*.tar.gz")
        for name in tarfile.open(path).getnames()
    ]
    expected = [("full", name) for name in zip_members] + [
        ("incremental", name) for name in tar_members
    ]
    assert tar_members and report["failed_restores_rows"] == 0
    assert_same_rows(restored_df.select("backup", "member_name"), expected)


def test_error_records_are_exported_as_zipped_csv(run_job, sample_shop, output):
    errors_df, _ = run_job("log_archive_error_extract", sample_shop)
    archives = [zipfile.ZipFile(path) for path in output.glob("errors/*/*.zip")]
    csv_files = [
        io.StringIO(archive.read(name).decode())
        for archive in archives
        for name in archive.namelist()
    ]
    archived_messages = [
        (record["message"] or None,)
        for csv_file in csv_files
        for record in csv.DictReader(csv_file)
    ]
    assert_same_rows(errors_df.select("message"), archived_messages)


def test_failure_reports_step_name(spark, output, tmp_path):
    with pytest.raises(StepFailed, match="extract"):
        JOBS["multi_source_category_revenue"](
            spark, str(tmp_path / "missing"), str(output)
        )
    report = read_report(spark, str(output))
    assert report["failed_step"] == "extract" and "PATH_NOT_FOUND" in report["error"]


def test_database_job_is_idempotent(run_job, small_shop):
    first_rows = collect_sorted_rows(run_job("sql_database_load_export")[0])
    rerun_df, report = run_job("sql_database_load_export")
    assert collect_sorted_rows(rerun_df) == first_rows
    assert report["inserted_orders"] == len(read_table(small_shop, "shop_orders"))


def test_page_views_are_compacted_and_registered_in_catalog(
    spark, run_job, stored, exported
):
    totals_df, report = run_job("page_view_warehouse_load", database="shop_test")
    total_views = sum(row.total_views for row in totals_df.collect())
    assert (
        sum(report["inserted_per_batch"])
        == total_views
        == spark.table("shop_test.page_views").count()
    )
    assert stored("warehouse/page_views").partitions(more_pieces_than=1) == []
    assert (
        sum(row.row_count for row in exported("partitions", "json").collect())
        == total_views
    )


def test_daily_export_rerun_overwrites_only_target_partition(run_job, exported, output):
    daily_stats = collect_sorted_rows(run_job("daily_event_export")[0])
    files_before = set(output.glob("lake/csv/*/*.csv.gz"))
    day = str(daily_stats[3][0])
    assert collect_sorted_rows(run_job("daily_event_export", day=day)[0]) == daily_stats
    files_after = set(output.glob("lake/csv/*/*.csv.gz"))
    assert {path.parent.name for path in files_before ^ files_after} == {
        f"event_date={day}"
    }
    assert gzip.decompress(min(files_after).read_bytes()).startswith(b"event_id,")
    assert_same_rows(
        exported("lake/parquet").groupBy("event_date").count(),
        [row[:2] for row in daily_stats],
    )


def test_incremental_load_is_idempotent(run_job):
    facts_df, report = run_job("orders_incremental_load")
    assert (
        report["inserted_per_run"][2] == 0
        and sum(report["inserted_per_run"]) == facts_df.count()
    )


def test_incremental_load_supports_bounded_lookback(run_job, small_shop):
    run_job("orders_incremental_load", cut_offs=["2024-12-01"])
    facts_df, _ = run_job(
        "orders_incremental_load", cut_offs=["2026-01-01"], since="2024-11-01"
    )
    assert facts_df.count() == len(read_table(small_shop, "shop_orders"))


def test_chunk_policies_reclaim_storage_and_are_idempotent(run_job, output):
    chunks = run_job("sensor_chunk_lifecycle")[0].collect()
    files = sorted(output.glob("readings/*/*/*.parquet"))
    file_stats = [
        (path.parent.name, "zstd" in path.name, path.stat().st_size) for path in files
    ]
    assert_same_rows(
        file_stats,
        [
            (f"chunk_date={row.chunk_date}", row.is_compressed, row.size_bytes)
            for row in chunks
        ],
    )
    _, report = run_job("sensor_chunk_lifecycle")
    assert report["dropped_chunks"] == report["compressed_chunks"] == []
    assert sorted(output.glob("readings/*/*/*.parquet")) == files


def test_newly_expired_chunks_are_dropped_and_reported(run_job, output):
    run_job("sensor_chunk_lifecycle")
    chunks_df, report = run_job("sensor_chunk_lifecycle", as_of="2025-02-20")
    assert (
        report["dropped_chunks"]
        and min(str(row.chunk_date) for row in chunks_df.collect()) >= "2025-01-21"
    )
    active_paths = {
        f"file:{path}" for path in output.glob("readings/write_id=*/chunk_date=*")
    } - set(report["retired_paths"])
    assert len(active_paths) == chunks_df.count()


def test_compaction_reports_metrics_retains_old_files_and_writes_disjoint_ranges(
    run_job, output
):
    result_df, report = run_job("sensor_compaction_final", batches=5)
    assert (
        report["after"]["row_count"]
        == result_df.count()
        < report["before"]["row_count"]
    )
    assert 1 < report["after"]["file_count"] < report["before"]["file_count"]
    *appended_dirs, compacted_dir = sorted(output.glob("readings/write_id=*"))
    assert (
        sum(pq.read_table(path).num_rows for path in appended_dirs)
        == report["before"]["row_count"]
    )
    ids_per_file = [
        pq.read_table(path)["sensor_id"].drop_null()
        for path in sorted(compacted_dir.glob("*.parquet"))
    ]
    sensor_ids = [sensor_id for ids in ids_per_file for sensor_id in ids.to_pylist()]
    assert sensor_ids == sorted(sensor_ids)


def test_bulk_write_reports_metrics_and_retains_old_snapshot(
    spark, run_job, small_shop
):
    _, report = run_job("product_bulk_write")
    assert apply_product_writes(small_shop)[1].items() <= report.items()
    snapshot_df = spark.read.parquet(report["old_snapshot"])
    assert (
        snapshot_df.count() == len(read_table(small_shop, "products"))
        and "reviews_count" not in snapshot_df.columns
    )


def test_reservations_decrement_product_stock(run_job, exported, small_shop):
    reserved_orders = (
        run_job("order_stock_reservation")[0].filter("outcome = 'reserved'").collect()
    )
    stock_before = sum(
        product["stock"] or 0 for product in read_table(small_shop, "products")
    )
    stock_after = sum(product.stock or 0 for product in exported("products").collect())
    assert (
        stock_before - stock_after
        == sum(order.quantity for order in reserved_orders)
        > 0
    )


def test_rules_without_violations_are_reported_as_zero(run_job, tmp_path):
    _, report = run_job(
        "constraint_violations",
        write_shop_dataset(tmp_path, user_profiles=[{"user_id": 1, "username": "u"}]),
    )
    assert list(report["violations_per_rule"].values()) == [1, 0, 0, 0, 0]


def test_fetched_users_are_written_back_to_cache(run_job, exported):
    fetched_users = (
        run_job("cache_aside_lookup")[0].filter("source = 'database'").collect()
    )
    cache = {row.kv_key: row.val for row in exported("cache").collect()}
    assert fetched_users and all(
        json.loads(cache[row.kv_key])["username"] == row.username
        for row in fetched_users
    )


def test_key_rotation_retains_only_new_ciphertexts(run_job, stored, output):
    rows = run_job("column_encryption_rotation")[0].dropna().collect()
    assert len({bytes(row.ciphertext[:12]) for row in rows}) == len(rows)
    assert all(
        len(row.ciphertext) == 12 + len(row.decrypted_email.encode()) + 16
        for row in rows
    )
    assert stored("emails").read().columns == [
        "user_id",
        "pseudonym",
        "key_version",
        "ciphertext",
    ]
    assert len(list(output.glob("emails/write_id=*"))) == 1


def test_sensor_statistics_and_alerts_are_published(spark, run_job, output):
    stats_df, _ = run_job("sensor_stream_analytics", thresholds={"temperature": 0})
    messages = FileTopic(spark, str(output / "sensor-analytics")).read().collect()
    published_counts = [
        (row.msg_key, json.loads(row.payload)["reading_count"]) for row in messages
    ]
    assert_same_rows(stats_df.select("device_id", "reading_count"), published_counts)
    alerts_df = FileTopic(spark, str(output / "sensor-alerts"), stats_df.schema).read()
    assert_same_rows(alerts_df, stats_df.filter("sensor_type = 'temperature'"))


def test_reminders_are_routed_to_outbox_or_invalid_recipients(
    run_job, exported, sample_shop
):
    messages_df, report = run_job("order_reminder_mail_merge", sample_shop)
    assert_same_rows(
        exported("outbox"),
        messages_df.filter("valid").select("user_id", "address", "body"),
    )
    assert_same_rows(
        exported("invalid_recipients"),
        messages_df.filter("NOT valid").select("user_id", "address"),
    )
    assert (
        1
        > report["valid_share"]
        == pytest.approx(report["outbox_rows"] / messages_df.count())
    )


def test_failed_endpoints_and_rejected_files_are_listed(run_job, exported, tmp_path):
    # Deliberately malformed responses and truncated files.
    objects = [
        ("api-users", "good/1.json", b"[]"),
        ("api-users", "bad/1.json", b"<h1>Busy</h1>"),
        ("order-exports", "cut.json", b"[{"),
        ("inventory-feeds", "cut.xml", b"<inventory>"),
        ("workbooks", "cut.xlsx", b"PK"),
        ("log-archives", "cut.zip", b"PK"),
    ]
    columns = ("version_id", "bucket_name", "object_key", "content")
    rows = [dict(zip(columns, (i, *row), strict=True)) for i, row in enumerate(objects)]
    shop = write_shop_dataset(tmp_path, stored_objects=rows)
    run_job("api_active_users_ingest", shop)
    assert_same_rows(exported("failed_endpoints", "json"), [("bad", 1)])
    jobs = [
        "json_order_import_unwind",
        "xml_inventory_upsert",
        "workbook_region_reports",
        "archive_extract",
    ]
    for job, (_, key, _) in zip(jobs, objects[2:], strict=True):
        run_job(job, shop)
        [reject] = exported("rejects").collect()
        assert reject.object_key == key and reject.problem.startswith("unreadable file")


def test_lifecycle_plan_is_partitioned_by_action(run_job, exported, output):
    totals_df, _ = run_job("object_storage_lifecycle", delete_after="60 days")
    assert_same_rows(
        exported("plan").groupBy("action").count(),
        totals_df.groupBy("action").sum("object_count"),
    )
    assert {path.name for path in output.glob("plan/action=*")} == {
        "action=delete",
        "action=keep",
        "action=transition",
    }


def test_price_bars_are_partitioned_by_week_and_symbol_shard(run_job, stored):
    daily_df, _ = run_job("stock_daily_ohlcv")
    bars = stored("minute_bars").read().toArrow().to_pylist()
    assert len(bars) == sum(row.bar_count for row in daily_df.collect()) > 0
    assert stored("minute_bars").partition_by == ["chunk_date", "shard"]
    assert all(0 <= (bar["ts"].date() - bar["chunk_date"]).days < 7 for bar in bars)
    assert len({(bar["symbol"], bar["shard"]) for bar in bars}) == len(
        {bar["symbol"] for bar in bars}
    )


def test_detach_delete_reports_counts(run_job, sample_shop):
    people_df, report = run_job("graph_detach_delete", sample_shop)
    users = read_table(sample_shop, "user_profiles")
    deleted_nodes = {
        ("Person", user["user_id"]) for user in users if user["status"] == "suspended"
    }
    edges = read_table(sample_shop, "graph_edges")
    num_deleted_edges = sum(
        any(
            (edge[f"{end}_label"], edge[f"{end}_id"]) in deleted_nodes
            for end in ("src", "dst")
        )
        for edge in edges
    )
    num_minors = people_df.filter("minor").count()
    assert num_deleted_edges and report == {
        "nodes_deleted": len(deleted_nodes),
        "relationships_deleted": num_deleted_edges,
        "properties_set": num_minors,
    }


def test_product_update_and_delete_by_query_reports_counts(run_job, sample_shop):
    _, report = run_job("product_update_delete_by_query", sample_shop)
    products = read_table(sample_shop, "products")
    ids_to_delete = {
        write["product_id"]
        for write in read_table(sample_shop, "product_writes")
        if write["op"] == "delete"
    }
    assert report == {
        "updated": sum(product["price"] is not None for product in products),
        "deleted_sold_out": sum(product["stock"] == 0 for product in products),
        "deleted_by_id": sum(
            product["stock"] != 0 and product["product_id"] in ids_to_delete
            for product in products
        ),
    }


def test_compliance_report_counts_secret_reads(run_job, exported):
    reads_df, _ = run_job("secret_access_audit")
    assert_same_rows(
        exported("compliance_report", "csv"),
        reads_df.groupBy("secret_path", "user_id", "outcome").count(),
    )


def test_warehouse_reload_deletes_only_data_loaded_by_current_run(
    spark, run_job, small_shop, output
):
    first_rows = collect_sorted_rows(
        run_job("warehouse_table_lifecycle", database="lifecycle_test")[0]
    )
    first_files = set(output.rglob("*.parquet"))
    assert {path.relative_to(output).parts[2] for path in first_files} == {
        "orders",
        "users",
    }
    assert (
        collect_sorted_rows(
            run_job("warehouse_table_lifecycle", database="lifecycle_test")[0]
        )
        == first_rows
    )
    assert first_files < set(output.rglob("*.parquet"))
    assert spark.sql("FROM lifecycle_test.orders").count() == len(
        read_table(small_shop, "shop_orders")
    )
    assert not spark.catalog.tableExists("lifecycle_test.old_products")
