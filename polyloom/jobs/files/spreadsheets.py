"""Jobs that build sales and customer reports from CSV files and Excel workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.columns import any_of
from polyloom.functions.numeric import (
    mean_money,
    sum_money,
    sum_money_or_zero,
    sum_or_zero,
)
from polyloom.jobs.run import Run
from polyloom.jobs.shop import bucket
from polyloom.operators.relational import drop_columns, group_with_total
from polyloom.plans.ordered import number_rows
from polyloom.plans.workspace import materialize_with_metrics
from polyloom.sources.blobs import (
    get_valid_records,
    read_csv_folder,
    read_csv_records,
    get_rejected_records,
    rejection_counts,
)
from polyloom.sources.files import read_objects
from polyloom.sources.workbooks import read_sheets, write_workbooks

SALES_SCHEMA = """
    order_id bigint, sale_date date, customer_id bigint, product string, quantity int, revenue decimal(10,2),
    region string"""
CUSTOMER_SCHEMA = "customer_id bigint, name string, email string, age int, country string, revenue decimal(10,2)"
BRANCH_SALES_SCHEMA = (
    "region string, product string, quantity bigint, revenue decimal(28,2)"
)


def csv_region_revenue_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = 1000,
    source: str | None = None,
) -> DataFrame:
    """Rank regions by revenue from sales above `threshold`, and save the ranking as a workbook.

    Sales files are read from the `source` folder if given, otherwise from the shop's object storage.
    """
    run = Run(spark, "csv_region_revenue_report", output)
    if source:
        records = read_csv_folder(spark, source, SALES_SCHEMA)
    else:
        records = read_csv_records(bucket(spark, data_dir, "raw-sales"), SALES_SCHEMA)
    # Aggregate rejected records as separate groups to count them without a second scan.
    grouped = records.filter(
        (F.col("revenue") > threshold) | F.col("problem").isNotNull()
    ).groupBy("problem", "region")
    totals, counts = materialize_with_metrics(
        grouped.agg(
            F.count("*").alias("sale_count"), sum_money("revenue").alias("revenue")
        ),
        **rejection_counts(F.col("sale_count")),
    )
    run.report(**counts)
    ranked = number_rows(
        get_valid_records(totals),
        [],
        [-F.col("revenue"), F.col("region").isNull(), "region"],
        "report_rank",
    )
    report = ranked.withColumn("report_rank", F.col("report_rank").cast("int"))
    write_workbooks(report, run.new_folder("reports"), ["report_rank"])
    return report


def csv_filter_upload(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = 1000,
) -> DataFrame:
    """Save sales above `threshold` as CSV, write a manifest of the output files, and return the saved rows."""
    run = Run(spark, "csv_filter_upload", output)
    sales = get_valid_records(
        read_csv_records(bucket(spark, data_dir, "raw-sales"), SALES_SCHEMA)
    )
    large_sales = run.save(
        "reports/large_sales", sales.filter(F.col("revenue") > threshold), "csv"
    )
    written_files = read_objects(spark, run.path("reports/large_sales"), "*.csv")
    run.save("written_files", written_files.select("object_key", "size_bytes"), "csv")
    return large_sales


def raw_sales_customer_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate complete sales records per customer and save the totals as CSV, overwriting previous output."""
    run = Run(spark, "raw_sales_customer_totals", output)
    records = read_csv_records(bucket(spark, data_dir, "raw-sales"), SALES_SCHEMA)
    has_nulls = any_of(
        F.col(name).isNull() for name in records.columns if name != "problem"
    )
    rejection_reason = F.coalesce("problem", F.when(has_nulls, "incomplete")).alias(
        "problem"
    )
    aggregated = records.groupBy(rejection_reason, "customer_id").agg(
        F.count("*").alias("sale_count"),
        F.sum("quantity").alias("total_quantity"),
        sum_money("revenue").alias("total_revenue"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    totals, counts = materialize_with_metrics(
        aggregated, **rejection_counts(F.col("sale_count"))
    )
    run.report(**counts)
    return run.save("processed/customer_totals", get_valid_records(totals), "csv")


def csv_customer_cleanup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save customer records as CSV without the email column, and return the saved rows."""
    customers = get_valid_records(
        read_csv_records(bucket(spark, data_dir, "raw-customers"), CUSTOMER_SCHEMA)
    )
    return Run(spark, "csv_customer_cleanup", output).save(
        "customers", drop_columns(customers, "email"), "csv"
    )


def csv_country_revenue_summary(
    spark: SparkSession, data_dir: str, output: str | None = None, older_than: int = 30
) -> DataFrame:
    """Summarise revenue per country and overall for customers over age `older_than`, as CSV and as a workbook."""
    run = Run(spark, "csv_country_revenue_summary", output)
    customers = get_valid_records(
        read_csv_records(bucket(spark, data_dir, "raw-customers"), CUSTOMER_SCHEMA)
    )
    summary = group_with_total(
        customers.filter(F.col("age") > older_than),
        "country",
        customer_count=F.count("*"),
        total_revenue=sum_money("revenue"),
        avg_revenue=mean_money("revenue"),
        stddev_revenue=F.stddev_samp("revenue"),
    )
    saved_summary = run.save("summary", summary, "csv")
    write_workbooks(saved_summary, run.new_folder("reports"), ["is_total", "country"])
    return saved_summary


def workbook_region_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the Sales sheets of all branch workbooks by region and product, and write one workbook per region."""
    run = Run(spark, "workbook_region_reports", output)
    records = read_sheets(
        bucket(spark, data_dir, "workbooks"),
        BRANCH_SALES_SCHEMA,
        "Sales",
        keep=["object_key"],
    )
    rejected_object_key = F.when(
        F.col("problem").isNotNull(), F.col("object_key")
    ).alias("object_key")
    aggregated = records.groupBy(
        "problem", rejected_object_key, "region", "product"
    ).agg(
        F.count("*").alias("sale_count"),
        sum_or_zero("quantity").alias("total_quantity"),
        sum_money_or_zero("revenue").alias("total_revenue"),
    )
    totals, counts = materialize_with_metrics(
        aggregated, **rejection_counts(F.col("sale_count"))
    )
    run.report(**counts)
    run.save("rejects", get_rejected_records(totals, "object_key"))
    report = get_valid_records(totals).drop("object_key")
    write_workbooks(report, run.new_folder("reports"), ["product"], by="region")
    return report
