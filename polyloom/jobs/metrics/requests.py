"""Latency and volume metrics from the request log. Redelivered records are deduplicated."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.columns import alias_columns
from polyloom.functions.temporal import month_label, time_bucket, utc_date
from polyloom.jobs.run import Run
from polyloom.jobs.shop import load, deduplicate_deliveries, stream
from polyloom.operators.metrics import cumulative_histogram
from polyloom.operators.rollups import (
    MergedTable,
    Summary,
    counted,
    quantile_sketch,
    sketch_quantile,
    sum_measure,
)
from polyloom.operators.search.facets import top_terms, fill_empty_periods
from polyloom.operators.statistics import approximate_quantiles
from polyloom.plans.workspace import materialize
from polyloom.sources.table import BatchId
from polyloom.streaming.runner import AVAILABLE_NOW, run_in_batches

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative histograms of request duration per service and endpoint."""
    requests = deduplicate_deliveries(
        load(spark, data_dir, "app_logs"),
        "log_id",
        "service",
        "endpoint",
        "duration_ms",
    )
    buckets = cumulative_histogram(
        requests, ["service", "endpoint"], F.col("duration_ms") * Decimal("0.001")
    )
    return buckets.withColumnRenamed("sum_value", "sum_seconds")


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and approximate p50, p95 and p99 of response times per service and day."""
    log_date = utc_date("ts").alias("log_date")
    requests = deduplicate_deliveries(
        load(spark, data_dir, "app_logs"), "log_id", "service", log_date, "duration_ms"
    )
    summary = approximate_quantiles(
        requests, ["service", "log_date"], "duration_ms", PERCENTILES
    )
    return summary.withColumnRenamed("total", "total_ms")


def latency_summary_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain a compact hourly latency summary per service, and roll it up to hourly, daily and monthly percentiles.

    Each run splits the records from all new files into `batches` ID ranges and deduplicates within each range.
    IDs are not persisted, which keeps the output small, but a record redelivered in a later run is counted again.
    """
    run = Run(spark, "latency_summary_rollup", output)
    time_columns = alias_columns(
        month=month_label(utc_date("ts")), bucket=time_bucket("ts", "1 hour")
    )
    records = stream(spark, data_dir, "app_logs", AVAILABLE_NOW.unlimited()).select(
        "log_id", *time_columns, "service", "duration_ms"
    )
    summary = _build_latency_summary("month")
    table = run.table("hourly", partition_by=["month"]).create(
        summary.of(records).schema
    )
    hourly_rollup = MergedTable(table, summary.merge)

    def merge_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        hourly_rollup.add(summary.of(batch_df.distinct()), batch_id)

    records_with_duration = records.filter(F.col("duration_ms").isNotNull())
    run.report(
        processed=run_in_batches(
            records_with_duration,
            run.path("checkpoint"),
            merge_batch,
            "log_id",
            batches,
        )
    )
    return latency_percentiles(table.read())


def latency_percentiles(hourly_summaries: DataFrame) -> DataFrame:
    """Compute hourly, daily and monthly percentiles per service and overall, merging summaries for the same hour."""
    period_exprs = (
        expr
        for unit in ("hour", "day", "month")
        for expr in (F.lit(unit), time_bucket("bucket", f"1 {unit}"))
    )
    summary = _build_latency_summary("resolution")
    buckets = F.explode(F.create_map(*period_exprs)).alias("resolution", "bucket")
    exploded = hourly_summaries.select(buckets, "service", *summary.measures)
    merged = summary.merge(
        exploded.withColumn("service", F.explode(F.array("service", F.lit(None))))
    )
    quantiles = {
        name: sketch_quantile("sketch", fraction)
        for name, fraction in PERCENTILES.items()
    }
    return merged.withColumns(quantiles).drop("sketch")


def failing_endpoints(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Return each service's top endpoints by server error count, with the mean and max latency of those requests."""
    server_errors = load(spark, data_dir, "app_logs").filter(
        F.col("status_code") >= 500
    )
    requests = deduplicate_deliveries(
        server_errors, "log_id", "service", "endpoint", "duration_ms"
    )
    return top_terms(
        requests,
        ["service"],
        "endpoint",
        limit,
        avg_ms=F.avg("duration_ms"),
        max_ms=F.max("duration_ms"),
    )


def log_level_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log records per hour and level, including empty hours, with the mean duration and top service by volume."""
    hour = time_bucket("ts", "1 hour").alias("bucket")
    records = deduplicate_deliveries(
        load(spark, data_dir, "app_logs"),
        "log_id",
        hour,
        "log_level",
        "service",
        "duration_ms",
    )
    service_stats = records.groupBy("bucket", "log_level", "service").agg(
        F.count("*").alias("records"),
        F.sum("duration_ms").alias("total_ms"),
        F.count("duration_ms").alias("timed"),
    )
    hourly_stats = service_stats.groupBy("bucket", "log_level").agg(
        F.sum("records").alias("log_count"),
        F.try_divide(F.sum("total_ms"), F.sum("timed")).alias("avg_duration"),
        F.min(F.struct(-F.col("records"), "service"))["service"].alias("top_service"),
        F.max("records").alias("top_service_count"),
    )
    return fill_empty_periods(
        materialize(hourly_stats), "1 hour", ["log_level"], "log_count"
    )


def _build_latency_summary(period_column: str) -> Summary:
    measures = {
        "sample_count": counted(),
        "total_ms": sum_measure("duration_ms"),
        "sketch": quantile_sketch("duration_ms"),
    }
    return Summary([period_column, "bucket", "service"], measures)
