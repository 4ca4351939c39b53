"""Time-series storage: chunk retention and compression, continuous aggregates, rollups and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.numeric import finite_or_null
from polyloom.functions.temporal import Duration, TimestampLike, moment, utc_date
from polyloom.jobs.run import Run
from polyloom.jobs.shop import AS_OF, load, deduplicate_deliveries, stream
from polyloom.operators.chunks import CHUNK_COLUMN, ChunkedTable, ContinuousAggregate
from polyloom.operators.timeseries import ohlcv
from polyloom.plans.skew import latest_per_key
from polyloom.streaming.runner import run_in_batches, run_stream
from polyloom.streaming.topics import decode_payloads

PRICE_BAR_SCHEMA = "open double, high double, low double, close double, volume bigint"


def sensor_hourly_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    built_at: TimestampLike = "2025-01-29",
    as_of: TimestampLike = AS_OF,
    start_offset: Duration = "3 days",
    end_offset: Duration = "1 hour",
) -> DataFrame:
    """Refresh recent buckets of the hourly sensor aggregate, first building it as of `built_at` if it is missing."""
    readings = load(spark, data_dir, "sensor_data")
    view = ChunkedTable(
        spark,
        Run(spark, "sensor_hourly_refresh", output).path("sensor_hourly"),
        "bucket",
        "7 days",
    )
    aggregations = {
        "reading_count": F.count("*"),
        "avg_temp": F.avg(finite_or_null("temperature")),
        "avg_humidity": F.avg(finite_or_null("humidity")),
        "avg_pressure": F.avg(finite_or_null("pressure")),
        "max_temp": F.max(finite_or_null("temperature")),
        "min_temp": F.min(finite_or_null("temperature")),
    }
    hourly = ContinuousAggregate(view, "ts", "1 hour", ["sensor_id"], aggregations)
    if not view.table.version:
        hourly.refresh(readings.filter(F.col("received_at") < moment(built_at)))
    hourly.apply_policy(readings, as_of, start_offset, end_offset)
    return view.read()


def sensor_chunk_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: TimestampLike = "2025-02-01T12:00",
    drop_after: Duration = "30 days",
    compress_after: Duration = "7 days",
) -> DataFrame:
    """Append new readings to daily chunks, drop expired chunks, recompress cold ones, and return chunk statistics."""
    run = Run(spark, "sensor_chunk_lifecycle", output)
    readings = stream(spark, data_dir, "sensor_data")
    chunks = ChunkedTable(
        spark, run.path("readings"), "ts", sort_by=["sensor_id"]
    ).create(readings.schema)
    run_stream(readings, run.path("checkpoint"), chunks.append)
    run.report(
        dropped_chunks=chunks.drop_expired(drop_after, as_of),
        compressed_chunks=chunks.compress_cold(compress_after, as_of),
        retired_paths=chunks.table.remove_retired_files(),
    )
    stats = chunks.statistics(sensor_count=F.count_distinct("sensor_id"))
    return stats.select(
        CHUNK_COLUMN,
        "row_count",
        "sensor_count",
        "first_ts",
        "last_ts",
        "is_compressed",
        "size_bytes",
    )


def sensor_compaction_final(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Append readings in batches, then compact the table, keeping the latest version per sensor and timestamp."""
    run = Run(spark, "sensor_compaction_final", output)
    readings = stream(spark, data_dir, "sensor_data")
    table = run.table("readings", sort_by=["sensor_id", "ts"]).create(readings.schema)
    run_in_batches(
        readings, run.path("checkpoint"), table.append, "reading_id", batches
    )
    stats_before = table.statistics().first().asDict()
    table.compact(
        table.partitions(),
        lambda df: latest_per_key(
            df, ["sensor_id", "ts"], ["received_at", "reading_id"]
        ),
    )
    run.report(before=stats_before, after=table.statistics().first().asDict())
    return table.read().select(
        "reading_id", "sensor_id", "ts", "temperature", "humidity", "pressure"
    )


def stock_daily_ohlcv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store one-minute price bars in weekly chunks by symbol, and roll them up to a table of daily bars."""
    run = Run(spark, "stock_daily_ohlcv", output)
    messages = load(spark, data_dir, "broker_messages")
    prices = messages.filter(
        (F.col("topic") == "stock-prices") & F.col("msg_key").isNotNull()
    )
    decoded = decode_payloads(
        deduplicate_deliveries(prices, "message_id", "ts", "msg_key", "payload"),
        PRICE_BAR_SCHEMA,
    )
    bars = decoded.dropna(subset="body").select(
        "message_id", "ts", F.col("msg_key").alias("symbol"), "body.*"
    )
    minute_table = ChunkedTable(
        spark, run.path("minute_bars"), "ts", "7 days", "symbol", 4, sort_by=["symbol"]
    )
    minute_table.replace_range(bars)
    daily_bars = ohlcv(
        minute_table.read(), ["symbol"], "ts", "message_id", "1 day"
    ).select(
        "symbol",
        utc_date("bucket").alias("trade_date"),
        *(
            F.col(name).alias(f"{name}_price")
            for name in ("open", "high", "low", "close")
        ),
        F.col("volume").alias("total_volume"),
        "bar_count",
    )
    return run.save("daily_bars", daily_bars)
