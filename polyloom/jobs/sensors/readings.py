"""Queries on sensor readings. NaN and infinite values are treated as missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.numeric import finite_or_null, is_finite
from polyloom.functions.temporal import Duration, TimestampLike, is_recent, time_bucket
from polyloom.jobs.shop import AS_OF, load
from polyloom.operators.geo import count_and_nearest, is_valid_coordinate
from polyloom.operators.statistics import percentiles
from polyloom.operators.timeseries import (
    bucket_aggregate,
    change_from_previous,
    fill_gaps,
    moving_statistics,
)
from polyloom.plans.skew import latest_per_key
from polyloom.plans.workspace import materialize


def sensor_gap_fill(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2024-12-18",
    end: TimestampLike = AS_OF,
    width: Duration = "10 minutes",
) -> DataFrame:
    """Resample each sensor to a regular time grid, returning unfilled, forward-filled and interpolated values."""
    readings = _load_readings_with_sensor_id(spark, data_dir).withColumnRenamed(
        "temperature", "temp"
    )
    resampled = fill_gaps(
        readings, ["sensor_id"], "ts", width, ["temp", "humidity"], start, end
    )
    return resampled.withColumnRenamed("row_count", "reading_count")


def sensor_moving_average_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Compute a 3-reading moving average of temperature and flag outliers against the sensor's prior 20 readings."""
    readings = _load_readings_with_sensor_id(spark, data_dir).filter(
        is_finite("temperature")
    )
    series = readings.select("reading_id", "sensor_id", "ts", "temperature")
    return moving_statistics(
        series, ["sensor_id"], ["ts", "reading_id"], "temperature", 3, 20, threshold
    )


def sensor_bucket_change(
    spark: SparkSession, data_dir: str, width: Duration = "15 minutes"
) -> DataFrame:
    """Average temperature and humidity across sensors per time bucket, with the temperature change between buckets."""
    averages = bucket_aggregate(
        load(spark, data_dir, "sensor_data"),
        "ts",
        width,
        reading_count=F.count("*"),
        avg_temp=F.avg(finite_or_null("temperature")),
        avg_humidity=F.avg(finite_or_null("humidity")),
    )
    return change_from_previous(
        materialize(averages), [], ["bucket"], "avg_temp", "temp_change"
    )


def sensor_hourly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact hourly median and 95th percentile of temperature across all sensors."""
    readings = load(spark, data_dir, "sensor_data").withColumn(
        "bucket", time_bucket("ts", "1 hour")
    )
    return percentiles(
        readings, ["bucket"], "temperature", {"median_temp": 0.5, "p95_temp": 0.95}
    )


def sensor_latest_reading(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Return each sensor's latest reading and its reading count for the day leading up to `as_of`."""
    output_columns = [
        "sensor_id",
        "reading_id",
        "ts",
        "temperature",
        "humidity",
        "pressure",
        "site",
    ]
    readings = _load_readings_with_sensor_id(spark, data_dir).select(*output_columns)
    recent_count = F.count_if(is_recent("ts", "1 day", as_of))
    return latest_per_key(
        readings, ["sensor_id"], ["ts", "reading_id"], readings_last_day=recent_count
    )


def users_near_sensors(
    spark: SparkSession, data_dir: str, radius_m: float = 5000
) -> DataFrame:
    """Count the users living within `radius_m` of each sensor's latest valid position and find the nearest one."""
    geotagged = _load_readings_with_sensor_id(spark, data_dir).filter(
        is_valid_coordinate("latitude", "longitude")
    )
    position = F.max_by(
        F.struct("latitude", "longitude"), F.struct("ts", "reading_id")
    ).alias("position")
    sensors = (
        geotagged.groupBy("sensor_id")
        .agg(position)
        .select("sensor_id", "position.*")
        .toDF("id", "lat", "lon")
    )
    users = load(spark, data_dir, "user_profiles").select(
        F.col("user_id").alias("id"), "address.lat", "address.lon"
    )
    return count_and_nearest(sensors, users, radius_m).toDF(
        "sensor_id", "user_count", "nearest_user_id", "nearest_m"
    )


def _load_readings_with_sensor_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "sensor_data").filter(F.col("sensor_id").isNotNull())
