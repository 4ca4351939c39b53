"""Reports on orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.numeric import (
    MONEY_TYPE,
    fraction_where,
    sum_money,
    sum_money_or_zero,
)
from polyloom.functions.temporal import (
    Duration,
    TimestampLike,
    date_parts,
    days_until,
    duration,
    utc_date,
)
from polyloom.functions.text import extract_email_address, is_email, render_template
from polyloom.jobs.run import Run
from polyloom.jobs.shop import AS_OF, load
from polyloom.operators.relational import pivot, union_tables
from polyloom.operators.statistics import profile
from polyloom.operators.timeseries import bucket_aggregate, fill_gaps
from polyloom.plans.ordered import number_rows
from polyloom.plans.skew import top_n_per_key
from polyloom.plans.workspace import materialize, materialize_with_metrics
from polyloom.sources.catalog import call_table_function, create_table_function

REMINDER_TEMPLATE = "Dear {name}, you have {count} pending orders. Total: ${amount}."
# The last value is a SQL injection attempt, included to show that arguments are always treated as data.
REPORTED_STATUSES = ("completed", "shipped", "x' OR '1'='1")

_MONTHLY_SALES_SQL = """
    SELECT status,
           date_format(sale_date, 'yyyy-MM') AS sales_month,
           count(*) AS order_count,
           CAST(sum(total) AS DECIMAL(38, 2)) AS revenue,
           try_divide(CAST(sum(total) AS DOUBLE), count(total)) AS avg_total
    FROM dated_orders
    WHERE status = wanted_status
    GROUP BY status, sales_month
"""


def user_order_totals(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Rank all users by total spend; users with no orders rank last."""
    orders_by_user = load(spark, data_dir, "shop_orders").groupBy("user_id")
    spending = orders_by_user.agg(
        F.count("*").alias("order_count"),
        sum_money("total").alias("total_spent"),
        days_until(F.max("order_time"), as_of).alias("days_since_order"),
    )
    users = load(spark, data_dir, "user_profiles").select("user_id", "username")
    totals = materialize(
        users.join(spending, "user_id", "left").fillna({"order_count": 0})
    )
    return number_rows(
        totals,
        [],
        [F.col("total_spent").isNull(), -F.col("total_spent"), "user_id"],
        "spend_rank",
    )


def revenue_pivot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: Sequence[int] = (2023, 2024, 2025),
) -> DataFrame:
    """Export revenue as CSV with one row per country, one column per year and one for all other years."""
    orders = load(spark, data_dir, "shop_orders")
    year_columns = {year: f"revenue_{year}" for year in years}
    pivoted_df = pivot(
        orders,
        ["country"],
        F.year(utc_date("order_time")),
        year_columns,
        F.sum("total"),
        "revenue_other",
    )
    revenue_df = pivoted_df.select(
        "country", *(F.col(name).cast(MONEY_TYPE) for name in pivoted_df.columns[1:])
    )
    return Run(spark, "revenue_pivot", output).save(
        "revenue_by_year", revenue_df, "csv"
    )


def monthly_sales_routine(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = REPORTED_STATUSES
) -> DataFrame:
    """Register the SQL table function monthly_sales(status) in the session and call it for each status."""
    orders = load(spark, data_dir, "shop_orders").withColumn(
        "sale_date", utc_date("order_time")
    )
    create_table_function(
        spark,
        "monthly_sales",
        "wanted_status STRING",
        _MONTHLY_SALES_SQL,
        dated_orders=orders,
    )
    return union_tables(
        call_table_function(spark, "monthly_sales", status) for status in statuses
    )


def daily_top_countries(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the top countries by revenue for each day."""
    orders_with_total = load(spark, data_dir, "shop_orders").filter(
        F.col("total").isNotNull()
    )
    orders_by_date_country = orders_with_total.groupBy(
        utc_date("order_time").alias("sale_date"), "country"
    )
    totals = orders_by_date_country.agg(
        sum_money("total").alias("revenue"), F.count("*").alias("order_count")
    )
    top_countries = top_n_per_key(
        totals,
        ["sale_date"],
        [F.desc("revenue"), F.asc_nulls_last("country")],
        limit,
        "country_rank",
    )
    return top_countries.select(
        "sale_date", "country_rank", "country", "revenue", "order_count"
    )


def quarterly_weekday_sales(
    spark: SparkSession, data_dir: str, period: str = "3 months"
) -> DataFrame:
    """Compute order count, revenue and cancellation rate by calendar quarter and weekday (Monday = 1)."""
    orders = load(spark, data_dir, "shop_orders").withColumn(
        "weekday", date_parts("order_time")["weekday"]
    )
    return bucket_aggregate(
        orders,
        "order_time",
        period,
        ["weekday"],
        order_count=F.count("*"),
        revenue=sum_money("total"),
        cancelled_share=fraction_where(F.col("status") == "cancelled"),
    )


def order_summary_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the count, null count, mean, dispersion and exact quartiles of the numeric order columns as CSV."""
    summary = profile(
        load(spark, data_dir, "shop_orders"), ["quantity", "price", "total"]
    )
    return Run(spark, "order_summary_statistics", output).save(
        "summary", summary, "csv"
    )


def order_reminder_mail_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    template: str = REMINDER_TEMPLATE,
) -> DataFrame:
    """Write a reminder to the outbox for each customer with pending orders, saving invalid recipients separately."""
    run = Run(spark, "order_reminder_mail_merge", output)
    pending_by_user = (
        load(spark, data_dir, "shop_orders")
        .filter(F.col("status") == "pending")
        .groupBy("user_id")
    )
    pending_totals = pending_by_user.agg(
        F.count("*").alias("order_count"), sum_money_or_zero("total").alias("amount")
    )
    recipients = (
        load(spark, data_dir, "user_profiles")
        .join(pending_totals, "user_id")
        .withColumn("address", extract_email_address("email"))
    )
    is_valid = is_email("address")
    template_values = {
        "name": F.coalesce("full_name", "username"),
        "count": "order_count",
        "amount": "amount",
    }
    body = F.when(is_valid, render_template(template, template_values))
    messages, metrics = materialize_with_metrics(
        recipients.select(
            "user_id",
            "address",
            is_valid.alias("valid"),
            "order_count",
            "amount",
            body.alias("body"),
        ),
        valid_share=fraction_where(F.col("valid")),
    )
    run.report(**metrics)
    run.save("outbox", messages.filter("valid").select("user_id", "address", "body"))
    run.save(
        "invalid_recipients",
        messages.filter(~F.col("valid")).select("user_id", "address"),
    )
    return messages


def product_price_calendar(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2025-01-01",
    end: TimestampLike = AS_OF,
    width: Duration = "1 day",
) -> DataFrame:
    """Compute the average selling price per product and time bucket in [start, end), filling gaps.

    Gaps are forward-filled in `price_locf` and linearly interpolated in `price_linear`.
    `sale_date` is the bucket's start date, or its start timestamp if `width` is not a whole number of days.
    """
    orders = load(spark, data_dir, "shop_orders").withColumn(
        "price", F.col("price").cast("double")
    )
    products = load(spark, data_dir, "products")
    filled_df = fill_gaps(
        orders,
        ["product_id"],
        "order_time",
        width,
        ["price"],
        start,
        end,
        True,
        products,
    )
    bucket = (
        F.col("bucket") if duration(width) % duration("1 day") else utc_date("bucket")
    )
    result_df = filled_df.select(
        "product_id", bucket, "row_count", "price_avg", "price_locf", "price_linear"
    )
    return result_df.toDF(
        "product_id",
        "sale_date",
        "order_count",
        "avg_price",
        "price_locf",
        "price_linear",
    )
