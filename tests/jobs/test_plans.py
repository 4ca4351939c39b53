"""Tests for predicate pushdown and column pruning in Parquet scans."""

import re

import pytest

from polyloom.session import session_settings
from tests.jobs.expected import JOBS
from tests.support.plans import get_query_plan


@pytest.mark.parametrize(
    ("name", "pushed_filter", "unread_column"),
    [
        ("archive_info", "In(bucket_name, [log-archives,releases])", "last_modified"),
        ("cart_collapse", "In(event_type, [add_to_cart,remove_from_cart])", "referrer"),
        ("document_find", "GreaterThanOrEqual(age,25)", "street"),
        ("kv_leaderboards", "EqualTo(command,DEL)", "expected"),
        ("monthly_sales_routine", "EqualTo(status,shipped)", "country"),
        ("object_version_history", "LessThanOrEqual(last_modified", "content"),
        ("sensor_gap_fill", "GreaterThanOrEqual(ts,", "pressure"),
        ("token_audit", "EqualTo(kv_key,jwt:denylist)", "message"),
    ],
)
def test_scans_push_down_filters_and_prune_columns(
    spark, sample_shop, name, pushed_filter, unread_column
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = get_query_plan(JOBS[name](spark, sample_shop))
    assert pushed_filter in plan
    assert unread_column not in re.findall(
        r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))
    )
