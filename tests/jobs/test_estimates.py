"""Tests for approximate jobs: error bounds for sketches and samples, holdout metrics for models."""

import json
import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from polyloom.jobs.analytics.traffic import (
    sampled_traffic_estimate,
    unique_users_approx,
)
from polyloom.jobs.metrics.requests import (
    latency_quantiles_approx,
    latency_summary_rollup,
)
from polyloom.jobs.models.customers import churn_classifier, revenue_regressor
from polyloom.jobs.run import read_report
from polyloom.jobs.streams.messages import custom_message_handler
from polyloom.jobs.warehouse.summaries import hourly_event_rollup
from tests.support.compare import assert_same_rows, collect_sorted_rows, utc
from tests.support.shops import (
    append_parquet_file,
    read_table,
    run_duckdb,
    write_shop_dataset,
)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


@pytest.fixture(scope="module")
def busy_events():
    """Events with enough distinct users per hour to make the sketches approximate. Every user recurs in a later batch."""
    days = [utc("2025-01-01T10:00"), utc("2025-01-30T10:00"), utc("2025-01-31T10:00")]
    events = [
        {
            "event_id": i,
            "event_time": days[i % 3],
            "event_type": "click",
            "user_id": i % 60_000,
            "session_id": f"s{i % 90_000}",
            "duration_sec": i % 7 or None,
        }
        for i in range(120_000)
    ]
    anonymous_event = {
        "event_id": -1,
        "event_time": utc("2025-06-01"),
        "event_type": "click",
        "session_id": "",
    }
    return [*events, anonymous_event, *events[:5000]]


def test_hourly_sketches_deduplicate_users_across_batches(spark, busy_events, tmp_path):
    shop = write_shop_dataset(tmp_path, web_events=busy_events)
    sql = """
        SELECT event_time::DATE, hour(event_time), country, event_type, count(*), count(DISTINCT user_id),
               count(DISTINCT session_id), avg(duration_sec)
        FROM (SELECT DISTINCT * FROM web_events) GROUP BY ALL"""
    for actual, exact in zip(
        collect_sorted_rows(hourly_event_rollup(spark, shop)),
        collect_sorted_rows(run_duckdb(shop, sql)),
        strict=True,
    ):
        assert actual[:5] == exact[:5] and actual[7] == pytest.approx(exact[7])
        assert is_within_tolerance(actual[5], exact[5]) and is_within_tolerance(
            actual[6], exact[6]
        )


def test_trailing_user_counts_are_within_tolerance_and_independent_of_row_order(
    spark, busy_events, tmp_path
):
    estimates = collect_sorted_rows(
        unique_users_approx(
            spark, write_shop_dataset(tmp_path / "a", web_events=busy_events)
        )
    )
    exact_counts = [(20_000, 20_000), (20_000, 40_000), (20_000, 40_000), (0, 0)]
    for (_, daily, trailing), (exact_daily, exact_trailing) in zip(
        estimates, exact_counts, strict=True
    ):
        assert is_within_tolerance(daily, exact_daily) and is_within_tolerance(
            trailing, exact_trailing
        )
    assert (
        collect_sorted_rows(
            unique_users_approx(
                spark, write_shop_dataset(tmp_path / "b", web_events=busy_events[::-1])
            )
        )
        == estimates
    )


def test_sampled_traffic_is_within_margin_of_error(spark, sample_shop):
    sql = "SELECT country, device_type, count(DISTINCT event_id) FROM web_events GROUP BY ALL"
    exact_counts = {
        row[:2]: row[2] for row in collect_sorted_rows(run_duckdb(sample_shop, sql))
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(sampled_traffic_estimate(spark, sample_shop))
    }
    assert (
        {group for group, count in exact_counts.items() if count >= 250}
        <= estimates.keys()
        <= exact_counts.keys()
    )
    for group, (sampled, estimated) in estimates.items():
        assert (
            estimated == 10 * sampled
            and abs(estimated - exact_counts[group])
            <= 15 * math.sqrt(exact_counts[group]) + 20
        )


def test_latency_quantiles_are_within_rank_error(spark, tmp_path):
    durations = [i * 7919 % 50_021 for i in range(50_000)]
    logs = [
        {"log_id": i, "ts": utc("2025-01-01"), "service": "a", "duration_ms": ms}
        for i, ms in enumerate(durations)
    ]
    shop = write_shop_dataset(
        tmp_path,
        app_logs=[*logs, *logs[:9000], logs[0] | {"log_id": -1, "duration_ms": None}],
    )
    [(_, _, count, total, *quantiles)] = collect_sorted_rows(
        latency_quantiles_approx(spark, shop)
    )
    assert (count, total) == (len(durations), sum(durations))
    for probability, quantile in zip((0.5, 0.95, 0.99), quantiles, strict=True):
        assert sum(ms <= quantile for ms in durations) / count == pytest.approx(
            probability, abs=0.005
        )


def test_every_message_is_handled_or_marked_failed(spark, sample_shop):
    payloads = {
        row["message_id"]: row["payload"]
        for row in read_table(sample_shop, "broker_messages")
    }
    results = custom_message_handler(spark, sample_shop).collect()
    assert sorted(row.message_id for row in results) == sorted(payloads)
    for row in results:
        try:
            json.loads(payloads[row.message_id])
        except (TypeError, ValueError):
            assert (
                row.outcome == "failed"
                and row.error
                and row.payload == payloads[row.message_id]
            )
        else:
            assert row.outcome == "handled" and row.value_count is not None


def build_design_matrices(shop, label_col):
    """Return (features, labels, ids) for the train and test splits. Features are standardised, with an intercept."""
    users = [
        user
        for user in read_table(shop, "user_profiles")
        if user[label_col] is not None
    ]
    tenures = [
        user["created_at"]
        and (utc("2025-02-01").date() - user["created_at"].date()).days
        for user in users
    ]
    raw_features = [
        [user[name] for user in users]
        for name in ("age", "logins_30d", "support_tickets")
    ]
    features = np.array([*raw_features, tenures], dtype=float).T
    ids = np.array([user["user_id"] for user in users])
    train_mask = ids % 5 != 0
    labels = np.array([float(user[label_col]) for user in users])
    scaled = np.nan_to_num(
        (features - np.nanmean(features[train_mask], axis=0))
        / np.nanstd(features[train_mask], axis=0)
    )
    matrix = np.column_stack([np.ones(len(users)), scaled])
    return [
        (matrix[mask], labels[mask], ids[mask]) for mask in (train_mask, ~train_mask)
    ]


def compute_roc_auc(scores, labels):
    return (
        np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean() + 1
    ) / 2


def test_churn_model_auc_meets_logistic_regression_baseline(
    spark, sample_shop, tmp_path
):
    (features, labels, _), (test_features, test_labels, test_ids) = (
        build_design_matrices(sample_shop, "churned")
    )
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        weights += np.linalg.solve(
            features.T * probs * (1 - probs) @ features, features.T @ (labels - probs)
        )

    predictions = {
        row.user_id: row
        for row in churn_classifier(spark, sample_shop, str(tmp_path)).collect()
    }
    auc = compute_roc_auc(
        np.array([predictions[user_id].churn_probability for user_id in test_ids]),
        test_labels,
    )
    assert len(predictions) == len(read_table(sample_shop, "user_profiles"))
    assert all(
        row.predicted_churn == (row.churn_probability >= 0.5)
        for row in predictions.values()
    )
    assert auc >= compute_roc_auc(test_features @ weights, test_labels) - 0.005
    assert read_report(spark, str(tmp_path))["held_out"]["roc_auc"] == pytest.approx(
        auc
    )


def test_revenue_model_matches_least_squares_fit_on_train_split(
    spark, sample_shop, tmp_path
):
    (features, labels, _), (test_features, test_labels, test_ids) = (
        build_design_matrices(sample_shop, "revenue")
    )
    expected = test_features @ np.linalg.lstsq(features, labels)[0]
    predictions = {
        row[0]: row[2]
        for row in collect_sorted_rows(
            revenue_regressor(spark, sample_shop, str(tmp_path))
        )
    }
    assert [predictions[user_id] for user_id in test_ids] == pytest.approx(
        expected, abs=1e-3
    )
    rmse = math.sqrt(np.mean((expected - test_labels) ** 2))
    assert read_report(spark, str(tmp_path))["held_out"]["rmse"] == pytest.approx(rmse)


def test_models_handle_single_class_and_null_features(spark, tmp_path):
    users = [
        {
            "user_id": user_id,
            "username": "u",
            "churned": user_id != 5,
            "revenue": user_id,
        }
        for user_id in (1, 3, 5)
    ]
    shop = write_shop_dataset(
        tmp_path, user_profiles=[*users, {"user_id": 6, "username": "u"}]
    )
    splits = [(1, "train"), (3, "train"), (5, "test"), (6, "score")]
    assert_same_rows(
        churn_classifier(spark, shop), [(*user, 1.0, True) for user in splits]
    )
    assert_same_rows(revenue_regressor(spark, shop), [(*user, 2.0) for user in splits])


def test_latency_percentiles_from_merged_summaries_are_within_rank_error(
    spark, sample_shop, tmp_path
):
    shop = str(tmp_path / "shop")
    output = str(tmp_path / "output")
    logs = read_table(str(Path(sample_shop).with_name("sf0.1")), "app_logs")
    for remainder in (1, 0):
        append_parquet_file(
            shop, "app_logs", [row for row in logs if row["log_id"] % 2 == remainder]
        )
        rollup_df = latency_summary_rollup(spark, shop, output)
    durations = defaultdict(list)
    for row in {
        row["log_id"]: row for row in logs if row["duration_ms"] is not None
    }.values():
        hour = row["ts"].replace(minute=0, second=0, microsecond=0)
        for period in [
            ("hour", hour),
            ("day", hour.replace(hour=0)),
            ("month", hour.replace(day=1, hour=0)),
        ]:
            durations[*period, row["service"]].append(row["duration_ms"])
            durations[*period, None].append(row["duration_ms"])
    for *key, count, total, p50, p95, p99 in collect_sorted_rows(rollup_df):
        values = sorted(durations.pop(tuple(key)))
        assert (count, total) == (len(values), sum(values)) and p50 <= p95 <= p99
        for probability, quantile in [(0.5, p50), (0.95, p95), (0.99, p99)]:
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert values[max(min_rank, 1) - 1] <= quantile <= values[max_rank - 1]
    assert not durations
