"""Reference implementations of the cart abandonment and alerting jobs, evaluated per event and per minute."""

import math
import re
from collections import defaultdict
from datetime import timedelta
from itertools import groupby, pairwise

from tests.support.shops import read_table

MINUTE = timedelta(minutes=1)


def compute_closed_episodes(events, lifetime, watermark_delay):
    """Sessionize events by key and return the episodes that closed before the final watermark.

    Events are (offset, event time, key, is_terminal) tuples in arrival order. Late events and null keys are dropped.
    Episodes are (key, first offset, open time, close time, event count, ended by a terminal event) tuples.
    """
    watermark, events_by_key = None, defaultdict(list)
    for offset, event_time, key, is_terminal in events:
        watermark = max(
            watermark or event_time - watermark_delay, event_time - watermark_delay
        )
        if key is not None and event_time >= watermark:
            events_by_key[key].append((event_time, offset, is_terminal))
    episodes = []
    for key, key_events in events_by_key.items():
        current = None
        for event_time, offset, is_terminal in sorted(key_events):
            if current is None or current[5] or event_time >= current[3]:
                current = (
                    None if is_terminal else [key, offset, event_time, None, 0, False]
                )
                episodes += [current] if current else []
            if current:
                current[3:] = (
                    [event_time, current[4], True]
                    if is_terminal
                    else [event_time + lifetime, current[4] + 1, False]
                )
    return [tuple(episode) for episode in episodes if episode[3] < watermark]


def cart_abandonment_stream(shop):
    events = {}
    for row in read_table(shop, "web_events"):
        cart_key = (
            row["user_id"] if row["event_type"] in ("add_to_cart", "purchase") else None
        )
        events[row["event_id"]] = (
            row["event_id"],
            row["event_time"],
            cart_key,
            row["event_type"] == "purchase",
        )
    for user_id, first_event_id, *stats, purchased in compute_closed_episodes(
        sorted(events.values()), timedelta(1), 60 * MINUTE
    ):
        yield first_event_id, user_id, *stats, "purchased" if purchased else "abandoned"


def _newest(points):
    return points[-1][1] if points else None


def _rate(points):
    increases = (
        curr if curr < prev else curr - prev
        for (_, prev), (_, curr) in pairwise(points)
    )
    return (
        sum(increases) / (points[-1][0] - points[0][0]).total_seconds()
        if len(points) > 1
        else None
    )


def alert_rule_episodes(shop):
    rules = [
        ("cpu_critical", "cpu_usage_percent", {}, _newest, 90, 0),
        ("cpu_busy", "cpu_usage_percent", {"env": "prod"}, _newest, 50, 3),
        ("server_errors", "http_requests_total", {"status": "5.."}, _rate, 0.01, 0),
    ]
    rows = sorted(read_table(shop, "metric_samples"), key=lambda row: row["sample_id"])
    series = defaultdict(dict)
    for row in rows:
        if (
            row["op"] == "sample"
            and row["val"] is not None
            and math.isfinite(row["val"])
        ):
            tags = tuple(sorted(tag for tag in row["tags"] if tag[1] is not None))
            series[row["metric_name"], tags][row["ts"]] = row["val"]
    end = max((row["ts"] for row in rows), default=None)
    for (metric, tags), samples in series.items():
        for name, rule_metric, patterns, aggregate, threshold, pending_minutes in rules:
            if metric != rule_metric or not all(
                re.fullmatch(patterns[tag], dict(tags).get(tag, "")) for tag in patterns
            ):
                continue
            points, start = sorted(samples.items()), min(samples).replace(
                second=0, microsecond=0
            )
            eval_times = (
                start + step * MINUTE for step in range((end - start) // MINUTE + 1)
            )
            evaluations = (
                (ts, aggregate([p for p in points if ts - 5 * MINUTE < p[0] <= ts]))
                for ts in eval_times
            )
            for breached, group in groupby(
                evaluations,
                lambda e, limit=threshold: e[1] is not None and e[1] > limit,
            ):
                times, values = zip(*group, strict=True)
                if breached and len(times) > pending_minutes:
                    resolved_at = (
                        times[-1] + MINUTE if times[-1] + MINUTE <= end else None
                    )
                    yield name, ",".join(map("=".join, tags)), times[
                        pending_minutes
                    ], resolved_at, max(values)
