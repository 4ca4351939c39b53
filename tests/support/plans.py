"""Helpers for inspecting physical query plans."""

import re

from polyloom.session import session_settings


def get_query_plan(df):
    """Return a DataFrame's physical plan as text. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df):
    """Count the shuffles in the plan of a DataFrame that has not yet been executed."""
    return len(re.findall(r"\bExchange ", get_query_plan(df)))


def count_scanned_rows(df):
    """Execute a DataFrame and return the row count of each Parquet scan, keyed by the scan's first column name."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return {
        scan.output().head().name(): scan.metrics().apply("numOutputRows").value()
        for scan in scans
    }


def get_max_partition_size(df):
    """Return the row count of a DataFrame's largest output partition."""
    return max(
        df.rdd.mapPartitions(lambda partition: [sum(1 for _ in partition)]).collect()
    )
