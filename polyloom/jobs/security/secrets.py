"""Version history and access auditing for a versioned secret store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.columns import null_as_false, alias_columns
from polyloom.functions.temporal import TimestampLike
from polyloom.jobs.run import Run
from polyloom.jobs.shop import load
from polyloom.operators.versioned import VersionedStore
from polyloom.plans.skew import with_group_totals
from polyloom.plans.workspace import materialize


def secret_version_restore(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = "2025-01-15"
) -> DataFrame:
    """Return every secret version with its current state and its point-in-time state and readable data at `as_of`."""
    store = VersionedStore.replay(
        load(spark, data_dir, "secret_calls").drop("user_id", "read_version"),
        "secret_path",
    )
    join_keys = ["secret_path", "version_no"]
    snapshot = materialize(
        store.as_of("ts", as_of).states().withColumnRenamed("state", "state_as_of")
    )
    snapshot = with_group_totals(snapshot, ["secret_path"], newest=F.max("version_no"))
    was_live = null_as_false(F.col("state_as_of") == "live")
    versions = (
        store.writes().join(store.states(), join_keys).join(snapshot, join_keys, "left")
    )
    return versions.select(
        *join_keys,
        F.col("ts").alias("written_at"),
        "state",
        "state_as_of",
        *alias_columns(
            data_as_of=F.when(was_live, F.col("secret_data")),
            served_as_of=was_live & (F.col("version_no") == F.col("newest")),
        ),
    )


def secret_access_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the resolved version and outcome of each read, and save read counts per path, user and outcome."""
    store = VersionedStore.replay(
        load(spark, data_dir, "secret_calls").drop("secret_data"), "secret_path"
    )
    reads = store.reads("read_version").select(
        "seq", "ts", "secret_path", "user_id", "version_no", "outcome"
    )
    reads = materialize(reads)
    counts = reads.groupBy("secret_path", "user_id", "outcome").agg(
        F.count("*").alias("read_count")
    )
    Run(spark, "secret_access_audit", output).save("compliance_report", counts, "csv")
    return reads
