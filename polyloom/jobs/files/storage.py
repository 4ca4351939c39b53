"""Maintenance jobs for versioned object storage. All except replication read only metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.columns import alias_columns
from polyloom.functions.temporal import Duration, TimestampLike, duration, moment
from polyloom.jobs.run import Run
from polyloom.jobs.shop import AS_OF, load
from polyloom.operators.changes import version_history, visible_versions
from polyloom.operators.replicas import OBJECT_KEY_COLUMNS, Replica
from polyloom.sources.filesystem import Folder

ARCHIVE_CLASSES = ("GLACIER", "DEEP_ARCHIVE")

_VERSIONING_COLUMNS = (
    ["bucket_name", "object_key"],
    "version_id",
    "last_modified",
    "is_delete_marker",
)


def object_storage_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: TimestampLike = AS_OF,
    archive_after: Duration = "30 days",
    delete_after: Duration = "90 days",
) -> DataFrame:
    """Plan age-based archival and deletion, and summarise all objects by bucket, prefix, storage class and action."""
    objects = visible_versions(
        load(spark, data_dir, "stored_objects").drop("content"), *_VERSIONING_COLUMNS
    )
    storage_class = F.coalesce("storage_class", F.lit("STANDARD"))
    is_expired, is_cold = (
        F.col("last_modified") < moment(as_of) - duration(age)
        for age in (delete_after, archive_after)
    )
    should_archive = is_cold & ~storage_class.isin(*ARCHIVE_CLASSES)
    action = (
        F.when(is_expired, "delete")
        .when(should_archive, "transition")
        .otherwise("keep")
    )
    planned_actions = objects.withColumns(
        {"storage_class": storage_class, "action": action}
    ).drop("is_delete_marker")
    run = Run(spark, "object_storage_lifecycle", output)
    plan = run.save("plan", planned_actions, partition_by=["action"], gather=False)
    prefix = F.left("object_key", F.instr("object_key", "/")).alias("prefix")
    return plan.groupBy("bucket_name", prefix, "storage_class", "action").agg(
        F.count("*").alias("object_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("last_modified").alias("newest"),
    )


def object_version_history(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = "2025-01-15"
) -> DataFrame:
    """Return each object version with its validity interval and whether it was visible at `as_of`."""
    versions = load(spark, data_dir, "stored_objects").drop(
        "content", "storage_class", "size_bytes"
    )
    visible = visible_versions(versions, *_VERSIONING_COLUMNS, as_of).select(
        "version_id", F.lit(True).alias("visible")
    )
    history = version_history(versions, *_VERSIONING_COLUMNS).join(
        visible, "version_id", "left"
    )
    return history.select(
        "version_id",
        "bucket_name",
        "object_key",
        F.col("version_no").cast("int"),
        "valid_from",
        "valid_to",
        "ended_by",
        F.col("visible").isNotNull().alias("visible_as_of"),
    )


def bucket_replication(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: TimestampLike = "2025-01-25",
    until: TimestampLike = AS_OF,
) -> DataFrame:
    """Replicate all buckets as of `since` and then `until` (both exclusive), and diff the two replica snapshots.

    Only added and updated objects are copied. A replicated snapshot is not synced again once a later one exists.
    """
    run = Run(spark, "bucket_replication", output)
    versions = load(spark, data_dir, "stored_objects")
    is_deleted = F.col("is_delete_marker") | F.col("content").isNull()
    history = versions.select(
        *OBJECT_KEY_COLUMNS,
        "version_id",
        "last_modified",
        is_deleted.alias("is_delete_marker"),
    )
    replica = Replica(spark, run.catalog_name("replica"), run.path("replica"))
    sync_markers = Folder(spark, run.path("runs"))

    def replicate_snapshot(as_of: TimestampLike) -> DataFrame:
        """Sync the `as_of` snapshot if needed, and return object sizes and checksums computed from the replica."""
        snapshot_id = f"{moment(as_of):%Y%m%dT%H%M%S%f}"
        if not (
            sync_markers.exists(snapshot_id) and snapshot_id < sync_markers.list()[-1]
        ):
            listing = visible_versions(
                history.filter(F.col("last_modified") < moment(as_of)),
                *_VERSIONING_COLUMNS,
            )
            run.report(**{moment(as_of).isoformat(): replica.sync(listing, versions)})
            sync_markers.create(f"{snapshot_id}/{replica.generation:010d}")
        fingerprint = F.struct(
            *alias_columns(
                size_bytes=F.length("content").cast("long"),
                sha256=F.sha2("content", 256),
            )
        )
        return replica.objects(int(sync_markers.list(snapshot_id)[-1])).select(
            *OBJECT_KEY_COLUMNS, fingerprint
        )

    joined = (
        replicate_snapshot(since)
        .toDF(*OBJECT_KEY_COLUMNS, "old")
        .join(
            replicate_snapshot(until).toDF(*OBJECT_KEY_COLUMNS, "new"),
            OBJECT_KEY_COLUMNS,
            "full",
        )
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "deleted")
        .when(old != new, "updated")
    )
    return joined.select(
        *OBJECT_KEY_COLUMNS, action.otherwise("unchanged").alias("action"), "new.*"
    )
