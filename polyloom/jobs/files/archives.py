"""Jobs that process log archives, log files, release archives and backups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.temporal import (
    Duration,
    TimestampLike,
    duration,
    in_period,
    moment,
)
from polyloom.functions.text import is_selected
from polyloom.jobs.run import Run
from polyloom.jobs.shop import AS_OF, bucket
from polyloom.operators.logs import parse_lines
from polyloom.operators.relational import diff, union_tables, semi_join
from polyloom.plans.ordered import KeyedOrder
from polyloom.plans.skew import join_lookup, latest_per_key
from polyloom.plans.workspace import make_unique_path, materialize
from polyloom.sources.archives import (
    describe_archives,
    extract_archives,
    list_archives,
    write_archives,
)
from polyloom.sources.blobs import (
    get_valid_records,
    read_csv_records,
    recompress_files,
    get_rejected_records,
    read_text_lines,
)
from polyloom.sources.files import read_objects, write_files, write_objects

LOG_RECORD_SCHEMA = (
    "ts timestamp, level string, service string, host string, message string"
)
TEMP_FILE_GLOB = "*.tmp"

_SOURCE_COLUMNS = ["version_id", "object_key"]


def archive_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract all log archives into a table, skipping temporary files, and list the members with their checksums."""
    run = Run(spark, "archive_extract", output)
    members = extract_archives(
        bucket(spark, data_dir, "log-archives"), _SOURCE_COLUMNS, exclude=TEMP_FILE_GLOB
    )
    flagged_members = members.withColumn("readable", F.col("problem").isNull())
    stored = run.save(
        "members", flagged_members, partition_by=["readable"], gather=False
    )
    run.save(
        "rejects",
        get_rejected_records(stored.filter(~F.col("readable")), *_SOURCE_COLUMNS),
    )
    checksum = F.sha2("content", 256).alias("sha256")
    return stored.filter("readable").select(
        *_SOURCE_COLUMNS, "member_name", "size_bytes", checksum
    )


def archive_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the format, member counts, sizes and space savings of each log and release archive."""
    return describe_archives(
        bucket(spark, data_dir, "log-archives", "releases"), "version_id"
    )


def archive_manifest_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive members added, removed or resized between consecutive readable versions of each release."""
    entries = materialize(
        get_valid_records(
            list_archives(
                bucket(spark, data_dir, "releases"), _SOURCE_COLUMNS, file_format="zip"
            )
        )
    )
    releases = entries.select(*_SOURCE_COLUMNS).distinct()
    releases = KeyedOrder.fit(releases, ["object_key"], ["version_id"]).nearby(
        releases,
        lambda window: {
            "earlier": F.lag("version_id").over(window),
            "later": F.lead("version_id").over(window),
        },
        before=1,
        after=1,
    )
    members = latest_per_key(
        entries.filter(F.col("kind") != "folder"),
        ["version_id", "member_name"],
        ["entry_no"],
    )
    manifests = join_lookup(members, releases.drop("object_key"), ["version_id"])
    key_cols = ["version_id", "member_name", "object_key"]
    old = (
        manifests.dropna(subset="later")
        .withColumn("version_id", F.col("later"))
        .select(*key_cols, "size_bytes")
    )
    new = manifests.dropna(subset="earlier").select(*key_cols, "size_bytes")
    size_cols = (
        F.col(f"{side}.size_bytes").alias(f"{side}_size") for side in ("old", "new")
    )
    return diff(old, new, key_cols).select(*key_cols, "change_type", *size_cols)


def log_archive_error_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the error records from the CSV files in all log archives, and write them as zipped CSV files."""
    run = Run(spark, "log_archive_error_extract", output)
    members = materialize(
        extract_archives(
            bucket(spark, data_dir, "log-archives"), _SOURCE_COLUMNS, include="*.csv"
        )
    )
    run.save("rejects", get_rejected_records(members, *_SOURCE_COLUMNS))
    files = members.withColumn("object_key", F.col("member_name"))
    records = get_valid_records(
        read_csv_records(
            files, LOG_RECORD_SCHEMA, ["version_id", "member_name"], by_name=True
        )
    )
    errors = materialize(records.filter(F.col("level") == "ERROR").drop("level"))

    staging_path = make_unique_path(spark, "errors")
    write_files(errors, staging_path, "csv", maxRecordsPerFile="500000")
    part_files = read_objects(spark, staging_path, "*.csv").withColumn(
        "member_name", F.substring_index("object_key", "/", -1)
    )
    write_archives(part_files, run.new_folder("errors"), "zip")
    return errors


def log_file_parse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse plain and compressed logs into typed rows. Malformed lines and unreadable files go to separate partitions."""
    run = Run(spark, "log_file_parse", output)
    lines = parse_lines(
        read_text_lines(bucket(spark, data_dir, "log-files"), ["version_id"])
    )
    parse_status = F.when(F.col("raw_line").isNull(), "parsed").otherwise("unparsed")
    outcome = F.when(F.col("problem").isNull(), parse_status).otherwise("unreadable")
    stored = run.save(
        "lines",
        lines.withColumn("outcome", outcome),
        partition_by=["outcome"],
        gather=False,
    )
    return get_valid_records(stored).drop("outcome")


def log_files_recompress(
    spark: SparkSession, data_dir: str, output: str | None = None, suffix: str = ".xz"
) -> DataFrame:
    """Copy all readable log files to cold storage using one codec, and checksum each copy's decompressed content."""
    run = Run(spark, "log_files_recompress", output)
    recompressed = materialize(
        recompress_files(bucket(spark, data_dir, "log-files"), suffix, ["version_id"])
    )
    run.save("rejects", get_rejected_records(recompressed, "version_id"))
    folder = run.new_folder("cold")
    write_objects(
        recompressed.withColumn(
            "object_key", F.concat("version_id", F.lit(f".log{suffix}"))
        ),
        folder,
    )
    return get_valid_records(
        recompress_files(read_objects(spark, folder, f"*.log{suffix}"))
    ).select(
        F.regexp_extract("object_key", r"(-?\d+)\.log$", 1)
        .cast("long")
        .alias("version_id"),
        F.length("content").cast("long").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def folder_backup_restore(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: TimestampLike = AS_OF,
    increment: Duration = "1 day",
) -> DataFrame:
    """Create full (zip) and incremental (tar.gz) backups of the shared folder, and list the files restored from each."""
    run = Run(spark, "folder_backup_restore", output)
    versions = bucket(spark, data_dir, "shared-files").filter(
        is_selected("object_key", exclude=TEMP_FILE_GLOB)
    )
    # Select the latest versions from metadata only, so outdated content is never aggregated.
    latest_versions = versions.groupBy("object_key").agg(
        F.max("version_id").alias("version_id")
    )
    versions_with_content = versions.filter(
        ~F.col("is_delete_marker") & F.col("content").isNotNull()
    )
    files = semi_join(
        versions_with_content, latest_versions, ["version_id"]
    ).withColumnRenamed("object_key", "member_name")
    changed_files = files.filter(
        in_period("last_modified", moment(as_of) - duration(increment), as_of)
    )

    def create_backup(name: str, members: DataFrame, file_format: str) -> DataFrame:
        folder = run.new_folder(f"backups/{name}")
        write_archives(members, folder, file_format)
        return read_objects(spark, folder, f"*.{file_format}").withColumn(
            "backup", F.lit(name)
        )

    archives = union_tables(
        [
            create_backup("full", files, "zip"),
            create_backup("incremental", changed_files, "tar.gz"),
        ]
    )
    named_archives = archives.withColumn(
        "archive_name", F.substring_index("object_key", "/", -1)
    )
    restored = extract_archives(named_archives, ["backup", "archive_name"]).withColumn(
        "sha256", F.sha2("content", 256)
    )
    restored = materialize(
        restored.select(
            "backup", "member_name", "size_bytes", "sha256", "archive_name", "problem"
        )
    )
    run.save(
        "failed_restores", get_rejected_records(restored, "backup", "archive_name")
    )
    return get_valid_records(restored)
