"""Incremental replication of an object store.

Objects are stored in a table bucketed by `object_key`, so millions of small objects fit in a few files, keys may contain
any characters, and a point lookup scans only one bucket. Each sync appends a generation with new and changed objects,
plus tombstones for deleted ones. The table is append-only, so all earlier generations remain readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.operators.relational import union_tables
from polyloom.plans.workspace import materialize, materialize_with_metrics
from polyloom.sources.keyed import KeyedTable
from polyloom.sources.table import BatchId

OBJECT_KEY_COLUMNS = ["bucket_name", "object_key"]

_SCHEMA = "bucket_name string, object_key string, generation long, version_id long, sha256 string, content binary"


class Replica:
    """Object store replica backed by the catalog table `name` at `path`, which is created or registered if missing."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.table = KeyedTable(spark, name, path, _SCHEMA, "object_key", skewed=False)

    @property
    def generation(self) -> int:
        """The number of syncs that have changed the replica."""
        return self.table.batch_count

    def sync(self, listing: DataFrame, contents: DataFrame) -> dict[str, int]:
        """Sync the replica to match `listing` and return the counts of `copied` and `deleted` objects.

        `listing` has each object's current `version_id`, and `contents` has the `content` of every version. Versions
        already in the replica are skipped without hashing, and a new version is copied only if its checksum differs.
        """
        stored = (
            self.objects()
            .select(*OBJECT_KEY_COLUMNS, "version_id", "sha256")
            .toDF(*OBJECT_KEY_COLUMNS, "held_version", "held_sha256")
        )
        joined = listing.select(*OBJECT_KEY_COLUMNS, "version_id").join(
            stored, OBJECT_KEY_COLUMNS, "full"
        )
        version_changes = materialize(
            joined.filter(~F.col("version_id").eqNullSafe(F.col("held_version")))
        )
        fetched = contents.select("version_id", "content").join(
            version_changes, "version_id"
        )
        candidates = [
            fetched.withColumn("sha256", F.sha2("content", 256)),
            version_changes.filter("version_id IS NULL"),
        ]
        changes, counts = materialize_with_metrics(
            union_tables(candidates).filter(
                ~F.col("sha256").eqNullSafe(F.col("held_sha256"))
            ),
            copied=F.count("sha256"),
            deleted=F.count_if(F.col("sha256").isNull()),
        )
        if any(counts.values()):
            generation = self.generation + 1
            self.table.append(
                changes.withColumn("generation", F.lit(generation)),
                BatchId("generation", generation),
            )
        return counts

    def objects(self, generation: int | None = None) -> DataFrame:
        """Return the objects as of `generation` (default: latest). Column pruning skips `content` unless it is selected."""
        df = self.table.read()
        return _current(
            df if generation is None else df.filter(F.col("generation") <= generation)
        )

    def get(self, bucket_name: str, object_key: str) -> bytes | None:
        """Return the content of one object, or None if it is not in the replica."""
        matches = _current(
            self.table.lookup(object_key).filter(F.col("bucket_name") == bucket_name)
        ).collect()
        return bytes(matches[0]["content"]) if matches else None


def _current(df: DataFrame) -> DataFrame:
    latest_exprs = (
        F.max_by(name, "generation").alias(name)
        for name in ("version_id", "sha256", "content")
    )
    return (
        df.groupBy(*OBJECT_KEY_COLUMNS)
        .agg(*latest_exprs)
        .filter(F.col("sha256").isNotNull())
    )
