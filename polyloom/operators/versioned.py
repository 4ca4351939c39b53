"""Reconstruct the state of a versioned store from its operation log.

The log has `seq` (execution order), `op` and the array `versions`. Rows with the same `seq` are duplicates. A write
creates the next version of its key, starting at 1. delete, undelete and destroy apply to the listed versions that exist
at that point, and a delete that lists none applies to the latest. Deletes can be undone; destroys are permanent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyloom.functions.columns import null_as_false
from polyloom.functions.temporal import TimestampLike, moment
from polyloom.operators.changes import version_states
from polyloom.operators.relational import union_tables
from polyloom.plans.ordered import (
    SLICE_COLUMN,
    KeyedOrder,
    running_last,
    running_max,
    running_sum,
)
from polyloom.plans.skew import join_lookup
from polyloom.plans.workspace import materialize


@dataclass(frozen=True)
class VersionedStore:
    """Deduplicated `calls`, each with the `newest` version of its `key` after the call, or null if none exists."""

    calls: DataFrame
    key: str

    @classmethod
    def replay(cls, log: DataFrame, key: str) -> VersionedStore:
        """Replay the log, assigning versions with a running count of writes, which parallelizes even within one key."""
        write_count = running_sum(F.when(F.col("op") == "write", 1))
        versioned = (
            KeyedOrder.fit(log, [key], ["seq"])
            .running(log.distinct(), newest=write_count)
            .drop(SLICE_COLUMN)
        )
        return cls(
            materialize(versioned.withColumn("newest", F.col("newest").cast("int"))),
            key,
        )

    def writes(self) -> DataFrame:
        """Return the write operations, each with its `version_no`."""
        return self.calls.filter(F.col("op") == "write").withColumnRenamed(
            "newest", "version_no"
        )

    def states(self) -> DataFrame:
        """Return the final `state` of each `version_no`: live, deleted or destroyed."""
        return version_states(self._changes(), [self.key], "version_no")

    def as_of(self, ts: str, cutoff: TimestampLike) -> VersionedStore:
        """Return the store as of each key's last call at or before `cutoff`. Timestamps need not follow `seq` order."""
        last_seq = (
            self.calls.filter(F.col(ts) <= moment(cutoff))
            .groupBy(self.key)
            .agg(F.max("seq").alias("_last"))
        )
        history = join_lookup(self.calls, last_seq, [self.key], "inner").filter(
            F.col("seq") <= F.col("_last")
        )
        return VersionedStore(history.drop("_last"), self.key)

    def reads(self, version_col: str) -> DataFrame:
        """Return reads with the requested `version_no` (default: latest) and its state at read time as `outcome`."""
        reads = self.calls.filter(F.col("op") == "read").withColumn(
            "version_no", F.coalesce(version_col, "newest")
        )
        history = union_tables([self._changes(), reads])
        call = F.col("call")
        with_state = KeyedOrder.fit(history, [self.key, "version_no"], ["seq"]).running(
            history, _last=running_last(call), _destroyed=running_max(call == "destroy")
        )
        outcome = F.when(F.col("_destroyed"), "destroyed").when(
            F.col("_last") == "delete", "deleted"
        )
        outcome = outcome.when(F.col("_last").isNotNull(), "live").otherwise("missing")
        return with_state.filter(call.isNull()).select(
            *reads.columns, outcome.alias("outcome")
        )

    def _changes(self) -> DataFrame:
        """Return one row per mutation and affected version."""
        op = F.col("op")
        has_no_versions = ~null_as_false(F.array_size("versions") > 0)
        targets_latest = (op == "write") | ((op == "delete") & has_no_versions)
        target_versions = F.when(targets_latest, F.array("newest")).otherwise(
            F.col("versions")
        )
        mutations = self.calls.filter(op.isin("write", "delete", "undelete", "destroy"))
        exploded = mutations.withColumn(
            "version_no", F.explode(F.array_distinct(target_versions))
        )
        existing = exploded.filter(F.col("version_no").between(1, F.col("newest")))
        return existing.select(self.key, "version_no", "seq", op.alias("call"))
