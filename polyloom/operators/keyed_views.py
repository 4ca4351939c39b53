"""A filtered, re-keyed materialized view, maintained incrementally from the source table's upserts and deletes.

A write identifies its row by id but does not include the row's current key in the view, so two bucketed tables are
needed. `places`, bucketed by id, tracks each row's version and key. `entries`, bucketed by key, receives the new row
and, if the row no longer belongs under its old key, a tombstone for that key. Only incoming writes are shuffled to
match each table's buckets; stored rows are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from polyloom.functions.columns import null_as_false
from polyloom.operators.relational import union_tables
from polyloom.plans.skew import latest_per_key
from polyloom.plans.workspace import materialize_with_metrics
from polyloom.sources.keyed import KeyedTable, apply_per_key
from polyloom.sources.keyed_sets import KeyedTableSet, KeyedTableSpec
from polyloom.sources.records import Schema, to_struct_type
from polyloom.sources.table import BatchId


class KeyedView:
    """View of the rows that have a non-null `key` and satisfy `where`, backed by `<name>_entries` and `<name>_places`.

    `id_col` identifies a row and `version` orders its writes, with null treated as the oldest. Both tables are stored
    under `path`. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: Schema,
        key: str,
        id_col: str,
        version: str,
        where: Column | None = None,
        buckets: int | None = None,
    ):
        self._schema = to_struct_type(schema)
        self._where = F.lit(True) if where is None else where
        self._key = key
        self._id = id_col
        self._version = version
        entries_spec = KeyedTableSpec(
            StructType(list(self._schema)).add("present", "boolean"), key, [key, id_col]
        )
        index_spec = KeyedTableSpec(
            StructType([self._schema[column] for column in (id_col, version, key)]),
            id_col,
            skewed=False,
        )
        self._tables = KeyedTableSet(
            spark, name, path, buckets, entries=entries_spec, places=index_spec
        )

    @property
    def entries(self) -> KeyedTable:
        """The table of row versions and tombstones, bucketed by key."""
        return self._tables["entries"]

    @property
    def places(self) -> KeyedTable:
        """The index of each row's version and key history, bucketed by id."""
        return self._tables["places"]

    def apply(self, writes: DataFrame, batch_id: BatchId) -> None:
        """Apply full-row upserts and deletes, where `present` is false for a delete. Rows with a null id are ignored.

        Writes may be out of order or duplicated: a write that is not newer than the stored version is a no-op.
        """
        changes, metrics = materialize_with_metrics(
            self.changes(writes), rows=F.count("*")
        )
        if not metrics["rows"]:
            return
        key_changes = changes.filter(~F.col("old_key").eqNullSafe(F.col(self._key)))
        tombstones = key_changes.select(
            F.col("old_key").alias(self._key), self._id, self._version
        )
        new_entries = [
            changes.withColumn("present", F.lit(True)),
            tombstones.withColumn("present", F.lit(False)),
        ]
        # Update `places` last so that, if the run fails before then, a retry detects the same changes.
        self.entries.append(union_tables(new_entries), batch_id)
        self.places.append(changes, batch_id)

    def changes(self, writes: DataFrame) -> DataFrame:
        """Return the latest write per id with its `old_key`, skipping writes no newer than the stored version.

        A null old or new key means the row is absent from the view before or after the write, respectively.
        """
        key = F.when(null_as_false(F.col("present") & self._where), F.col(self._key))
        typed_cols = (F.col(field.name).cast(field.dataType) for field in self._schema)
        typed_writes = (
            writes.dropna(subset=self._id)
            .withColumn(self._key, key)
            .select(*typed_cols)
        )
        latest_writes = latest_per_key(
            typed_writes, [self._id], [self._version]
        ).repartition(self._tables.buckets, self._id)
        index_df = self.places.read().select(
            self._id, F.struct(self._version, self._key).alias("_place")
        )
        joined = latest_per_key(
            latest_writes.join(index_df, self._id, "left"), [self._id], ["_place"]
        )
        stored = F.col("_place")
        is_newer = stored.isNull() | (
            F.struct(self._version)
            > F.struct(stored[self._version].alias(self._version))
        )
        return joined.filter(is_newer).select(
            *self._schema.names, stored[self._key].alias("old_key")
        )

    def read(self) -> DataFrame:
        """Return all current rows. Only entries for hot keys are shuffled, to repartition them by id."""
        return apply_per_key(self._current, self.entries)

    def lookup(self, *keys: object) -> DataFrame:
        """Return the current rows for the given keys, scanning only their buckets."""
        return self._current(self.entries.lookup(*keys))

    def compact(self) -> str:
        """Rewrite the tables to a new folder without stale entries, and return the previous folder, which is left intact.

        Deleted rows remain in `places` so that a late-arriving older write cannot restore them.
        """
        index_df = latest_per_key(self.places.read(), [self._id], [self._version])
        return self._tables.rewrite(
            entries=self.read().withColumn("present", F.lit(True)), places=index_df
        )

    def _current(self, entries: DataFrame) -> DataFrame:
        return (
            latest_per_key(entries, [self._key, self._id], [self._version])
            .filter("present")
            .drop("present")
        )
