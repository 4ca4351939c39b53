"""Parquet tables with exactly-once writes of numbered batches, on plain file storage.

Each write is a regular Spark write to a new subdirectory, committed by a small version file that records the batch and
the live directories. Readers never see a partial batch, and batches replayed after a restart are skipped. Concurrent
writers are not supported. For output that needs neither atomicity nor idempotence, use an `Export`, a plain directory.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from polyloom.functions.columns import alias_columns
from polyloom.functions.numeric import sum_or_zero
from polyloom.session import parallelism
from polyloom.sources.files import write_files
from polyloom.sources.filesystem import Folder
from polyloom.sources.records import Schema, to_struct_type, create_empty_df
from polyloom.sources.versions import PartitionFiles, TableVersion, WriteMetadata

CombineFunction = Callable[[DataFrame], DataFrame]

_MAX_FILE_BYTES = 128 << 20
_VERSIONS_DIR = "_versions"
_WRITE_ID_COLUMN = "write_id"


class BatchId(NamedTuple):
    """Identifies a write. Numbers must increase within a source; give each unordered batch its own source."""

    source: str
    number: int = 0


class Table:
    """A versioned Parquet table with files sorted by `sort_by`. An existing table keeps its original layout."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._written: set[PartitionFiles] = set()
        self._current = TableVersion(partition_by, sort_by)
        self.refresh()

    @property
    def version(self) -> int:
        """The number of commits so far, or 0 if the table does not exist."""
        return self._current.number

    @property
    def partition_by(self) -> Sequence[str]:
        """The partition columns."""
        return self._current.partition_by

    @property
    def sort_by(self) -> Sequence[str]:
        """The columns by which every file is sorted."""
        return self._current.sort_by

    def refresh(self) -> Table:
        """Load the latest version, which another process may have committed."""
        version_files = [
            name for name in self.folder.list(_VERSIONS_DIR) if name.endswith(".json")
        ]
        if version_files:
            self._current = TableVersion.from_json(
                self.folder.read_text(f"{_VERSIONS_DIR}/{version_files[-1]}")
            )
        return self

    def create(self, schema: Schema) -> Table:
        """Create an empty table if it does not exist."""
        if not self.version:
            self._commit(self._current, schema=to_struct_type(schema).jsonValue())
        return self

    def has_batch(self, batch: BatchId | None) -> bool:
        """Return whether this batch, or a later one from the same source, has been committed."""
        return (
            batch is not None
            and self.last_batch(batch.source, batch.number - 1) >= batch.number
        )

    def last_batch(self, source: str, default: int) -> int:
        """Return the last batch number committed from `source`, or `default` if there is none."""
        return self._current.batches.get(source, default)

    def pieces(self, partitions: Collection[str] | None = None) -> list[PartitionFiles]:
        """Return the live file groups of the table or of the given partitions, oldest first."""
        return [
            group
            for group in self._current.pieces()
            if partitions is None or group.partition in partitions
        ]

    def size(self, group: PartitionFiles) -> int:
        """Return the size of a file group in bytes."""
        return self.folder.size("/".join(group))

    def partitions(self, more_pieces_than: int = 0, **options: str) -> list[str]:
        """Return the sorted partitions, optionally only fragmented ones or those written entirely with `options`."""
        writes = self._current.writes
        mismatched = {
            g.partition
            for g in self.pieces()
            if not options.items() <= writes[g.write].options.items()
        }
        counts = Counter(group.partition for group in self.pieces())
        return sorted(
            name
            for name, count in counts.items()
            if count > more_pieces_than and name not in mismatched
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions."""
        return self._scan(self.pieces(partitions))

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> int:
        """Append `rows` and return the row count. New columns extend the schema and read as null in older rows."""
        return self.replace_partitions(rows, (), batch)

    def replace(self, rows: DataFrame, batch: BatchId | None = None) -> int:
        """Overwrite the table with `rows` and return the row count."""
        return self._write(rows, self.pieces(), batch, {})

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], batch: BatchId | None = None
    ) -> int:
        """Replace the given partitions with `rows` and return the row count."""
        return self._write(
            self._with_known_columns(rows), self.pieces(partitions), batch, {}
        )

    def drop_partitions(self, partitions: Collection[str]) -> None:
        """Drop partitions from the table without deleting their files."""
        if partitions:
            self._commit(self._current.without(self.pieces(partitions)))

    def compact(
        self,
        partitions: Collection[str] | None = None,
        combine: CombineFunction | None = None,
        **options: str,
    ) -> None:
        """Compact whole partitions with `rewrite`. Defaults to those with more than one file group."""
        partitions = (
            self.partitions(more_pieces_than=1) if partitions is None else partitions
        )
        self.rewrite(self.pieces(partitions), combine, **options)

    def rewrite(
        self,
        groups: Collection[PartitionFiles],
        combine: CombineFunction | None = None,
        **options: str,
    ) -> None:
        """Rewrite file groups into a small number of sorted files, optionally applying `combine` to their rows."""
        if not groups:
            return
        existing_df = self._scan(groups)
        rows = existing_df if combine is None else combine(existing_df)
        if not self.partition_by:
            min_files = sum(map(self.size, groups)) // _MAX_FILE_BYTES + 1
            num_files = max(
                min_files,
                min(parallelism(self.spark), len(existing_df.inputFiles()) - 1),
            )
            sort_by = self._current.sort_by
            rows = (
                rows.repartitionByRange(num_files, *sort_by)
                if sort_by
                else rows.repartition(num_files)
            )
        self._write(self._with_known_columns(rows), groups, None, options)

    def statistics(self, **measures: Column) -> DataFrame:
        """Scan the files to compute `row_count`, `file_count`, `size_bytes` and any extra `measures` per partition."""
        rows = self.read()
        file = (
            F.col("_metadata")
            if self.pieces()
            else F.lit(None).cast("struct<file_path:string,file_size:bigint>")
        )
        files = rows.select(
            *self.partition_by, file["file_path"], file["file_size"].alias("size")
        ).distinct()
        file_stats = files.groupBy(*self.partition_by).agg(
            *alias_columns(file_count=F.count("*"), size_bytes=sum_or_zero("size"))
        )
        row_stats = rows.groupBy(*self.partition_by).agg(
            *alias_columns(row_count=F.count("*"), **measures)
        )
        stats = row_stats.unionByName(file_stats, allowMissingColumns=True)
        agg_exprs = (
            F.first(name, ignorenulls=True).alias(name)
            for name in stats.columns[len(self.partition_by) :]
        )
        return stats.groupBy(*self.partition_by).agg(*agg_exprs)

    def remove_retired_files(self) -> list[str]:
        """Delete the replaced and dropped file groups that this instance wrote.

        File groups from earlier runs are never deleted. Their paths are returned, for storage lifecycle rules.
        """
        live_groups = set(self.pieces())
        for group in self._written - live_groups:
            self.folder.remove("/".join(filter(None, group)))
        self._written &= live_groups
        writes = (
            name
            for name in self.folder.list()
            if name.startswith(f"{_WRITE_ID_COLUMN}=")
        )
        all_groups = {
            PartitionFiles(write, partition)
            for write in writes
            for partition in self._partitions_in(write)
        }
        return sorted(self.folder.path(*group) for group in all_groups - live_groups)

    def _scan(self, groups: Collection[PartitionFiles]) -> DataFrame:
        if self._current.schema is None:
            raise FileNotFoundError(f"there is no table at {self.folder.uri}")
        schema = StructType.fromJson(self._current.schema)
        paths = [
            self.folder.path(write_dir, partition)
            for write_dir, write in self._current.without(
                set(self.pieces()) - set(groups)
            ).writes.items()
            for partition in ([""] if write.is_whole else write.partitions)
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(
            StructType(list(schema)).add(_WRITE_ID_COLUMN, "string")
        )
        return (
            reader.option("basePath", self.folder.uri)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _write(
        self,
        rows: DataFrame,
        stale: Collection[PartitionFiles],
        batch: BatchId | None,
        options: dict,
    ) -> int:
        if self.has_batch(batch):
            return 0
        write_dir = f"{_WRITE_ID_COLUMN}={self.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        base = self._current.without(stale)
        num_rows = write_files(
            rows,
            self.folder.path(write_dir),
            "parquet",
            base.partition_by,
            base.sort_by,
            **options,
        )
        partitions = self._partitions_in(write_dir)
        self._written |= {
            PartitionFiles(write_dir, partition) for partition in partitions
        }
        self._commit(
            base,
            schema=rows.schema.jsonValue(),
            writes=(
                {**base.writes, write_dir: WriteMetadata(partitions, options)}
                if partitions
                else base.writes
            ),
            batches=(
                {**base.batches, batch.source: batch.number} if batch else base.batches
            ),
        )
        return num_rows

    def _partitions_in(self, write_dir: str) -> list[str]:
        paths = [""]
        for column in self.partition_by:
            children = (
                (parent, child)
                for parent in paths
                for child in self.folder.list(f"{write_dir}/{parent}")
            )
            paths = [
                f"{parent}/{child}".lstrip("/")
                for parent, child in children
                if child.startswith(f"{column}=")
            ]
        return paths

    def _with_known_columns(self, rows: DataFrame) -> DataFrame:
        """Align `rows` with the table schema: existing columns first, null if missing, followed by new columns."""
        if self._current.schema is None:
            return rows
        table_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(self._current.schema)
        }
        input_types = dict(rows.dtypes)
        for name in table_types.keys() & input_types.keys():
            if table_types[name] != input_types[name]:
                raise TypeError(
                    f"cannot change the column {name} from {table_types[name]} to {input_types[name]}"
                )
        missing_columns = {
            name: F.lit(None).cast(table_types[name])
            for name in table_types
            if name not in input_types
        }
        return rows.withColumns(missing_columns).select(*table_types | input_types)

    def _commit(self, base: TableVersion, **changes: object) -> None:
        version = dataclasses.replace(base, number=self.version + 1, **changes)
        self.folder.write_text(
            f"{_VERSIONS_DIR}/{version.number:010d}.json", version.to_json()
        )
        self._current = version
