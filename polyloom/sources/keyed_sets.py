"""Sets of related keyed tables that are compacted together once many batches have accumulated.

Every batch adds a file to each bucket and leaves stale rows behind. Compaction is an ordinary Spark job that reads
the old tables' buckets and writes new tables in another directory, then points the catalog entries at that directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from polyloom.session import parallelism
from polyloom.sources.catalog import drop_external_table
from polyloom.sources.filesystem import Folder
from polyloom.sources.keyed import KeyedTable
from polyloom.sources.records import Schema
from polyloom.sources.table import BatchId

_COPY_PREFIX = "copy-"


class KeyedTableSpec(NamedTuple):
    """Constructor arguments for one `KeyedTable`."""

    schema: Schema
    key: str
    sort_by: Sequence[str] = ()
    skewed: bool = True


class KeyedTableSet:
    """Manages one catalog table `<name>_<part>` per entry in `layouts`, all under `path` with the same bucket count."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        buckets: int | None,
        /,
        **layouts: KeyedTableSpec,
    ):
        self._spark = spark
        self._name = name
        self._layouts = layouts
        self.folder = Folder(spark, path)
        self.buckets = int(
            self.folder.remember("_buckets", str(buckets or parallelism(spark)))
        )
        versions = (
            entry.removeprefix(_COPY_PREFIX)
            for entry in self.folder.list()
            if entry.startswith(_COPY_PREFIX)
        )
        self._number = max(map(int, versions), default=1)
        self._tables = self._open(_format_copy_name(self._number))

    def __getitem__(self, part: str) -> KeyedTable:
        return self._tables[part]

    def rewrite(self, **dfs_by_part: DataFrame) -> str:
        """Write the DataFrames to new tables, switch to them, and return the old directory, which is left intact.

        The input is not shuffled, so it should already be partitioned by bucket, as it is after a join or aggregation
        on the key. If the job fails partway through, all of the old tables remain in use.
        """
        old_dir = _format_copy_name(self._number)
        staging_dir = f"_draft_{uuid.uuid4().hex}"
        staging_tables = self._open(staging_dir, suffix=staging_dir)
        try:
            for part, table in staging_tables.items():
                table.append(dfs_by_part[part], BatchId("compacted"), gather=False)
        finally:
            for table in staging_tables.values():
                drop_external_table(self._spark, table.name)
        self.folder.rename(staging_dir, _format_copy_name(self._number + 1))
        self._number += 1
        self._tables = self._open(_format_copy_name(self._number))
        return self.folder.path(old_dir)

    def _open(self, dir_name: str, suffix: str = "") -> dict[str, KeyedTable]:
        def open_table(part: str, layout: KeyedTableSpec) -> KeyedTable:
            name = f"{self._name}_{part}{suffix}"
            path = self.folder.path(dir_name, part)
            return KeyedTable(
                self._spark, name, path, buckets=self.buckets, **layout._asdict()
            )

        return {
            part: open_table(part, layout) for part, layout in self._layouts.items()
        }


def _format_copy_name(version: int) -> str:
    return f"{_COPY_PREFIX}{version:06d}"
