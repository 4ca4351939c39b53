"""Export results as plain folders of files that any tool can read and a later run can replace."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from polyloom.sources.files import create_reader, write_files
from polyloom.sources.filesystem import Folder
from polyloom.sources.records import Schema, to_struct_type

REPLACED_DIR = "_replaced"


class Export:
    """An output folder that contains only the current data. `write_options` are forwarded to `write_files`.

    Files are never overwritten in place. New data is fully staged before it is swapped in, and the old data remains
    readable in the sibling folder `_replaced`. If any step fails, the swap is rolled back. Concurrent writers are
    not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        **write_options: Any,
    ):
        self.path = Folder(spark, path).uri
        self.replaced_path: str | None = None
        parent, _, self._name = self.path.rpartition("/")
        self._spark = spark
        self._parent = Folder(spark, f"{parent}/")
        self._format = file_format
        self._layout = write_options

    def replace(self, rows: DataFrame, partitions: Sequence[str] | None = None) -> int:
        """Replace all data, or only `partitions` such as "day=2025-01-01", and return the number of rows written."""
        if not self._parent.exists(self._name):
            return write_files(rows, self.path, self._format, **self._layout)
        write_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging_dir = f"_draft-{write_id}"
        backup_dir = f"{REPLACED_DIR}/{self._name}-{write_id}"
        with ExitStack() as cleanup, ExitStack() as rollback:
            cleanup.callback(self._parent.remove, staging_dir)
            row_count = write_files(
                rows, self._parent.path(staging_dir), self._format, **self._layout
            )
            for subdir in (
                [""]
                if partitions is None
                else [f"/{partition}" for partition in partitions]
            ):
                for src, dst in (
                    (self._name + subdir, backup_dir + subdir),
                    (staging_dir + subdir, self._name + subdir),
                ):
                    if self._parent.exists(src):
                        self._parent.create(posixpath.dirname(dst))
                        self._parent.rename(src, dst)
                        rollback.callback(self._parent.rename, dst, src)
            rollback.pop_all()
        self.replaced_path = self._parent.path(backup_dir)
        return row_count

    def read(self, schema: Schema | None = None) -> DataFrame:
        """Read the current data. `schema` is required unless the export is a non-empty Parquet folder."""
        multiline_options = (
            {"multiLine": "true", "lineSep": "\n"} if self._format == "csv" else {}
        )
        reader = create_reader(self._spark, self._format, **multiline_options)
        if schema is None:
            return reader.load(self.path)
        return (
            reader.schema(schema).load(self.path).select(*to_struct_type(schema).names)
        )
