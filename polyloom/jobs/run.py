"""Output folder management and metrics reporting for job runs."""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from polyloom.plans.workspace import make_unique_path
from polyloom.sources.catalog import Database
from polyloom.sources.exports import Export
from polyloom.sources.filesystem import Folder
from polyloom.sources.keyed import KeyedTable
from polyloom.sources.records import Schema
from polyloom.sources.table import Table

_REPORTS_DIR = "_reports"

logger = logging.getLogger(__name__)


class StepFailed(RuntimeError):
    """Raised when a named job step fails. The original exception is chained as the cause."""


class Run:
    """A single job run. Files written to the same `output` by earlier runs are never overwritten or deleted."""

    def __init__(self, spark: SparkSession, job: str, output: str | None = None):
        self.spark, self.job = spark, job
        self._folder = Folder(
            spark, output or make_unique_path(spark, job, lasting=True)
        )
        self._id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"
        self._reports = 0
        logger.info("%s: writing to %s", job, self._folder.uri)

    def path(self, *parts: str) -> str:
        """Return a path in the output folder that is stable across runs."""
        return self._folder.path(*parts)

    def new_folder(self, name: str) -> str:
        """Return a run-specific folder path under `name` for plain files. These paths sort chronologically."""
        return self.path(name, self._id)

    def table(self, name: str, **layout: Any) -> Table:
        """Return a table in the output folder for data written in batches."""
        return Table(self.spark, self.path(name), **layout)

    def catalog_name(self, name: str) -> str:
        """Return a table's qualified name in this output folder's database, which is reported as `database`."""
        database = (
            f"{self.job}_{hashlib.sha256(self._folder.uri.encode()).hexdigest()[:8]}"
        )
        Database(self.spark, database, self.path("_catalog"))
        self.report(database=database)
        return f"{database}.{name}"

    def keyed_table(
        self, name: str, schema: Schema, key: str, **layout: Any
    ) -> KeyedTable:
        """Return a keyed catalog table in the output folder that successive runs append to."""
        return KeyedTable(
            self.spark, self.catalog_name(name), self.path(name), schema, key, **layout
        )

    def save_keyed(
        self, name: str, df: DataFrame, key: str, **layout: Any
    ) -> KeyedTable:
        """Write `df` as a keyed table in a run-specific folder and point the catalog table `name` at it."""
        table = KeyedTable(
            self.spark,
            self.catalog_name(name),
            self.new_folder(name),
            df.schema,
            key,
            **layout,
        )
        return table.append(df)

    def export(self, name: str, file_format: str = "parquet", **layout: Any) -> Export:
        """Return a plain file export in the output folder."""
        return Export(self.spark, self.path(name), file_format, **layout)

    def save(
        self, name: str, df: DataFrame, file_format: str = "parquet", **layout: Any
    ) -> DataFrame:
        """Replace an export with `df`, report the row count as `<name>_rows`, and read the written data back."""
        export = self.export(name, file_format, **layout)
        self.report(**{f"{name.rpartition('/')[2]}_rows": export.replace(df)})
        return export.read(df.schema)

    def report(self, **metrics: Any) -> None:
        """Log metrics and write them to the output folder as JSON."""
        text = json.dumps(metrics, default=str)
        logger.info("%s: %s", self.job, text)
        self._reports += 1
        self._folder.write_text(
            f"{_REPORTS_DIR}/{self._id}-{self._reports:06d}.json", text
        )

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Report any error under the step name and raise `StepFailed`. The step must run its own Spark actions."""
        try:
            yield
        except Exception as error:
            self.report(failed_step=name, error=f"{type(error).__name__}: {error}")
            raise StepFailed(f"step {name} of {self.job} failed: {error}") from error


def read_report(spark: SparkSession, output: str) -> dict[str, Any]:
    """Return the latest value of each metric reported to an output folder."""
    folder = Folder(spark, output)
    texts = (
        folder.read_text(f"{_REPORTS_DIR}/{name}")
        for name in folder.list(_REPORTS_DIR)
        if name.endswith(".json")
    )
    return {name: value for text in texts for name, value in json.loads(text).items()}
