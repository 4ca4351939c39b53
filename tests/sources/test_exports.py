"""Tests for exports: plain output directories that later runs overwrite."""

from itertools import count

import pytest
from pyspark.sql import functions as F

from polyloom.sources.exports import Export
from polyloom.sources.filesystem import Folder
from tests.support.compare import assert_same_rows

SCHEMA = "value int, part string"


@pytest.fixture
def export(spark, frame, tmp_path):
    export = Export(spark, str(tmp_path / "rows"), partition_by=["part"])
    export.replace(frame(SCHEMA, (1, "a"), (2, "b"), (3, "c")))
    return export


def test_export_supports_self_overwrite_and_keeps_previous_version_readable(
    spark, export
):
    assert export.replace(export.read().filter("value > 2")) == 1
    assert_same_rows(spark.read.parquet(export.path), [(3, "c")])
    assert spark.read.parquet(export.replaced_path).count() == 3


def test_specified_partitions_are_replaced_emptied_or_added(spark, export, frame):
    export.replace(frame(SCHEMA, (8, "a"), (9, "d")), ["part=a", "part=b", "part=d"])
    assert_same_rows(spark.read.parquet(export.path), [(8, "a"), (3, "c"), (9, "d")])


def test_failed_write_leaves_export_unchanged(export):
    with pytest.raises(Exception, match="broken"):
        export.replace(
            export.read().withColumn("value", F.raise_error("broken").cast("int"))
        )
    assert export.read().count() == 3


@pytest.mark.parametrize(
    ("partitions", "failing_move"), [(None, 2), (["part=a", "part=b"], 4)]
)
def test_failed_rename_rolls_back_export(
    export, frame, monkeypatch, partitions, failing_move
):
    call_counter = count(1)
    original_rename = Folder.rename

    def flaky_rename(folder, *names):
        if next(call_counter) == failing_move:
            raise OSError("simulated fault")
        original_rename(folder, *names)

    monkeypatch.setattr(Folder, "rename", flaky_rename)
    with pytest.raises(OSError, match="simulated fault"):
        export.replace(frame(SCHEMA, (8, "a"), (9, "b")), partitions)
    assert_same_rows(export.read(), [(1, "a"), (2, "b"), (3, "c")])
