"""Tests for reading, writing and listing data files and binary objects."""

import math
from datetime import date
from decimal import Decimal

import pytest

from polyloom.sources import filesystem
from polyloom.sources.files import (
    infer_format,
    read_files,
    read_objects,
    write_files,
    write_objects,
)
from tests.support.compare import assert_same_rows, utc
from tests.support.plans import get_query_plan
from tests.support.shops import EDGE_CASE_STRINGS

SCHEMA = (
    "id long, text string, amount decimal(10,2), day date, at timestamp, ratio double"
)
TEXTS = [*EDGE_CASE_STRINGS, None, '""', "null", '"\0,']
ROWS = [
    *((i, text, None, None, None, math.nan) for i, text in enumerate(TEXTS)),
    (
        None,
        "x",
        Decimal("-0.10"),
        date(2024, 2, 29),
        utc("2024-11-03T04:00:00.000001"),
        0.1,
    ),
]


@pytest.mark.parametrize(
    ("name", "compression"),
    [
        ("a.csv", "none"),
        ("a.csv.gz", "gzip"),
        ("a.json.bz2", "bzip2"),
        ("a.parquet", "zstd"),
    ],
)
def test_round_trip_preserves_all_values(spark, frame, tmp_path, name, compression):
    write_files(
        frame(SCHEMA, *ROWS).coalesce(1), str(tmp_path / name), compression=compression
    )
    assert_same_rows(
        read_files(spark, str(tmp_path / name), SCHEMA, multiLine=str("csv" in name)),
        ROWS,
    )


def test_converts_csv_to_xml(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'id,name\r\n1,"a & <b>"\r\n')
    write_files(read_files(spark, str(tmp_path / "in.csv")), str(tmp_path / "out.xml"))
    assert_same_rows(
        read_files(spark, str(tmp_path / "out.xml"), "id int, name string"),
        [(1, "a & <b>")],
    )


def test_existing_output_is_never_overwritten(spark, files, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_files(spark.range(1), str(tmp_path), "csv")
    with pytest.raises(FileExistsError):
        write_objects(files({"precious.txt": b""}), str(tmp_path))


def test_infer_format_rejects_unknown_extension():
    with pytest.raises(ValueError, match="file_format"):
        infer_format("report.pdf")


def test_write_objects_prevents_path_traversal(spark, files, tmp_path):
    manifest = write_objects(
        files({"a b/é.gz": b"123", "../escape": b"1", "/root": b"1"}),
        str(tmp_path / "out"),
    )
    assert_same_rows(manifest, [("a b/é.gz", 3), ("../escape", None), ("/root", None)])
    assert [path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()] == [
        b"123"
    ]


def test_objects_can_be_listed_by_glob(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "a.log").write_bytes(b"123")
    (tmp_path / "b.tmp").write_bytes(b"1")
    assert_same_rows(
        read_objects(spark, str(tmp_path), "*.log").select("size_bytes", "content"),
        [(3, b"123")],
    )


def test_read_objects_includes_empty_and_hidden_files_and_loads_content_lazily(
    spark, tmp_path
):
    contents = {
        "plain.txt": b"1",
        "empty.txt": b"",
        "_marked.txt": b"22",
        ".hidden": b"333",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    objects = read_objects(spark, str(tmp_path))
    expected = [
        (f"file:{tmp_path}/{name}", len(content), content)
        for name, content in contents.items()
    ]
    assert_same_rows(objects.drop("last_modified"), expected)
    assert "Python" not in get_query_plan(objects.drop("content"))
    assert (
        get_query_plan(objects.filter("content IS NOT NULL")).count("EvalPython") == 1
    )


def test_large_directory_is_listed_in_bounded_batches(tmp_path, monkeypatch):
    for i in range(25):
        (tmp_path / f"{i}.txt").write_text("x")
    monkeypatch.setattr(filesystem, "_ENTRIES_AT_ONCE", 10)
    assert [len(batch) for batch in filesystem.list_from_task(f"file:{tmp_path}")] == [
        10,
        10,
        5,
    ]
