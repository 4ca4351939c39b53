"""Tests for writing, listing and extracting archives. The corrupt archives are synthetic."""

import io
import tarfile
import zipfile

import pytest

from polyloom.sources.archives import (
    describe_archives,
    extract_archives,
    write_archives,
)
from polyloom.sources.blobs import get_valid_records
from polyloom.sources.files import read_objects
from tests.support.compare import assert_same_rows

MEMBERS = [
    ("dir/é file.txt", b"text"),
    ("empty", b""),
    ("../up", b"\0" * 3000),
    *((f"n{n}", b"x") for n in range(9)),
]


def make_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_tar(names):
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name in names:
            archive.addfile(tarfile.TarInfo(name), io.BytesIO())
    return buffer.getvalue()


@pytest.mark.parametrize("file_format", ["zip", "tar", "tar.gz", "tar.bz2", "tar.xz"])
def test_members_round_trip_through_multiple_archives(
    spark, frame, tmp_path, file_format
):
    members = frame("member_name string, content binary", *MEMBERS)
    manifest = write_archives(members, str(tmp_path), file_format, archive_bytes=2000)
    assert manifest.count() == len(list(tmp_path.iterdir())) > 1
    extracted_df = extract_archives(read_objects(spark, str(tmp_path)), [])
    assert_same_rows(extracted_df.select("member_name", "content"), MEMBERS)


def test_extract_archives_applies_include_and_exclude_patterns(files):
    archives = files({"a.ZIP": make_zip(MEMBERS)})
    assert_same_rows(extract_archives(archives, [], include="*.csv"), [])
    assert_same_rows(
        extract_archives(archives, [], include="*t*", exclude="*.txt").select(
            "member_name"
        ),
        [("empty",)],
    )


def test_archive_with_corrupt_member_is_rejected_entirely(files):
    corrupt_zip = make_zip([("good", b"fine"), ("bad", b"original")]).replace(
        b"original", b"tampered"
    )
    assert (
        get_valid_records(extract_archives(files({"a.zip": corrupt_zip}), [])).count()
        == 0
    )


def test_describe_archives(files):
    contents = {
        "empty.zip": make_zip([]),
        "folders.zip": make_zip([("dir/", b""), ("dir/a", b"12345")]),
        "cut.tar": make_tar(["a", "b"])[:700],
        "mislabelled.tgz": make_zip([]),
        "notes.txt": b"x",
        "marker.zip": None,
    }
    summary = describe_archives(files(contents), "object_key").drop("archive_size")
    assert_same_rows(
        summary,
        [
            ("empty.zip", "zip", "ok", 0, 0, 0, 0.0),
            (
                "folders.zip",
                "zip",
                "ok",
                1,
                1,
                5,
                (1 - len(contents["folders.zip"]) / 5) * 100,
            ),
            ("cut.tar", "tar", "unreadable", None, None, None, None),
            ("mislabelled.tgz", "tar.gz", "unreadable", None, None, None, None),
            ("notes.txt", None, "unknown_format", None, None, None, None),
        ],
    )
