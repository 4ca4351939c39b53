"""Tests for parsing records from files stored in binary columns. The corrupt files are synthetic."""

import gzip
import json
import lzma
import time

import pytest
from pyspark.sql import functions as F

from polyloom.session import session_settings
from polyloom.sources.blobs import (
    get_valid_records,
    read_csv_folder,
    read_csv_records,
    decode_files,
    read_json_documents,
    recompress_files,
    rejection_counts,
    read_text_lines,
    read_xml_records,
)
from polyloom.sources.files import read_objects
from polyloom.sources.jsonlists import iter_array_elements
from tests.support.compare import assert_same_rows

SCHEMA = "id int, name string"


def count_rejections(records):
    return tuple(records.agg(*rejection_counts().values()).first())


def test_csv_dialect(files):
    content = '\N{BYTE ORDER MARK}id,name\r\n1,"a ""b"",\r\nc"\r\n\r\nx, NA \n2,\n3\n4,a,b\n'.encode()
    records = read_csv_records(
        files({"a.csv": content, "empty.csv": b"", "gone.csv": None}), SCHEMA
    )
    assert_same_rows(
        get_valid_records(records), [(1, 'a "b",\r\nc'), (None, " NA "), (2, None)]
    )
    assert count_rejections(records) == (0, 2)


def test_csv_columns_can_be_matched_by_name(files):
    contents = {"a.csv": b"name,extra,id\na,x,1\nshort,1\n", "b.csv": b"id\n2\n"}
    assert_same_rows(
        get_valid_records(read_csv_records(files(contents), SCHEMA, by_name=True)),
        [(1, "a"), (2, None)],
    )


def test_large_file_is_parsed_atomically(files):
    large_csv = b"id,name\n" + b"1,a\n" * 50_000
    compressed_csv = gzip.compress(large_csv)
    contents = {
        "whole.csv.gz": compressed_csv,
        "cut.csv.gz": compressed_csv[:-9],
        "bad.csv": large_csv + b"\xff",
    }
    records = read_csv_records(files(contents), SCHEMA, ["object_key"])
    assert_same_rows(
        get_valid_records(records).groupBy("object_key").count(),
        [("whole.csv.gz", 50_000)],
    )
    assert count_rejections(records) == (2, 0)


def test_read_text_lines_splits_only_on_line_feeds(files):
    lines = read_text_lines(files({"a.log.xz": lzma.compress(b"a\r\n\nb\rc\x0cd")}))
    assert_same_rows(get_valid_records(lines), [(1, "a"), (3, "b\rc\x0cd")])


def test_recompress_files_changes_codec(files):
    [(name, content, _)] = recompress_files(
        files({"a.log.gz": gzip.compress(b"text")}), ".xz"
    ).collect()
    assert (name, lzma.decompress(content)) == ("a.log.xz", b"text")


def test_xml_records(files):
    xml = b'<r><i id=" 1 "><a><n> x &amp; <![CDATA[<y>]]></n></a></i><other><i id="9"/></other><i id="z"/></r>'
    records = read_xml_records(
        files({"a.xml": xml, "b.xml": xml + b"<r/>"}),
        "i",
        SCHEMA,
        {"id": "@id", "name": "a/n"},
    )
    assert_same_rows(get_valid_records(records), [(1, 1, "x & <y>"), (2, None, None)])
    assert count_rejections(records) == (1, 0)


def test_malformed_json_is_rejected_per_line_for_jsonl_and_per_file_for_arrays(files):
    contents = {
        "a.jsonl": b'{"id": 1}\r\n\r\n{"id": 2\n[3]\n{"name": "\xff"}\n',
        "b.json": b'[{"id": 4,\n"name": "d"}]',
        "cut.json": b'[{"id": 5}, {"id"',
        "none.json": b"[]",
    }
    documents = read_json_documents(files(contents), SCHEMA)
    assert_same_rows(get_valid_records(documents), [(1, None), (4, "d")])
    assert count_rejections(documents) == (1, 3)


def test_json_parse_time_per_document_is_independent_of_file_size(spark, tmp_path):
    lines = [json.dumps({"id": i, "name": "x" * 200}) for i in range(40_000)]
    (tmp_path / "large.jsonl").write_text("\n".join(lines))
    (tmp_path / "large.json").write_text(f"[{','.join(lines)}]")
    start_time = time.monotonic()
    assert (
        read_json_documents(read_objects(spark, str(tmp_path)), SCHEMA)
        .toArrow()
        .num_rows
        == 80_000
    )
    # Copying the file for each of its documents would take many minutes.
    assert time.monotonic() - start_time < 60


def test_json_array_exceeding_value_size_limit_is_fully_read(spark, tmp_path):
    document = json.dumps({"id": 1, "name": "x" * 150_000})
    (tmp_path / "huge.json").write_text(f"[{','.join([document] * 1000)}]")
    documents = read_json_documents(read_objects(spark, str(tmp_path)), SCHEMA)
    assert_same_rows(documents.agg(F.sum("id"), F.count("problem")), [(1000, 0)])


def test_iter_array_elements_preserves_raw_json():
    assert list(iter_array_elements(' [1.50 , "],",\n{"a": [ ]}]\n')) == [
        "1.50",
        '"],"',
        '{"a": [ ]}',
    ]
    assert list(
        iter_array_elements('{"x": {"items": [0]}, "items": [[], 2]}', "items")
    ) == ["[]", "2"]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "{}",
        "[1,]",
        "[,1]",
        "[1 2]",
        "[1]]",
        "[NaN]",
        "[1",
        '{"items": 1}',
        "{1: []}",
    ],
)
def test_iter_array_elements_rejects_malformed_or_non_array_json(text):
    with pytest.raises(json.JSONDecodeError):
        list(iter_array_elements(text, "items"))


def test_large_file_is_decoded_once_and_unexpected_errors_propagate(files):
    decode_calls = []

    def decode(name, _):
        decode_calls.append(name)
        yield from [(len(decode_calls), "x" * 500)] * 50_000
        if name == "bug":
            raise KeyError(name)

    decoded_df = decode_files(files({"large": b""}), decode, "pass int, text string")
    assert_same_rows(decoded_df.groupBy("pass").count(), [(1, 50_000)])
    with pytest.raises(Exception, match="KeyError"):
        decode_files(files({"bug": b""}), decode, "pass int, text string").count()


def test_large_uncompressed_csv_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_bytes(
        b"id,name\n" + b"1,a\n" * 50_000 + b"2\n3,b,c\n"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 50_000}):
        records = read_csv_folder(spark, str(tmp_path), SCHEMA)
        partition_totals = (
            get_valid_records(records)
            .groupBy(F.spark_partition_id())
            .agg(F.sum("id"))
            .collect()
        )
    assert (
        len(partition_totals) >= 4
        and sum(total for _, total in partition_totals) == 50_000
    )
    assert count_rejections(records) == (0, 2)
