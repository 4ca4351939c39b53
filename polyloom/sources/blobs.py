"""Parse records from DataFrames of files, with the file name in `object_key` and the bytes in `content`.

Python only decompresses files and splits them into string fields; Spark expressions cast those to the declared schema.
Every reader adds a `problem` column, which is null for valid records and otherwise holds the reason a record or an
entire file was rejected. A corrupt file therefore never fails a job and is never partially loaded.
"""

from __future__ import annotations

import bz2
import codecs
import csv
import gzip
import io
import json
import lzma
import re
import shutil
import sys
import tarfile
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from itertools import chain
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from polyloom.functions.columns import evaluate_once
from polyloom.functions.text import parse_as, utf8_text
from polyloom.functions.variants import conform_to_schema, is_object, parse_json
from polyloom.sources.files import read_objects, create_reader
from polyloom.sources.filesystem import Folder
from polyloom.sources.jsonlists import iter_array_elements
from polyloom.sources.records import Schema, to_struct_type

Decoder = Callable[[str, bytes], Iterable[tuple]]

UNREADABLE_FILE = "unreadable file"
WRONG_FIELD_COUNT = "wrong field count"
INVALID_DOCUMENT = "invalid document"

CODECS = {".gz": gzip, ".bz2": bz2, ".xz": lzma}

# Exceptions that the standard decoders raise for corrupt content. Any other error is a bug and fails the job.
_CORRUPT_FILE_ERRORS = (
    EOFError,
    OSError,
    UnicodeDecodeError,
    csv.Error,
    ElementTree.ParseError,
    json.JSONDecodeError,
    lzma.LZMAError,
    tarfile.TarError,
    zipfile.BadZipFile,
    zlib.error,
)
_BATCH_ROWS = 20_000
_BATCH_BYTES = 8 << 20


class CorruptFileError(OSError):
    """Raised when a file's content is invalid for its format."""


@contextmanager
def as_damage(*errors: type[Exception]) -> Iterator[None]:
    """Re-raise `errors` as `CorruptFileError`, for parsers that use generic errors like `ValueError` for bad input."""
    try:
        yield
    except errors as error:
        raise CorruptFileError(f"{type(error).__name__}: {error}") from error


def decode_files(
    files_df: DataFrame,
    decoder: Decoder,
    schema: Schema,
    keep: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Decode each file with non-null content into the rows yielded by `decoder(name, content)`.

    A file's `keep` columns are copied to each of its rows. A corrupt file produces one row of nulls with `problem`
    set. With `keep_empty`, a file that yields nothing produces one row of nulls with no `problem`. Each file is decoded
    once. Its rows are buffered in compressed batches of bounded uncompressed size until it has been read without error.
    """
    decoded_schema = StructType(list(to_struct_type(schema))).add("problem", "string")
    arrow_schema = to_arrow_schema(decoded_schema)
    null_row = (None,) * (len(decoded_schema) - 1)
    keep = list(keep)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(list, zip(*rows, strict=True))), schema=arrow_schema
        )

    def decode_file(
        name: str, content: bytes
    ) -> tuple[list[pa.Buffer], list[tuple], int]:
        """Return a file's full batches (compressed), its remaining rows and the size of those rows."""
        compressed_batches, rows, size = [], [], 0
        try:
            for row in decoder(name, content):
                if len(rows) >= _BATCH_ROWS or size >= _BATCH_BYTES:
                    compressed_batches.append(_compress_batch(to_record_batch(rows)))
                    rows, size = [], 0
                rows.append((*row, None))
                size += _size(row)
        except _CORRUPT_FILE_ERRORS as error:
            return (
                [],
                [(*null_row, f"{UNREADABLE_FILE}: {type(error).__name__}: {error}")],
                0,
            )
        return compressed_batches, rows or [(*null_row, None)] * keep_empty, size

    def add_source_columns(
        source: pa.RecordBatch, indices: list[int], rows: pa.RecordBatch
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [source[name].take(indices) for name in keep] + rows.columns,
            keep + arrow_schema.names,
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows, size = [], [], 0
            for index, (name, content) in enumerate(
                zip(batch["_name"], batch["_content"], strict=True)
            ):
                compressed_batches, remaining_rows, remaining_size = decode_file(
                    name.as_py(), content.as_py()
                )
                for decoded_batch in chain.from_iterable(
                    map(pa.ipc.open_stream, compressed_batches)
                ):
                    yield add_source_columns(
                        batch, [index] * len(decoded_batch), decoded_batch
                    )
                source_indices += [index] * len(remaining_rows)
                rows += remaining_rows
                size += remaining_size
                if len(rows) >= _BATCH_ROWS or size >= _BATCH_BYTES:
                    yield add_source_columns(
                        batch, source_indices, to_record_batch(rows)
                    )
                    source_indices, rows, size = [], [], 0
            if rows:
                yield add_source_columns(batch, source_indices, to_record_batch(rows))

    non_null_df = files_df.where(F.col("content").isNotNull())
    input_df = non_null_df.select(
        *keep, F.col("object_key").alias("_name"), F.col("content").alias("_content")
    )
    return input_df.mapInArrow(
        decode_partition,
        StructType([files_df.schema[name] for name in keep] + decoded_schema.fields),
    )


def get_valid_records(df: DataFrame) -> DataFrame:
    """Return the records whose `problem` is null, and drop that column."""
    return df.where(F.col("problem").isNull()).drop("problem")


def get_rejected_records(df: DataFrame, *source_cols: str) -> DataFrame:
    """Return the `problem` of each rejected row, along with the columns that identify its source."""
    return df.where(F.col("problem").isNotNull()).select(*source_cols, "problem")


def is_unreadable_file() -> Column:
    """Return whether a row represents a rejected file rather than a single rejected record."""
    return F.col("problem").startswith(UNREADABLE_FILE)


def rejection_counts(weight: Column | None = None) -> dict[str, Column]:
    """Return aggregate expressions that count rejected files and records. Pass `weight` for pre-aggregated rows."""
    weight = F.lit(1) if weight is None else weight
    return {
        "rejected_files": F.coalesce(
            F.sum(F.when(is_unreadable_file(), weight)), F.lit(0)
        ),
        "rejected_records": F.coalesce(
            F.sum(F.when(~is_unreadable_file(), weight)), F.lit(0)
        ),
    }


def open_decompressed(name: str, content: bytes) -> BinaryIO:
    """Open `content` as a stream, decompressing on read if `name` ends in .gz, .bz2 or .xz."""
    codec = CODECS.get("." + name.rpartition(".")[2])
    return codec.open(io.BytesIO(content)) if codec else io.BytesIO(content)


def recompress_files(
    files_df: DataFrame, suffix: str = "", keep: Sequence[str] = ()
) -> DataFrame:
    """Recompress files as .gz, .bz2 or .xz, or decompress if `suffix` is empty, updating the `object_key` extension."""
    if suffix and suffix not in CODECS:
        raise ValueError(f"suffix must be one of {list(CODECS)}, not {suffix}")

    def recompress(name: str, content: bytes) -> Iterator[tuple]:
        buffer = io.BytesIO()
        with (
            CODECS[suffix].open(buffer, "wb") if suffix else nullcontext(buffer)
        ) as target:
            shutil.copyfileobj(open_decompressed(name, content), target)
        yield re.sub(r"\.(gz|bz2|xz)$", "", name) + suffix, buffer.getvalue()

    return decode_files(files_df, recompress, "object_key string, content binary", keep)


def read_text_lines(files_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Read each non-empty `line` of optionally compressed UTF-8 files. Empty lines still count toward `line_no`."""

    def split_lines(name: str, content: bytes) -> Iterator[tuple]:
        for line_no, line in enumerate(
            io.TextIOWrapper(
                open_decompressed(name, content), "utf-8-sig", newline="\n"
            ),
            1,
        ):
            if line := line.removesuffix("\r\n").removesuffix("\n"):
                yield line_no, line

    return decode_files(files_df, split_lines, "line_no int, line string", keep)


def read_csv_records(
    files_df: DataFrame,
    schema: Schema,
    keep: Sequence[str] = (),
    by_name: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Read records from optionally compressed UTF-8 CSV files with a header row.

    Fields are matched to `schema` by position. With `by_name`, they are matched using each file's header, and
    missing columns are null. Blank lines are skipped; empty and unparsable fields are null. `numbered` adds
    `record_no`, the record's position in its file.
    """
    schema = to_struct_type(schema)
    column_names = schema.names

    def parse_csv(name: str, content: bytes) -> Iterator[tuple]:
        csv.field_size_limit(sys.maxsize)
        stream = io.TextIOWrapper(
            open_decompressed(name, content), "utf-8-sig", newline=""
        )
        records = filter(None, csv.reader(stream))
        header = next(records, [])
        indices = [
            header.index(column) if column in header else None
            for column in column_names
        ]
        for record_no, record in enumerate(records, 1):
            if len(record) != len(header if by_name else column_names):
                yield record_no, None
            else:
                yield record_no, (
                    [None if index is None else record[index] for index in indices]
                    if by_name
                    else record
                )

    decoded_df = decode_files(
        files_df, parse_csv, "record_no long, fields array<string>", keep
    )
    problem = F.coalesce("problem", F.when(F.col("fields").isNull(), WRONG_FIELD_COUNT))
    return decoded_df.select(
        *keep, *["record_no"] * numbered, *cast_fields(schema), problem.alias("problem")
    )


def read_csv_folder(
    spark: SparkSession, path: str, schema: Schema, multi_line: bool = False
) -> DataFrame:
    """Read CSV records from all files under a folder, like `read_csv_records`.

    Uncompressed .csv files use Spark's native reader, which replaces invalid UTF-8 bytes and splits large files across
    tasks, unless `multi_line` allows line breaks in quoted fields. Compressed files, which are not splittable, and
    files that Spark treats as hidden are decoded from their raw bytes.
    """
    schema = to_struct_type(schema)
    string_schema = ", ".join(
        f"`{name}` string" for name in [*schema.names, "_corrupt_record"]
    )
    # Column pruning would prevent the parser from detecting a wrong field count.
    options = {
        "recursiveFileLookup": "true",
        "pathGlobFilter": "*.csv",
        "columnPruning": "false",
    }
    raw_df = (
        create_reader(spark, "csv", multiLine=str(multi_line), **options)
        .schema(string_schema)
        .load(path)
    )
    problem = F.when(F.element_at("fields", -1).isNotNull(), WRONG_FIELD_COUNT).alias(
        "problem"
    )
    native_df = raw_df.select(
        evaluate_once(F.array(*raw_df.columns)).alias("fields")
    ).select(*cast_fields(schema), problem)

    relative_path = F.substr("object_key", F.lit(len(Folder(spark, path).uri) + 1))
    is_hidden = relative_path.rlike(r"/\.|/_[^/=]*(/|\z)")
    is_checksum = relative_path.rlike(r"/\.[^/]*\.crc\z")
    other_files_df = read_objects(spark, path).where(
        (is_hidden | ~relative_path.endswith(".csv")) & ~is_checksum
    )
    return native_df.union(read_csv_records(other_files_df, schema))


def read_xml_records(
    files_df: DataFrame,
    row_tag: str,
    schema: Schema,
    paths: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read the `row_tag` elements directly under the root of well-formed XML files, numbered per file in `record_no`.

    Each column holds the trimmed text of the child with the same name. `paths` overrides this: "a/b" or "@attribute".
    """
    schema = to_struct_type(schema)
    field_paths = [(paths or {}).get(name, name) for name in schema.names]

    def extract_text(element: ElementTree.Element, field_path: str) -> str:
        if field_path.startswith("@"):
            return element.get(field_path[1:], "").strip()
        child = element.find(field_path)
        return "" if child is None else "".join(child.itertext()).strip()

    def parse_xml(name: str, content: bytes) -> Iterator[tuple]:
        for record_no, element in enumerate(
            _iter_child_elements(open_decompressed(name, content), row_tag), 1
        ):
            yield record_no, [
                extract_text(element, field_path) for field_path in field_paths
            ]

    decoded_df = decode_files(
        files_df, parse_xml, "record_no int, fields array<string>", keep
    )
    return decoded_df.select(*keep, "record_no", *cast_fields(schema), "problem")


def read_json_documents(
    files_df: DataFrame, schema: Schema, keep: Sequence[str] = ()
) -> DataFrame:
    """Read JSON objects, one per line from .jsonl files and from a top-level array in all other files.

    An invalid line rejects only that record; an invalid array rejects the entire file. Files are split into documents
    before Spark parses them, so parsing is not limited by file size.
    """

    def split_documents(name: str, content: bytes) -> Iterator[tuple]:
        if name.endswith(".jsonl"):
            yield from (
                (line,)
                for line in io.BytesIO(content)
                if line.removeprefix(codecs.BOM_UTF8).strip()
            )
        else:
            with as_damage(RecursionError):
                yield from (
                    (element.encode(),)
                    for element in iter_array_elements(content.decode("utf-8-sig"))
                )

    raw_df = decode_files(files_df, split_documents, "_document binary", keep)
    parsed_df = raw_df.withColumn(
        "_document", evaluate_once(parse_json(utf8_text("_document")))
    )
    problem = F.coalesce("problem", F.when(~is_object("_document"), INVALID_DOCUMENT))
    columns = (
        conform_to_schema("_document", field.dataType, f'$["{field.name}"]').alias(
            field.name
        )
        for field in to_struct_type(schema)
    )
    return parsed_df.select(*keep, *columns, problem.alias("problem"))


def cast_fields(schema: StructType) -> list[Column]:
    """Cast the elements of the `fields` string array to the columns of `schema`, by position."""
    return [
        parse_as(F.get("fields", index), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]


def _size(values: Iterable) -> int:
    size = 0
    for value in values:
        if isinstance(value, list):
            size += sum(map(len, filter(None, value)))
        elif isinstance(value, (str, bytes)):
            size += len(value)
    return size


def _compress_batch(batch: pa.RecordBatch) -> pa.Buffer:
    buffer = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(buffer, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return buffer.getvalue()


def _iter_child_elements(document: BinaryIO, tag: str) -> Iterator[ElementTree.Element]:
    """Yield the root's children that match `tag`, releasing each one before reading the next."""
    ancestors = []
    with as_damage(LookupError, ValueError):
        for event, element in ElementTree.iterparse(document, ("start", "end")):
            if event == "start":
                ancestors.append(element)
                continue
            ancestors.pop()
            if len(ancestors) == 1:
                ancestors[0].clear()
                if element.tag == tag:
                    yield element
