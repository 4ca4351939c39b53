"""Extract zip and tar archives into rows, and pack rows of files into size-limited archives."""

from __future__ import annotations

import io
import tarfile
import zipfile
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyloom.functions.columns import ColumnOrName
from polyloom.functions.numeric import sum_or_zero
from polyloom.functions.text import is_selected
from polyloom.plans.workspace import materialize
from polyloom.sources.blobs import as_damage, decode_files, open_decompressed
from polyloom.sources.filesystem import Folder, save_from_task

# Supported file extensions and their archive formats.
FORMAT_BY_EXTENSION = {
    ".zip": "zip",
    ".tar": "tar",
    ".tar.gz": "tar.gz",
    ".tgz": "tar.gz",
    ".tar.bz2": "tar.bz2",
    ".tbz2": "tar.bz2",
    ".tar.xz": "tar.xz",
    ".txz": "tar.xz",
}

_ENTRY_SCHEMA = (
    "entry_no int, member_name string, kind string, size_bytes bigint, content binary"
)
_ENTRY_OVERHEAD_BYTES = 512


def archive_format(name: ColumnOrName) -> Column:
    """Infer the archive format from a file extension, ignoring case. Return null for non-archives."""
    return F.coalesce(
        *(
            F.when(F.lower(name).endswith(ext), fmt)
            for ext, fmt in FORMAT_BY_EXTENSION.items()
        )
    )


def list_archives(
    files_df: DataFrame, keep: Sequence[str], file_format: str | None = None
) -> DataFrame:
    """List the entries of each archive, with `kind` set to file, folder or other. Zip members are not extracted.

    An empty archive produces one row with null entry columns, and an unreadable one produces a row with `problem`
    set. `file_format` overrides the format inferred from the file extension.
    """

    def list_entries(name: str, content: bytes) -> Iterator[tuple]:
        return _entries(
            f".{file_format}" if file_format else name, content, unpack=False
        )

    archives_df = (
        files_df
        if file_format
        else files_df.filter(archive_format("object_key").isNotNull())
    )
    return decode_files(
        archives_df, list_entries, _ENTRY_SCHEMA, keep, keep_empty=True
    ).drop("content")


def extract_archives(
    files_df: DataFrame,
    keep: Sequence[str],
    include: str | None = None,
    exclude: str | None = None,
) -> DataFrame:
    """Extract each archive's regular files as `member_name`, `size_bytes` and `content`, filtered by glob.

    Members are extracted to rows, never to disk, so a name such as ../x cannot cause path traversal. An archive that
    cannot be read completely produces only a row with `problem` set.
    """
    archives_df = files_df.filter(archive_format("object_key").isNotNull())
    entries_df = decode_files(archives_df, _entries, _ENTRY_SCHEMA, keep)
    is_matching_file = (F.col("kind") == "file") & is_selected(
        "member_name", include, exclude
    )
    return entries_df.filter(is_matching_file | F.col("problem").isNotNull()).drop(
        "entry_no", "kind"
    )


def describe_archives(files_df: DataFrame, key: str) -> DataFrame:
    """Return the format, status, entry counts, sizes and percent space saved for each file with non-null content."""
    annotated_df = files_df.filter(F.col("content").isNotNull()).withColumns(
        {
            "archive_format": archive_format("object_key"),
            "archive_size": F.length("content").cast("long"),
        }
    )
    group_cols = [key, "archive_format", "archive_size"]
    is_readable = F.count("problem") == 0
    is_folder = F.col("kind") == "folder"
    total_size = sum_or_zero(F.when(~is_folder, F.col("size_bytes")))
    saving_percent = F.coalesce(
        (1 - F.try_divide("archive_size", total_size)) * 100, F.lit(0.0)
    )
    summary_df = (
        list_archives(annotated_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.when(is_readable, "ok").otherwise("unreadable").alias("status"),
            F.when(is_readable, F.count_if(~is_folder)).alias("files_count"),
            F.when(is_readable, F.count_if(is_folder)).alias("dirs_count"),
            F.when(is_readable, total_size).alias("total_size"),
            F.when(is_readable, saving_percent).alias("saving_percent"),
        )
    )
    unknown_df = annotated_df.filter(F.col("archive_format").isNull()).select(
        *group_cols
    )
    return summary_df.unionByName(
        unknown_df.withColumn("status", F.lit("unknown_format")),
        allowMissingColumns=True,
    ).select(
        key,
        "archive_format",
        "status",
        "archive_size",
        "files_count",
        "dirs_count",
        "total_size",
        "saving_percent",
    )


def write_archives(
    files_df: DataFrame,
    path: str,
    file_format: str = "zip",
    level: int = 6,
    archive_bytes: int = 128 << 20,
) -> DataFrame:
    """Pack `member_name` and `content` rows into archives in a new folder and return one row per `archive_name`.

    Tasks write in parallel and roll over to a new archive after about `archive_bytes` of content. Members are
    partitioned and sorted by name, so a retried task rewrites the same archives.
    """
    if file_format not in FORMAT_BY_EXTENSION.values():
        raise ValueError(f"unknown archive format {file_format}")
    folder_uri = Folder(files_df.sparkSession, path).create_empty()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            (name.as_py(), data.as_py())
            for batch in batches
            for name, data in zip(*batch, strict=True)
        )
        for archive_no, member_batch in enumerate(
            _batch_members_by_size(members, archive_bytes)
        ):
            name = f"part-{TaskContext.get().partitionId():05d}-{archive_no:03d}.{file_format}"
            save_from_task(
                folder_uri, name, _build_archive(member_batch, file_format, level)
            )
            yield pa.record_batch(
                {"archive_name": [name], "member_count": [len(member_batch)]}
            )

    sorted_df = (
        files_df.select("member_name", "content")
        .repartition("member_name")
        .sortWithinPartitions("member_name")
    )
    return materialize(
        sorted_df.mapInArrow(
            write_partition, "archive_name string, member_count bigint"
        )
    )


def _entries(name: str, content: bytes, unpack: bool = True) -> Iterator[tuple]:
    file_format = next(
        fmt for ext, fmt in FORMAT_BY_EXTENSION.items() if name.lower().endswith(ext)
    )
    if file_format == "zip":
        with as_damage(RuntimeError, ValueError), zipfile.ZipFile(
            io.BytesIO(content)
        ) as archive:
            for entry_no, entry in enumerate(archive.infolist(), 1):
                kind = "folder" if entry.is_dir() else "file"
                yield entry_no, entry.filename, kind, entry.file_size, (
                    archive.read(entry) if unpack else None
                )
        return
    stream = open_decompressed(file_format, content)
    with as_damage(ValueError), tarfile.open(
        fileobj=stream, mode="r:", encoding="utf-8", errors="replace"
    ) as archive:
        for entry_no, entry in enumerate(archive, 1):
            kind = "folder" if entry.isdir() else "file" if entry.isfile() else "other"
            data = (
                archive.extractfile(entry).read() if unpack and entry.isfile() else None
            )
            yield entry_no, entry.name, kind, entry.size, data
        # tarfile stops silently at a corrupt header. A valid archive has only padding after its last entry.
        stream.seek(archive.offset)
        if stream.read(tarfile.BLOCKSIZE).strip(b"\0"):
            raise tarfile.ReadError("broken header before the end of the archive")
        # Seek to the end so that the decompressor verifies the trailing checksum.
        stream.seek(0, io.SEEK_END)


def _batch_members_by_size(
    members: Iterable[tuple[str, bytes]], limit: int
) -> Iterator[list[tuple[str, bytes]]]:
    batch, batch_bytes = [], 0
    for name, content in members:
        batch.append((name, content))
        batch_bytes += len(content) + _ENTRY_OVERHEAD_BYTES
        if batch_bytes >= limit:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _build_archive(
    members: list[tuple[str, bytes]], file_format: str, level: int
) -> bytes:
    buffer = io.BytesIO()
    if file_format == "zip":
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=level
        ) as archive:
            for name, content in members:
                archive.writestr(name, content)
        return buffer.getvalue()
    codec = file_format.partition(".")[2]
    compression_options = {"": {}, "xz": {"preset": level}}.get(
        codec, {"compresslevel": level}
    )
    with tarfile.open(
        fileobj=buffer, mode=f"w:{codec}", **compression_options
    ) as archive:
        for name, content in members:
            entry = tarfile.TarInfo(name)
            entry.size = len(content)
            archive.addfile(entry, io.BytesIO(content))
    return buffer.getvalue()
