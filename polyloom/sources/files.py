"""Read and write folders of CSV, JSON, XML and Parquet files, with options that round-trip values losslessly."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql import functions as F

from polyloom.functions.numeric import sum_or_zero
from polyloom.functions.temporal import TIMESTAMP_OPTIONS
from polyloom.functions.text import matches_glob
from polyloom.plans.workspace import materialize, materialize_with_metrics
from polyloom.session import parallelism
from polyloom.sources.filesystem import (
    Folder,
    list_from_task,
    load_from_task,
    save_from_task,
)
from polyloom.sources.records import Schema, from_records

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "csv": _CSV_DIALECT | TIMESTAMP_OPTIONS,
    "json": TIMESTAMP_OPTIONS,
    "xml": {"rowTag": "row"} | TIMESTAMP_OPTIONS,
}
_READ_OPTIONS = {
    # Read missing fields as null and quoted empty fields as "". Spark conflates them without a null sentinel.
    "csv": _CSV_DIALECT | {"timeZone": "UTC", "nullValue": "\0null\0"},
    "json": {"timeZone": "UTC"},
    "xml": {"timeZone": "UTC", "rowTag": "row"},
}
_FORMAT_BY_EXTENSION = {
    "csv": "csv",
    "json": "json",
    "jsonl": "json",
    "xml": "xml",
    "parquet": "parquet",
    "orc": "orc",
}
_OBJECT_BYTES_PER_TASK = 64 << 20
_ENTRY_SCHEMA = "object_key string, last_modified timestamp, size_bytes bigint"


def infer_format(path: str) -> str:
    """Infer the file format from a path's extension, ignoring a .gz or .bz2 suffix."""
    extension = re.search(r"\.(\w+?)(?:\.gz|\.bz2)?/?$", path.lower())
    if extension is None or extension[1] not in _FORMAT_BY_EXTENSION:
        raise ValueError(f"cannot tell the format of {path}; name it with file_format")
    return _FORMAT_BY_EXTENSION[extension[1]]


def create_reader(
    spark: SparkSession, file_format: str, **options: str
) -> DataFrameReader:
    """Create a reader for a format. CSV with quoted line breaks needs multiLine="true", which disables splitting."""
    return spark.read.format(file_format).options(
        **_READ_OPTIONS.get(file_format, {}) | options
    )


def writer(rows: DataFrame, file_format: str, **options: str) -> DataFrameWriter:
    """Create a writer for a format. The write fails if the output path already exists."""
    return rows.write.format(file_format).options(
        **_WRITE_OPTIONS.get(file_format, {}) | options
    )


def read_files(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    file_format: str | None = None,
    **options: str,
) -> DataFrame:
    """Read a file, folder or glob. Without a schema, text formats need an extra pass for schema inference."""
    reader = create_reader(spark, file_format or infer_format(path), **options)
    return (
        reader.option("inferSchema", "true")
        if schema is None
        else reader.schema(schema)
    ).load(path)


def write_files(
    rows: DataFrame,
    path: str,
    file_format: str | None = None,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    gather: bool = True,
    **options: str,
) -> int:
    """Write rows to a new folder and return the row count. Use an `Export` for output that later runs replace.

    Each file is sorted by `sort_by`. Rows are rebalanced to avoid small files while still splitting large partitions
    across several files. Disable `gather` to skip this shuffle if the input is already clustered by partition. As usual
    in Spark, an empty string in a partition column is read back as null.
    """
    observation = Observation()
    if partition_by and gather:
        rows = rows.hint("rebalance", *partition_by)
    rows = rows.observe(observation, F.count("*").alias("rows"))
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    writer(rows, file_format or infer_format(path), **options).partitionBy(
        *partition_by
    ).save(path)
    return observation.get["rows"]


def read_objects(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Recursively read files whose name matches `glob` as `object_key`, `last_modified`, `size_bytes` and `content`.

    Unlike Spark's readers, this includes empty files and names that start with "_" or ".". Folders are listed
    breadth-first, with each level distributed across tasks. Files are only opened if `content` is in the final projection.
    """

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch["object_key"].to_pylist():
                yield from list_from_task(folder)

    def load(keys: pa.Array) -> pa.Array:
        return pa.array(map(load_from_task, keys.to_pylist()), pa.binary())

    is_folder = F.col("size_bytes").isNull()
    name_matches = matches_glob(F.substring_index("object_key", "/", -1), glob)
    folders_df = from_records(spark, [(Folder(spark, path).uri,)], "object_key string")
    num_folders = 1
    file_dfs, total_bytes = [], 0
    while num_folders:
        entries_df = folders_df.repartition(
            min(num_folders, parallelism(spark))
        ).mapInArrow(list_children, _ENTRY_SCHEMA)
        metric_exprs = {
            "folders": F.count_if(is_folder),
            "size": sum_or_zero("size_bytes"),
        }
        entries_df, metrics = materialize_with_metrics(
            entries_df.filter(is_folder | name_matches), **metric_exprs
        )
        folders_df = entries_df.filter(is_folder)
        num_folders = metrics["folders"]
        file_dfs.append(entries_df.filter(~is_folder))
        total_bytes += metrics["size"]
    files_df = reduce(DataFrame.union, file_dfs)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _OBJECT_BYTES_PER_TASK
    )
    # Make the column non-nullable so that a downstream null check does not load the content a second time.
    content = F.coalesce(F.arrow_udf(load, "binary")("object_key"), F.lit(b""))
    return files_df.repartition(num_partitions).withColumn("content", content)


def write_objects(files_df: DataFrame, path: str) -> DataFrame:
    """Write each row's `content` to its `object_key` under a new folder and return the listing. Keys must be unique.

    Keys that are not plain relative paths, such as those with "..", are skipped and listed with a null `size_bytes`.
    """
    folder_uri = Folder(files_df.sparkSession, path).create_empty()

    def write_object(key: str, content: bytes) -> int | None:
        if {"", ".", ".."} & set(key.split("/")):
            return None
        save_from_task(folder_uri, key, content)
        return len(content)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, contents in batches:
            sizes = [
                write_object(key.as_py(), content.as_py())
                for key, content in zip(keys, contents, strict=True)
            ]
            yield pa.record_batch(
                {"object_key": keys, "size_bytes": pa.array(sizes, pa.int64())}
            )

    non_null_df = files_df.select("object_key", "content").dropna()
    return materialize(
        non_null_df.mapInArrow(write_partition, "object_key string, size_bytes bigint")
    )
