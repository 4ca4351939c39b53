"""Readers for the tables in a corpus directory, and the train/test split of its labels."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.columns import null_as_false
from polyloom.plans.skew import repartition_small_scan
from polyloom.session import configure
from polyloom.sources.filesystem import Folder, join_path
from polyloom.streaming.runner import Pacing, read_stream

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
FOLDS = 5


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the file or directory `<table>.parquet`. Documents in too few files are repartitioned across all cores."""
    df = (
        configure(spark)
        .read.schema(SCHEMAS[table])
        .parquet(join_path(data_dir, f"{table}.parquet"))
    )
    return repartition_small_scan(df) if table == "documents" else df


def read_document_stream(
    spark: SparkSession, data_dir: str, n_batches: int
) -> tuple[DataFrame, int]:
    """Return a stream that reads the existing documents in about `n_batches` micro-batches, and their bytes on disk."""
    path = join_path(data_dir, "documents.parquet")
    schema = SCHEMAS["documents"]
    n_files = len(configure(spark).read.schema(schema).parquet(path).inputFiles())
    return read_stream(
        spark, path, schema, Pacing(math.ceil(n_files / n_batches))
    ), Folder(spark, path).size("")


def held_out() -> Column:
    """Return whether a row is in the held-out fold, whose labels are never used for training. False for a null id."""
    return null_as_false(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    )


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load `doc_id` and `label_col` (as `label`), excluding nulls and the held-out fold."""
    return (
        load(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", F.col(label_col).alias("label"))
        .dropna()
    )
