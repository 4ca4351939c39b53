"""Helpers for applying batch functions to corpus texts and joining the results back to their rows."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.columns import evaluate_once
from polyloom.llm.arrays import run_bounds
from polyloom.plans.workspace import materialize_with_metrics
from polyloom.session import parallelism

# Bytes of text a task processes at once. This limits array sizes unless a single text is larger.
BATCH_BYTES = 1 << 20

# Target bytes of text per partition for shuffles that adaptive query execution cannot resize.
TASK_BYTES = 64 << 20

# Broadcast threshold for lookup tables, as a count of numeric values.
BROADCAST_NUMBERS = 2_000_000

_ROW_BYTES = 256


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def estimate_num_partitions(spark: SparkSession, text_bytes: int | None) -> int:
    """Estimate the shuffle partition count for `text_bytes` of text, with the session's parallelism as the minimum."""
    return max(parallelism(spark), (text_bytes or 0) // TASK_BYTES)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split rows into consecutive slices of about `BATCH_BYTES` of text each."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    bounds = run_bounds(cumulative_bytes // BATCH_BYTES).tolist()
    return map(slice, bounds[:-1], bounds[1:])


def map_text_batches(
    func: Callable[..., pa.Array], return_type: str, *extra_columns: Column
) -> Column:
    """Apply `func` as an Arrow UDF to the sanitized text and `extra_columns`, in size-limited slices."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in text_slices(columns[0])
            ]
        )

    return F.arrow_udf(apply_in_slices, return_type)(sanitized_text(), *extra_columns)


def with_struct_fields(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Evaluate a struct once per row and expand its fields into columns, overwriting any with the same names."""
    temp_name = temp_column_name(rows)
    with_struct = rows.withColumn(temp_name, evaluate_once(struct_column))
    return with_struct.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def temp_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    return "_" * (1 + max(map(len, rows.columns)))


def materialize_lookup(rows: DataFrame, values_per_row: Column | int) -> DataFrame:
    """Materialize a lookup table and broadcast it if small enough, to avoid shuffling the texts it is joined to."""
    lookup, metrics = materialize_with_metrics(
        rows, numbers=F.sum(F.lit(values_per_row))
    )
    return (
        F.broadcast(lookup)
        if (metrics["numbers"] or 0) <= BROADCAST_NUMBERS
        else lookup
    )


class IdSet:
    """A bitmap of `doc_id` values for filtering documents. A null id is never a member.

    It stores one bitmask per 64 consecutive ids, so any subset of 64 million consecutive ids fits within the broadcast
    threshold. Documents are shuffled only if the set needs more masks than that.
    """

    def __init__(self, rows: DataFrame):
        doc_id = F.col("doc_id").cast("long")
        self._block = F.shiftright(doc_id, 6)
        self._bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), doc_id.bitwiseAND(63).cast("int")
        )
        self._masks = materialize_lookup(
            rows.groupBy(self._block.alias("block")).agg(
                F.bit_or(self._bit).alias("mask")
            ),
            2,
        )

    def members(self, documents: DataFrame) -> DataFrame:
        """Return the documents whose id is in the set."""
        return self._join(documents, "left_semi")

    def others(self, documents: DataFrame) -> DataFrame:
        """Return the documents whose id is not in the set."""
        return self._join(documents, "left_anti")

    def _join(self, documents: DataFrame, how: str) -> DataFrame:
        block_column, mask_column = (
            temp_column_name(documents) + name for name in self._masks.columns
        )
        is_member = (self._block == F.col(block_column)) & (
            self._bit.bitwiseAND(F.col(mask_column)) != 0
        )
        return documents.join(
            self._masks.toDF(block_column, mask_column), is_member, how
        )
