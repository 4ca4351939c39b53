"""Deduplication, windowed and running aggregates, and alerts on streams."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from polyloom.functions.columns import (
    ColumnOrName,
    as_column,
    null_as_false,
    alias_columns,
)
from polyloom.operators.rollups import MergedTable
from polyloom.plans.skew import latest_per_key
from polyloom.sources.table import BatchId, Table


def deduplicate(
    stream: DataFrame,
    keys: Sequence[str],
    ts: str | None = None,
    watermark_delay: str | None = None,
) -> DataFrame:
    """Deduplicate a stream by `keys`.

    Without a `watermark_delay`, rows are deduplicated however late they arrive, and the state store keeps every key.
    With one, such as "7 days", rows whose `ts` is behind the watermark are dropped, which bounds the state of this
    operator and of downstream windows.
    """
    prefiltered_stream = stream.filter(
        F.arrow_udf(_is_first_occurrence, "boolean").asNondeterministic()(
            F.struct(*keys)
        )
    )
    if watermark_delay is None:
        return prefiltered_stream.dropDuplicates(list(keys))
    return prefiltered_stream.withWatermark(
        ts, watermark_delay
    ).dropDuplicatesWithinWatermark(list(keys))


def aggregate_by_window(
    stream: DataFrame,
    ts: str,
    window_duration: str,
    step: str | None = None,
    keys: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Aggregate by key and window [`window_start`, `window_end`). Windows are tumbling, or sliding if `step` is set."""
    aggregated_df = stream.groupBy(F.window(ts, window_duration, step), *keys).agg(
        *alias_columns(**aggregates)
    )
    return aggregated_df.select(
        *alias_columns(
            window_start=F.col("window.start"), window_end=F.col("window.end")
        ),
        *keys,
        *aggregates,
    )


def exceeds_threshold(
    value: ColumnOrName, category: ColumnOrName, thresholds: Mapping[str, float]
) -> Column:
    """Return true where `value` exceeds the threshold for its category. Categories without one never alert."""
    threshold_map = F.create_map(
        *(
            F.lit(item)
            for name, threshold in thresholds.items()
            for item in (name, float(threshold))
        )
    )
    return (
        null_as_false(as_column(value) > threshold_map[as_column(category)])
        if thresholds
        else F.lit(False)
    )


class LiveTable:
    """Stores the latest row per key of a streaming aggregate in update mode. Readable while the stream runs."""

    def __init__(self, table: Table, schema: StructType, keys: Sequence[str]):
        table.create(StructType(list(schema)).add("batch_no", "long"))
        self._rows = MergedTable(
            table, lambda df: latest_per_key(df, keys, ["batch_no"])
        )

    def update(self, updates_df: DataFrame, batch_id: BatchId) -> None:
        """Upsert the rows changed by a micro-batch."""
        self._rows.add(
            updates_df.withColumn("batch_no", F.lit(batch_id.number).cast("long")),
            batch_id,
        )

    def settle(self) -> LiveTable:
        """Compact the table by removing superseded rows, so that a plain scan returns only the latest ones."""
        self._rows.settle()
        return self

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._rows.read().drop("batch_no")


def _is_first_occurrence(keys: pa.Array) -> pa.Array:
    """Flag the first occurrence of each key in an Arrow batch.

    Streaming deduplication has no map-side step, so every duplicate of a hot key would otherwise be shuffled to one task.
    """
    key_table = pa.Table.from_struct_array(keys)
    indexed_table = key_table.append_column("_row", pa.array(np.arange(len(keys))))
    first_rows = indexed_table.group_by(
        key_table.column_names, use_threads=False
    ).aggregate([("_row", "min")])
    return pa.array(
        np.bincount(first_rows["_row_min"].to_numpy(), minlength=len(keys)) > 0
    )
