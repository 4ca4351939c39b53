"""Time-series tables partitioned into time chunks, with retention, recompression and refreshable aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.temporal import (
    Duration,
    TimestampLike,
    duration,
    floor_timestamp,
    in_period,
    moment,
    time_bucket,
    utc_date,
)
from polyloom.operators.timeseries import bucket_aggregate
from polyloom.sources.records import Schema, create_empty_df
from polyloom.sources.table import BatchId, Table
from polyloom.sources.versions import parse_partition_values

CHUNK_COLUMN = "chunk_date"
SHARD_COLUMN = "shard"
_COLD_STORAGE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "9",
}


class ChunkedTable:
    """A table partitioned by whole UTC days of `ts` and optionally by a hash of `shard_by`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ts: str,
        chunk_interval: Duration = "1 day",
        shard_by: str | None = None,
        shards: int = 4,
        sort_by: Sequence[str] = (),
    ):
        self.ts = ts
        self.width = duration(chunk_interval)
        if self.width % timedelta(days=1) or not self.width:
            raise ValueError(
                f"a chunk must be a whole number of days, not {chunk_interval}"
            )
        self._placement = {CHUNK_COLUMN: utc_date(time_bucket(ts, self.width))}
        if shard_by:
            self._placement[SHARD_COLUMN] = F.pmod(F.hash(shard_by), F.lit(shards))
        self.table = Table(
            spark, path, partition_by=list(self._placement), sort_by=[*sort_by, ts]
        )

    def create(self, schema: Schema) -> ChunkedTable:
        """Create an empty table if it does not exist."""
        self.table.create(
            self._placed(create_empty_df(self.table.spark, schema)).schema
        )
        return self

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> int:
        """Append rows to their chunks and return the row count. Timestamps must not be null."""
        return self.table.append(self._placed(df), batch_id)

    def read(
        self, start: TimestampLike | None = None, end: TimestampLike | None = None
    ) -> DataFrame:
        """Read the rows in [start, end). Chunks outside the range are pruned before file listing."""
        df = self.table.read(self._overlapping(start, end))
        return df.filter(in_period(self.ts, start, end)).drop(*self._placement)

    def replace_range(
        self,
        df: DataFrame,
        start: TimestampLike | None = None,
        end: TimestampLike | None = None,
    ) -> None:
        """Replace all rows in [start, end) with `df`. Only chunks that overlap the range are rewritten."""
        stale_chunks = self._overlapping(start, end)
        if stale_chunks:
            retained = self.table.read(stale_chunks).filter(
                ~in_period(self.ts, start, end)
            )
            df = df.unionByName(retained.drop(*self._placement))
        self.table.replace_partitions(self._placed(df), stale_chunks)

    def drop_expired(self, drop_after: Duration, as_of: TimestampLike) -> list[str]:
        """Drop and return the chunks that ended at least `drop_after` ago. A chunk spanning the cutoff is kept in full."""
        expired = self._ended_by(moment(as_of) - duration(drop_after))
        self.table.drop_partitions(expired)
        return expired

    def compress_cold(
        self, compress_after: Duration, as_of: TimestampLike
    ) -> list[str]:
        """Apply stronger compression to chunks that ended at least `compress_after` ago, unless they already use it."""
        compressed = self.table.partitions(**_COLD_STORAGE_OPTIONS)
        cold_chunks = [
            chunk
            for chunk in self._ended_by(moment(as_of) - duration(compress_after))
            if chunk not in compressed
        ]
        self.table.compact(cold_chunks, **_COLD_STORAGE_OPTIONS)
        return cold_chunks

    def decompress(
        self, start: TimestampLike | None = None, end: TimestampLike | None = None
    ) -> None:
        """Rewrite the cold chunks that overlap [start, end) with the faster default compression."""
        self.table.compact(
            set(self.table.partitions(**_COLD_STORAGE_OPTIONS))
            & set(self._overlapping(start, end))
        )

    def statistics(self, **measures: Column) -> DataFrame:
        """Return row, file and byte counts, time range, `is_compressed` and any extra `measures` per chunk."""
        cold_dates = sorted(
            {
                self._start_of(chunk).date()
                for chunk in self.table.partitions(**_COLD_STORAGE_OPTIONS)
            }
        )
        stats = self.table.statistics(
            first_ts=F.min(self.ts), last_ts=F.max(self.ts), **measures
        )
        return stats.withColumn("is_compressed", F.col(CHUNK_COLUMN).isin(cold_dates))

    def _placed(self, df: DataFrame) -> DataFrame:
        chunk_date = F.coalesce(
            self._placement[CHUNK_COLUMN], F.raise_error(f"{self.ts} must not be null")
        )
        return df.withColumns(self._placement | {CHUNK_COLUMN: chunk_date})

    def _overlapping(
        self, start: TimestampLike | None, end: TimestampLike | None
    ) -> list[str]:
        before_start = set() if start is None else set(self._ended_by(moment(start)))
        remaining = [
            chunk for chunk in self.table.partitions() if chunk not in before_start
        ]
        return [
            chunk
            for chunk in remaining
            if end is None or self._start_of(chunk) < moment(end)
        ]

    def _ended_by(self, cutoff: datetime) -> list[str]:
        return [
            chunk
            for chunk in self.table.partitions()
            if self._start_of(chunk) + self.width <= cutoff
        ]

    @staticmethod
    def _start_of(partition: str) -> datetime:
        return moment(parse_partition_values(partition)[CHUNK_COLUMN])


@dataclass(frozen=True)
class ContinuousAggregate:
    """A materialized `bucket_aggregate`. `view` is a chunked table whose time column is `bucket`."""

    view: ChunkedTable
    ts: str
    width: Duration
    keys: Sequence[str]
    aggregates: Mapping[str, Column]

    def refresh(
        self,
        source: DataFrame,
        start: TimestampLike | None = None,
        end: TimestampLike | None = None,
    ) -> None:
        """Recompute the buckets fully contained in [start, end). Run a full refresh if either bound is missing."""
        if start is None or end is None:
            start = end = None
        else:
            start = floor_timestamp(
                moment(start) + duration(self.width) - timedelta.resolution, self.width
            )
            end = floor_timestamp(end, self.width)
        df = source.filter(in_period(self.ts, start, end))
        self.view.replace_range(
            bucket_aggregate(df, self.ts, self.width, self.keys, **self.aggregates),
            start,
            end,
        )

    def apply_policy(
        self,
        source: DataFrame,
        as_of: TimestampLike,
        start_offset: Duration,
        end_offset: Duration,
    ) -> None:
        """Refresh [as_of - start_offset, as_of - end_offset). Late data older than `start_offset` is not picked up."""
        self.refresh(
            source,
            moment(as_of) - duration(start_offset),
            moment(as_of) - duration(end_offset),
        )
