"""Incremental aggregations that are updated per batch without rescanning previously aggregated input."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyloom.functions.columns import ColumnOrName, as_column
from polyloom.functions.numeric import sum_or_zero
from polyloom.sources.table import BatchId, Table
from polyloom.sources.versions import PartitionFiles

# At this size, the rank error is below 0.14% with 99% confidence and practically never reaches 0.5%.
QUANTILE_SKETCH_SIZE = 2048

_SKETCH_REGISTERS_LOG2 = 13


class Measure(NamedTuple):
    """An aggregate expression over raw rows, paired with the function that merges its partial results."""

    of_rows: Column
    merge: Callable[[str], Column]


def counted(value: ColumnOrName = "*") -> Measure:
    """Return a measure that counts rows or non-null values. To maintain a mean, store a count and a sum."""
    return Measure(F.count(value), F.sum)


def sum_measure(value: ColumnOrName) -> Measure:
    """Return a measure for the sum, which is 0 when there are no values."""
    return Measure(sum_or_zero(value), F.sum)


def least(value: ColumnOrName) -> Measure:
    """Return a measure for the minimum."""
    return Measure(F.min(value), F.min)


def greatest(value: ColumnOrName) -> Measure:
    """Return a measure for the maximum."""
    return Measure(F.max(value), F.max)


def distinct_sketch(value: ColumnOrName) -> Measure:
    """Return a HyperLogLog measure, which merges without double counting. Query it with `hll_sketch_estimate`."""
    return Measure(F.hll_sketch_agg(value, _SKETCH_REGISTERS_LOG2), F.hll_union_agg)


def quantile_sketch(value: ColumnOrName, size: int = QUANTILE_SKETCH_SIZE) -> Measure:
    """Return a KLL sketch measure (Karnin et al., 2016). Query it with `sketch_quantile`.

    The sketch retains at most about 3 * `size` values. Sketches can be merged in any order and any number of times
    with the same error bound as a single sketch of all values.
    """
    sketch_agg = F.kll_sketch_agg_double(as_column(value).cast("double"), size)
    return Measure(sketch_agg, lambda sketches: F.kll_merge_agg_double(sketches, size))


def sketch_quantile(sketch: ColumnOrName, fraction: float) -> Column:
    """Return the approximate quantile at `fraction`, using inclusive rank. The sketch must not be empty."""
    return F.kll_sketch_get_quantile_double(sketch, F.lit(float(fraction)))


@dataclass(frozen=True)
class Summary:
    """A grouped aggregation whose partial results can be merged in any order."""

    keys: Sequence[str]
    measures: Mapping[str, Measure]

    def of(self, df: DataFrame) -> DataFrame:
        """Aggregate raw rows by the grouping keys."""
        return df.groupBy(*self.keys).agg(
            *(measure.of_rows.alias(name) for name, measure in self.measures.items())
        )

    def merge(self, summaries: DataFrame) -> DataFrame:
        """Merge partial aggregates by key, preserving column types."""
        dtypes = dict(summaries.dtypes)
        agg_exprs = (
            measure.merge(name).cast(dtypes[name]).alias(name)
            for name, measure in self.measures.items()
        )
        return summaries.groupBy(*self.keys).agg(*agg_exprs)


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table that reduces batches with `combine`, e.g. to sums, the latest row per key, or sessions.

    Each batch is combined and appended as a new file group. Once a partition has more than `max_pieces` file groups,
    the newest are compacted. An older group is included only if it is no larger than the newer ones together, so a
    large history is not rewritten until the same amount of new data has arrived. Reads always return fully combined
    rows. `combine` must accept its own output and must not move rows between partitions.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]
    max_pieces: int = 8

    def merge(self, df: DataFrame, batch: BatchId) -> None:
        """Merge a batch into the table. Replaying a batch is a no-op."""
        self.add(self.combine(df), batch)

    def add(self, combined: DataFrame, batch: BatchId) -> None:
        """Like `merge`, but for a batch whose rows are already combined."""
        self.table.append(combined, batch)
        to_compact = self.table.partitions(more_pieces_than=self.max_pieces)
        self.table.rewrite(
            [files for part in to_compact for files in self._recent_pieces(part)],
            self.combine,
        )

    def settle(self) -> MergedTable:
        """Fully compact every partition so that reads are plain scans."""
        self.table.compact(combine=self.combine)
        return self

    def read(self) -> DataFrame:
        """Read the table, applying `combine` if any partition has multiple file groups."""
        df = self.table.read()
        return self.combine(df) if self.table.partitions(more_pieces_than=1) else df

    def _recent_pieces(self, partition: str) -> Iterator[PartitionFiles]:
        total_size = 0
        for i, files in enumerate(reversed(self.table.pieces([partition]))):
            size = self.table.size(files)
            if i >= 2 and size > total_size:
                return
            total_size += size
            yield files
