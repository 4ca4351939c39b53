"""Time-ordered event history per key, with a separate expiry time for each event.

Appends never read existing events. Duplicates and expired events are filtered out on read, which needs no shuffle
because all events for a key are in the same bucket. Compaction persists the filtered result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.temporal import TimestampLike, in_period, moment
from polyloom.sources.keyed import KeyedTable, apply_per_key
from polyloom.sources.keyed_sets import KeyedTableSet, KeyedTableSpec
from polyloom.sources.records import Schema
from polyloom.sources.table import BatchId

_COMPACTIONS = "_compacted_as_of"


class KeyedHistory:
    """Event history in the catalog table `<name>_events` under `path`, bucketed by `key` and sorted by `time_col`.

    An event is live from `time_col` (inclusive) to `expires_at` (exclusive). A null `expires_at` means no expiry, and
    an event with a null key or timestamp is never live. Identical rows are deduplicated, including across batches.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: Schema,
        key: str,
        time_col: str,
        buckets: int | None = None,
    ):
        self._time = time_col
        self._tables = KeyedTableSet(
            spark,
            name,
            path,
            buckets,
            events=KeyedTableSpec(schema, key, [key, time_col]),
        )

    @property
    def events(self) -> KeyedTable:
        """The underlying table, including duplicates and expired events not yet removed by compaction."""
        return self._tables["events"]

    def append(self, events: DataFrame, batch_id: BatchId) -> None:
        """Append events in any order. Replaying a batch is safe, even after compaction."""
        self.events.append(events, batch_id)

    def read(self, as_of: TimestampLike) -> DataFrame:
        """Return all events that are live at `as_of`."""
        return self.summarize(lambda events: events, as_of)

    def summarize(
        self, transform: Callable[[DataFrame], DataFrame], as_of: TimestampLike
    ) -> DataFrame:
        """Apply `transform` to the live events. It must process each key independently. Only hot keys are shuffled."""
        as_of_ts = self._readable(as_of)
        return apply_per_key(
            lambda df: transform(self._live(df, as_of_ts)), self.events
        )

    def lookup(
        self,
        key: object,
        as_of: TimestampLike,
        start: TimestampLike | None = None,
        end: TimestampLike | None = None,
    ) -> DataFrame:
        """Return the live events for one key in `[start, end)`, scanning only that key's bucket."""
        return self._live(
            self.events.lookup(key).filter(in_period(self._time, start, end)),
            self._readable(as_of),
        )

    def compact(self, as_of: TimestampLike) -> str:
        """Rewrite the table to a new folder without duplicates or expired events, and return the previous folder.

        Subsequent reads as of an earlier time are rejected because they could miss events.
        """
        as_of_ts = moment(as_of)
        self._tables.folder.create(f"{_COMPACTIONS}/{as_of_ts:%Y%m%dT%H%M%S.%fZ}")
        return self._tables.rewrite(
            events=apply_per_key(
                lambda df: _filter_unexpired(df, as_of_ts), self.events
            )
        )

    def _live(self, df: DataFrame, as_of: TimestampLike) -> DataFrame:
        return _filter_unexpired(df.filter(F.col(self._time) <= as_of), as_of)

    def _readable(self, as_of: TimestampLike) -> TimestampLike:
        as_of_ts = moment(as_of)
        compacted_as_of = max(
            map(moment, self._tables.folder.list(_COMPACTIONS)), default=as_of_ts
        )
        if as_of_ts < compacted_as_of:
            raise ValueError(
                f"cannot read as of {as_of_ts}: what had expired by {compacted_as_of} was compacted away"
            )
        return as_of_ts


def _filter_unexpired(df: DataFrame, as_of: TimestampLike) -> DataFrame:
    return df.filter(
        F.col("expires_at").isNull() | (F.col("expires_at") > as_of)
    ).distinct()
