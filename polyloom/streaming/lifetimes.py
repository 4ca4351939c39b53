"""Track per-key episodes that close on an end event or a timeout, such as carts, leases and device heartbeats.

An event opens an episode for its key or renews the open one. An end event closes it, and is ignored if none is open.
Otherwise the episode expires `lifetime` after its last renewal; an event exactly at the expiry time is too late for it.

1. Events are buffered in a table until the clock has passed them, so they are applied in event-time order.
2. Events that are ready are aggregated into episode fragments, with hot keys split into slices.
3. Only a key's first fragment can continue an earlier episode, and only its last can stay open. Those go to keyed
   state, where an event-time timeout emits expired episodes; the others are already complete episodes.

The state therefore holds one row per open episode and receives at most two rows per key and log segment. History is
never reprocessed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from polyloom.functions.columns import null_as_false, alias_columns
from polyloom.functions.temporal import Duration, to_micros
from polyloom.plans.ordered import KeyedOrder, running_last, running_sum
from polyloom.plans.workspace import materialize
from polyloom.sources.filesystem import join_path
from polyloom.sources.records import from_records
from polyloom.sources.table import BatchId, Table
from polyloom.streaming.ordered import MAX_EVENT_TIME, StatefulSegmentStream, LogSegment
from polyloom.streaming.topics import FileTopic

_FRAGMENT_SCHEMA = (
    "first_at long, first_position long, last_at long, event_count long, ended boolean"
)
_EPISODE_SCHEMA = "first_position long, opened_at timestamp, closed_at timestamp, event_count long, ended boolean"

# Timeout timestamps are in milliseconds. They must be positive, and pandas cannot represent times much later than this.
_MAX_TIMESTAMP_MS = 9 * 10**12


class EpisodeFragment(NamedTuple):
    """A summary of consecutive events in one episode, with times in microseconds. End events are not counted."""

    first_at: int
    first_position: int
    last_at: int
    event_count: int
    ended: bool


class EpisodeTracker:
    """Tracks episodes under `path`. The clock is the maximum event time seen minus `delay`; older events are dropped.

    Once the clock passes its end, an episode is appended to the `closed` topic with its `key`, the `first_position` and
    `opened_at` of its first event, `closed_at`, its `event_count`, and whether an event `ended` it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_type: str,
        lifetime: Duration,
        delay: Duration,
    ):
        self._spark = spark
        self._lifetime = to_micros(lifetime)
        self._delay = to_micros(delay)
        self._fragment_schema = f"key {key_type}, {_FRAGMENT_SCHEMA}"
        self.closed = FileTopic(
            spark, join_path(path, "closed"), f"key {key_type}, {_EPISODE_SCHEMA}"
        )
        self.waiting = Table(spark, join_path(path, "waiting"))
        self.waiting.create(f"key {key_type}, position long, at long, ends boolean")
        state_input_schema = f"{self._fragment_schema}, clock timestamp"
        self.relay = StatefulSegmentStream(
            spark, join_path(path, "open"), state_input_schema, self._announce
        )

    def add(
        self, segment: LogSegment, key: Column, position: str, ts: str, ends: Column
    ) -> None:
        """Process the next log segment. Rows with a null `key` only advance the clock."""
        if self.waiting.has_batch(segment.batch):
            return
        clock = segment.newest - self._delay
        event_time = F.unix_micros(ts)
        on_time_df = segment.rows.where(
            key.isNotNull() & (event_time >= F.col(MAX_EVENT_TIME) - self._delay)
        )
        events = on_time_df.select(
            *alias_columns(
                key=key,
                position=F.col(position).cast("long"),
                at=event_time,
                ends=null_as_false(ends),
            )
        )
        events = events.union(self.waiting.read())

        fragments = materialize(self._fragments(events.where(F.col("at") < clock)))
        needs_state = ~F.col("ended") & (F.col("last_at") + self._lifetime >= clock)
        if segment.newest_before is not None:
            last_expiry = segment.newest_before - self._delay + self._lifetime
            needs_state |= (F.col("number") == 1) & (F.col("first_at") < last_expiry)
        self._announce(
            fragments.where(~needs_state & (F.col("event_count") > 0)), segment.batch
        )

        # An end event with a null key is a no-op, but advances the watermark when there are no other rows.
        heartbeat_df = from_records(
            self._spark,
            [(None, *EpisodeFragment(0, 0, 0, 0, True))],
            self._fragment_schema,
        )
        stateful_fragments = (
            fragments.where(needs_state).drop("number").unionByName(heartbeat_df)
        )
        # The watermark is the clock rounded up, so a timeout may fire up to a millisecond early, but never late.
        state_input_df = stateful_fragments.withColumn(
            "clock", F.timestamp_millis(F.lit(_to_clamped_millis(clock + 999) + 1))
        )
        self.relay.feed(
            state_input_df, segment.batch, partial(self._followed, clock=clock)
        )
        self.waiting.replace(events.where(F.col("at") >= clock), segment.batch)
        self.waiting.remove_retired_files()

    def _fragments(self, events: DataFrame) -> DataFrame:
        """Aggregate events into episode fragments, with `number` starting at 1 for each key."""
        order = KeyedOrder.fit(events, ["key"], ["at", "position"])
        open_until = F.col("at") + F.when(F.col("ends"), 0).otherwise(self._lifetime)
        events_with_expiry = order.running(
            order.prepared(events), open_until=running_last(open_until).before()
        )
        is_start = ~null_as_false(F.col("at") < F.col("open_until"))
        numbered_events = order.running(
            events_with_expiry, number=running_sum(is_start.cast("int"))
        )
        return numbered_events.groupBy("key", "number").agg(
            *alias_columns(
                first_at=F.min("at"),
                first_position=F.max(F.when(is_start, F.col("position"))),
                last_at=F.max("at"),
            ),
            *alias_columns(
                event_count=F.count_if(~F.col("ends")), ended=F.bool_or("ends")
            ),
        )

    def _followed(self, fragments: DataFrame, clock: int) -> DataFrame:
        grouped_fragments = fragments.withWatermark("clock", "1 millisecond").groupBy(
            "key"
        )
        update_state = partial(
            _update_episode_state, lifetime=self._lifetime, clock=clock
        )
        timeout_conf = GroupStateTimeout.EventTimeTimeout
        return grouped_fragments.applyInPandasWithState(
            update_state,
            self._fragment_schema,
            _FRAGMENT_SCHEMA,
            "append",
            timeout_conf,
        )

    def _announce(self, episodes: DataFrame, batch_id: BatchId) -> None:
        closed_at = F.col("last_at") + F.when(F.col("ended"), 0).otherwise(
            self._lifetime
        )
        timestamp_columns = {
            "opened_at": F.timestamp_micros("first_at"),
            "closed_at": F.timestamp_micros(closed_at),
        }
        self.closed.publish(episodes.withColumns(timestamp_columns), batch_id)


def _update_episode_state(
    key: tuple,
    arrivals: Iterator[pd.DataFrame],
    state: GroupState,
    lifetime: int,
    clock: int,
) -> Iterator[pd.DataFrame]:
    """Merge a key's fragments into its open episode, or expire it on timeout. Yield any episodes that close."""
    column_batches = (
        [pdf[name].tolist() for name in EpisodeFragment._fields] for pdf in arrivals
    )
    open_episode, closed_episodes = (
        EpisodeFragment(*state.get) if state.exists else None
    ), []
    if state.hasTimedOut and open_episode.last_at + lifetime < clock:
        open_episode, closed_episodes = None, [open_episode]
    for fragment in sorted(
        row for columns in column_batches for row in map(EpisodeFragment, *columns)
    ):
        if open_episode and fragment.first_at < open_episode.last_at + lifetime:
            total_events = open_episode.event_count + fragment.event_count
            fragment = open_episode._replace(
                last_at=fragment.last_at, event_count=total_events, ended=fragment.ended
            )
        elif open_episode:
            closed_episodes.append(open_episode)
        if fragment.ended and fragment.event_count:
            closed_episodes.append(fragment)
        open_episode = None if fragment.ended else fragment

    if open_episode:
        state.update(tuple(open_episode))
        state.setTimeoutTimestamp(
            max(
                _to_clamped_millis(open_episode.last_at + lifetime),
                state.getCurrentWatermarkMs(),
            )
        )
    else:
        state.remove()
    if closed_episodes:
        yield pd.DataFrame(
            [(*key, *episode) for episode in closed_episodes],
            columns=["key", *EpisodeFragment._fields],
            dtype=object,
        )


def _to_clamped_millis(microseconds: int) -> int:
    return min(max(microseconds // 1000, 1), _MAX_TIMESTAMP_MS)
