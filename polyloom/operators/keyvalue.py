"""Reconstruct the state of a key-value store from its command log.

The log columns are `seq` (execution order), `ts`, `command`, `kv_key`, `kv_field`, `val`, `expected`, `amount`,
`score` and `ttl_sec`. Rows with the same `seq` are duplicates. DEL removes a key of any type. Where possible, state
is computed by aggregation rather than by replaying commands sequentially.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyloom.functions.numeric import floor_div
from polyloom.functions.temporal import TimestampLike, add_seconds, moment
from polyloom.plans.ordered import KeyedOrder, number_rows, running_sum
from polyloom.plans.replay import SliceTransition, fold_slices, replay
from polyloom.plans.skew import (
    join_lookup,
    latest_per_key,
    top_n_per_key,
    with_group_totals,
)
from polyloom.plans.workspace import materialize

KEY_COLUMNS = ["kv_key"]
MEMBER_COLUMNS = ["kv_key", "kv_field"]
CONDITIONAL_WRITES = ("SETNX", "SETXX", "CAS")

_RENEWAL_COLUMNS = ["at", "until"]
_WRITE_COLUMNS = ["command", "val", "expected"]


def cached_values(log: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return `val` and `expires_at` for keys whose latest SET or DEL is an unexpired SET. EXPIRE is ignored."""
    values = _latest_values(
        log.filter(_is_command("SET", "DEL") & (F.col("ts") <= moment(as_of)))
    )
    return _filter_unexpired(values, as_of).drop("seq")


def live_values(log: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return `val`, `expires_at` and `ttl_left` (whole seconds) for each live key after SET, EXPIRE and DEL.

    Only EXPIRE commands after a key's latest SET are considered. Each applies only if the key has not yet expired,
    taking earlier EXPIRE commands into account.
    """
    commands = log.filter(F.col("ts") <= moment(as_of))
    values = materialize(
        _latest_values(
            commands.filter(
                _is_command("DEL") | (_is_command("SET") & F.col("val").isNotNull())
            )
        )
    )
    renewals = commands.filter(
        _is_command("EXPIRE") & F.col("ttl_sec").isNotNull()
    ).select(
        *KEY_COLUMNS,
        "seq",
        F.unix_micros("ts").alias("at"),
        F.unix_micros(add_seconds("ts", "ttl_sec")).alias("until"),
    )
    latest_writes = values.select(
        *KEY_COLUMNS, F.col("seq").alias("stored_seq"), "expires_at"
    )
    pending = join_lookup(renewals, latest_writes, KEY_COLUMNS, "inner").filter(
        F.col("seq") > F.col("stored_seq")
    )
    order = KeyedOrder.fit(pending, KEY_COLUMNS, ["seq"])
    transition = SliceTransition(_build_renewal_rules, _apply_renewal_rule)
    renewed = replay(
        pending.distinct(),
        order,
        _renew,
        _RENEWAL_COLUMNS,
        F.unix_micros("expires_at"),
        transition,
    )
    expiries = renewed.groupBy(*KEY_COLUMNS).agg(
        F.timestamp_micros(F.max_by("state", "seq")).alias("renewed")
    )
    current = values.join(expiries, KEY_COLUMNS, "left").withColumn(
        "expires_at", F.coalesce("renewed", "expires_at")
    )
    ttl_left = floor_div(
        F.unix_micros("expires_at") - F.unix_micros(F.lit(moment(as_of))), 1_000_000
    )
    return _filter_unexpired(current, as_of).select(
        *KEY_COLUMNS, "val", "expires_at", ttl_left.alias("ttl_left")
    )


def conditional_writes(log: DataFrame) -> DataFrame:
    """Return each SET, DEL, SETNX, SETXX and CAS with an `applied` flag and the key's resulting `value_after`."""
    writes = log.filter(_is_command("SET", "DEL", *CONDITIONAL_WRITES)).select(
        "seq", *KEY_COLUMNS, "command", "val", "expected"
    )
    order = KeyedOrder.fit(writes, KEY_COLUMNS, ["seq"])
    initial = F.lit(None).cast("string")
    replayed = replay(
        writes.distinct(),
        order,
        _write,
        _WRITE_COLUMNS,
        initial,
        SliceTransition(_build_write_rules, _apply_write_rule),
    )
    return replayed.select(
        "seq", *KEY_COLUMNS, "command", "applied", F.col("state").alias("value_after")
    )


def hash_fields(log: DataFrame) -> DataFrame:
    """Return one row per hash field with its current `val` after HSET, HDEL and DEL."""
    return _latest_members(
        log, _is_command("HSET") & F.col("val").isNotNull(), "HDEL", "val"
    )


def set_members(log: DataFrame) -> DataFrame:
    """Return the members of each set after SADD, SREM and DEL, with the `added_seq` at which each was added."""
    commands = _since_last_delete(
        log, _is_command("SADD", "SREM") & F.col("kv_field").isNotNull()
    )
    removals = (
        log.filter(_is_command("SREM"))
        .groupBy(*MEMBER_COLUMNS)
        .agg(F.max("seq").alias("removed_seq"))
    )
    additions = join_lookup(
        commands.filter(_is_command("SADD")), removals, MEMBER_COLUMNS
    )
    active_additions = additions.filter(
        F.col("removed_seq").isNull() | (F.col("seq") > F.col("removed_seq"))
    )
    return active_additions.groupBy(*MEMBER_COLUMNS).agg(
        F.min("seq").alias("added_seq")
    )


def member_scores(log: DataFrame) -> DataFrame:
    """Return the current `score` of each sorted-set member after ZADD, ZREM and DEL."""
    return _latest_members(
        log,
        _is_command("ZADD") & F.col("score").isNotNull() & ~F.isnan("score"),
        "ZREM",
        "score",
    )


def top_members(scores: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` members of each sorted set by score, with a zero-based `rank` and the set's `member_count`."""
    top_n = top_n_per_key(
        scores, KEY_COLUMNS, [F.desc("score"), F.desc("kv_field")], limit
    ).withColumn("rank", F.col("rank") - 1)
    return join_lookup(
        top_n,
        scores.groupBy(*KEY_COLUMNS).agg(F.count("score").alias("member_count")),
        KEY_COLUMNS,
    )


def score_range(scores: DataFrame, start: int, end: int) -> DataFrame:
    """Return members whose zero-based `rank` by ascending score is in `[start, end]`. Negative bounds count from the end."""
    scores = materialize(scores)
    ranked = number_rows(scores, KEY_COLUMNS, ["score", "kv_field"], "rank").withColumn(
        "rank", F.col("rank") - 1
    )
    with_counts = join_lookup(
        ranked,
        scores.groupBy(*KEY_COLUMNS).agg(F.count("*").alias("member_count")),
        KEY_COLUMNS,
    )
    return with_counts.filter(in_index_range("rank", "member_count", start, end))


def in_index_range(index_col: str, length_col: str, start: int, end: int) -> Column:
    """Check whether `index_col` is in `[start, end]`. Negative bounds count back from `length_col`, so -1 is the last index."""
    return F.col(index_col).between(
        *(
            F.col(length_col) + bound if bound < 0 else F.lit(bound)
            for bound in (start, end)
        )
    )


def queue_items(log: DataFrame) -> DataFrame:
    """Return the items in each list after pushes and pops at both ends, with `item_index` counted from the head.

    Head and tail offsets are tracked as running sums. Popping an empty list takes tail minus head to a new minimum,
    so the list was last empty where that difference is smallest, and every later pop removed an item. The remaining
    items are the latest push to each slot between the final head and tail offsets.
    """
    is_push = _is_command("LPUSH", "RPUSH")
    commands = _since_last_delete(
        log, (is_push & F.col("val").isNotNull()) | _is_command("LPOP", "RPOP")
    )
    commands = materialize(
        commands.select(*KEY_COLUMNS, "seq", "command", "val").distinct()
    )
    with_offsets = KeyedOrder.fit(commands, KEY_COLUMNS, ["seq"]).running(
        commands,
        head=running_sum(
            F.when(_is_command("LPUSH"), -1).when(_is_command("LPOP"), 1).otherwise(0)
        ),
        tail=running_sum(
            F.when(_is_command("RPUSH"), 1).when(_is_command("RPOP"), -1).otherwise(0)
        ),
    )
    head = F.col("head")
    tail = F.col("tail")
    slot = F.col("slot")
    with_bounds = with_group_totals(
        with_offsets,
        KEY_COLUMNS,
        idle_pops=F.greatest(F.max(head - tail), F.lit(0)),
        emptied_seq=F.max(F.when(head >= tail, F.struct(head - tail, "seq")))["seq"],
        final_head=F.max_by(head, "seq"),
        final_tail=F.max_by(tail, "seq"),
    )
    pushes = with_bounds.filter(
        is_push
        & (F.col("emptied_seq").isNull() | (F.col("seq") > F.col("emptied_seq")))
    ).select(
        *KEY_COLUMNS,
        (
            F.when(_is_command("LPUSH"), head).otherwise(tail + F.col("idle_pops") - 1)
            - F.col("final_head")
        ).alias("slot"),
        "val",
        F.col("seq").alias("pushed_seq"),
        (F.col("final_tail") + F.col("idle_pops") - F.col("final_head")).alias(
            "queue_length"
        ),
    )
    remaining = latest_per_key(
        pushes.filter((slot >= 0) & (slot < F.col("queue_length"))),
        [*KEY_COLUMNS, "slot"],
        ["pushed_seq"],
    )
    return remaining.withColumnRenamed("slot", "item_index")


def _is_command(*commands: str) -> Column:
    return F.col("command").isin(*commands)


def _since_last_delete(log: DataFrame, predicate: Column) -> DataFrame:
    deletes = (
        log.filter(_is_command("DEL"))
        .groupBy(*KEY_COLUMNS)
        .agg(F.max("seq").alias("_deleted_seq"))
    )
    joined = join_lookup(log.filter(predicate), deletes, KEY_COLUMNS)
    return joined.filter(
        F.col("_deleted_seq").isNull() | (F.col("seq") >= F.col("_deleted_seq"))
    ).drop("_deleted_seq")


def _latest_members(
    log: DataFrame, is_upsert: Column, delete_cmd: str, value: str
) -> DataFrame:
    commands = _since_last_delete(
        log, (is_upsert | _is_command(delete_cmd)) & F.col("kv_field").isNotNull()
    )
    latest = commands.groupBy(*MEMBER_COLUMNS).agg(
        F.max_by(F.when(~_is_command(delete_cmd), F.col(value)), "seq").alias(value)
    )
    return latest.filter(F.col(value).isNotNull())


def _latest_values(writes: DataFrame) -> DataFrame:
    value = F.when(_is_command("SET"), F.col("val")).alias("val")
    entries = writes.select(
        *KEY_COLUMNS, "seq", value, add_seconds("ts", "ttl_sec").alias("expires_at")
    )
    return latest_per_key(entries, KEY_COLUMNS, ["seq"]).filter(
        F.col("val").isNotNull()
    )


def _filter_unexpired(values: DataFrame, as_of: TimestampLike) -> DataFrame:
    return values.filter(
        F.col("expires_at").isNull() | (F.col("expires_at") > moment(as_of))
    )


def _renew(expiry: int | None, at: int, until: int) -> tuple[bool, int | None]:
    is_live = expiry is None or at < expiry
    return is_live, until if is_live else expiry


def _build_renewal_rules(renewals: DataFrame, order: KeyedOrder) -> DataFrame:
    """Build transition rules per slice: a key whose initial expiry is later than `at` ends the slice with expiry `end`.

    A renewal can be the first to apply only if its timestamp is earlier than those of all preceding renewals, so there
    is usually one rule per slice.
    """

    def fold(commands: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
        earliest, expiry_heap = math.inf, []
        for index, (at, until) in enumerate(commands):
            renewed_groups = [[at]] if at < earliest else []
            earliest = min(earliest, at)
            while expiry_heap and at < -expiry_heap[0][0]:
                renewed_groups.append(heappop(expiry_heap)[-1])
            if renewed_groups:
                heappush(
                    expiry_heap, (-until, index, _merge_into_longest(renewed_groups))
                )
        return sorted(
            (at, -neg_expiry)
            for neg_expiry, _, timestamps in expiry_heap
            for at in timestamps
        )

    return fold_slices(renewals, order, _RENEWAL_COLUMNS, fold, "at long, end long")


def _apply_renewal_rule(
    start: int | None, state: int | None, at: int, end: int
) -> int | None:
    return end if start is None or at < start else state


def _write(
    current: str | None, command: str, value: str | None, expected: str | None
) -> tuple[bool, str | None]:
    if command == "DEL":
        return current is not None, None
    if current is None:
        allowed = command in ("SET", "SETNX")
    else:
        allowed = command in ("SET", "SETXX") or (
            command == "CAS" and current == expected
        )
    return (True, value) if allowed and value is not None else (False, current)


def _build_write_rules(writes: DataFrame, order: KeyedOrder) -> DataFrame:
    """Build transition rules per slice that map an initial `value` (any non-null value if `general`) to the final `end`.

    All initial states are tracked in one pass and merged when they reach the same value. Rules for values that no
    slice ends with are unreachable and are pruned, so commands that could never succeed produce no rules.
    """

    def fold(commands: Iterator[tuple]) -> list[tuple]:
        wildcard, expected_values = object(), set()
        starts_by_state = {None: [None], wildcard: [wildcard]}
        for command, value, expected in commands:
            if command == "DEL":
                value = None
            elif value is None or (command == "CAS" and expected is None):
                continue
            if command in ("SETNX", "CAS"):
                overwritten = {expected if command == "CAS" else None}
            else:
                overwritten = starts_by_state.keys() - (
                    {None} if command == "SETXX" else set()
                )
            groups_to_merge = [
                starts_by_state.pop(current)
                for current in overwritten | {value}
                if current in starts_by_state
            ]
            if (
                command == "CAS"
                and wildcard in starts_by_state
                and expected not in expected_values
            ):
                expected_values.add(expected)
                groups_to_merge.append([expected])
            if groups_to_merge:
                starts_by_state[value] = _merge_into_longest(groups_to_merge)
        transitions = {
            start: end for end, starts in starts_by_state.items() for start in starts
        }
        general = (
            []
            if (end := transitions.pop(wildcard)) is wildcard
            else [(True, None, end)]
        )
        return general + [(False, *rule) for rule in transitions.items()]

    rules = materialize(
        fold_slices(
            writes,
            order,
            _WRITE_COLUMNS,
            fold,
            "general boolean, value string, end string",
        )
    )
    reachable = rules.select(
        *KEY_COLUMNS, F.explode(F.array("end", F.lit(None))).alias("value")
    ).distinct()
    return join_lookup(rules, reachable, [*KEY_COLUMNS, "value"], "left_semi")


def _apply_write_rule(
    start: str | None,
    state: str | None,
    general: bool,
    value: str | None,
    end: str | None,
):
    return end if (start is not None if general else start == value) else state


def _merge_into_longest(groups: list[list]) -> list:
    """Extend the longest list in place with the others (small-to-large merging) to limit how often elements are copied."""
    *others, longest = sorted(groups, key=len)
    for group in others:
        longest += group
    return longest
