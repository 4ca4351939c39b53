"""Counters aggregated incrementally from command log batches that may arrive out of order.

Increments are commutative, but a delete resets the sum at its sequence number. Each stored sum therefore records the
delete it starts from, and a newer delete invalidates all sums for that key. If the delete arrives late, subsequent
increments are re-read from a history table. In-order batches skip its files, which hold only older sequence numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.columns import null_as_false, alias_columns
from polyloom.functions.numeric import sum_or_zero
from polyloom.operators.keyvalue import KEY_COLUMNS, MEMBER_COLUMNS
from polyloom.operators.relational import union_tables, semi_join
from polyloom.operators.rollups import MergedTable
from polyloom.plans.skew import join_lookup, with_group_totals
from polyloom.plans.workspace import materialize, materialize_with_metrics
from polyloom.sources.filesystem import join_path
from polyloom.sources.table import BatchId, Table

_CHANGES_SCHEMA = "kv_key string, kv_field string, seq bigint, change bigint"
_SUMS_SCHEMA = "kv_key string, kv_field string, since bigint, counter_value bigint, update_count bigint"


def counter_changes(log: DataFrame) -> DataFrame:
    """Map INCRBY, DECRBY and HINCRBY to a signed `change`, and DEL to null. Key-level counters have a null `kv_field`."""
    command = F.col("command")
    amount = F.coalesce("amount", F.lit(1))
    field = F.when(command == "HINCRBY", F.col("kv_field"))
    change = F.when(command == "DECRBY", -amount).when(command != "DEL", amount)
    counter_commands = log.filter(
        command.isin("INCRBY", "DECRBY", "DEL") | field.isNotNull()
    )
    return counter_commands.select(
        *KEY_COLUMNS, field.alias("kv_field"), "seq", change.alias("change")
    )


class CounterStore:
    """Persistent counters stored under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._sums = MergedTable(
            Table(spark, join_path(path, "counters")).create(_SUMS_SCHEMA),
            _current_sums,
        )
        self._history = Table(
            spark, join_path(path, "history"), sort_by=["seq"]
        ).create(_CHANGES_SCHEMA)

    def merge(self, changes: DataFrame, batch_id: BatchId) -> None:
        """Merge a batch of `counter_changes`, deduplicating within and across batches so each `seq` is applied once."""
        seq = F.col("seq")
        is_delete = F.col("change").isNull()
        min_seq, max_seq = changes.agg(F.min(seq), F.max(seq)).first()
        if min_seq is None or self._history.has_batch(batch_id):
            return
        history = self._history.read()
        new_changes = materialize(
            changes.distinct().join(
                history.filter(seq.between(min_seq, max_seq)), "seq", "left_anti"
            )
        )

        stored_deletes = semi_join(
            self._sums.table.read().select(*KEY_COLUMNS, "since").dropna(),
            new_changes,
            KEY_COLUMNS,
        )
        deletes = union_tables([stored_deletes, new_changes.filter(is_delete)]).groupBy(
            *KEY_COLUMNS
        )
        last_delete_seq = F.greatest(F.max("since"), F.max(seq))
        resets = deletes.agg(
            *alias_columns(
                is_new=~last_delete_seq.eqNullSafe(F.max("since")),
                since=last_delete_seq,
            )
        )
        resets, metrics = materialize_with_metrics(
            resets, earliest=F.min(F.when(F.col("is_new"), F.col("since")))
        )

        pending = join_lookup(new_changes, resets, KEY_COLUMNS)
        if metrics["earliest"] is not None:
            to_replay = history.filter(seq > metrics["earliest"])
            pending = pending.unionByName(
                join_lookup(to_replay, resets.filter("is_new"), KEY_COLUMNS, "inner")
            )
        sums = pending.filter(~null_as_false(seq < F.col("since"))).groupBy(
            *MEMBER_COLUMNS, "since"
        )
        self._sums.add(
            sums.agg(
                *alias_columns(
                    counter_value=sum_or_zero("change"), update_count=F.count("change")
                )
            ),
            batch_id,
        )
        self._history.append(new_changes, batch_id)

    def read(self) -> DataFrame:
        """Return `counter_value` and `update_count` for every counter updated since its key's last delete."""
        return self._sums.read().filter(F.col("update_count") > 0).drop("since")


def _current_sums(sums: DataFrame) -> DataFrame:
    """Merge the partial sums since each key's last delete. The delete's own empty sum is kept as a tombstone."""
    current = with_group_totals(sums, KEY_COLUMNS, _last=F.max("since")).filter(
        F.col("since").eqNullSafe(F.col("_last"))
    )
    totals = (F.sum(name).alias(name) for name in ("counter_value", "update_count"))
    return current.groupBy(*MEMBER_COLUMNS, "since").agg(*totals)
