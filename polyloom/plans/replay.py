"""Stateful replay of operations that each depend on the previous result, such as compare-and-set.

Windows and aggregates cannot express these, so a small Python step function runs over sorted Arrow batches. The slices
of a large key are first reduced in parallel to a few transition rules that map any initial state to a final state.
Applying those rules in order gives each slice its actual initial state, and then every slice is replayed once. The
number of stages does not depend on the number of slices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from polyloom.plans.ordered import SLICE_COLUMN, KeyedOrder
from polyloom.plans.skew import join_lookup
from polyloom.plans.workspace import materialize
from polyloom.sources.records import to_struct_type

INITIAL_STATE = "_initial"

# (state, *inputs) -> (whether the row was applied, new state)
StepFunction = Callable[..., tuple[bool, Any]]


class SliceTransition(NamedTuple):
    """Computes the final state of a slice without replaying its rows.

    `rules` maps sliced rows, which include their key's `INITIAL_STATE`, to transition rules made up of the keys,
    `SLICE_COLUMN`, `rule_no` and rule-specific fields. `apply` takes the slice's initial state, the current state and
    a rule's fields, and returns the next state.
    """

    rules: Callable[[DataFrame, KeyedOrder], DataFrame]
    apply: Callable[..., Any]


def replay(
    rows: DataFrame,
    order: KeyedOrder,
    step: StepFunction,
    inputs: Sequence[str],
    initial: Column,
    transition: SliceTransition,
) -> DataFrame:
    """Apply `step` to each key's rows in order, starting from `initial`, and add `applied` and `state` columns."""
    rows = order.sliced(rows).withColumn(INITIAL_STATE, initial)
    initialized_df = rows.where(F.col(SLICE_COLUMN).isNull()).withColumn(
        "_start", F.col(INITIAL_STATE)
    )
    if order.cuts:
        large_keys_df = materialize(rows.where(F.col(SLICE_COLUMN).isNotNull()))
        # Safe to broadcast: one row per slice, and the slice count scales with cluster size, not data size.
        initial_states_df = F.broadcast(
            materialize(_compute_slice_initial_states(large_keys_df, order, transition))
        )
        initialized_df = initialized_df.unionByName(
            join_lookup(large_keys_df, initial_states_df, [*order.keys, SLICE_COLUMN])
        )
    return _replay_slices(initialized_df, order, step, inputs).drop(
        SLICE_COLUMN, INITIAL_STATE, "_start"
    )


def fold_slices(
    rows: DataFrame,
    order: KeyedOrder,
    inputs: Sequence[str],
    fold: Callable[..., Iterable[tuple]],
    rule_ddl: str,
) -> DataFrame:
    """Reduce each slice's ordered `inputs` to numbered transition rules with `fold`. `rule_ddl` defines their fields."""
    partition_cols = [*order.keys, SLICE_COLUMN]
    schema = StructType(
        [
            *rows.select(*partition_cols).schema,
            *to_struct_type(f"rule_no long, {rule_ddl}"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    num_partition_cols = len(partition_cols)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*batch.to_pydict().values(), strict=True)
        )
        rules = (
            (*slice_key, rule_no, *rule)
            for slice_key, group in groupby(
                records, key=lambda record: record[:num_partition_cols]
            )
            for rule_no, rule in enumerate(
                fold(record[num_partition_cols:] for record in group)
            )
        )
        while chunk := list(islice(rules, 10_000)):
            yield pa.record_batch(
                list(map(list, zip(*chunk, strict=True))), schema=arrow_schema
            )

    sorted_df = rows.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, *order.order
    )
    return sorted_df.select(*partition_cols, *inputs).mapInArrow(fold_partition, schema)


def _compute_slice_initial_states(
    large: DataFrame, order: KeyedOrder, transition: SliceTransition
) -> DataFrame:
    keys, apply_rule = order.keys, transition.apply
    slice_headers_df = large.select(
        *keys, SLICE_COLUMN, F.col(INITIAL_STATE).alias("_start")
    ).distinct()
    rules_df = transition.rules(large, order)
    rule_cols = rules_df.drop(*keys, SLICE_COLUMN, "rule_no").columns

    def propagate_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = initial_state = state = None
        for batch in batches:
            initial_states = []
            for row in batch.to_pylist():
                if row["rule_no"] is not None:
                    state = apply_rule(
                        initial_state, state, *(row[name] for name in rule_cols)
                    )
                    continue
                prev_key, key = key, [row[name] for name in keys]
                initial_state = state = state if key == prev_key else row["_start"]
                initial_states.append(initial_state)
            header_batch = batch.filter(batch["rule_no"].is_null()).select(
                [*keys, SLICE_COLUMN]
            )
            yield header_batch.append_column(
                "_start", pa.array(initial_states, batch["_start"].type)
            )

    combined_df = slice_headers_df.unionByName(
        rules_df, allowMissingColumns=True
    ).repartition(*keys)
    return combined_df.sortWithinPartitions(*keys, SLICE_COLUMN, "rule_no").mapInArrow(
        propagate_states, slice_headers_df.schema.toNullable()
    )


def _replay_slices(
    rows: DataFrame, order: KeyedOrder, step: StepFunction, inputs: Sequence[str]
) -> DataFrame:
    schema = (
        StructType(list(rows.schema))
        .add("applied", "boolean")
        .add("state", rows.schema["_start"].dataType)
    )

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            applied_flags, states = [], []
            columns = (
                batch[name].to_pylist() for name in ("_opens_slice", "_start", *inputs)
            )
            for is_slice_start, initial_state, *values in zip(*columns, strict=True):
                applied, state = step(
                    initial_state if is_slice_start else state, *values
                )
                applied_flags.append(applied)
                states.append(state)
            yield (
                batch.drop_columns(["_opens_slice"])
                .append_column("applied", pa.array(applied_flags, pa.bool_()))
                .append_column("state", pa.array(states, batch["_start"].type))
            )

    flagged_df = rows.withColumn("_opens_slice", F.row_number().over(order.window) == 1)
    return flagged_df.sortWithinPartitions(
        *order.keys, SLICE_COLUMN, *order.order
    ).mapInArrow(replay_partition, schema)
