"""Bulk changes to keyed tables. Each operator takes a snapshot and changes and returns a new snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from polyloom.functions.columns import ColumnOrName, null_as_false, alias_columns
from polyloom.functions.nested import contains
from polyloom.functions.temporal import TimestampLike, moment
from polyloom.operators.relational import enrich, anti_join
from polyloom.plans.ordered import SLICE_COLUMN, KeyedOrder, running_last, running_sum
from polyloom.plans.replay import INITIAL_STATE, SliceTransition, replay
from polyloom.plans.skew import join_lookup, earliest, latest_per_key
from polyloom.plans.workspace import materialize_with_metrics


class BulkWriteResult(NamedTuple):
    """The new snapshot and the number of writes that inserted, matched, modified, deleted or upserted a row."""

    snapshot: DataFrame
    counts: dict[str, int]


def delete_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows that match `condition`. Rows where it evaluates to null are kept."""
    return rows.filter(~null_as_false(condition))


def upsert(
    rows: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    update: Sequence[str] | None = None,
    insert: bool = True,
    only_if: Column | None = None,
) -> DataFrame:
    """Merge one change per key into a table and flag inserted or updated rows with `applied`.

    `update` lists the columns to overwrite on matched rows: all by default, or none for insert-if-absent. `only_if`
    is a compare-and-set condition on the `old` and `new` structs. If `insert` is false, unmatched changes are ignored.
    """
    change_cols = [name for name in changes.columns if name not in keys]
    value_cols = [name for name in rows.columns if name not in keys]
    update = change_cols if update is None else update
    old, new = F.col("old"), F.col("new")
    joined = rows.select(*keys, F.struct(*value_cols).alias("old")).join(
        changes.select(*keys, F.struct(*change_cols).alias("new")),
        list(keys),
        "full_outer" if insert else "left",
    )
    should_update = (
        new.isNotNull()
        & F.lit(bool(update))
        & (F.lit(True) if only_if is None else null_as_false(only_if))
    )

    def merge_column(name: str) -> Column:
        if name not in change_cols:
            return old[name]
        return F.when(
            old.isNull() | (should_update & F.lit(name in update)), new[name]
        ).otherwise(old[name])

    columns = (
        name if name in keys else merge_column(name).alias(name)
        for name in rows.columns
    )
    return joined.select(*columns, (old.isNull() | should_update).alias("applied"))


def upsert_records(
    records: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    update: Sequence[str],
) -> DataFrame:
    """Apply records in order: the first per key inserts the row, and later ones overwrite only the `update` columns."""
    latest_values = {
        f"_new_{name}": F.max_by(name, F.struct(*order_by)) for name in update
    }
    aggregated = earliest(
        records, keys, order_by, record_count=F.count("*"), **latest_values
    )
    return aggregated.withColumns(
        {name: F.col(f"_new_{name}") for name in update}
    ).drop(*latest_values, *order_by)


def collapse_signed(
    rows: DataFrame, keys: Sequence[str], sign: Column, order_by: Sequence[str]
) -> DataFrame:
    """Sum the +1/-1 signs per key as `balance` and return the latest +1 row of each key with a positive balance."""
    return latest_per_key(rows, keys, [sign, *order_by], balance=F.sum(sign)).filter(
        F.col("balance") > 0
    )


def bulk_write(
    snapshot: DataFrame, writes: DataFrame, key: str, value_cols: Sequence[str]
) -> BulkWriteResult:
    """Apply a write log (`seq`, `op`, `upsert`, `set_fields` and `value_cols`) in order, tracking `last_seq` per row.

    insert creates a missing row, replace overwrites all values, update sets the columns in `set_fields` (even to
    null), and delete removes the row. On a missing row, replace and update are no-ops unless `upsert` is set. Columns
    missing from the snapshot are added.

    Whether a row exists after a delete, insert or upsert is independent of earlier writes. Existence, and then each
    value, can therefore be forward-filled without processing the writes sequentially.
    """
    op = F.col("op")
    log = writes.filter(op.isin("insert", "update", "replace", "delete"))
    log = log.select(key, "seq", "op", "upsert", "set_fields", *value_cols)
    empty_df = log.select(key, *value_cols, F.col("seq").alias("last_seq")).limit(0)
    base = empty_df.unionByName(snapshot, allowMissingColumns=True).select(
        *empty_df.columns
    )
    order = KeyedOrder.fit(log, [key], ["seq"])
    log = order.prepared(
        join_lookup(
            log.distinct(),
            base.select(key, F.struct(*value_cols).alias("_base")),
            [key],
        )
    )

    can_insert = (op == "insert") | ((op != "delete") & null_as_false(F.col("upsert")))
    log = order.running(
        log,
        _existed=running_last(
            F.when(op == "delete", False).when(can_insert, True)
        ).before(),
    )
    existed = F.coalesce("_existed", F.col("_base").isNotNull())
    applied = log.withColumn("_existed", existed).filter(
        F.when(F.col("_existed"), op != "insert").otherwise(can_insert)
    )

    # Wrap each value in a struct to distinguish "set to null" from "not set".
    def wrap_value(name: str) -> Column:
        is_set = (op != "update") | contains("set_fields", name)
        return F.when(
            is_set | ~F.col("_existed"),
            F.struct(F.when(is_set, F.col(name)).alias("value")),
        )

    applied = order.running(
        applied,
        **{
            f"_old_{name}": running_last(wrap_value(name)).before()
            for name in value_cols
        },
    )
    before = {
        name: F.coalesce(f"_old_{name}", F.struct(F.col("_base")[name].alias("value")))
        for name in value_cols
    }
    after = {name: F.coalesce(wrap_value(name), before[name]) for name in value_cols}
    is_unchanged = F.struct(*alias_columns(**before)).eqNullSafe(
        F.struct(*alias_columns(**after))
    )
    results = applied.select(
        key,
        *(wrapped["value"].alias(name) for name, wrapped in after.items()),
        F.col("seq").alias("last_seq"),
        "op",
        "_existed",
        is_unchanged.alias("_unchanged"),
    )
    is_matched = F.col("_existed") & (op != "delete")
    results, counts = materialize_with_metrics(
        results,
        inserted=F.count_if(op == "insert"),
        matched=F.count_if(is_matched),
        modified=F.count_if(is_matched & ~F.col("_unchanged")),
        deleted=F.count_if(op == "delete"),
        upserted=F.count_if(~F.col("_existed") & (op != "insert")),
    )
    latest_rows = (
        latest_per_key(results, [key], ["last_seq"])
        .filter(op != "delete")
        .select(*base.columns)
    )
    return BulkWriteResult(
        anti_join(base, results, [key]).unionByName(latest_rows), counts
    )


def snapshot_changes(
    states: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_cols: Sequence[str],
    exists_col: str,
) -> DataFrame:
    """Diff consecutive snapshots into `old` and `new` structs without materializing each snapshot.

    `states` has at most one row per key and period (e.g. a day), with a null period for the initial snapshot, so each
    window partition is bounded by the number of periods. A struct is null where the key does not exist.
    """
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_first(period_col))
    with_new = states.withColumn(
        "new", F.when(F.col(exists_col), F.struct(*value_cols))
    )
    transitions = with_new.select(
        period_col, *keys, F.lag("new").over(window).alias("old"), "new"
    )
    return transitions.filter(
        F.col(period_col).isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))
    )


def change_feed(
    states: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_cols: Sequence[str],
    exists_col: str,
) -> DataFrame:
    """Return `snapshot_changes` as a CDC feed: inserts, updates with `changed_fields`, and deletes with the last values."""
    old, new = F.col("old"), F.col("new")
    changes = snapshot_changes(states, keys, period_col, value_cols, exists_col)
    changed_fields = F.concat_ws(
        ",",
        *(
            F.when(~old[name].eqNullSafe(new[name]), name)
            for name in sorted(value_cols)
        ),
    )
    return changes.select(
        period_col,
        *keys,
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .otherwise("update")
        .alias("change_type"),
        F.when(old.isNotNull() & new.isNotNull(), changed_fields).alias(
            "changed_fields"
        ),
        *(F.coalesce(new, old)[name].alias(name) for name in value_cols),
    )


def version_history(
    rows: DataFrame, keys: Sequence[str], version_col: str, ts: str, deleted_col: str
) -> DataFrame:
    """Return every non-tombstone version with `version_no`, `valid_from`, `valid_to` and `ended_by`."""

    def get_next(window: WindowSpec) -> dict[str, Column]:
        return {"_next": F.lead(F.struct(ts, deleted_col)).over(window)}

    order = KeyedOrder.fit(rows, keys, [version_col])
    numbered = order.running(
        rows, version_no=running_sum((~F.col(deleted_col)).cast("int"))
    )
    next_is_delete = F.col("_next")[deleted_col]
    validity = {
        "valid_from": F.col(ts),
        "valid_to": F.col("_next")[ts],
        "ended_by": F.when(next_is_delete, "delete").when(~next_is_delete, "overwrite"),
    }
    return (
        order.nearby(numbered, get_next, after=1)
        .filter(~F.col(deleted_col))
        .withColumns(validity)
        .drop(SLICE_COLUMN, "_next")
    )


def visible_versions(
    rows: DataFrame,
    keys: Sequence[str],
    version_col: str,
    ts: str,
    deleted_col: str,
    as_of: TimestampLike | None = None,
) -> DataFrame:
    """Return the latest version per key, optionally at time `as_of`, omitting keys where that version is a tombstone."""
    candidates = rows if as_of is None else rows.filter(F.col(ts) <= moment(as_of))
    return latest_per_key(candidates, keys, [version_col]).filter(~F.col(deleted_col))


def version_states(
    calls: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return each version's final `state` from a log of `seq` and `call` (write, delete, undelete or destroy).

    An undelete restores a deleted version but never a destroyed one. Calls made before a version is first written
    are ignored.
    """
    version_keys = [*keys, version_col]
    call = F.col("call")
    first_writes = (
        calls.filter(call == "write")
        .groupBy(*version_keys)
        .agg(F.min("seq").alias("_written"))
    )
    valid_calls = join_lookup(calls, first_writes, version_keys, "inner").filter(
        F.col("seq") >= F.col("_written")
    )
    last_toggle = F.max_by(call, F.when(call.isin("delete", "undelete"), F.col("seq")))
    state = (
        F.when(F.bool_or(call == "destroy"), "destroyed")
        .when(last_toggle == "delete", "deleted")
        .otherwise("live")
    )
    return valid_calls.groupBy(*version_keys).agg(state.alias("state"))


def reserve_stock(
    orders: DataFrame, stock: DataFrame, item_col: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Allocate each item's `stock` to its orders sequentially, adding `outcome` and `stock_after`.

    An order is reserved only if the remaining stock covers its full `quantity`; a later, smaller order may still succeed.
    """
    with_stock = enrich(
        orders,
        stock.select(item_col, F.coalesce("stock", F.lit(0)).alias("_stock")),
        [item_col],
    )
    matched = with_stock.filter(F.col("_stock").isNotNull())
    queue = KeyedOrder.fit(
        orders.filter(F.col(item_col).isNotNull()), [item_col], order_by
    )
    transition = SliceTransition(
        _compact_orders, lambda _, left, quantity: _reserve(left, quantity)[1]
    )
    replayed = replay(
        matched, queue, _reserve, ["quantity"], F.col("_stock"), transition
    )
    outcome = (
        F.when(F.col("applied"), "reserved")
        .when(F.col("quantity") > 0, "out_of_stock")
        .otherwise("bad_quantity")
    )
    results = replayed.select(
        *orders.columns, outcome.alias("outcome"), F.col("state").alias("stock_after")
    )
    unmatched = (
        with_stock.filter(F.col("_stock").isNull())
        .drop("_stock")
        .withColumn("outcome", F.lit("unknown_product"))
    )
    return results.unionByName(unmatched, allowMissingColumns=True)


def _reserve(left: int, quantity: int | None) -> tuple[bool, int]:
    can_reserve = quantity is not None and 0 < quantity <= left
    return can_reserve, left - quantity if can_reserve else left


def _compact_orders(orders: DataFrame, queue: KeyedOrder) -> DataFrame:
    """Reduce each slice to a small set of orders that results in the same remaining stock.

    Until the first shortage, each slice collapses into one order for its total. After the slice with that shortage, the
    remaining stock is below that slice's largest order, so for each quantity only the orders that fit this bound matter.
    """
    slice_keys = [*queue.keys, SLICE_COLUMN]
    valid = orders.filter(F.col("quantity") > 0)
    running_window = Window.partitionBy(*queue.keys).orderBy(SLICE_COLUMN)
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    stock_bound = F.first(
        F.when(~F.col("_fits"), F.col("_largest")), ignorenulls=True
    ).over(preceding_window)
    slices = (
        valid.groupBy(*slice_keys, INITIAL_STATE)
        .agg(*alias_columns(_asked=F.sum("quantity"), _largest=F.max("quantity")))
        .withColumn(
            "_fits", F.sum("_asked").over(running_window) <= F.col(INITIAL_STATE)
        )
        .withColumn("_most_left", F.least(INITIAL_STATE, stock_bound))
    )
    ranks = alias_columns(
        rule_no=F.row_number().over(queue.window),
        _turn=F.row_number().over(queue.within("quantity").window),
    )
    shortage_orders = join_lookup(
        valid.select(*slice_keys, *ranks, "quantity"),
        slices.filter(~F.col("_fits")),
        slice_keys,
        "inner",
    )
    candidates = shortage_orders.filter(
        F.col("_turn") * F.col("quantity").cast("long") <= F.col("_most_left")
    )
    totals = slices.filter("_fits").select(*slice_keys, F.lit(0), "_asked")
    return candidates.select(*slice_keys, "rule_no", "quantity").union(totals)
