"""Reshape, update and profile nested documents. Fields are referenced by dotted paths."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from polyloom.functions.columns import any_of, evaluate_once, null_as_false
from polyloom.functions.nested import sorted_entries
from polyloom.functions.variants import json_type, parse_object
from polyloom.operators.relational import enrich, union_tables
from polyloom.plans.ordered import KeyedOrder, running_last
from polyloom.plans.skew import join_lookup, top_n_per_key, with_group_totals
from polyloom.plans.workspace import materialize


def set_fields(documents: DataFrame, changes: Mapping[str, Column]) -> DataFrame:
    """Set fields, evaluating all changes against the original row. Null structs stay null; sibling fields are preserved."""
    return documents.withColumns(_build_update_columns(changes))


def drop_fields(documents: DataFrame, *paths: str) -> DataFrame:
    """Drop top-level and nested fields. A path through an array applies to each element."""
    return documents.select(
        *_project_fields(F.col, documents.schema, paths, keep=False)
    )


def keep_fields(documents: DataFrame, *paths: str) -> DataFrame:
    """Select only the given fields, preserving their nesting. A path through an array applies to each element."""
    return documents.select(*_project_fields(F.col, documents.schema, paths, keep=True))


def unwind(
    documents: DataFrame, path: str, keep_empty: bool = False, index: str | None = None
) -> DataFrame:
    """Explode the array at `path`, replacing it with one element per row. `index` names an optional position column."""
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = documents.select("*", explode(path).alias(index or "_index", "_element"))
    return set_fields(exploded, {path: F.col("_element")}).drop("_index", "_element")


def update_many(
    documents: DataFrame, condition: Column, changes: Mapping[str, Column]
) -> DataFrame:
    """Apply `changes` to the matching documents and add `matched` and `modified` flags to every row."""
    matched = null_as_false(condition)
    new_values = _build_update_columns(changes)
    types = {field.name: field.dataType for field in documents.schema}

    def get_old_value(column: str) -> Column:
        return F.col(column) if column in types else F.lit(None)

    def has_changed(column: str) -> Column:
        normalize = (
            sorted_entries
            if isinstance(types.get(column), MapType)
            else lambda value: value
        )
        return ~normalize(new_values[column]).eqNullSafe(
            normalize(get_old_value(column))
        )

    updated = {
        column: F.when(matched, value).otherwise(get_old_value(column))
        for column, value in new_values.items()
    }
    return documents.withColumns(
        updated
        | {
            "matched": matched,
            "modified": matched & any_of(map(has_changed, new_values)),
        }
    )


def update_one(
    documents: DataFrame, key: str, condition: Column, changes: Mapping[str, Column]
) -> DataFrame:
    """Like `update_many`, but update only the matching document with the lowest `key`."""
    flagged = documents.withColumn(
        "_chosen", F.col(key) == documents.filter(condition).agg(F.min(key)).scalar()
    )
    return update_many(flagged, F.col("_chosen"), changes).drop("_chosen")


def bulk_upsert(
    documents: DataFrame,
    key: str,
    updates: DataFrame,
    match_col: str,
    order_by: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Apply updates in order. Each sets `fields` on the document with the same `match_col` value and the lowest `key`.

    An unmatched update inserts a document, which later updates then match. Adds `upserted`, `matched_count` and
    `modified_count` (the updates that changed a value). Each update only needs to be compared with the previous one.
    """
    values = F.struct(*fields)
    with_previous = KeyedOrder.fit(updates, [match_col], order_by).running(
        updates, _before=running_last(values).before()
    )
    summary = with_previous.groupBy(match_col).agg(
        F.count("*").alias("_updates"),
        F.count_if(F.col("_before") != values).alias("_changes"),
        F.min_by(values, F.struct(*order_by)).alias("_first"),
        F.max_by(values, F.struct(*order_by)).alias("_last"),
    )
    keyed_updates = materialize(
        enrich(
            summary,
            documents.groupBy(match_col).agg(F.min(key).alias(key)),
            [match_col],
        )
    )
    existing = enrich(documents, keyed_updates.drop(match_col), [key]).withColumn(
        "upserted", F.lit(False)
    )
    combined = union_tables(
        [
            existing,
            keyed_updates.filter(F.col(key).isNull()).withColumn(
                "upserted", F.lit(True)
            ),
        ]
    )
    modified_by_first = ~F.col("upserted") & (F.col("_first") != values)
    output_cols = {
        **{name: F.coalesce("_last", values)[name] for name in fields},
        "matched_count": F.coalesce(
            F.col("_updates") - F.col("upserted").cast("int"), F.lit(0)
        ),
        "modified_count": F.coalesce(
            F.col("_changes") + modified_by_first.cast("int"), F.lit(0)
        ),
    }
    return combined.withColumns(output_cols).drop(
        "_updates", "_changes", "_first", "_last"
    )


def top_items_by_tags(
    users: DataFrame,
    user_col: str,
    items: DataFrame,
    tags_col: str,
    order_by: Sequence[Column],
    limit: int,
) -> DataFrame:
    """Return the top `limit` items that share a tag with each user, with `rank` and `shared_tags`.

    An item in a user's top N is also in the top N of every tag they share, so only the top N per tag are joined.
    """
    tag = F.explode(F.array_distinct(F.array_compact(tags_col))).alias("_tag")
    item_cols = items.drop(tags_col).columns
    top_per_tag = top_n_per_key(
        items.select(*item_cols, tag), ["_tag"], order_by, limit
    ).drop("rank")
    candidates = join_lookup(
        users.select(user_col, tag), top_per_tag, ["_tag"], "inner"
    ).groupBy(user_col, *item_cols)
    return top_n_per_key(
        candidates.agg(F.sort_array(F.collect_list("_tag")).alias("shared_tags")),
        [user_col],
        order_by,
        limit,
    )


def patch(documents: DataFrame, patches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deep-merge one partial document per key into the collection. A null at any depth keeps the existing value."""

    def deep_merge(old: Column, new: Column, data_type: DataType) -> Column:
        if isinstance(data_type, MapType):
            merged = F.map_zip_with(
                old,
                new,
                lambda _, old_value, new_value: F.coalesce(new_value, old_value),
            )
        elif isinstance(data_type, StructType):
            merged = old
            for field in data_type:
                merged = merged.withField(
                    field.name,
                    deep_merge(old[field.name], new[field.name], field.dataType),
                )
        else:
            merged = new
        return F.coalesce(merged, new, old)

    fields = [field for field in patches.schema if field.name not in keys]
    aligned = patches.to(
        StructType([documents.schema[name] for name in patches.columns]).toNullable()
    )
    joined = enrich(
        documents,
        aligned.select(
            *keys, F.struct(*(field.name for field in fields)).alias("_patch")
        ),
        keys,
    )
    output_cols = {
        field.name: deep_merge(
            F.col(field.name), F.col("_patch")[field.name], field.dataType
        )
        for field in fields
    }
    return joined.withColumns(output_cols).drop("_patch")


def field_census(df: DataFrame, json_col: str, group_by: Sequence[str]) -> DataFrame:
    """Profile the top-level keys of the JSON objects in a column, along with their `json_type`.

    `document_count` is the number of objects per group, key and type. `share` is its fraction of the group's objects.
    """
    entries = F.try_variant_get(parse_object(json_col), "$", "map<string,variant>")
    objects = df.select(*group_by, evaluate_once(entries).alias("entries")).filter(
        F.col("entries").isNotNull()
    )
    fields = objects.select(
        *group_by, F.posexplode_outer("entries").alias("place", "field_name", "value")
    )
    # Every object, even an empty one, has exactly one first row, so objects can be counted in the same pass.
    counts = fields.groupBy(
        *group_by, "field_name", json_type("value").alias("json_type")
    ).agg(
        F.count("*").alias("document_count"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("firsts"),
    )
    with_totals = with_group_totals(counts, group_by, objects=F.sum("firsts")).filter(
        F.col("field_name").isNotNull()
    )
    share = (F.col("document_count") / F.col("objects")).alias("share")
    return with_totals.select(
        *group_by, "field_name", "json_type", "document_count", share
    )


def _build_update_columns(changes: Mapping[str, Column]) -> dict[str, Column]:
    updates = {}
    for path, value in changes.items():
        column, _, subpath = path.partition(".")
        updates[column] = (
            updates.get(column, F.col(column)).withField(subpath, value)
            if subpath
            else value
        )
    return updates


def _project_fields(
    get_field: Callable[[str], Column],
    schema: StructType,
    paths: Sequence[str],
    keep: bool,
) -> list[Column]:
    def project(value: Column, data_type: DataType, subpaths: list[str]) -> Column:
        if isinstance(data_type, ArrayType):
            return F.transform(
                value, lambda element: project(element, data_type.elementType, subpaths)
            )
        return F.when(
            value.isNotNull(),
            F.struct(*_project_fields(value.getField, data_type, subpaths, keep)),
        )

    names = (
        [path.partition(".")[0] for path in paths]
        if keep
        else [name for name in schema.names if name not in paths]
    )
    columns = []
    for name in dict.fromkeys(names):
        subpaths = [
            path.removeprefix(f"{name}.")
            for path in paths
            if path.startswith(f"{name}.") and name not in paths
        ]
        columns.append(
            (
                project(get_field(name), schema[name].dataType, subpaths)
                if subpaths
                else get_field(name)
            ).alias(name)
        )
    return columns
