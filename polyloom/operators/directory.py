"""Searches over an LDAP directory export. Distinguished names (DNs) are leaf first: "uid=ann,ou=people,dc=example"."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyloom.functions.columns import ColumnOrName, evaluate_once, null_as_false
from polyloom.operators.relational import enrich
from polyloom.plans.skew import earliest


def name_components(dn: ColumnOrName) -> Column:
    """Split a DN into lowercase, trimmed components. Backslash-escaped commas are not separators."""
    return F.split(F.trim(F.lower(dn)), r" *(?<!\\), *")


def in_scope(dn: ColumnOrName, base_dn: str, scope: str = "subtree") -> Column:
    """Check whether a DN is in the search scope: the `base` entry, one `level` below it, or its whole `subtree`."""
    components = name_components(dn)
    suffix = name_components(F.lit(base_dn))
    depth = F.array_size(components) - F.array_size(suffix)
    is_under_base = F.when(
        depth >= 0, F.slice(components, depth + 1, F.array_size(suffix)) == suffix
    )
    return null_as_false(
        is_under_base
        & {"base": depth == 0, "level": depth == 1, "subtree": depth >= 0}[scope]
    )


def scope_counts(entries: DataFrame, dn_col: str) -> DataFrame:
    """Count the entries in each search scope for every `base_dn` in the tree."""
    paths = entries.filter(F.col(dn_col) != "").select(
        name_components(dn_col).alias("path")
    )
    ancestors = paths.select(
        "path", F.explode(F.sequence(F.lit(0), F.array_size("path") - 1)).alias("depth")
    )
    depth = F.col("depth")
    base_dn = F.array_join(F.slice("path", depth + 1, F.array_size("path")), ",")
    return ancestors.groupBy(base_dn.alias("base_dn")).agg(
        F.count_if(depth == 0).alias("base_count"),
        F.count_if(depth == 1).alias("level_count"),
        F.count("*").alias("subtree_count"),
    )


def resolve_group_members(
    groups: DataFrame,
    members_col: str,
    accounts: DataFrame,
    login_col: str,
    tiebreaker: str,
) -> DataFrame:
    """Explode `members_col` into one row per distinct `member_name`, with the group's `member_count`.

    Members are joined to `accounts` on `login_col`, ignoring case and surrounding spaces. If several accounts match, the
    lowest `tiebreaker` is used. Unmatched members are kept, and an empty group yields one row with a null name.
    """

    def normalize_name(name: ColumnOrName) -> Column:
        return F.trim(F.lower(name))

    names = F.array_distinct(
        F.filter(F.transform(members_col, normalize_name), lambda name: name != "")
    )
    normalized = groups.withColumn(
        members_col, evaluate_once(F.coalesce(names, F.array()))
    )
    with_counts = normalized.withColumn(
        "member_count", F.array_size(members_col).cast("long")
    )
    exploded = with_counts.withColumn("member_name", F.explode_outer(members_col)).drop(
        members_col
    )
    lookup = earliest(
        accounts.withColumn("member_name", normalize_name(login_col)).drop(login_col),
        ["member_name"],
        [tiebreaker],
    )
    return enrich(exploded, lookup, ["member_name"])
