"""Test relational helpers and pagination."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from polyloom.operators import relational
from polyloom.operators.paging import SortKey, page_after, page_at
from tests.support.compare import assert_same_rows


def test_unknown_columns_raise_key_error(frame):
    df = frame("a int, b int", (1, 2))
    with pytest.raises(KeyError, match="e_mail"):
        relational.drop_columns(df, "e_mail")
    with pytest.raises(KeyError, match="c"):
        relational.rename_columns(df, {"c": "d"})
    assert relational.rename_columns(df, {"a": "b", "b": "a"}).columns == ["b", "a"]


def test_null_join_keys_never_match(frame):
    df = frame("key int", (1,), (2,), (None,))
    keys = frame("key int", (1,), (1,), (None,))
    assert_same_rows(relational.semi_join(df, keys, ["key"]), [(1,)])
    assert_same_rows(relational.anti_join(df, keys, ["key"]), [(2,), (None,)])


def test_distinct_values_explodes_arrays(frame):
    df = frame(
        "tags array<string>, kind string", (["a", "b"], "x"), (["a"], "x"), (None, None)
    )
    assert_same_rows(relational.distinct_values(df, "tags"), [("a",), ("b",)])
    assert_same_rows(relational.distinct_values(df, "kind"), [("x",), (None,)])


def test_diff_distinguishes_null_values_from_missing_rows(frame):
    old = frame("key int, value int", (1, None), (2, None), (3, None), (None, 1))
    new = frame("key int, value int", (1, None), (2, 5), (4, None), (None, 1))
    expected = [
        (2, "changed", (None,), (5,)),
        (3, "removed", (None,), None),
        (4, "added", None, (None,)),
    ]
    assert_same_rows(relational.diff(old, new, ["key"]), expected)


def test_pivot_aggregates_or_drops_unlisted_values(frame):
    df = frame(
        "key string, year int, amount int",
        ("a", 2024, 1),
        ("a", 2024, 2),
        ("a", 1999, 4),
        ("a", None, 8),
    )
    args = (df, ["key"], F.col("year"), {2024: "last", 2025: "this"}, F.sum("amount"))
    assert_same_rows(relational.pivot(*args, other="rest"), [("a", 3, None, 12)])
    assert_same_rows(relational.pivot(*args), [("a", 3, None)])


def test_cursor_pagination_returns_each_row_once_with_ties_and_nulls(frame):
    prices = [Decimal("1.50"), None, Decimal("2.00")]
    names = ["é", None]
    df = frame(
        "id int, price decimal(5,2), name string",
        *((n, prices[n % 3], names[n % 2]) for n in range(13))
    )
    sort_keys = [SortKey("price", descending=True), SortKey("name"), SortKey("id")]
    page = page_at(df, sort_keys, 3)
    seen_ids = []
    while page.cursor:
        seen_ids += [row.id for row in page.rows.orderBy("row_no").collect()]
        page = page_after(df, sort_keys, 3, page.cursor)
    assert seen_ids == [
        row.id for row in df.orderBy(*(key.ordering() for key in sort_keys)).collect()
    ]
