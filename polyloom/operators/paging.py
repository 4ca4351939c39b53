"""Offset and cursor (keyset) pagination over a sorted table."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polyloom.functions.variants import to_json_text


class SortKey(NamedTuple):
    """A sort column and direction. Nulls sort last in both directions."""

    column: str
    descending: bool = False

    def ordering(self) -> Column:
        """Return the sort expression to pass to `orderBy`."""
        return (
            F.desc_nulls_last(self.column)
            if self.descending
            else F.asc_nulls_last(self.column)
        )


class Page(NamedTuple):
    """A page of rows numbered by `row_no`, and the cursor for the next page (None if this page is empty)."""

    rows: DataFrame
    cursor: str | None


def page_at(
    df: DataFrame, sort_keys: Sequence[SortKey], size: int, offset: int = 0
) -> Page:
    """Return the page that starts after `offset` rows. `sort_keys` must end with a unique key.

    Each task retains `offset + size` rows, so prefer `page_after` to large offsets.
    """
    sort_exprs = [key.ordering() for key in sort_keys]
    page_df = df.orderBy(*sort_exprs).offset(offset).limit(size)
    numbered = page_df.withColumn(
        "row_no", F.row_number().over(Window.orderBy(*sort_exprs))
    )
    last_key_json = numbered.agg(
        F.max_by(to_json_text(*(key.column for key in sort_keys)), "row_no")
    ).first()[0]
    return Page(
        numbered,
        last_key_json and base64.urlsafe_b64encode(last_key_json.encode()).decode(),
    )


def page_after(
    df: DataFrame, sort_keys: Sequence[SortKey], size: int, cursor: str | None
) -> Page:
    """Return the page after `cursor`. The cursor is applied as a scan filter, so cost does not grow with page depth."""
    if cursor is None:
        return page_at(df.limit(0), sort_keys, size)
    schema = df.select(*(key.column for key in sort_keys)).schema
    last_key = F.from_json(
        F.lit(base64.urlsafe_b64decode(cursor).decode()), schema, {"mode": "FAILFAST"}
    )
    is_after_cursor = F.lit(False)
    for key in reversed(sort_keys):
        value = F.col(key.column)
        bound = last_key[key.column]
        is_after_bound = (value < bound if key.descending else value > bound) | (
            value.isNull() & bound.isNotNull()
        )
        is_after_cursor = is_after_bound | (value.eqNullSafe(bound) & is_after_cursor)
    return page_at(df.filter(is_after_cursor), sort_keys, size)
