"""Relative URL resolution per RFC 3986, with no additional normalization or escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from polyloom.functions.columns import ColumnOrName, as_column

# Captures scheme, authority, path, query and fragment with their delimiters, to distinguish absent from empty.
_URL_PARTS = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?\z"


def resolve_url(base_url: ColumnOrName, link: ColumnOrName) -> Column:
    """Resolve a link against `base_url`. A link that already has a scheme is returned unchanged."""
    base_scheme, base_host, base_path, base_query, _ = _split_url(base_url)
    scheme, host, path, query, fragment = _split_url(link)
    is_same_page = (host == "") & (path == "")
    base_dir = F.regexp_replace(base_path, r"/[^/]*\z", "")
    full_path = F.when((host != "") | path.startswith("/"), path).otherwise(
        F.concat(base_dir, F.lit("/"), path)
    )
    resolved = F.concat(
        base_scheme,
        F.when(host == "", base_host).otherwise(host),
        F.when(is_same_page, base_path).otherwise(_remove_dot_segments(full_path)),
        F.when(is_same_page & (query == ""), base_query).otherwise(query),
        fragment,
    )
    return F.when(scheme != "", as_column(link)).otherwise(resolved)


def _split_url(url: ColumnOrName) -> list[Column]:
    return [F.regexp_extract(url, _URL_PARTS, group) for group in range(1, 6)]


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        return (
            F.when(segment == "/.", acc)
            .when(segment == "/..", parent)
            .otherwise(F.concat(acc, segment))
        )

    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), F.lit("/[^/]*"), 0
    )
    return F.aggregate(segments, F.lit(""), apply_segment)
