"""XPath extraction from a column of potentially malformed XML documents.

Spark's XPath functions fail the whole job on one malformed document, and their parser resolves external declarations
and enforces its own limits. Each document is therefore validated first, then pruned to its elements, its text and the
attributes that the paths reference. Elements beyond the maximum nesting depth are replaced by their text.
"""

import hashlib
import re
from collections.abc import Callable, Mapping
from typing import NamedTuple
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyloom.functions.columns import evaluate_once

_WHITE_SPACE = " \t\r\n"
# The JVM parser limits name length and attribute count, and deeper nesting could cause a stack overflow.
_LONGEST_NAME, _MOST_ATTRIBUTES, _DEEPEST = 1000, 10_000, 1000
_ANY_DEPTH = re.compile(
    r"//|\b(descendant|descendant-or-self|following|preceding)\s*::"
)
_ANY_ATTRIBUTE = re.compile(r"(@|attribute\s*::)\s*(\*|node\s*\()")


class XPathExtraction(NamedTuple):
    """An XPath expression and the function that evaluates it against an XML column."""

    path: str
    take: Callable[[Column, Column], Column]


def xml_text(path: str) -> XPathExtraction:
    """Extract the trimmed text of the first matching node, or null if it is missing or empty."""
    return XPathExtraction(
        path,
        lambda document, xpath: F.nullif(
            _trim_whitespace(F.xpath_string(document, xpath)), F.lit("")
        ),
    )


def xml_texts(path: str) -> XPathExtraction:
    """Extract the trimmed, non-empty values of all matching attributes or text nodes, in document order."""

    def extract_values(document: Column, xpath: Column) -> Column:
        return F.filter(
            F.transform(F.xpath(document, xpath), _trim_whitespace),
            lambda value: value != "",
        )

    return XPathExtraction(path, extract_values)


def xml_count(path: str) -> XPathExtraction:
    """Count the nodes that match a path."""
    return XPathExtraction(f"count({path})", F.xpath_int)


def extract_xml(
    df: DataFrame, column: str, extractions: Mapping[str, XPathExtraction]
) -> DataFrame:
    """Replace a column of XML strings or UTF-8 bytes with `well_formed`, `error_reason` and the extracted columns.

    Extracted columns are null for rows with an error. A well-formed document has an error only if a path searches
    all depths or all attributes and the document exceeds the corresponding JVM limit.
    """
    paths = " ".join(extraction.path for extraction in extractions.values())

    @F.arrow_udf("xml string, well_formed boolean, error_reason string")
    def validate_xml(documents: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"xml": pa.string(), "well_formed": pa.bool_(), "error_reason": pa.string()}
        )
        return pa.array(
            [_prune_xml(document.as_py() or b"", paths) for document in documents],
            result_type,
        )

    validated_df = df.withColumn(
        column, evaluate_once(validate_xml(F.col(column).cast("binary")))
    )
    status_columns = {
        name: F.col(column)[name] for name in ("well_formed", "error_reason")
    }
    extracted_columns = {
        name: extract(F.col(column)["xml"], F.lit(path))
        for name, (path, extract) in extractions.items()
    }
    return validated_df.withColumns(status_columns | extracted_columns).drop(column)


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(_WHITE_SPACE))


def _prune_xml(content: bytes, paths: str) -> tuple[str | None, bool, str | None]:
    any_depth, any_attribute = _ANY_DEPTH.search(paths), _ANY_ATTRIBUTE.search(paths)
    parts, end_tags, exceeds_limits = ['<?xml version="1.0"?>'], [], False

    def handle_start_element(name: str, attributes: dict[str, str]) -> None:
        nonlocal exceeds_limits
        selected_attributes = {
            _shorten_name(key): value
            for key, value in attributes.items()
            if any_attribute or key in paths
        }
        within_depth_limit = len(end_tags) < _DEEPEST
        exceeds_limits |= (
            len(selected_attributes) > _MOST_ATTRIBUTES
            if within_depth_limit
            else bool(any_depth)
        )
        end_tags.append(f"</{_shorten_name(name)}>" if within_depth_limit else "")
        if within_depth_limit:
            parts.extend(
                [
                    "<",
                    _shorten_name(name),
                    *(
                        f" {key}={quoteattr(value)}"
                        for key, value in selected_attributes.items()
                    ),
                    ">",
                ]
            )

    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = lambda _: parts.append(end_tags.pop())
    parser.CharacterDataHandler = lambda text: parts.append(
        escape(text, {"\r": "&#13;"})
    )
    try:
        parser.Parse(content.decode("utf-8-sig"), True)
    except (expat.ExpatError, UnicodeDecodeError) as error:
        return None, False, str(error)
    if exceeds_limits:
        return (
            None,
            True,
            "too many levels or attributes for a path that searches them all",
        )
    return "".join(parts), True, None


def _shorten_name(name: str) -> str:
    return (
        name
        if len(name) < _LONGEST_NAME
        else f"_{hashlib.sha256(name.encode()).hexdigest()}"
    )
