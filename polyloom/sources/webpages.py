"""Extract text, links and tables from stored HTML.

Real pages are not well-formed XML, so they are parsed on the executors with the standard library's lenient tokenizer.
As in a browser, any input is accepted. Markup inside scripts, styles and comments is ignored.
Whitespace normalization and URL resolution are then done with Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyloom.functions.columns import ColumnOrName
from polyloom.functions.urls import resolve_url
from polyloom.sources.blobs import decode_files

_ASCII_WHITESPACE = " \t\n\f\r"
# Python refuses to parse integers with thousands of digits. Eight digits already exceed the largest Unicode code point.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def summarise_pages(
    pages: DataFrame,
    html_column: str,
    text_tags: Mapping[str, str],
    attributes: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Replace `html_column` with the text and attributes extracted from each page, plus `link_count`.

    `text_tags` maps an output column to a tag whose text is extracted. `attributes` maps an output column to a
    (tag, attribute) pair. Both use the first element with that tag, and give null if there is no match.
    """
    tags = list(text_tags.values())
    tag_attributes = list(attributes.values())

    @F.pandas_udf("texts array<string>, attributes array<string>, link_count int")
    def parse_pages(documents: pd.Series) -> pd.DataFrame:
        summaries = [
            _summary(document or "", tags, tag_attributes) for document in documents
        ]
        return pd.DataFrame(summaries, columns=["texts", "attributes", "link_count"])

    return pages.withColumn("_page", parse_pages(html_column)).select(
        *(name for name in pages.columns if name != html_column),
        *(
            _normalize_whitespace(F.col("_page.texts")[index]).alias(name)
            for index, name in enumerate(text_tags)
        ),
        *(
            F.col("_page.attributes")[index].alias(name)
            for index, name in enumerate(attributes)
        ),
        "_page.link_count",
    )


def extract_links(files: DataFrame, page_url: Column, keep: Sequence[str]) -> DataFrame:
    """Return one row per link in the HTML files, with `link_no`, `href`, the absolute `url` and `anchor_text`."""
    files_with_url = files.withColumn("_page_url", page_url)
    links = decode_files(
        files_with_url,
        _links,
        "link_no int, href string, anchor_text string",
        [*keep, "_page_url"],
    )
    url = resolve_url("_page_url", "href").alias("url")
    return links.select(
        *keep,
        "link_no",
        "href",
        url,
        _normalize_whitespace("anchor_text").alias("anchor_text"),
    )


def extract_tables(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per HTML table cell, numbered by table, row and cell. Omitted end tags are inferred."""
    schema = (
        "table_no int, row_no int, cell_no int, is_header boolean, cell_text string"
    )
    return (
        decode_files(files, _cells, schema, keep)
        .withColumn("cell_text", _normalize_whitespace("cell_text"))
        .drop("problem")
    )


def _normalize_whitespace(text: ColumnOrName) -> Column:
    return F.trim(F.regexp_replace(text, f"[{_ASCII_WHITESPACE}]+", " "))


class _Tokenizer(HTMLParser):
    """Collects ("start", tag, attributes), ("end", tag, None), ("text", None, text) and ("comment", None, None)."""

    def __init__(self):
        HTMLParser.__init__(self)
        self.tokens = []

    def handle_starttag(self, tag, attrs):
        self.tokens.append(
            ("start", tag, {name: value or "" for name, value in reversed(attrs)})
        )

    def handle_endtag(self, tag):
        self.tokens.append(("end", tag, None))

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.tokens.append(("text", None, data))

    def handle_comment(self, data):
        self.tokens.append(("comment", None, None))

    def parse_marked_section(self, i, report=1):
        """Parse "<![...>" as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i, report)


def _tokens(html: str) -> list[tuple]:
    tokenizer = _Tokenizer()
    tokenizer.feed(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    if not tokenizer.rawdata.startswith("<!--"):
        tokenizer.close()
    return tokenizer.tokens


def _summary(
    html: str, tags: list[str], tag_attributes: list[tuple[str, str]]
) -> tuple:
    tokens = _tokens(html)
    first_index = {
        tag: index
        for index, (kind, tag, _) in reversed(list(enumerate(tokens)))
        if kind == "start"
    }
    return (
        [
            (
                _extract_element_text(tokens[first_index[tag] :])
                if tag in first_index
                else None
            )
            for tag in tags
        ],
        [
            tokens[first_index[tag]][2].get(attribute) if tag in first_index else None
            for tag, attribute in tag_attributes
        ],
        sum(
            kind == "start" and tag == "a" and "href" in value
            for kind, tag, value in tokens
        ),
    )


def _extract_element_text(tokens: list[tuple]) -> str:
    element_tag = tokens[0][1]
    depth = 0
    parts = []
    for kind, tag, value in tokens:
        if tag == element_tag:
            depth += 1 if kind == "start" else -1
        if not depth:
            break
        parts.append(value if kind == "text" else " ")
    return "".join(parts)


def _links(_: str, content: bytes) -> Iterator[tuple]:
    links, text_parts = [], []
    for kind, tag, value in _tokens(content.decode("utf-8-sig", "replace")):
        if kind == "text":
            text_parts.append(value)
        elif tag == "a":
            text_parts = []
            if kind == "start" and "href" in value:
                links.append((value["href"].strip(_ASCII_WHITESPACE), text_parts))
    return (
        (link_no, href, "".join(parts))
        for link_no, (href, parts) in enumerate(links, 1)
    )


class _TableParseState:
    def __init__(self, number: int):
        self.number, self.row, self.cell = number, 0, 0
        self.in_row, self.text = False, []

    def start_row(self) -> None:
        self.row = self.row + 1
        self.cell = 0
        self.in_row = True


def _cells(_: str, content: bytes) -> Iterator[tuple]:
    cells, table_stack, table_count = [], [], 0
    for kind, tag, value in _tokens(content.decode("utf-8-sig", "replace")):
        if kind == "text":
            for table in table_stack:
                table.text.append(value)
        elif (kind, tag) == ("start", "table"):
            table_count += 1
            table_stack.append(_TableParseState(table_count))
        elif table_stack and tag == "table":
            table_stack.pop()
        elif table_stack and tag in ("td", "th", "tr", "thead", "tbody", "tfoot"):
            table = table_stack[-1]
            table.text = []
            if (kind, tag) == ("start", "tr"):
                table.start_row()
            elif tag not in ("td", "th"):
                table.in_row = False
            elif kind == "start":
                if not table.in_row:
                    table.start_row()
                table.cell += 1
                cells.append(
                    (table.number, table.row, table.cell, tag == "th", table.text)
                )
    return ((*cell_metadata, "".join(parts)) for *cell_metadata, parts in cells)
