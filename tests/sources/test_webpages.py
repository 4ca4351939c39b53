"""Tests for extracting text, links and tables from malformed HTML."""

from pyspark.sql import functions as F

from polyloom.sources.webpages import extract_links, extract_tables, summarise_pages
from tests.support.compare import assert_same_rows


def test_extracts_element_text(frame):
    expected_by_html = {
        "<HTML LANG=de lang=en><Article>a<b>b</b><!--<p>-->c < d<article>e</article>&amp;lt;&nbsp;</ARTICLE>f": (
            "a b c < d e &lt;\xa0",
            "de",
            0,
        ),
        '<script>"<article><a href=x>"</script><article>open<p>to <a href>end<!-- cut': (
            "open to end",
            None,
            1,
        ),
        "<article><style>p{}</style></article><a name=x><![broken": ("", None, 0),
        "<![odd section]><article>still read": ("still read", None, 0),
        f"<a href='&#{'9' * 5000};'><article>&#{'9' * 5000};&#{'0' * 5000}65;": (
            "\N{REPLACEMENT CHARACTER}A",
            None,
            1,
        ),
        None: (None, None, 0),
    }
    df = frame("html string", *((html,) for html in expected_by_html))
    assert_same_rows(
        summarise_pages(df, "html", {"text": "article"}, {"lang": ("html", "lang")}),
        expected_by_html.values(),
    )


def test_extracts_and_resolves_links(files):
    page = b"<A HREF=' ../x?a=1&amp;b=2 '>one<b>two</b>\n three<a href=#top></a>outside<a name=n>no</a>"
    links_df = extract_links(
        files({"page": page}), F.lit("https://example.test/a/b/c.html"), []
    )
    assert_same_rows(
        links_df,
        [
            (1, "../x?a=1&b=2", "https://example.test/a/x?a=1&b=2", "onetwo three"),
            (2, "#top", "https://example.test/a/b/c.html#top", ""),
        ],
    )


def test_extracts_tables_with_implied_tags_and_nesting(files):
    page = b"<td>stray<table><th>h<tr></tr><tr><td>a</td>between<td>b<table><tr><td>in</table>c<td></table>after"
    outer_cells = [
        (1, 1, 1, True, "h"),
        (1, 3, 1, False, "a"),
        (1, 3, 2, False, "binc"),
        (1, 3, 3, False, ""),
    ]
    assert_same_rows(
        extract_tables(files({"page": page}), []),
        [*outer_cells, (2, 1, 1, False, "in")],
    )
