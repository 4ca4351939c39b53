"""Tests for pattern matching, templates, typed parsing and URLs. All addresses are synthetic."""

import fnmatch
import random
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from polyloom.functions import text
from polyloom.functions.urls import resolve_url
from tests.support.compare import utc

NAMES = [
    "a.tmp",
    "dir/a.tmp",
    "a.TMP",
    "a.tmp\n",
    "axtmp",
    "b1",
    "b-",
    "b]",
    "[b",
    "é(1)",
    "",
]


@pytest.mark.parametrize(
    "glob", ["*.tmp", "?.???", "b[0-9]", "b[!0-9]", "b[]]", "[b", "é(?)", "*", ""]
)
def test_matches_glob_is_consistent_with_fnmatch(evaluate, glob):
    assert evaluate(text.matches_glob("x", glob), NAMES) == [
        fnmatch.fnmatchcase(name, glob) for name in NAMES
    ]


def test_exclude_pattern_takes_precedence_over_include(evaluate):
    assert evaluate(
        text.is_selected("x", "a*", "*.tmp"), ["a.txt", "a.tmp", "b.txt"]
    ) == [True, False, False]


def test_extracts_and_validates_email_addresses(evaluate):
    raw_addresses = [
        " Ann <ann@example.test> <b>",
        " ann@example.test ",
        "<>",
        "ann@example.test\n",
        None,
    ]
    assert evaluate(text.extract_email_address("x"), raw_addresses) == [
        "ann@example.test"
    ] * 2 + ["", "ann@example.test\n", None]
    assert evaluate(text.is_email(text.extract_email_address("x")), raw_addresses) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_linear_time_email_search_matches_reference_regex(evaluate):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["a", "@", ".", "bc", "1", " ", "_", "x@y.zz"], k=25))
        for _ in range(500)
    ]
    assert evaluate(text.find_emails("x"), texts) == [
        re.findall(text.EMAIL_PATTERN, value) for value in texts
    ]
    assert evaluate(text.mask_emails("x", "$1"), texts) == [
        re.sub(text.EMAIL_PATTERN, "$1", value) for value in texts
    ]


def test_template_substitution_is_not_recursive(evaluate):
    rendered = text.render_template(
        "{name} owes ${sum} {unknown}", {"name": "x", "sum": F.lit(Decimal("-0.50"))}
    )
    assert evaluate(rendered, ["{sum}", None]) == [
        "{sum} owes $-0.50 {unknown}",
        " owes $-0.50 {unknown}",
    ]


@pytest.mark.parametrize(
    ("data_type", "good", "value", "bad"),
    [
        ("int", "-12", -12, ["1.5", "two", "3000000000"]),
        ("decimal(4,2)", "1.005", Decimal("1.01"), ["100", "5 EUR"]),
        (
            "date",
            "2024-02-29",
            date(2024, 2, 29),
            ["2025-02-29", "2025", "2025-1-1", "2025-01-01T00:00"],
        ),
        (
            "timestamp",
            "2025-01-01T08:00:00Z",
            utc("2025-01-01T08:00"),
            ["2025-01-01T24:00:00Z", "2025-01-01 08:00:00"],
        ),
        ("string", "NA", "NA", []),
    ],
)
def test_parse_as(evaluate, data_type, good, value, bad):
    parsed = evaluate(text.parse_as("x", DataType.fromDDL(data_type)), [good, "", *bad])
    assert parsed == [value, None, *[None] * len(bad)]


def test_utf8_text(evaluate):
    assert evaluate(
        text.utf8_text("x"), [" é".encode("utf-8-sig"), b"\xff"], "binary"
    ) == [" é", None]


def test_resolve_url_matches_rfc_3986_examples(evaluate):
    examples = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g/": "http://a/b/c/g/",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g//h?#": "http://a/b/c/g//h?#",
    }
    assert evaluate(resolve_url(F.lit("http://a/b/c/d;p?q"), "x"), examples) == list(
        examples.values()
    )
