"""Test row-level operators: log parsing and custom handlers."""

import math

import pytest

from polyloom.operators.handlers import map_rows
from polyloom.operators.logs import parse_lines
from tests.support.compare import assert_same_rows, utc


def test_parse_lines_parses_valid_lines_and_rejects_malformed_lines(frame):
    ts_text = "2025-01-05T08:00:00Z"
    timestamp = utc("2025-01-05T08:00")
    messages = {
        "a duration_ms=1 duration_ms=02": ("a duration_ms=1", 2),
        "a duration_ms=1234567890": ("a duration_ms=1234567890", None),
        "$1\r\\": ("$1\r\\", None),
        "": ("", None),
    }
    # Synthetic log lines that are deliberately malformed.
    malformed = [
        "2025-02-30T08:00:00Z INFO [s] m",
        f"{ts_text}  INFO [s] m",
        f"{ts_text} INFO [] m",
        f"{ts_text} INFO [s]",
    ]
    lines = frame(
        "line string",
        *((f"{ts_text} info [a [b] {message}",) for message in messages),
        *zip(malformed),
    )
    parsed = [
        (timestamp, "info", "a [b", *fields, None) for fields in messages.values()
    ]
    assert_same_rows(
        parse_lines(lines), parsed + [(*[None] * 5, line) for line in malformed]
    )


def test_map_rows_emits_zero_or_more_rows_and_captures_handler_errors(frame):
    def handler(row):
        results = {
            "one": {"n": 1},
            "many": [{"n": 2}, {}],
            "none": None,
            "mistyped": {"n": "x"},
            "unknown": {"m": 1},
        }
        return results[row["tags"]["case"]]

    cases = ["one", "many", "none", "mistyped", "unknown", "raises"]
    df = frame(
        "case string, tags map<string,string>",
        *((case, {"case": case}) for case in cases),
    )
    actual = map_rows(df.coalesce(1), handler, "n int", keep=["case"]).selectExpr(
        "case", "n", "error IS NOT NULL"
    )
    error_rows = [(case, None, True) for case in cases[3:]]
    assert_same_rows(
        actual,
        [("one", 1, False), ("many", 2, False), ("many", None, False), *error_rows],
    )
