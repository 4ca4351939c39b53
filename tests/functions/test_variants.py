"""Tests for strictly typed JSON access. The malformed documents are synthetic."""

from decimal import Decimal

from polyloom.functions import variants
from polyloom.functions.variants import parse_json, parse_object
from tests.support.compare import utc


def test_parsing_requires_exactly_one_complete_json_value(evaluate):
    malformed = [
        "",
        "{",
        '{"a": 1} x',
        "{} {}",
        "1, 2",
        "1]",
        '1,"x"]',
        "{'a': 1}",
        '{"a": NaN}',
        "[1,]",
        None,
    ]
    assert evaluate(parse_json("x").isNull(), malformed) == [True] * len(malformed)
    assert (
        evaluate(parse_json("x").isNull(), [" {}\n", "null", "1", '"a"']) == [False] * 4
    )
    assert evaluate(parse_object("x").isNull(), [" {}", "[]", "null"]) == [
        False,
        True,
        True,
    ]


def test_missing_differs_from_null_and_duplicate_keys_keep_last_value(evaluate):
    cases = {
        "{}": "missing",
        '{"a": null}': "null",
        '{"a": 1e3}': "number",
        '{"a": 1, "a": "1"}': "string",
        '{"a": false}': "boolean",
        '{"a": []}': "array",
        '{"a": {}}': "object",
    }
    document = parse_json("x")
    assert evaluate(variants.json_type(document, "$.a"), cases) == list(cases.values())
    assert evaluate(variants.has_field(document, "$.a"), cases) == [
        type_name != "missing" for type_name in cases.values()
    ]
    assert evaluate(variants.has_type(document, "$.a", "null"), cases) == [
        type_name == "null" for type_name in cases.values()
    ]


def test_getters_do_not_coerce_json_types(evaluate):
    values = ["5", "5.0", '"5"', "true", "99999999999999999999"]
    assert evaluate(variants.get_integer(parse_json("x")), values) == [
        5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(variants.get_number(parse_json("x")), values) == [
        5.0,
        5.0,
        None,
        None,
        1e20,
    ]
    assert evaluate(variants.get_string(parse_json("x")), values) == [
        None,
        None,
        "5",
        None,
        None,
    ]
    assert evaluate(variants.get_boolean(parse_json("x")), values) == [
        None,
        None,
        None,
        True,
        None,
    ]


def test_type_mismatch_does_not_affect_sibling_fields(evaluate):
    schema = "items array<struct<n int, price decimal(4,2)>>, `a.b` map<string,int>, at timestamp"
    document = """{"items": [{"n": "1", "price": 1.005}, 7, {"n": 2, "price": 100}, null],
                   "a.b": {"k": 1, "l": "1"}, "at": "2025-01-01T00:00:00Z", "other": 1}"""
    assert evaluate(
        variants.conform_to_schema(parse_json("x"), schema), [document, "[]"]
    ) == [
        {
            "items": [
                {"n": None, "price": Decimal("1.01")},
                None,
                {"n": 2, "price": None},
                None,
            ],
            "a.b": [("k", 1), ("l", None)],
            "at": utc("2025-01-01"),
        },
        None,
    ]
