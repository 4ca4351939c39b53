"""Tests for array and map predicates and transformations."""

from polyloom.functions import nested

LISTS = [["a", None, "b", "a"], [], None]


def test_array_predicates_never_return_null(evaluate):
    for predicate in (
        nested.contains_any("x", ["b", "z"]),
        nested.contains_all("x", ["a", "b"]),
        nested.any_element("x", lambda element: element > "a"),
        nested.has_size("x", 4),
    ):
        assert evaluate(predicate, LISTS, "array<string>") == [True, False, False]
    assert evaluate(nested.contains("x", "z"), LISTS, "array<string>") == [False] * 3


def test_array_updates_preserve_order_and_null_elements(evaluate):
    assert evaluate(nested.append("x", "z"), LISTS, "array<string>") == [
        [*LISTS[0], "z"],
        ["z"],
        ["z"],
    ]
    assert evaluate(nested.prepend("x", "z"), LISTS, "array<string>") == [
        ["z", *LISTS[0]],
        ["z"],
        ["z"],
    ]
    assert evaluate(nested.add_to_set("x", "a"), LISTS, "array<string>") == [
        LISTS[0],
        ["a"],
        ["a"],
    ]
    assert evaluate(nested.remove_all("x", "a"), LISTS, "array<string>") == [
        [None, "b"],
        [],
        None,
    ]


def test_map_put_overwrites_existing_key(evaluate):
    entries = nested.sorted_entries(nested.map_put("x", "a", "new"))
    assert evaluate(entries, [{"b": None, "a": "old"}, None], "map<string,string>") == [
        [{"key": "a", "value": "new"}, {"key": "b", "value": None}],
        [{"key": "a", "value": "new"}],
    ]
