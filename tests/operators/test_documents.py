"""Test nested document reshaping and updates, and directory search scopes."""

import pytest
from pyspark.sql import functions as F

from polyloom.functions.nested import map_put
from polyloom.operators import documents
from polyloom.operators.directory import in_scope
from tests.support.compare import assert_same_rows


@pytest.fixture
def users(frame):
    return frame(
        "id int, home struct<city string, zip string, phones array<string>>, prefs map<string,string>",
        (1, ("Oslo", "01", ["a", "b"]), {"mail": "no", "theme": "dark"}),
        (2, ("Rome", None, []), None),
        (3, None, {}),
    )


def test_projections_preserve_nested_structure(users):
    expected = [(1, ("Oslo",)), (2, ("Rome",)), (3, None)]
    assert_same_rows(documents.keep_fields(users, "id", "home.city"), expected)
    assert_same_rows(
        documents.drop_fields(users, "prefs", "home.zip", "home.phones"), expected
    )


def test_unwind_explodes_nested_array(users):
    unwound = documents.unwind(users, "home.phones", keep_empty=True, index="place")
    expected = [(1, 0, "a"), (1, 1, "b"), (2, None, None), (3, None, None)]
    assert_same_rows(unwound.select("id", "place", "home.phones"), expected)
    assert documents.unwind(users, "home.phones").count() == 2


def test_noop_update_is_matched_but_not_modified(users):
    updated = documents.update_many(
        users, F.col("home.city") > "", {"prefs": map_put("prefs", "mail", "no")}
    )
    expected = [(1, True, False), (2, True, True), (3, False, False)]
    assert_same_rows(updated.select("id", "matched", "modified"), expected)


def test_update_one_selects_smallest_matching_key(users):
    updated = documents.update_one(
        users, "id", F.col("id") > 1, {"home.zip": F.lit("00"), "new": F.lit(1)}
    )
    assert_same_rows(
        updated.select("id", "home.zip", "new"),
        [(1, "01", None), (2, "00", 1), (3, None, None)],
    )


def test_patch_deep_merges_nested_fields(users, frame):
    schema = "id int, home struct<zip string>, prefs map<string,string>"
    patches = frame(
        schema, (1, ("02",), {"mail": "yes"}), (3, ("03",), None), (4, ("04",), None)
    )
    patched = documents.patch(users, patches, ["id"]).select(
        "id", "home.city", "home.zip", "prefs.mail", "prefs.theme"
    )
    expected = [
        (1, "Oslo", "02", "yes", "dark"),
        (2, "Rome", None, None, None),
        (3, None, "03", None, None),
    ]
    assert_same_rows(patched, expected)


@pytest.mark.parametrize(
    ("scope", "found"), [("base", [0]), ("level", [1, 2]), ("subtree", [0, 1, 2, 3])]
)
def test_directory_scopes(evaluate, scope, found):
    names = [
        "OU=a , dc=x",
        "cn=1,ou=a,dc=x",
        r"cn=D\, J,ou=a,dc=x",
        "cn=1,ou=b,ou=a,dc=x",
        "xou=a,dc=x",
        "dc=x",
        None,
    ]
    assert evaluate(in_scope("x", "ou=A,dc=x", scope), names) == [
        index in found for index in range(len(names))
    ]
