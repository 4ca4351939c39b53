"""Tests for message routing by exchange bindings and topic filters."""

import pytest

from polyloom.streaming.routing import (
    BINDING_SCHEMA,
    MAX_BROADCAST_BINDINGS,
    route_by_topic_filter,
    matches_filter,
    route_messages,
)
from tests.support.compare import assert_same_rows

MESSAGE_SCHEMA = "exchange_name string, topic string, headers map<string,string>"
ROUTING_KEYS = ["a", "a.b", "a.b.c", "a.", "ab", "b.a", "a.c", "a+", "a\n"]


@pytest.mark.parametrize(
    ("kind", "binding", "matching"),
    [
        ("topic", "a.*", ["a.b", "a.", "a.c"]),
        ("topic", "a.#", ["a", "a.b", "a.b.c", "a.", "a.c"]),
        ("topic", "#.a", ["a", "b.a"]),
        ("topic", "a.#.c", ["a.b.c", "a.c"]),
        ("topic", "a+", ["a+"]),
        ("direct", "a.*", []),
        ("direct", "a", ["a"]),
        ("fanout", "ignored", ROUTING_KEYS),
    ],
)
def test_message_is_routed_once_per_queue_or_left_unrouted(
    frame, kind, binding, matching
):
    messages_df = frame(MESSAGE_SCHEMA, *(("x", key, None) for key in ROUTING_KEYS))
    routed_df = route_messages(
        messages_df, frame(BINDING_SCHEMA, *[("x", kind, binding, None, "queue")] * 2)
    )
    expected = [(key, "queue" if key in matching else None) for key in ROUTING_KEYS]
    assert_same_rows(routed_df.select("topic", "queue_name"), expected)


@pytest.mark.parametrize("broadcast_bindings", [MAX_BROADCAST_BINDINGS, 0])
def test_headers_binding_requires_all_headers_to_match(frame, broadcast_bindings):
    cases = {
        "all": {"a": "1", "b": "2", "c": "3"},
        "one": {"a": "1"},
        "null": {"a": "1", "b": None},
        "none": None,
    }
    messages_df = frame(
        f"message_id string, {MESSAGE_SCHEMA}",
        *((name, "x", "", headers) for name, headers in cases.items()),
    )
    bindings_df = frame(
        BINDING_SCHEMA, ("x", "headers", None, {"a": "1", "b": "2"}, "queue")
    )
    routed_df = route_messages(messages_df, bindings_df, broadcast_bindings).select(
        "message_id", "queue_name"
    )
    assert_same_rows(
        routed_df, [("all", "queue"), ("one", None), ("null", None), ("none", None)]
    )


def test_routes_by_wildcard_topic_filters(frame):
    topics = ["home", "home/", "homes/x", "home//status", "home/a/b/status", "Home/a"]
    topics_by_filter = {
        "home/#": ["home", "home/", "home//status", "home/a/b/status"],
        "home/+/status": ["home//status"],
        "+": ["home"],
    }
    routed_df = route_by_topic_filter(
        frame("topic string", *((topic,) for topic in topics)), list(topics_by_filter)
    )
    assert_same_rows(
        routed_df,
        [
            (topic, pattern)
            for pattern, matching in topics_by_filter.items()
            for topic in matching
        ],
    )


@pytest.mark.parametrize("text", ["a/#/b", "a+/b", "a#"])
def test_rejects_malformed_filters(text):
    with pytest.raises(ValueError, match="wildcard"):
        matches_filter(text)
