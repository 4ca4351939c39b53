"""Tests for topics and message encoding."""

from polyloom.sources.table import BatchId
from polyloom.streaming.runner import Pacing, run_stream
from polyloom.streaming.topics import (
    FileTopic,
    decode_payloads,
    from_kafka_records,
    to_messages,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows, utc


def test_subscriber_receives_each_batch_exactly_once_across_restarts(
    spark, frame, tmp_path
):
    topic = FileTopic(spark, str(tmp_path / "a topic"), "id int")
    received = []

    def consume():
        stream_df = topic.subscribe(Pacing(files_per_batch=1))
        return run_stream(
            stream_df,
            str(tmp_path / "checkpoint"),
            lambda df, _: received.extend(collect_sorted_rows(df)),
        )

    assert consume() == 0
    assert [
        topic.publish(frame("id int", (1,)), BatchId("writer", 0)) for _ in range(2)
    ] == [1, 0]
    frame("id int", (99,)).write.parquet(
        str(tmp_path / "a topic" / "_draft-of-a-crashed-writer")
    )
    assert consume() == 1
    assert topic.publish_new(frame("id int", (1,), (2,)), ["id"]) == 1
    assert consume() == 1
    assert received == [(1,), (2,)]


def test_message_encoding_round_trips(frame):
    df = frame(
        "id long, tags array<string>, at timestamp, ratio double",
        (2**62 + 1, ["é\n", None, ""], utc("2025-01-01T00:00:00.000001"), 1e-30),
        (2, [], None, 1.0),
        (3, None, None, None),
    )
    assert_same_rows(
        decode_payloads(to_messages(df, "topic", "id"), df.schema).select("body.*"), df
    )


def test_converts_kafka_records_to_messages(frame):
    schema = """key binary, value binary, topic string, partition int, offset long, timestamp timestamp,
                headers array<struct<key string, value binary>>"""
    sent_at = utc("2025-01-01")
    duplicate_headers = [("h", b"1"), ("h", b"2")]
    kafka_df = frame(
        schema,
        (b"k", b"{}", "t", 0, 7, sent_at, duplicate_headers),
        (None, None, "t", 0, 8, sent_at, None),
    )
    expected = [
        ("t", 0, 7, sent_at, "k", "{}", [("h", "2")]),
        ("t", 0, 8, sent_at, None, None, None),
    ]
    assert_same_rows(from_kafka_records(kafka_df), expected)
