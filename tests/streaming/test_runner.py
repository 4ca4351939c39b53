"""Tests for running streaming queries and writing to sinks."""

import threading

from polyloom.streaming.aggregates import deduplicate
from polyloom.streaming.runner import Pacing, run_stream
from polyloom.streaming.topics import FileTopic
from tests.support.compare import collect_sorted_rows
from tests.support.plans import get_query_plan


def test_stateful_stream_sink_uses_adaptive_query_execution(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path / "topic"), "id long")
    plans = []
    topic.publish(spark.range(3))
    deduped_df = deduplicate(topic.subscribe(), ["id"])
    run_stream(
        deduped_df,
        str(tmp_path / "checkpoint"),
        lambda df, _: plans.append(get_query_plan(df.distinct())),
    )
    assert "AdaptiveSparkPlan" in plans[0]


def test_long_running_stream_processes_new_files_until_stopped(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path / "topic"), "id long")
    received = []
    done = threading.Event()
    topic.publish(spark.range(2))

    def sink(df, batch):
        received.extend(collect_sorted_rows(df))
        if batch.number == 0:
            topic.publish(spark.range(3))
        else:
            done.set()

    def stop_when_done():
        done.wait(60)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()

    threading.Thread(target=stop_when_done).start()
    deduped_df = deduplicate(topic.subscribe(), ["id"])
    assert (
        run_stream(
            deduped_df,
            str(tmp_path / "checkpoint"),
            sink,
            pacing=Pacing(every="100 milliseconds"),
        )
        == 3
    )
    assert received == [(0,), (1,), (2,)]
