"""Route messages to queues and subscriptions by topic. Works on both batch and streaming DataFrames."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyloom.functions.columns import null_as_false
from polyloom.functions.text import is_full_match
from polyloom.session import parallelism

BINDING_SCHEMA = "exchange_name string, exchange_type string, binding_key string, headers map<string,string>, queue_name string"
MAX_BROADCAST_BINDINGS = 100_000


def route_messages(
    messages: DataFrame,
    bindings: DataFrame,
    broadcast_threshold: int = MAX_BROADCAST_BINDINGS,
) -> DataFrame:
    """Return one row per `message_id` and matching `queue_name`. Unroutable messages get one row with a null queue.

    `bindings` follows `BINDING_SCHEMA`. A direct binding requires an equal routing key, and a fanout binding always
    matches. A topic binding matches dot-separated words, where `*` is one word and `#` is zero or more. A headers
    binding requires all its headers to match. Bindings are grouped by queue before the join, so a message that matches
    several of them is delivered once.
    """
    exchange_type = F.col("exchange_type")
    word_patterns = F.transform(F.split("binding_key", r"\."), _word_pattern)
    key_pattern = (
        F.when(exchange_type == "topic", F.array_join(word_patterns, ""))
        .when(exchange_type == "direct", _literal_word_pattern(F.col("binding_key")))
        .when(exchange_type.isin("fanout", "headers"), ".*")
        .otherwise(
            F.raise_error(F.format_string("unknown exchange type %s", exchange_type))
        )
    )
    rule = F.struct(
        F.concat(F.lit(r"(?s)\A"), key_pattern, F.lit(r"\z")).alias("pattern"),
        F.when(exchange_type == "headers", F.map_entries("headers")).alias("headers"),
    )
    bindings_by_queue = bindings.groupBy(
        F.col("exchange_name").alias("_exchange"), "queue_name"
    )
    queues = bindings_by_queue.agg(F.collect_list(rule).alias("_rules"))
    join_condition = (F.col("exchange_name") == F.col("_exchange")) & F.exists(
        "_rules", _matches_binding
    )
    if bindings.count() <= broadcast_threshold:
        return messages.join(F.broadcast(queues), join_condition, "left").drop(
            "_exchange", "_rules"
        )

    # Streaming queries have no adaptive skew handling, so salt the join to spread a hot exchange across partitions.
    num_salts = parallelism(messages.sparkSession)
    salted_queues = queues.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salt_condition = F.pmod(F.hash("message_id"), F.lit(num_salts)) == F.col("_copy")
    return messages.join(salted_queues, join_condition & salt_condition, "left").drop(
        "_exchange", "_rules", "_copy"
    )


def matches_filter(topic_filter: str) -> Column:
    """Return true where `topic` matches an MQTT-style filter: `+` is exactly one level, and a trailing `#` zero or more."""
    levels = topic_filter.split("/")
    if any("#" in level for level in levels[:-1]) or any(
        len(level) > 1 and set(level) & set("#+") for level in levels
    ):
        raise ValueError(
            f"a wildcard must be a whole level, and # the last: {topic_filter}"
        )
    pattern = "".join(
        {"+": "/[^/]*", "#": "(?:/.*)?"}.get(level, "/" + re.escape(level))
        for level in levels
    )
    return is_full_match(F.concat(F.lit("/"), "topic"), "(?s)" + pattern)


def route_by_topic_filter(
    messages: DataFrame, topic_filters: Sequence[str]
) -> DataFrame:
    """Return one row per `message_id` and matching `topic_filter`."""
    matched_filters = F.array(
        *(
            F.when(matches_filter(topic_filter), topic_filter)
            for topic_filter in dict.fromkeys(topic_filters)
        )
    )
    return messages.withColumn("topic_filter", F.explode(matched_filters)).filter(
        F.col("topic_filter").isNotNull()
    )


def _matches_binding(rule: Column) -> Column:
    headers_match = F.forall(
        rule["headers"],
        lambda header: null_as_false(
            F.col("headers")[header["key"]] == header["value"]
        ),
    )
    return F.rlike(F.concat(F.lit("."), "topic"), rule["pattern"]) & F.coalesce(
        headers_match, F.lit(True)
    )


def _word_pattern(word: Column) -> Column:
    """Return the regex for one word of a binding key, including the leading dot."""
    return (
        F.when(word == "*", r"\.[^.]*")
        .when(word == "#", r"(?:\..*)?")
        .otherwise(_literal_word_pattern(word))
    )


def _literal_word_pattern(text: Column) -> Column:
    return F.concat(F.lit(r"\."), F.regexp_replace(text, r"\p{Punct}", r"\\$0"))
