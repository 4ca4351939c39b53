"""Jobs that rebuild values, counters, hashes, sets, queues and leaderboards from the command log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.temporal import Duration, TimestampLike, duration, moment
from polyloom.functions.variants import to_json_text
from polyloom.jobs.run import Run
from polyloom.jobs.shop import AS_OF, load, stream
from polyloom.operators import keyvalue
from polyloom.operators.counters import CounterStore, counter_changes
from polyloom.operators.keyvalue import KEY_COLUMNS
from polyloom.operators.relational import lookup_with_fallback
from polyloom.plans.skew import with_group_totals
from polyloom.plans.workspace import materialize
from polyloom.streaming.runner import run_in_batches

USER_KEY_PREFIX = "user:"


def kv_live_values(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Return the value and remaining TTL of each key that is live at `as_of`."""
    return keyvalue.live_values(load(spark, data_dir, "kv_commands"), as_of)


def kv_conditional_writes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the outcome of each set-if-absent, set-if-present and compare-and-set write, and save the final values."""
    writes = materialize(
        keyvalue.conditional_writes(load(spark, data_dir, "kv_commands"))
    )
    final_values = (
        writes.groupBy(*KEY_COLUMNS)
        .agg(F.max_by("value_after", "seq").alias("val"))
        .dropna()
    )
    Run(spark, "kv_conditional_writes", output).save("values", final_values)
    return writes.filter(F.col("command").isin(*keyvalue.CONDITIONAL_WRITES))


def kv_counters(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge batches of possibly out-of-order increments, decrements and deletes into a persistent counter table."""
    run = Run(spark, "kv_counters", output)
    counters = CounterStore(spark, run.path())
    changes = counter_changes(stream(spark, data_dir, "kv_commands"))
    run.report(
        processed=run_in_batches(
            changes, run.path("checkpoint"), counters.merge, "seq", batches
        )
    )
    return counters.read()


def kv_hash_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hash with its sorted fields. Use `hash_fields` directly if a hash is too large for one row."""
    hashes = keyvalue.hash_fields(load(spark, data_dir, "kv_commands")).groupBy(
        *KEY_COLUMNS
    )
    entries = F.sort_array(F.collect_list(F.struct("kv_field", "val")))
    return hashes.agg(
        F.count("*").cast("int").alias("field_count"), entries.alias("entries")
    )


def kv_set_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each set member with the set size and the sequence number of the command that added it."""
    members = keyvalue.set_members(
        load(spark, data_dir, "kv_commands")
    ).withColumnRenamed("kv_field", "member")
    return with_group_totals(members, KEY_COLUMNS, set_size=F.count("added_seq"))


def kv_queue_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending items in each queue, from head to tail."""
    return keyvalue.queue_items(load(spark, data_dir, "kv_commands"))


def kv_leaderboards(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top `limit` members of each leaderboard by latest score."""
    top_members = keyvalue.top_members(
        keyvalue.member_scores(load(spark, data_dir, "kv_commands")), limit
    )
    result = top_members.select(
        *KEY_COLUMNS, "rank", "kv_field", "score", "member_count"
    )
    return result.withColumnsRenamed({"rank": "board_rank", "kv_field": "member"})


def kv_leaderboard_ranks(
    spark: SparkSession, data_dir: str, start: int = 0, end: int = -1
) -> DataFrame:
    """Return each leaderboard's members ranked `start` to `end` by ascending score; -1 denotes the last rank."""
    scores = keyvalue.member_scores(load(spark, data_dir, "kv_commands"))
    return keyvalue.score_range(scores, start, end).withColumnRenamed(
        "kv_field", "member"
    )


def cache_aside_lookup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: TimestampLike = AS_OF,
    lifetime: Duration = "1 hour",
) -> DataFrame:
    """Look up requested user keys in the cache, fall back to the user table on a miss, and save the updated cache."""
    user_commands = load(spark, data_dir, "kv_commands").filter(
        F.col("kv_key").startswith(USER_KEY_PREFIX)
    )
    reads = user_commands.filter(F.col("command") == "GET")
    requests = reads.groupBy(*KEY_COLUMNS).agg(
        F.count_distinct("seq").alias("request_count")
    )
    cache = materialize(keyvalue.cached_values(user_commands, as_of))
    users = load(spark, data_dir, "user_profiles").select(
        F.concat(F.lit(USER_KEY_PREFIX), "user_id").alias("kv_key"),
        "username",
        to_json_text("user_id", "username", "full_name", "email").alias("document"),
        F.lit(moment(as_of) + duration(lifetime)).alias("new_expiry"),
    )
    results = lookup_with_fallback(
        requests, KEY_COLUMNS, {"cache": cache, "database": users}
    ).fillna({"source": "missing"})
    results = materialize(
        results.withColumn("expires_at", F.coalesce("expires_at", "new_expiry"))
    )
    new_entries = results.filter(F.col("source") == "database").select(
        *KEY_COLUMNS, F.col("document").alias("val"), "expires_at"
    )
    Run(spark, "cache_aside_lookup", output).save(
        "cache", cache.unionByName(new_entries)
    )
    return results.select(
        *KEY_COLUMNS,
        "source",
        F.col("val").alias("cached_value"),
        "username",
        "expires_at",
        "request_count",
    )
