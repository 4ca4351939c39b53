"""Phrase and proximity search over articles and product names using positional indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.analysis import written_words
from polyloom.jobs.run import Run
from polyloom.jobs.shop import load, stream
from polyloom.operators.search.live import LivePhraseIndex
from polyloom.operators.search.phrases import (
    PhraseIndex,
    estimate_bucket_count,
    extract_terms,
)
from polyloom.operators.search.positional import RankedPhraseIndex, near, text_search
from polyloom.sources.filesystem import Folder
from polyloom.sources.records import from_records
from polyloom.sources.table import BatchId
from polyloom.streaming.runner import run_in_batches

PHRASES = ("of the", "it is", "the the", "and in the", "de la", "für der")
SAMPLE_QUERIES = (
    '"of the" with -this',
    '"it is" "in the"',
    'that was -"to the"',
    '"de la" que',
    "für der und -die",
)
PROXIMITY_QUERIES = (
    "this with",
    "it is for",
    "that was by the",
    "de la que",
    "für und der",
)


def search_phrase_snippets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    phrases: DataFrame | None = None,
) -> DataFrame:
    """Build a positional index of all articles and return the best snippet of the articles matching each `phrase`."""
    run = Run(spark, "search_phrase_snippets", output)
    articles = load(spark, data_dir, "documents")
    index = PhraseIndex(
        spark,
        run.catalog_name("articles"),
        run.new_folder("index"),
        estimate_bucket_count(articles),
    )
    index.add(articles)
    return index.search(
        from_records(spark, zip(PHRASES), "phrase string")
        if phrases is None
        else phrases
    )


def search_quoted_ranked(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    queries: DataFrame | None = None,
    size: int = 10,
) -> DataFrame:
    """Rank articles for each `query` of terms, quoted phrases and exclusions, and return a snippet for each hit."""
    run = Run(spark, "search_quoted_ranked", output)
    articles = load(spark, data_dir, "documents")
    index = RankedPhraseIndex(
        spark,
        run.catalog_name("articles"),
        run.new_folder("index"),
        estimate_bucket_count(articles),
    )
    index.add(articles)
    queries = (
        from_records(spark, zip(SAMPLE_QUERIES), "query string")
        if queries is None
        else queries
    )
    return text_search(index, queries, size)


def search_nearby_words(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    queries: DataFrame | None = None,
    within: int = 8,
) -> DataFrame:
    """Run a proximity search for each `query`, returning matching articles and the shortest span with all terms."""
    run = Run(spark, "search_nearby_words", output)
    articles = load(spark, data_dir, "documents")
    index = PhraseIndex(
        spark,
        run.catalog_name("articles"),
        run.new_folder("index"),
        estimate_bucket_count(articles),
    )
    index.add(articles)
    return near(
        index,
        (
            from_records(spark, zip(PROXIMITY_QUERIES), "query string")
            if queries is None
            else queries
        ),
        within,
    )


def search_phrase_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = 2,
    compact_after: int = 32,
) -> DataFrame:
    """Incrementally update a positional index of product names and query it with every phrase users searched for.

    Inserts and replacements upsert a name, and deletes remove it. Later runs read only new change files.
    The index is compacted once it has more than `compact_after` batches.
    """
    run = Run(spark, "search_phrase_updates", output)
    change_columns = ["doc_id", "text", "version"]

    def load_snapshot() -> DataFrame:
        return (
            load(spark, data_dir, "products")
            .select("product_id", "product_name", F.lit(None))
            .toDF(*change_columns)
        )

    bucket_count = (
        None
        if Folder(spark, run.path("index")).list()
        else estimate_bucket_count(load_snapshot())
    )
    index = LivePhraseIndex(
        spark, run.catalog_name("names"), run.path("index"), bucket_count
    )
    if not index.batch_count:
        index.apply(load_snapshot(), BatchId("first snapshot"))
    writes = stream(spark, data_dir, "product_writes").filter(
        F.col("op").isin("insert", "replace", "delete")
    )
    changes = writes.select(
        "product_id", F.when(F.col("op") != "delete", F.col("product_name")), "seq"
    ).toDF(*change_columns)
    run.report(
        processed=run_in_batches(
            changes, run.path("checkpoint"), index.apply, "version", batches
        )
    )
    if index.batch_count > compact_after:
        run.report(retired_copy=index.compact())
    hits = index.search(_extract_search_phrases(load(spark, data_dir, "web_events")))
    return hits.withColumnRenamed("doc_id", "product_id")


def _extract_search_phrases(events: DataFrame) -> DataFrame:
    """Return multi-word searches as `phrase`, deduplicated case-insensitively by keeping the first in sort order."""
    words = written_words("search_text")
    searches = (
        events.select("search_text").dropna().distinct().filter(F.array_size(words) > 1)
    )
    phrases = searches.select(
        extract_terms("search_text").alias("terms"),
        F.array_join(words, " ").alias("phrase"),
    )
    return phrases.groupBy("terms").agg(F.min("phrase").alias("phrase")).drop("terms")
