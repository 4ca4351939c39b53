"""Ranked phrase search and proximity search over a positional index.

Queries are distributed to the index buckets, where positions are compared locally. Only one count per document and
phrase is shuffled, no matter how common the terms are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polyloom.functions.analysis import written_words
from polyloom.functions.columns import alias_columns
from polyloom.functions.numeric import sum_or_zero
from polyloom.operators.search import phrases
from polyloom.operators.search.phrases import (
    PhraseIndex,
    PhraseSearch,
    document_lengths,
    extract_terms,
)
from polyloom.operators.search.ranking import bm25, by_relevance
from polyloom.plans.products import SCORE_DIGITS, TASK_ROWS
from polyloom.plans.skew import top_n_per_key
from polyloom.plans.workspace import materialize, materialize_with_metrics
from polyloom.session import parallelism
from polyloom.sources.filesystem import join_path
from polyloom.sources.keyed import KeyedTable
from polyloom.sources.table import BatchId

_CLAUSE_PATTERN = r'-?"[^"]*"|[^\s"]+'
_ROW_BYTES = 64
_NO_POSITION = 2**31 - 1


class RankedPhraseIndex(PhraseIndex):
    """A `PhraseIndex` that also stores each document's token count in the table `<name>_lengths`."""

    def __init__(
        self, spark: SparkSession, name: str, path: str, buckets: int | None = None
    ):
        super().__init__(spark, name, path, buckets)
        location = join_path(path, "lengths")
        schema = "doc_id bigint, length int"
        self.lengths = KeyedTable(
            spark,
            f"{name}_lengths",
            location,
            schema,
            "doc_id",
            (),
            self.texts.buckets,
            False,
        )

    def add(
        self, documents: DataFrame, batch: BatchId = BatchId("all")
    ) -> RankedPhraseIndex:
        """Index documents with `PhraseIndex.add` and store their lengths."""
        super().add(documents, batch)
        self.lengths.append(document_lengths(self.postings.read(batch)), batch)
        return self

    def read_lengths(self) -> DataFrame:
        return self.lengths.read()


def text_search(
    index: PhraseSearch, queries: DataFrame, size: int = 10, window: int = 20
) -> DataFrame:
    """Return the top `size` documents per distinct `query`, with `hit_rank`, `score`, `best_phrase` and its `snippet`.

    A hit must match every quoted phrase, no clause prefixed with a minus, and at least one phrase or word. Its score
    is the sum of the BM25 scores of the matched clauses, treating each phrase as a single term. Null queries and
    queries with only exclusions return no hits.
    """
    clauses = materialize(_parse_clauses(queries))
    lengths = index.read_lengths()
    occurrences = index.occurrences(clauses)
    counts = occurrences.groupBy("doc_id", "phrase").agg(
        F.count("*").alias("frequency")
    )
    term_freqs, freq_metrics = materialize_with_metrics(counts, rows=F.count("*"))
    doc_freqs = term_freqs.groupBy("phrase").agg(F.count("*").alias("holders"))
    totals = lengths.agg(
        *alias_columns(doc_count=F.count("*"), token_count=sum_or_zero("length"))
    ).first()
    corpus_stats = {name: F.lit(total) for name, total in totals.asDict().items()}

    clause_stats = _materialize_for_join(
        clauses.join(doc_freqs, "phrase").withColumns(corpus_stats)
    )
    num_partitions = max(
        parallelism(queries.sparkSession), math.ceil(freq_metrics["rows"] / TASK_ROWS)
    )
    with_lengths = term_freqs.repartition(num_partitions, "doc_id").join(
        lengths.hint("merge"), "doc_id"
    )
    scored = with_lengths.join(clause_stats, "phrase").withColumn("part", bm25())
    best_phrase = F.min_by("phrase", F.struct(-F.round("part", SCORE_DIGITS), "phrase"))
    is_hit = (F.count_if("required") == F.max("required_count")) & ~F.bool_or(
        "excluded"
    )
    docs = scored.groupBy("doc_id", "query").agg(
        *alias_columns(score=F.sum("part"), phrase=best_phrase, is_hit=is_hit)
    )
    ranked = top_n_per_key(
        docs.filter("is_hit"), ["query"], by_relevance(), size, "hit_rank"
    )
    top_n, top_n_metrics = materialize_with_metrics(ranked, rows=F.count("*"))

    if top_n_metrics["rows"] <= phrases.PUSHED_PROBES:
        # Push the ids down to the scans to prune buckets with no hits.
        occurrences = occurrences.filter(
            F.col("doc_id").isin(top_n.select("doc_id").toArrow()[0].to_pylist())
        )
    keys = ["doc_id", "phrase"]
    passages = index.passages(
        occurrences.join(_materialize_for_join(top_n.select(*keys)), keys, "left_semi"),
        window,
    )
    hits = top_n.join(passages, keys).withColumnRenamed("phrase", "best_phrase")
    return hits.select("query", "hit_rank", "doc_id", "score", "best_phrase", "snippet")


def near(index: PhraseSearch, queries: DataFrame, within: int) -> DataFrame:
    """Find documents that contain all distinct terms of a `query`, in any order, in a span of up to `within` tokens.

    `start` and `span` are the first position and token count of the shortest such span. Ties go to the earliest.
    This avoids a self-join on positions: a span starting at a given position must extend to every term's first
    occurrence and to the next occurrence of every term seen before that position, so its end is a running maximum.
    """
    terms = (
        queries.select("query")
        .distinct()
        .withColumn("phrase", F.explode(written_words("query")))
    )
    terms = (
        terms.groupBy("query", F.lower("phrase"))
        .agg(F.min("phrase").alias("phrase"))
        .select("query", "phrase")
    )
    terms = terms.withColumn(
        "word_count", F.count("*").over(Window.partitionBy("query"))
    )
    matches = index.occurrences(terms).join(_materialize_for_join(terms), "phrase")

    doc_window = Window.partitionBy("doc_id", "query")
    term_window = Window.partitionBy("doc_id", "query", "phrase").orderBy("start")
    first = F.when(F.lag("start").over(term_window).isNull(), F.col("start"))
    with_next = matches.withColumns(
        {
            "first": first,
            "successor": F.lead("start", 1, _NO_POSITION).over(term_window),
        }
    )
    preceding_window = doc_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    end = F.greatest(
        F.max("first").over(doc_window), F.max("successor").over(preceding_window)
    )
    spans = with_next.withColumns(
        {
            "end": end,
            "has_all": F.count("first").over(doc_window) == F.col("word_count"),
        }
    )
    valid = spans.filter(F.col("has_all") & (F.col("end") < _NO_POSITION)).withColumn(
        "span", F.expr("end - start + 1")
    )
    grouped = valid.filter(F.col("span") <= within).groupBy("query", "doc_id")
    return grouped.agg(
        *alias_columns(
            start=F.min_by("start", F.struct("span", "start")), span=F.min("span")
        )
    )


def _parse_clauses(queries: DataFrame) -> DataFrame:
    """Parse each `query` into distinct `phrase` rows with `required`, `excluded` and the query's `required_count`."""
    clause = F.explode(F.regexp_extract_all("query", F.lit(_CLAUSE_PATTERN), 0))
    parsed = (
        queries.select("query")
        .distinct()
        .withColumn("piece", clause)
        .withColumn("terms", extract_terms("piece"))
    )
    clauses = (
        parsed.filter(F.array_size("terms") > 0)
        .groupBy("query", "terms")
        .agg(
            F.min(F.array_join(written_words("piece"), " ")).alias("phrase"),
            F.bool_or(F.col("piece").startswith('"')).alias("required"),
            F.bool_or(F.col("piece").startswith("-")).alias("excluded"),
        )
    )
    return clauses.withColumn(
        "required_count", F.count_if("required").over(Window.partitionBy("query"))
    ).drop("terms")


def _materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize `df` for a join with postings, adding a broadcast hint if its measured size is small enough."""
    size = sum_or_zero(F.octet_length(F.concat_ws("", *df.columns)) + _ROW_BYTES)
    materialized, metrics = materialize_with_metrics(df, size=size)
    return (
        F.broadcast(materialized)
        if metrics["size"] <= phrases.BROADCAST_BYTES
        else materialized
    )
