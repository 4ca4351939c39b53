"""Exact phrase search and snippet highlighting over a positional index.

The index is sharded by document: a document's text and postings are co-located in one bucket. No term can become a hot
key, and once the phrases are distributed to the buckets, position intersection, passage selection and snippet
extraction all run locally. Each posting also stores the next term (Williams et al., 2004), so a phrase of very common
words reads bigram postings instead of the postings of each word.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polyloom.functions.analysis import text_pieces, written_words
from polyloom.functions.columns import any_of, evaluate_once, alias_columns
from polyloom.functions.numeric import sum_or_zero
from polyloom.plans.workspace import materialize_with_metrics
from polyloom.session import parallelism
from polyloom.sources.filesystem import join_path
from polyloom.sources.keyed import KeyedTable
from polyloom.sources.table import BatchId

# Maximum total size of phrases to broadcast. Above this, the join shuffles the postings.
BROADCAST_BYTES = 32 << 20
# Maximum number of probes whose terms are pushed down as filters, letting the scan skip pages of other terms.
PUSHED_PROBES = 1000
# Maximum number of bigrams that get their own predicate. Every scanned row is tested against each one in turn.
PUSHED_PAIRS = 20
# Target text size per bucket. A single task sorts the bucket's postings, which need about 20x as much memory.
BUCKET_BYTES = 8 << 20

POSTINGS_SCHEMA = "term string, next_term string, doc_id bigint, position int"

_WILDCARD = "*"
_PROBE_BYTES = 64
_POSTINGS_PER_BATCH = 1 << 16
# A probe reads a few full pages in every bucket, no matter how rare its bigram is.
_POSTINGS_PER_PAGE = 1024


class PhraseSearch(ABC):
    """Base class for phrase search over an index whose texts and postings are bucketed by `doc_id`.

    Tokens are lowercased runs of letters and digits with 1-based positions. There is no stop word removal or stemming.
    """

    @abstractmethod
    def read_texts(self) -> DataFrame:
        """Return the `doc_id` and `text` of every document."""

    @abstractmethod
    def read_postings(self) -> DataFrame:
        """Return one `POSTINGS_SCHEMA` row per token of every document."""

    def read_lengths(self) -> DataFrame:
        """Return `doc_id` and `length` in tokens for documents with any tokens. By default, this scans all postings."""
        return document_lengths(self.read_postings())

    def occurrences(self, phrases: DataFrame) -> DataFrame:
        """Return the `doc_id`, `start` and `length` in tokens of every match of each `phrase`, including overlaps.

        Input phrases are deduplicated, and a phrase with no tokens has no matches.
        """
        probes, metrics = materialize_with_metrics(
            _build_probes(phrases),
            rows=F.count("*"),
            size=sum_or_zero(2 * F.octet_length("phrase") + _PROBE_BYTES),
            single_words=F.count_if(F.col("length") == 1),
        )
        postings = self.read_postings()
        join_keys = ["term", "next_term"]
        can_broadcast = metrics["size"] <= BROADCAST_BYTES
        if metrics["rows"] <= PUSHED_PROBES:
            collected_probes = (
                probes if can_broadcast else probes.select(*join_keys)
            ).toArrow()
            postings = postings.filter(_probe_filter(collected_probes))
            if can_broadcast:
                probes = phrases.sparkSession.createDataFrame(
                    collected_probes, probes.schema
                )
        if metrics["single_words"]:
            postings = postings.withColumn(
                "next_term", F.explode(F.array("next_term", F.lit(_WILDCARD)))
            )

        joined = postings.join(
            F.broadcast(probes) if can_broadcast else probes, join_keys
        )
        start = (F.col("position") - F.col("offset")).alias("start")
        probe_counts = joined.groupBy(
            "doc_id", "phrase", "length", "probes", start
        ).count()
        return probe_counts.filter(F.col("count") == F.col("probes")).select(
            "phrase", "doc_id", "start", "length"
        )

    def search(
        self,
        phrases: DataFrame,
        window: int = 20,
        before: str = "<em>",
        after: str = "</em>",
    ) -> DataFrame:
        """Return `match_count`, `first_position` and `snippet` for each `phrase` and matching `doc_id`.

        The snippet is the original text of the `window`-token passage that starts at a match and contains the most
        complete matches. Ties go to the earliest passage. Each token of those matches is wrapped in `before`/`after`.
        """
        return self.passages(self.occurrences(phrases), window, before, after)

    def passages(
        self,
        occurrences: DataFrame,
        window: int = 20,
        before: str = "<em>",
        after: str = "</em>",
    ) -> DataFrame:
        """Build the same output as `search` from the given `occurrences`."""
        lookahead = (
            Window.partitionBy("doc_id", "phrase")
            .orderBy("start")
            .rangeBetween(0, window - 1)
        )
        candidates = occurrences.withColumn(
            "starts", F.collect_list("start").over(lookahead)
        )
        contained = F.filter(
            "starts", lambda pos: pos + F.col("length") <= F.col("start") + window
        ).alias("starts")
        best = F.max_by(
            F.struct("start", "length", contained),
            F.struct(F.array_size(contained), -F.col("start")),
        )
        agg_exprs = alias_columns(
            match_count=F.count("*"), first_position=F.min("start"), passage=best
        )
        hits = candidates.groupBy("doc_id", "phrase").agg(*agg_exprs)

        def add_snippet(hit: Column) -> Column:
            snippet = _snippet(F.col("pieces"), hit["passage"], window, before, after)
            return hit.withField("snippet", snippet).dropFields("passage")

        # Group hits by document so each text is tokenized once, regardless of how many phrases match.
        doc_hits = F.collect_list(
            F.struct("phrase", "doc_id", "match_count", "first_position", "passage")
        )
        texts = self.read_texts().join(
            hits.groupBy("doc_id").agg(doc_hits.alias("hits")).hint("merge"), "doc_id"
        )
        tokenized = texts.select(
            "hits",
            evaluate_once(text_pieces(F.concat(F.lit(" "), "text"))).alias("pieces"),
        )
        return tokenized.select(F.inline(F.transform("hits", add_snippet)))


class PhraseIndex(PhraseSearch):
    """A positional index stored in the catalog tables `<name>_texts` and `<name>_postings` under `path`.

    Missing tables are created or registered. Each bucket is built and searched by a single task, so choose `buckets`
    by running `estimate_bucket_count` on the expected documents.
    """

    def __init__(
        self, spark: SparkSession, name: str, path: str, buckets: int | None = None
    ):
        def open_table(
            suffix: str, schema: str, *sort_by: str, **options: int
        ) -> KeyedTable:
            location = join_path(path, suffix)
            return KeyedTable(
                spark,
                f"{name}_{suffix}",
                location,
                schema,
                "doc_id",
                sort_by,
                buckets,
                False,
                **options,
            )

        self.texts = open_table("texts", "doc_id bigint, text string")
        self.postings = open_table(
            "postings",
            POSTINGS_SCHEMA,
            "term",
            "next_term",
            page_rows=_POSTINGS_PER_PAGE,
        )

    def add(self, documents: DataFrame, batch: BatchId = BatchId("all")) -> PhraseIndex:
        """Index new documents given as `doc_id` and `text`. Only texts are shuffled; replayed batches are skipped."""
        texts = documents.select(F.col("doc_id").cast("long"), "text").dropna()
        self.texts.append(
            texts.repartition(self.texts.buckets, "doc_id"), batch, gather=False
        )
        self.postings.append(
            build_postings(self.texts.read_by_bucket(batch)), batch, gather=False
        )
        return self

    def read_texts(self) -> DataFrame:
        return self.texts.read()

    def read_postings(self) -> DataFrame:
        return self.postings.read()


def estimate_bucket_count(documents: DataFrame) -> int:
    """Return the bucket count for `BUCKET_BYTES` of `text` each, clamped to [session parallelism, `maxBuckets`]."""
    spark = documents.sparkSession
    [total_bytes] = documents.agg(sum_or_zero(F.octet_length("text"))).first()
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(
        max(parallelism(spark), math.ceil(total_bytes / BUCKET_BYTES)), max_buckets
    )


def build_postings(texts: DataFrame) -> DataFrame:
    """Explode each `text` into one row per token, with its `term`, `next_term` and `position`.

    Rows are emitted in long runs sorted by both terms, so the bucket writer only has to merge them. Sorting integer
    term ids here is much cheaper than comparing full rows in the writer.
    """
    cols = texts.drop("text").columns
    proto = texts.select(
        *alias_columns(term=F.col("text"), next_term=F.col("text")),
        *cols,
        F.lit(1).alias("position"),
    )
    return texts.select(extract_terms("text"), *cols).mapInArrow(
        _sorted_postings, proto.schema.toNullable()
    )


def document_lengths(postings: DataFrame) -> DataFrame:
    """Return the `length` of each `doc_id`, taken from the position of its last token."""
    return postings.filter(F.col("next_term").isNull()).select(
        "doc_id", F.col("position").alias("length")
    )


def extract_terms(text: str) -> Column:
    """Tokenize a text column into lowercase index terms."""
    return F.transform(written_words(text), F.lower)


def _sorted_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one sorted run of postings per batch of documents. The first column must hold each document's terms."""
    for batch in batches:
        terms, *other_cols = batch.columns
        encoded = terms.flatten().dictionary_encode()
        lengths = terms.value_lengths().fill_null(0).to_numpy()
        row_ids = np.repeat(np.arange(len(lengths)), lengths)
        positions = (
            np.arange(len(row_ids)) - (np.cumsum(lengths) - lengths)[row_ids] + 1
        ).astype(np.int32)
        # Term ids start at 1 and follow sort order. Id 0 is the null `next_term` of a document's last token.
        vocabulary = pa.concat_arrays(
            [pa.nulls(1, encoded.dictionary.type), encoded.dictionary.sort()]
        )
        term_ids = (
            pc.rank(encoded.dictionary)
            .take(encoded.indices)
            .to_numpy()
            .astype(np.int64)
        )
        next_term_ids = np.where(positions < lengths[row_ids], np.roll(term_ids, -1), 0)
        order = np.argsort(term_ids * len(vocabulary) + next_term_ids, kind="stable")
        for start in range(0, len(order), _POSTINGS_PER_BATCH):
            chunk = order[start : start + _POSTINGS_PER_BATCH]
            bigram_cols = vocabulary.take(term_ids[chunk]), vocabulary.take(
                next_term_ids[chunk]
            )
            columns = [
                *bigram_cols,
                *(col.take(row_ids[chunk]) for col in other_cols),
                pa.array(positions[chunk]),
            ]
            yield pa.record_batch(
                columns, ["term", "next_term", *batch.schema.names[1:], "position"]
            )


def _build_probes(phrases: DataFrame) -> DataFrame:
    """Return the bigrams that cover each phrase, with their `offset` and the phrase's bigram count, `probes`."""
    tokenized = (
        phrases.select("phrase").distinct().withColumn("terms", extract_terms("phrase"))
    )
    non_empty = tokenized.withColumn("length", F.array_size("terms")).filter(
        F.col("length") > 0
    )
    last_offset = F.greatest(F.col("length") - 2, F.lit(0))
    offsets = F.array_union(
        F.sequence(F.lit(0), last_offset, F.lit(2)), F.array(last_offset)
    )
    exploded = non_empty.select(
        "*", F.array_size(offsets).alias("probes"), F.explode(offsets).alias("offset")
    )
    next_term = F.coalesce(F.get("terms", F.col("offset") + 1), F.lit(_WILDCARD))
    return exploded.withColumns(
        {"term": F.get("terms", "offset"), "next_term": next_term}
    ).drop("terms")


def _probe_filter(probes: pa.Table) -> Column:
    """Build a pushdown predicate that keeps every posting matching a probe.

    Separate IN lists for `term` and `next_term` match their whole cross product, so small sets of bigrams get one
    predicate per bigram instead.
    """
    term = F.col("term")
    next_term = F.col("next_term")
    bigrams = sorted(
        set(
            zip(
                probes["term"].to_pylist(), probes["next_term"].to_pylist(), strict=True
            )
        )
    )

    def build_predicate(terms: list[str], next_terms: list[str]) -> Column:
        return (
            term.isin(terms)
            if _WILDCARD in next_terms
            else term.isin(terms) & next_term.isin(next_terms)
        )

    if len(bigrams) <= PUSHED_PAIRS:
        return any_of(build_predicate([first], [second]) for first, second in bigrams)
    return build_predicate(
        probes["term"].unique().to_pylist(), probes["next_term"].unique().to_pylist()
    )


def _snippet(
    pieces: Column, passage: Column, window: int, before: str, after: str
) -> Column:
    """Return the highlighted text of a passage. `pieces` starts with a separator, so token k is element 2k."""
    first = passage["start"]
    last = F.least(first + (window - 1), F.shiftright(F.array_size(pieces), 1))

    def highlight(piece: Column, index: Column) -> Column:
        pos = first + F.shiftright(index, 1)
        is_matched = F.exists(
            passage["starts"],
            lambda start: (start <= pos) & (pos < start + passage["length"]),
        )
        return F.when(
            (index % 2 == 0) & is_matched, F.concat(F.lit(before), piece, F.lit(after))
        ).otherwise(piece)

    return F.array_join(
        F.transform(F.slice(pieces, 2 * first, 2 * (last - first) + 1), highlight), ""
    )
