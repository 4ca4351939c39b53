"""A positional index that supports document upserts and deletes.

A write appends the text and postings of the new version and records, in a narrow versions table, that it supersedes
earlier ones. Searches filter out superseded rows with a bucket-local anti join against that table. Writes therefore
never read or tokenize old text, and search overhead depends only on the documents changed since the last compaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.analysis import written_words
from polyloom.operators.search.phrases import (
    POSTINGS_SCHEMA,
    PhraseSearch,
    build_postings,
)
from polyloom.plans.skew import latest_per_key
from polyloom.plans.workspace import materialize_with_metrics
from polyloom.sources.keyed_sets import KeyedTableSet, KeyedTableSpec
from polyloom.sources.table import BatchId

_MIN_VERSION = -(2**63)
_LAYOUTS = {
    "texts": KeyedTableSpec(
        "doc_id bigint, text string, version bigint", "doc_id", skewed=False
    ),
    "postings": KeyedTableSpec(
        f"{POSTINGS_SCHEMA}, version bigint",
        "doc_id",
        ["term", "next_term"],
        skewed=False,
    ),
    "versions": KeyedTableSpec(
        "doc_id bigint, version bigint, length int, replaces boolean",
        "doc_id",
        skewed=False,
    ),
}


class LivePhraseIndex(PhraseSearch):
    """A mutable index stored in the catalog tables `<name>_texts`, `<name>_postings` and `<name>_versions`.

    The tables are located under `path` and support a single writer. Phrase matches, snippets, proximity search and
    ranking return the same results as an index rebuilt from the current texts.
    """

    def __init__(
        self, spark: SparkSession, name: str, path: str, buckets: int | None = None
    ):
        self.tables = KeyedTableSet(spark, name, path, buckets, **_LAYOUTS)

    @property
    def batch_count(self) -> int:
        """The number of batches that a search reads."""
        return self.tables["versions"].batch_count

    def apply(self, writes: DataFrame, batch: BatchId) -> None:
        """Upsert rows of `doc_id`, `text` and `version`. A null text is a delete, and a null version sorts oldest.

        Writes may be out of order or duplicated: those with a null id or no newer than the stored version are ignored.
        A batch becomes visible atomically. If it is interrupted, retry it before applying the next one.
        """
        changes, metrics = materialize_with_metrics(
            self.changes(writes), rows=F.count("*")
        )
        if not metrics["rows"]:
            return
        texts = self.tables["texts"].append(changes.dropna(subset="text"), batch)
        self.tables["postings"].append(
            build_postings(texts.read_by_bucket(batch)), batch, gather=False
        )
        self.tables["versions"].append(
            changes.withColumn("length", F.array_size(written_words("text"))), batch
        )

    def changes(self, writes: DataFrame) -> DataFrame:
        """Return the latest write per document, dropping stale ones. `replaces` flags documents already stored."""
        version = F.coalesce(F.col("version").cast("long"), F.lit(_MIN_VERSION)).alias(
            "version"
        )
        typed = writes.select(F.col("doc_id").cast("long"), "text", version).dropna(
            subset="doc_id"
        )
        latest = latest_per_key(typed, ["doc_id"], ["version", "text"]).repartition(
            self.tables.buckets, "doc_id"
        )
        stored = (
            self.tables["versions"]
            .read()
            .groupBy("doc_id")
            .agg(F.max("version").alias("stored"))
        )
        joined = latest.join(stored.hint("merge"), "doc_id", "left").withColumn(
            "replaces", F.isnotnull("stored")
        )
        return joined.filter(
            ~F.col("replaces") | (F.col("version") > F.col("stored"))
        ).drop("stored")

    def read_texts(self) -> DataFrame:
        return self._current("texts").drop("version")

    def read_postings(self) -> DataFrame:
        return self._current("postings").drop("version")

    def read_lengths(self) -> DataFrame:
        return (
            self._current("versions")
            .filter(F.col("length") > 0)
            .select("doc_id", "length")
        )

    def compact(self) -> str:
        """Switch to a new copy of the index without superseded versions, and return the old copy's directory.

        Requires no shuffle or re-tokenization. Tombstones are retained so late writes cannot restore deleted documents.
        """
        versions = self._current("versions").withColumn("replaces", F.lit(False))
        return self.tables.rewrite(
            texts=self._current("texts"),
            postings=self._current("postings"),
            versions=versions,
        )

    def _current(self, table_name: str) -> DataFrame:
        # The versions table is written last, so a batch missing from it is uncommitted.
        versions = self.tables["versions"]
        updates = (
            versions.read_as_far_as(versions)
            .filter("replaces")
            .select("doc_id", "version")
            .toDF("replaced", "by")
        )
        is_superseded = (F.col("doc_id") == F.col("replaced")) & (
            F.col("version") < F.col("by")
        )
        return (
            self.tables[table_name]
            .read_as_far_as(versions)
            .join(updates.hint("merge"), is_superseded, "left_anti")
        )
