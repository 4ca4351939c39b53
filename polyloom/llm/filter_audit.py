"""Audit overlap between corpus filters: what each removes in every ordering, and what only that filter removes.

Each document gets a bitmask of the filters it fails, and all metrics derive from mask counts per segment (`part`).
A streaming query over the corpus files maintains the counts. The last filter rejects duplicates, meaning documents
whose text also appears under a smaller id, so its result can change. The streaming state tracks the minimum id per
text. When a smaller id arrives, the previous canonical document is retracted from its segment's counter and recounted
as a duplicate.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from itertools import permutations

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from polyloom.functions.columns import null_as_false, alias_columns
from polyloom.functions.numeric import sum_or_zero
from polyloom.llm.corpus import sanitized_text
from polyloom.session import parallelism
from polyloom.sources.filesystem import Folder
from polyloom.sources.table import BatchId
from polyloom.streaming.runner import run_stream
from polyloom.streaming.topics import FileTopic

# The report covers every permutation of the filters, so the filter count must stay small.
MAX_FILTERS = 7

# Each state row holds about 100 texts, since Spark's per-row overhead far exceeds the per-text cost.
STORED_BYTES_PER_SHARD = 128 << 10

_CELL_COLUMNS = ["part", "mask", "good", "toxic"]
_CHANGES_SCHEMA = "part string, mask int, good boolean, toxic boolean, change long"
_STATE_SCHEMA = "holders string"
_COUNTERS_SCHEMA = (
    "part string, mask int, documents long, good long, toxic long, retracted long"
)
_STEPS_SCHEMA = "array<struct<filter_order string, step int, own int, earlier int>>"

Cell = tuple[str, int, bool, bool]
# Text digest -> (minimum id seen so far, count of rows with that id per cell).
DedupState = dict[str, tuple[int, dict[Cell, int]]]


def standard_filters() -> dict[str, Column]:
    """Return the standard failure conditions: A too short, B repetitive, C excessive uppercase, D markup symbols."""
    text = sanitized_text()
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    n_words = F.array_size(words).cast("long")
    return {
        "A": n_words < 100,
        "B": 100 * F.array_size(F.array_distinct(words)).cast("long") < 80 * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long")
        > 10 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


class FilterAudit:
    """Streaming filter audit stored under `path`.

    `filters` maps letters to failure conditions, and `dedup_letter` names the final deduplication filter.

    Null texts and segments are treated as empty strings, and a null condition counts as a pass. Texts of any length are
    compared by SHA-256. Every row is counted, including repeated rows. Rows tied for a text's minimum id are not
    duplicates of each other, and rows with a null id are excluded from deduplication. Extra columns are read only if a
    condition or the segment references them. Empty input gives empty output.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        filters: Mapping[str, Column],
        dedup_letter: str = "E",
    ):
        self._letters = [*filters, dedup_letter]
        if (
            sorted(map(len, set(self._letters))) != [1] * len(self._letters)
            or len(self._letters) > MAX_FILTERS
        ):
            raise ValueError(
                f"filters must be named by at most {MAX_FILTERS} different letters"
            )
        self._spark = spark
        self._folder = Folder(spark, path)
        self._filters = list(filters.values())
        self._ledger = FileTopic(spark, self._folder.path("counters"), _COUNTERS_SCHEMA)

    def follow(
        self,
        documents: DataFrame,
        segment_col: str,
        labels: DataFrame,
        expected_bytes: int,
    ) -> None:
        """Update the counters, one micro-batch at a time, with rows added to `documents` since the last call.

        `labels` has `doc_id`, `quality` and `toxic`. A document is good or toxic if any of its label rows has a 1 in
        that column at ingestion time. The first call sizes the state for a corpus of `expected_bytes` in storage.
        """
        duplicate_bit = 1 << len(self._filters)

        def update_shard(
            _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            dedup_state = _deserialize_state(state.get[0]) if state.exists else {}
            for batch in batches:
                records = zip(
                    *(
                        batch[name].tolist()
                        for name in ("digest", "doc_id", *_CELL_COLUMNS)
                    ),
                    strict=True,
                )
                yield pd.DataFrame(
                    update_dedup_state(dedup_state, records, duplicate_bit),
                    columns=[*_CELL_COLUMNS, "change"],
                )
            state.update((_serialize_state(dedup_state),))

        shards = self._arrivals(
            documents, segment_col, labels, self._shards(expected_bytes)
        ).groupBy("shard")
        deltas = shards.applyInPandasWithState(
            update_shard,
            _CHANGES_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        run_stream(deltas, self._folder.path("checkpoint"), self._record)

    def counters(self) -> DataFrame:
        """Return the `documents`, `good`, `toxic` and `retracted` counts per `part` and `mask`."""
        grouped = self._ledger.read().groupBy("part", "mask")
        return grouped.agg(
            *(
                F.sum(name).alias(name)
                for name in ("documents", "good", "toxic", "retracted")
            )
        )

    def report(self) -> DataFrame:
        """Return document counts, with one row per `part`, `filter_order` and `step`.

        `kept` counts documents remaining after the step. `removed` counts those it drops, including `good_lost` and
        `toxic_lost`. `redundant` counts those that fail its filter but were dropped earlier, and `unique_fails` those
        that fail only this filter. `shapley` sums the filter's removals over all orderings; divide it by the number of
        orderings to get the filter's Shapley value.
        """
        mask = F.col("mask")
        filter_bit = F.col("own")
        earlier_bits = F.col("earlier")
        fails = mask.bitwiseAND(filter_bit) != 0
        already_removed = mask.bitwiseAND(earlier_bits) != 0

        def sum_if(condition: Column, counter: str = "documents") -> Column:
            return sum_or_zero(F.when(condition, F.col(counter)))

        steps = self.counters().select(
            "*", F.inline(F.from_json(F.lit(json.dumps(self._steps())), _STEPS_SCHEMA))
        )
        metrics = steps.groupBy("part", "filter_order", "step", "own").agg(
            *alias_columns(
                kept=sum_if(~already_removed & ~fails),
                removed=sum_if(~already_removed & fails),
                redundant=sum_if(already_removed & fails),
            ),
            *alias_columns(unique_fails=sum_if(mask == filter_bit)),
            *alias_columns(
                good_lost=sum_if(~already_removed & fails, "good"),
                toxic_lost=sum_if(~already_removed & fails, "toxic"),
            ),
        )
        return metrics.withColumn(
            "shapley", F.sum("removed").over(Window.partitionBy("part", "own"))
        ).drop("own")

    def _steps(self) -> list[dict]:
        bits = {letter: 1 << position for position, letter in enumerate(self._letters)}
        return [
            {
                "filter_order": order,
                "step": index + 1,
                "own": bits[letter],
                "earlier": sum(map(bits.get, order[:index])),
            }
            for order in map("".join, permutations(self._letters))
            for index, letter in enumerate(order)
        ]

    def _shards(self, expected_bytes: int) -> int:
        """Return the number of state shards. It determines each text's shard, so it is persisted across restarts."""
        if not self._folder.exists("shards"):
            n_shards = max(
                16 * parallelism(self._spark), expected_bytes // STORED_BYTES_PER_SHARD
            )
            self._folder.write_text("shards", str(n_shards))
        return int(self._folder.read_text("shards"))

    def _arrivals(
        self, documents: DataFrame, segment_col: str, labels: DataFrame, n_shards: int
    ) -> DataFrame:
        """Map each document to its shard and cell. `digest` is null unless the row may be canonical for its text."""
        bits = (
            null_as_false(failed).cast("int") * (1 << position)
            for position, failed in enumerate(self._filters)
        )
        evaluated = documents.select(
            F.col("doc_id").cast("long"),
            *alias_columns(
                part=F.coalesce(F.col(segment_col).cast("string"), F.lit("")),
                mask=sum(bits, F.lit(0)),
            ),
            F.substring(F.sha2(sanitized_text(), 256), 1, 40).alias("digest"),
        )
        # Duplicates detected within a task can go to any shard, which avoids skew from heavily duplicated texts.
        is_duplicate = F.arrow_udf(
            _is_duplicate_in_batch, "boolean"
        ).asNondeterministic()("digest", "doc_id")
        flagged = evaluated.withColumn("copy", is_duplicate).withColumns(
            {
                "mask": F.col("mask")
                + F.col("copy").cast("int") * (1 << len(self._filters)),
                "digest": F.when(
                    ~F.col("copy") & F.col("doc_id").isNotNull(), F.col("digest")
                ),
            }
        )
        label_aggs = alias_columns(
            good=F.bool_or(F.col("quality") == 1), toxic=F.bool_or(F.col("toxic") == 1)
        )
        labelled = flagged.join(
            labels.groupBy("doc_id").agg(*label_aggs).hint("merge"), "doc_id", "left"
        )
        shard = F.pmod(
            F.xxhash64(F.coalesce("digest", F.col("doc_id").cast("string"))),
            F.lit(n_shards),
        )
        return labelled.select(
            *alias_columns(shard=shard, doc_id=F.coalesce("doc_id", F.lit(0))),
            *alias_columns(
                good=null_as_false(F.col("good")), toxic=null_as_false(F.col("toxic"))
            ),
            *("digest", "part", "mask"),
        )

    def _record(self, deltas: DataFrame, batch_id: BatchId) -> None:
        delta = F.col("change")
        label_totals = {
            name: sum_or_zero(F.when(F.col(name), delta)) for name in ("good", "toxic")
        }
        retracted = sum_or_zero(F.when(delta < 0, -delta))
        totals = deltas.groupBy("part", "mask").agg(
            *alias_columns(documents=F.sum(delta), **label_totals, retracted=retracted)
        )
        self._ledger.publish(totals, batch_id)


def update_dedup_state(
    state: DedupState, records: Iterator[tuple], duplicate_bit: int
) -> list[tuple]:
    """Apply (digest, id, *cell) records to `state` in place and return the counter updates as (*cell, delta) tuples."""
    deltas = []

    def count_as_duplicates(
        part: str, mask: int, good: bool, toxic: bool, n_rows: int
    ) -> None:
        deltas.append((part, mask | duplicate_bit, good, toxic, n_rows))

    for digest, doc_id, *cell in records:
        min_id, cell_counts = state.get(digest) or (doc_id, {})
        if doc_id > min_id:
            count_as_duplicates(*cell, 1)
            continue
        if doc_id < min_id:
            for retracted_cell, n_rows in cell_counts.items():
                deltas.append((*retracted_cell, -n_rows))
                count_as_duplicates(*retracted_cell, n_rows)
            cell_counts = {}
        deltas.append((*cell, 1))
        if digest is not None:
            state[digest] = doc_id, cell_counts | {
                tuple(cell): cell_counts.get(tuple(cell), 0) + 1
            }
    return deltas


def _serialize_state(state: DedupState) -> str:
    return json.dumps(
        {
            digest: (min_id, list(cell_counts.items()))
            for digest, (min_id, cell_counts) in state.items()
        }
    )


def _deserialize_state(serialized: str) -> DedupState:
    entries = json.loads(serialized).items()
    return {
        digest: (min_id, {tuple(cell): n_rows for cell, n_rows in cell_counts})
        for digest, (min_id, cell_counts) in entries
    }


def _is_duplicate_in_batch(digests: pa.Array, ids: pa.Array) -> pa.Array:
    """Flag rows whose digest also appears with a smaller id in the same batch."""
    min_by_digest = (
        pa.table({"digest": digests, "id": ids})
        .group_by("digest", use_threads=False)
        .aggregate([("id", "min")])
    )
    min_ids = (
        min_by_digest["id_min"]
        .combine_chunks()
        .take(pc.index_in(digests, min_by_digest["digest"].combine_chunks()))
    )
    return pc.greater(ids, min_ids).fill_null(False)
