"""Exact token count statistics, derived from the suffix sums of a single-pass histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polyloom.functions.columns import alias_columns
from polyloom.llm.corpus import text_slices, sanitized_text
from polyloom.llm.tokenizing import Encoder, Vocabulary
from polyloom.plans.workspace import materialize

# Suffix sums are computed in two levels: within blocks of this many lengths, and across the block totals.
_LENGTHS_PER_BLOCK = 256


def length_histogram(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per distinct document `length` in tokens, with its `n_documents` and `n_tokens`.

    `documents_at_least` and `tokens_at_least` sum over this and all greater lengths; `total_documents` and
    `total_tokens` are corpus totals. `truncated_tokens` is the token count after truncating every document to this
    length. Null and empty texts have length 0, and every row is counted regardless of its id. Texts are encoded in
    full, other columns are not read, and empty input gives empty output.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for part in text_slices(batch["text"]):
                yield pa.record_batch({"length": encoder.lengths(batch["text"][part])})

    lengths = documents.select(sanitized_text().alias("text")).mapInArrow(
        count_tokens, "length long"
    )
    counts = materialize(
        lengths.groupBy("length").agg(
            *alias_columns(n_documents=F.count("*"), n_tokens=F.sum("length"))
        )
    )
    counts = counts.withColumn("block", F.floor(F.col("length") / _LENGTHS_PER_BLOCK))

    units = ("documents", "tokens")
    blocks = counts.groupBy("block").agg(
        *(F.sum(f"n_{unit}").alias(unit) for unit in units)
    )
    block_window = Window.orderBy(F.desc("block"))
    global_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = blocks.select(
        "block",
        *(
            (F.sum(unit).over(block_window) - F.col(unit)).alias(f"{unit}_above")
            for unit in units
        ),
        *(F.sum(unit).over(global_window).alias(f"total_{unit}") for unit in units),
    )
    length_window = Window.partitionBy("block").orderBy(F.desc("length"))
    suffix_sums = {
        unit: F.col(f"{unit}_above") + F.sum(f"n_{unit}").over(length_window)
        for unit in units
    }
    lost_tokens = suffix_sums["tokens"] - F.col("length") * suffix_sums["documents"]
    return counts.join(block_offsets, "block").select(
        "length",
        "n_documents",
        "n_tokens",
        *alias_columns(
            documents_at_least=suffix_sums["documents"],
            tokens_at_least=suffix_sums["tokens"],
        ),
        (F.col("total_tokens") - lost_tokens).alias("truncated_tokens"),
        "total_documents",
        "total_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the nearest-rank quantile of `length` for each probability (`share`), or null for an empty histogram."""

    def build_quantile(q: float):
        n_shorter = F.col("total_documents") - F.col("documents_at_least")
        rank = F.greatest(
            F.ceil(F.col("total_documents") * F.lit(Decimal(str(q)))), F.lit(1)
        )
        return F.struct(
            *alias_columns(
                share=F.lit(float(q)),
                length=F.max(F.when(n_shorter < rank, F.col("length"))),
            )
        )

    return histogram.agg(
        F.array(*map(build_quantile, probabilities)).alias("answers")
    ).select(F.inline("answers"))


def truncated_totals(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Count the documents that exceed each `context_limit`, and the tokens kept and lost by truncating to it."""

    def build_totals(limit: int):
        def sum_above_limit(suffix_sum_col: str):
            return F.coalesce(
                F.max(F.when(F.col("length") > limit, F.col(suffix_sum_col))), F.lit(0)
            )

        n_lost = sum_above_limit("tokens_at_least") - limit * sum_above_limit(
            "documents_at_least"
        )
        n_kept = F.coalesce(F.max("total_tokens"), F.lit(0)) - n_lost
        metrics = alias_columns(
            truncated_documents=sum_above_limit("documents_at_least"),
            kept_tokens=n_kept,
            lost_tokens=n_lost,
        )
        return F.struct(F.lit(limit).cast("long").alias("context_limit"), *metrics)

    return histogram.agg(
        F.array(*map(build_totals, context_limits)).alias("answers")
    ).select(F.inline("answers"))
