"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`, `labels` and
`benchmark` tables. All but the last return the retained documents with their input columns preserved, regardless of
column names. Every stage processes texts without truncation and returns an empty result for empty input. Duplicate
rows get no special handling and remain until the second stage deduplicates them.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.llm.corpus import temp_column_name
from polyloom.llm.decontamination import find_benchmark_items
from polyloom.llm.jobs import (
    QUALITY_THRESHOLD,
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    WORD_TOKENIZER,
)
from polyloom.llm.near_duplicates import drop_near_duplicates
from polyloom.llm.packing import tokenize_and_split, pack_pieces
from polyloom.llm.quality_classifier import QualityClassifier
from polyloom.llm.secret_scan import redact_secrets
from polyloom.llm.tables import load, load_training_labels
from polyloom.llm.tokenizing import Vocabulary
from polyloom.plans.workspace import IterationCheckpointer, scratch_space
from polyloom.session import build_session, configure


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Null and empty texts are scored too; without labels, all rows are kept."""
    metadata_columns = [name for name in docs.columns if name == "n_chars"]
    classifier = QualityClassifier.fit(
        docs, load_training_labels(spark, sf_dir, "quality"), metadata_columns
    )
    return _apply_preserving_column(
        docs,
        "score",
        lambda df: classifier.score(df).filter(F.col("score") >= QUALITY_THRESHOLD),
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the lowest id in each cluster.

    Rows with no words or no id are kept.
    """
    configure(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark item. Null and empty texts are kept."""
    benchmark_df = load(spark, sf_dir, "benchmark")
    return _apply_preserving_column(
        docs,
        "matches",
        lambda df: find_benchmark_items(df, benchmark_df).filter(
            F.size("matches") == 0
        ),
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets, updating `n_chars` (if present) for changed texts. All rows are kept."""
    if "n_chars" not in docs.columns:
        return _apply_preserving_column(docs, "n_secrets", redact_secrets)
    n_chars = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return _apply_preserving_column(
        docs, "n_secrets", lambda df: redact_secrets(df).withColumn("n_chars", n_chars)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ids and position.

    A null or empty text produces a single end-of-sequence token.
    """
    configure(spark)
    chunks = tokenize_and_split(
        docs, Vocabulary.load(WORD_TOKENIZER), SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, checkpointing each stage's output to the shared directory."""
    checkpointer = IterationCheckpointer(spark)
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, _ = checkpointer.save(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Entry point for spark-submit."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder that holds the input tables")
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    spark = build_session("corpus_pipeline")
    with scratch_space(spark):
        run(spark, args.data).write.parquet(args.output)


def _apply_preserving_column(
    docs: DataFrame, added_column: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` and drop the column it adds, preserving any input column with the same name."""
    conflicting_column = next(
        (name for name in docs.columns if name.lower() == added_column), added_column
    )
    temp_column = temp_column_name(docs)
    return (
        transform(docs.withColumnRenamed(conflicting_column, temp_column))
        .drop(added_column)
        .withColumnRenamed(temp_column, conflicting_column)
    )


if __name__ == "__main__":
    main()
