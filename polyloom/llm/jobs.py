"""Jobs that run corpus operators on a directory with the `documents`, `labels`, `benchmark` and `embeddings` tables.

Each job applies one operator to all documents and returns a compact report, with digests replacing texts and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.columns import alias_columns
from polyloom.llm.bpe import encode_documents
from polyloom.llm.corpus import IdSet
from polyloom.llm.decontamination import find_benchmark_items
from polyloom.llm.filter_audit import FilterAudit, standard_filters
from polyloom.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from polyloom.llm.packing import tokenize_and_split, pack_pieces
from polyloom.llm.quality_classifier import QualityClassifier
from polyloom.llm.quality_rules import fit_log_ratios, evaluate_quality
from polyloom.llm.secret_scan import PATTERNS, scan_secrets
from polyloom.llm.substrings import remove_repeated_passages
from polyloom.llm.tables import (
    read_document_stream,
    held_out,
    load,
    load_training_labels,
)
from polyloom.llm.token_counts import length_histogram
from polyloom.llm.token_files import read_token_files, write_token_files
from polyloom.llm.tokenizing import Vocabulary
from polyloom.llm.toxicity import ToxicityClassifier
from polyloom.llm.whitening import Whitening
from polyloom.plans.workspace import make_unique_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
SEQUENCE_END_ID = 1

# Dropping a good document costs more than keeping a borderline one, so the quality threshold is below 0.5.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, percent: int = 80
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return near_duplicate_groups(
        load(spark, data_dir, "documents"), SimilarityConfig(shingle_words, percent)
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Write the corpus as flat token files, then read them back and report each document's location and checksum."""
    output_dir = output or make_unique_path(spark, "token_files", lasting=True)
    vocabulary = Vocabulary.load(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(
        load(spark, data_dir, "documents"), output_dir, vocabulary, end_id
    )
    return _with_checksum(read_token_files(spark, output_dir))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return a histogram of document token lengths, with the number of tokens retained at each context length."""
    return length_histogram(
        load(spark, data_dir, "documents"),
        Vocabulary.load(BYTE_TOKENIZER, tokenizer_dir),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's plaintext secrets, plus the spans of all secrets, encoded or not."""

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext_secrets, lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_secrets = F.filter("secrets", lambda secret: secret["encoding"] == "")
    span_cols = alias_columns(
        base_sha256=F.sha2(format_spans(plaintext_secrets), 256),
        spans=format_spans(F.col("secrets")),
    )
    return scan_secrets(load(spark, data_dir, "documents")).select(
        "doc_id", *map(count_secrets, PATTERNS), *span_cols
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, number of matching benchmark items, and closest match."""
    with_matches = find_benchmark_items(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    closest = F.array_min(
        F.transform("matches", lambda match: F.struct(match["edits"], match["item_id"]))
    )
    return with_matches.select(
        "doc_id",
        *alias_columns(
            contaminated=F.size("matches") > 0, n_items=F.size("matches").cast("long")
        ),
        *alias_columns(item_id=closest["item_id"], edits=closest["edits"]),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base quality rules and by its similarity to documents labelled as good."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    reference_docs = IdSet(
        load_training_labels(spark, data_dir, "quality").filter(F.col("label") == 1)
    ).members(documents)
    return evaluate_quality(documents, fit_log_ratios(reference_docs, documents)).drop(
        "text"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, prior: float | None = None
) -> DataFrame:
    """Score each document for toxicity. `prior` defaults to the fraction of training labels that are toxic."""
    documents = load(spark, data_dir, "documents")
    labels = load_training_labels(spark, data_dir, "toxic")
    if prior is None:
        prior = labels.agg(F.avg("label")).first()[0] or 0.0
    classifier = ToxicityClassifier.fit(
        documents, labels.filter(F.col("label") == 1), prior
    )
    return _select_predictions(classifier.score(documents), TOXICITY_THRESHOLD)


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Remove passages seen in an earlier document, and report the removed word count and the remaining text's digest."""
    deduplicated = remove_repeated_passages(
        load(spark, data_dir, "documents").select("doc_id", "text"), window
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, using its words, structure and recorded size as features."""
    documents = load(spark, data_dir, "documents")
    classifier = QualityClassifier.fit(
        documents, load_training_labels(spark, data_dir, "quality"), ["n_chars"]
    )
    return _select_predictions(classifier.score(documents), QUALITY_THRESHOLD)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, and report each chunk's position and checksum."""
    vocabulary = Vocabulary.load(WORD_TOKENIZER, tokenizer_dir)
    chunks = tokenize_and_split(
        load(spark, data_dir, "documents"), vocabulary, SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(_with_checksum(chunks), SEQUENCE_TOKENS)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode all documents, and report token id and text digests. Shared passages are encoded only once."""
    vocabulary = Vocabulary.load(WORD_TOKENIZER, tokenizer_dir)
    decoded = encode_documents(
        load(spark, data_dir, "documents"), vocabulary, decode=True
    )
    digests = alias_columns(
        ids_sha256=F.sha2("token_ids", 256), decoded_sha256=F.sha2("decoded", 256)
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def filter_interactions(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 4
) -> DataFrame:
    """Report removals per language for every ordering of five filters. Reruns with the same `output` read only new files."""
    audit = FilterAudit(
        spark, output or make_unique_path(spark, "filter_audit"), standard_filters()
    )
    documents, stored_bytes = read_document_stream(spark, data_dir, batches)
    audit.follow(documents, "lang", load(spark, data_dir, "labels"), stored_bytes)
    return audit.report()


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 4
) -> DataFrame:
    """Return each embedding's whitened value on each leading component, along with fit quality metrics."""
    embeddings = load(spark, data_dir, "embeddings")
    whitening = Whitening.fit(embeddings, components)
    exploded = whitening.transform(embeddings).select(
        "vec_id", "deviation", F.posexplode("whitened")
    )
    return exploded.select(
        "vec_id",
        *alias_columns(
            component=F.col("pos") + 1,
            n=F.lit(whitening.n).cast("long"),
            deviation=F.col("deviation"),
        ),
        *alias_columns(
            whitened=F.col("col"),
            explained=F.lit(whitening.explained()).cast("array<double>")[F.col("pos")],
        ),
        F.lit(whitening.identity_error()).alias("identity_error"),
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
