"""Test quality rules against reference counts, and the quality classifier on held-out rows."""

import math
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from polyloom.llm.quality_classifier import (
    HASH_BITS,
    FactorisationMachine,
    QualityClassifier,
)
from polyloom.llm.quality_rules import fit_log_ratios, evaluate_quality
from polyloom.llm.training import SampleLimit, SparseRows, sample_documents
from polyloom.llm.words import WordBatch
from tests.llm.plain import compute_base_metrics, get_ngrams, split_words
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    generate_words,
    text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows

LABEL_SCHEMA = "doc_id long, label int"


def make_low_quality_text(seed, n_words):
    """Generate synthetic low-quality text by joining words with symbols."""
    return ["$$$ ", " | ", "!! "][seed % 3].join(generate_words(seed, n_words))


def test_base_metrics_match_reference(corpus):
    rows = [
        *EDGE_CASE_ROWS,
        *((50 + gap, f"a b c d e {text(1, gap)} a b c d e") for gap in (39, 40)),
        (99, text(1, 9)),
    ]
    quality_df = evaluate_quality(with_clashing_columns(corpus(rows)), np.zeros(8))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    expected = [
        (doc_id, *compute_base_metrics(value), not compute_base_metrics(value)[-1])
        for doc_id, value in rows
    ]
    assert_same_rows(quality_df.select("doc_id", *metric_columns, "kept"), expected)


def test_hash_collisions_are_not_counted_as_repeats(corpus):
    word_a = "twvrmckcabaaaaaa"
    word_b = "ywctpweymckzoxif"
    assert len(set(WordBatch([word_a.encode(), word_b.encode()]).hashes())) == 1
    texts = [
        f"a b c d {word_a} a b c d {word_b}",
        f"a b {word_a} c d 1 a b {word_b} c d 2 a b {word_a} c d",
    ]
    assert_same_rows(
        evaluate_quality(corpus(texts), np.zeros(8)).select("doc_id", "n_repeat_words"),
        [(0, 0), (1, 10)],
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(corpus):
    trusted = ["a b a b c"] * 20
    raw = ["a b a b c"] * 20 + ["x a x x"] * 30 + [None, "b"]

    def extract_ngrams(*texts):
        return [
            ngram
            for value in texts
            for size in (1, 2)
            for ngram in get_ngrams(split_words(value), size)
        ]

    trusted_counts = Counter(extract_ngrams(*trusted))
    raw_counts = Counter(extract_ngrams(*raw))
    scale = trusted_counts.total() / raw_counts.total()

    def score(value):
        ratios = [
            math.log((trusted_counts[ngram] + 4) / (raw_counts[ngram] * scale + 4))
            for ngram in extract_ngrams(value)
        ]
        return sum(ratios) / max(len(ratios), 1)

    quality_df = evaluate_quality(
        corpus(raw), fit_log_ratios(corpus(trusted), corpus(raw), buckets=5000)
    )
    assert_same_rows(
        quality_df.select("doc_id", "log_ratio"), list(enumerate(map(score, raw)))
    )


def test_rejects_text_dissimilar_to_trusted_corpus(corpus):
    texts = [
        text(seed, 150) if seed % 5 else make_low_quality_text(seed, 150)
        for seed in range(600)
    ]
    ratios = fit_log_ratios(corpus(texts[1:300:5] + texts[2:300:5]), corpus(texts))
    quality_df = evaluate_quality(corpus(texts), ratios).select(
        "doc_id", "base_failed", "kept"
    )
    assert_same_rows(quality_df, [(seed, False, seed % 5 != 0) for seed in range(600)])


def test_empty_trusted_corpus_gives_zero_log_ratios(corpus):
    ratios = fit_log_ratios(corpus([]), corpus(["some words"]))
    assert not ratios.any() and evaluate_quality(corpus([]), ratios).count() == 0


def test_linear_time_margin_matches_pairwise_sum():
    weights = np.random.default_rng(0).normal(size=(9, 4))
    entries = [(2, 0.5), (7, -1.0), (4, 2.0), (0, 0.1)]
    rows = SparseRows(*map(np.array, zip(*entries, strict=True)), np.array([0, 4, 4]))
    interactions = sum(
        weights[i, 1:] @ weights[j, 1:] * x * y
        for (i, x), (j, y) in combinations(entries, 2)
    )
    expected = [0.3 + sum(weights[i, 0] * x for i, x in entries) + interactions, 0.3]
    assert FactorisationMachine(0.3, weights).margins(rows) == pytest.approx(expected)


def test_factorisation_machine_learns_xor():
    rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8, np.float32), np.arange(0, 9, 2)
    )
    xor_labels = np.array([0, 1, 1, 0])
    model = FactorisationMachine.fit(rows, xor_labels, 4, rank=2, steps=100)
    assert ((model.margins(rows) > 0) == xor_labels).all()


def test_classifies_held_out_documents_by_text_and_metadata(frame):
    def make_row(seed):
        return (
            seed,
            make_low_quality_text(seed, 80) if seed % 4 == 0 else text(seed, 80),
            "spam" if seed % 4 == 1 else "news",
            seed % 7,
        )

    rows = [
        *map(make_row, range(100, 600)),
        *((*edge_case, None, None) for edge_case in EDGE_CASE_ROWS),
    ]
    documents = with_clashing_columns(
        frame("doc_id long, text string, site string, votes int", *rows)
    )
    labels = frame(
        LABEL_SCHEMA,
        *((seed, int(seed % 4 > 1)) for seed in range(100, 500)),
        (0, 0),
        (None, 1),
        (3, None),
    )
    classifier = QualityClassifier.fit(documents, labels, ["site", "votes"])
    scored = classifier.score(documents.withColumn("score", F.lit("x")))
    assert scored.columns == [*documents.columns, "score"]
    scores = scored.select("doc_id", "score").collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert all(
        (score >= 0.5) == (seed % 4 > 1)
        for seed, score in scores
        if seed in range(500, 600)
    )


def test_scores_default_to_one_half_without_labels(corpus, frame):
    classifier = QualityClassifier.fit(corpus([]), frame(LABEL_SCHEMA))
    assert_same_rows(
        classifier.score(corpus(["a", None])), [(0, "a", 0.5), (1, None, 0.5)]
    )
    assert classifier.score(corpus([])).count() == 0


def test_sampling_deduplicates_texts_and_respects_limits(corpus, frame):
    documents = corpus([f"{i % 50:010d}" for i in range(200)] + ["x" * 1000])
    by_rows, by_bytes, repartitioned = (
        sorted(
            row.text
            for row in sample_documents(
                df, df.selectExpr("doc_id", "1 AS label"), limit
            ).collect()
        )
        for df, limit in [
            (documents, SampleLimit(20, 999)),
            (documents, SampleLimit(20, 75)),
            (documents.repartition(5), SampleLimit(20, 75)),
        ]
    )
    assert (
        len(set(by_rows)) == len(by_rows) == 20
        and len(by_bytes) == 7
        and by_bytes == repartitioned
    )
    labels = frame(LABEL_SCHEMA, (1, 0), (51, 1), (2, 0), (2, 0), (3, None))
    labelled = sample_documents(documents, labels, SampleLimit()).select(
        "text", "label"
    )
    assert_same_rows(labelled, [("0000000001", 1), ("0000000002", 0)])


def test_classifier_scores_match_reference(corpus):
    def extract_features(value):
        words = [word.encode().lower() for word in split_words(value)]
        raw = (value or "").encode()
        bucket_counts = Counter(
            (WordBatch([b" ".join(words)]).hashes() >> 64 - HASH_BITS).tolist()
        )
        n = len(words) + 10
        trigrams = get_ngrams(words, 3)
        prose_marks = set(".,;:'\"()-?")
        char_classes = [
            string.ascii_uppercase,
            string.digits,
            prose_marks,
            set(string.punctuation) - prose_marks,
            "\n",
        ]
        statistics = [
            *(
                3 * math.sqrt(sum(chr(byte) in chars for byte in raw) / (len(raw) + 51))
                for chars in char_classes
            ),
            math.log1p(len(words)) / 5,
            math.log1p(sum(map(len, words)) / n),
            3 * sum(len(word) <= 3 for word in words) / n,
            3 * (len(words) - len(bucket_counts)) / n,
            3 * max(bucket_counts.values(), default=0) / n,
            3 * (len(trigrams) - len(set(trigrams))) / n,
            3 * sum(first == second for first, second, _ in trigrams) / n,
        ]
        term_features = {
            bucket: math.sqrt(count / len(words))
            for bucket, count in bucket_counts.items()
        }
        return term_features | dict(enumerate(statistics, 1 << HASH_BITS))

    def score(value):
        terms = [
            weights[index].astype(float) * feature
            for index, feature in extract_features(value).items()
        ]
        interactions = sum(
            left[1:] @ right[1:] for left, right in combinations(terms, 2)
        )
        return 1 / (
            1 + math.exp(-(0.1 + sum(term[0] for term in terms) + interactions))
        )

    weights = (
        np.random.default_rng(0)
        .normal(0, 0.3, ((1 << HASH_BITS) + 12, 4))
        .astype(np.float32)
    )
    texts = [*EDGE_CASE_TEXTS[:-1], f"{text(1, 150)}, The THE (42)?"]
    scored = (
        QualityClassifier(FactorisationMachine(0.1, weights), ())
        .score(corpus(texts))
        .orderBy("doc_id")
    )
    assert [row.score for row in scored.collect()] == pytest.approx(
        list(map(score, texts)), abs=1e-5
    )


def test_output_columns_overwrite_same_named_input_columns(corpus):
    documents = corpus(["one two"]).withColumns(
        dict.fromkeys(["N_WORDS", "kept", "other"], F.lit("old"))
    )
    quality_df = evaluate_quality(documents, fit_log_ratios(documents, documents))
    assert_same_rows(quality_df.select("n_words", "kept", "other"), [(2, False, "old")])
