"""Test positive-unlabelled (PU) learning for toxicity. The insults are nonsense words made up for the tests."""

import random

import numpy as np
import pytest

from polyloom.llm.toxicity import ToxicityClassifier, minimise_risk, risk_gradient
from polyloom.llm.training import SparseRows, sigmoid
from tests.llm.texts import EDGE_CASE_ROWS, generate_words, with_clashing_columns

INSULTS = ["blorg", "snarfle", "grubnik", "zonkhead", "zonkhearted", "flibber"]


def document(seed):
    """Generate a document that is toxic when the seed is a multiple of eight."""
    rng = random.Random(seed)
    words = generate_words(seed, rng.randint(20, 300))
    for _ in range(0 if seed % 8 else 2 + len(words) // 80):
        words.insert(
            rng.randrange(len(words)),
            rng.choice([str.lower, str.title])(rng.choice(INSULTS)) + ",",
        )
    return " ".join(words)


@pytest.mark.parametrize("shard_texts", [700, 10**6])
def test_detects_toxicity_in_unlabelled_and_held_out_documents(
    corpus, frame, shard_texts
):
    train_df = with_clashing_columns(
        corpus(
            [*EDGE_CASE_ROWS, *((seed, document(seed)) for seed in range(100, 1300))]
        )
    )
    positive_ids = frame("doc_id long", *zip(range(104, 600, 8)), (104,), (None,))
    classifier = ToxicityClassifier.fit(
        train_df, positive_ids, prior=1 / 8, shard_texts=shard_texts
    )
    held_out_df = with_clashing_columns(
        corpus([(seed, document(seed)) for seed in range(1300, 1700)])
    )
    scores = (
        classifier.score(train_df.union(held_out_df))
        .select("doc_id", "score")
        .collect()
    )
    assert len(scores) == 1600 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    flagged_ids = {doc_id for doc_id, score in scores if score >= 0.5}
    toxic_ids = set(range(104, 1700, 8))
    assert flagged_ids <= toxic_ids and len(flagged_ids) >= 0.97 * len(toxic_ids)


def test_class_prior_determines_toxicity_of_ambiguous_term():
    def make_rows(n_with_term, n_without_term):
        offsets = np.minimum(np.arange(n_with_term + n_without_term + 1), n_with_term)
        return SparseRows(
            np.zeros(n_with_term, np.int64), np.ones(n_with_term), offsets
        )

    scores = [
        sigmoid(
            minimise_risk(make_rows(100, 0), make_rows(200, 800), 1, prior, 400).sum()
        )
        for prior in (0.2, 0.02)
    ]
    assert scores[0] > 0.9 and scores[1] < 0.2


@pytest.mark.parametrize("prior", [0.1, 0.99])
def test_weighted_non_negative_risk_gradient_matches_finite_differences(prior):
    rng = np.random.default_rng(0)
    positive = 1 + rng.random((5, 3))
    unlabelled = rng.random((4, 3))
    counts = np.array([1, 30, 2, 7])

    def compute_risk(weights):
        datasets = (positive, np.repeat(unlabelled, counts, axis=0))
        positive_scores, unlabelled_scores = (
            1 / (1 + np.exp(-(rows @ weights[:3] + weights[3]))) for rows in datasets
        )
        return prior * -np.log(positive_scores).mean() + max(
            0, 2 * unlabelled_scores.mean() - prior * 2 * positive_scores.mean()
        )

    def to_sparse(rows):
        return SparseRows(
            np.tile(np.arange(3), len(rows)), rows.ravel(), 3 * np.arange(len(rows) + 1)
        )

    weights = np.array([0.5, 0.2, 0.9, -1.0])
    expected = [
        (compute_risk(weights + step) - compute_risk(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    assert risk_gradient(
        to_sparse(positive), to_sparse(unlabelled), counts, weights, prior
    ) == pytest.approx(expected, abs=1e-8)


def test_scores_default_to_prior_without_training_data(corpus, frame):
    classifier = ToxicityClassifier.fit(corpus([]), frame("doc_id long"), prior=0.1)
    assert [
        row.score for row in classifier.score(corpus(["a", None])).collect()
    ] == pytest.approx([0.1, 0.1])
    assert classifier.score(corpus([])).count() == 0
