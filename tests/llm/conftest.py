"""Small corpus fixtures for testing the training-data operators."""

import pytest
from hypothesis import HealthCheck, settings

from polyloom.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from polyloom.llm.tokenizing import Vocabulary
from tests.llm.texts import EDGE_CASE_ROWS

# Generate deterministic examples and disable timing checks to avoid flaky failures under load.
settings.register_profile(
    "steady",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")


@pytest.fixture
def corpus(frame):
    """Return a factory that builds a corpus DataFrame from texts (numbered from 0) or (doc_id, text) pairs."""

    def build_corpus(rows):
        pairs = (
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        )
        return frame("doc_id long, text string", *pairs).coalesce(3)

    return build_corpus


@pytest.fixture
def odd_corpus(corpus):
    return corpus(EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def byte_vocabulary():
    return Vocabulary.load(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_vocabulary():
    return Vocabulary.load(WORD_TOKENIZER)
