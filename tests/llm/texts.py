"""Synthetic test texts, including deliberately difficult edge cases."""

import random

from pyspark.sql import functions as F

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zé".split()
_LEXICON = [
    first + second + third
    for first in _SYLLABLES
    for second in _SYLLABLES
    for third in ("", "n", "ment")
]
_STOP_WORDS = "the of and a to in is it".split()


def generate_words(seed, n_words):
    """Generate a deterministic list of random words from the seed."""
    rng = random.Random(seed)
    return [
        rng.choice(_STOP_WORDS if rng.random() < 0.3 else _LEXICON)
        for _ in range(n_words)
    ]


def text(seed, n_words):
    """Generate a deterministic string of space-separated random words from the seed."""
    return " ".join(generate_words(seed, n_words))


def apply_random_edits(words, n_edits, rng):
    """Return a copy of the words with random substitutions, deletions and insertions."""
    words = list(words)
    for position in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        new_word = f"odd{rng.randrange(10**6)}"
        words[position : position + 1] = rng.choice(
            [[new_word], [], [new_word, words[position]]]
        )
    return words


def with_clashing_columns(documents):
    """Add columns whose names collide with the operators' intermediate columns."""
    names = "label draw size version spans item bin count component band pivot tie features _ __ _______ a.b".split()
    return documents.select("*", *(F.lit(name).alias(name) for name in names))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Éa éa\u00a0nbsp \u2003em\u0085next \x1cfile\x00nul 軽 😀",
    "\n\nline\nline\n line\nline\r\n\n \n ",
    "it's <|endoftext|>\n\n<|endoftext|> <|startoftext|>x #*$%&|<> e\u0301.",
    "x" * 70_000,
    "x" * 69_999 + "y",
    "again " * 700,
    text("long", 30_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(-5, text("repeated row", 80))] * 2,
    (2**62, text("repeated row", 80)),
    (40, text("first of one id", 70)),
    (40, text("second of one id", 70)),
    (41, text("second of one id", 70)),
    (None, text("repeated row", 80)),
    (None, None),
]
