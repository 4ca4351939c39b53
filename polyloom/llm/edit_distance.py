"""Word-level edit distance: exact computation, and locality-sensitive hashing with random walks.

The embedding of Chakraborty, Goldenberg and Koucký (2016) walks along a sequence, emits the current word at each
step, and advances if a random bit for that step and word is set. Two walks misaligned by an edit tend to realign, so
sequences a few edits apart have embeddings that agree in many positions. A hash key samples the embedding's positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from polyloom.llm.arrays import GOLDEN_RATIO_64, mix64

# The symbol that a walk reads beyond the end of its sequence.
PADDING = np.uint64(0)

POSITIONS_PER_KEY = 4
KEYS_PER_WALK = 8
_WALK_BATCH_SIZE = 4
_TRIALS = 1000


@dataclass(frozen=True)
class RandomWalks:
    """Random walks for fixed-length sequences: one seed per step and walk, and the positions sampled for each key."""

    seeds: np.ndarray
    places: np.ndarray

    @classmethod
    def draw(cls, length: int, n_walks: int, rng: np.random.Generator) -> RandomWalks:
        """Sample walks of 2 * `length` steps, the expected number needed to reach the end of a sequence."""
        seeds = rng.integers(
            2**64, size=(2 * length, n_walks), dtype=np.uint64
        ) | np.uint64(1)
        shuffled_steps = rng.random((n_walks, KEYS_PER_WALK, 2 * length)).argsort()
        return cls(seeds, shuffled_steps[..., :POSITIONS_PER_KEY])

    @classmethod
    def for_recall(cls, length: int, n_edits: int, recall: float) -> RandomWalks:
        """Sample enough walks that sequences `n_edits` random edits apart share a key with probability >= `recall`.

        The theoretical bounds are far too loose, so walks are added until the target recall is met on synthetic pairs.
        """
        rng = np.random.default_rng([length, n_edits])
        originals, edited = _generate_edited_pairs(length, n_edits, rng)
        batches, matched = [], np.zeros(_TRIALS, bool)
        while not batches or matched.mean() < recall:
            batches.append(walks := cls.draw(length, _WALK_BATCH_SIZE, rng))
            matched[~matched] = (
                walks.keys(originals[~matched]) == walks.keys(edited[~matched])
            ).any(axis=0)
        return cls(
            np.hstack([walks.seeds for walks in batches]),
            np.vstack([walks.places for walks in batches]),
        )

    def embed(self, sequences: np.ndarray) -> np.ndarray:
        """Return the embeddings as an array of shape (steps, walks, sequences)."""
        n_sequences, length = sequences.shape
        padded = np.hstack([sequences, np.full((n_sequences, length), PADDING)]).ravel()
        cursors = np.tile(np.arange(n_sequences) * 2 * length, (self.seeds.shape[1], 1))
        embeddings = np.empty((*self.seeds.shape, n_sequences), np.uint64)
        for seeds, symbols in zip(self.seeds, embeddings, strict=True):
            padded.take(cursors, out=symbols, mode="clip")
            cursors += (symbols * seeds[:, None] >> 63).view(np.int64)
        return embeddings

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return the hash keys, with one row per hash table and one column per sequence."""
        embeddings = self.embed(sequences)
        n_walks = len(self.places)
        keys = np.arange(n_walks * KEYS_PER_WALK, dtype=np.uint64).reshape(
            n_walks, KEYS_PER_WALK, 1
        )
        for positions in np.moveaxis(self.places, -1, 0):
            keys = (
                keys * GOLDEN_RATIO_64
                + embeddings[positions, np.arange(n_walks)[:, None]]
            )
        return mix64(keys.reshape(n_walks * KEYS_PER_WALK, len(sequences)))


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any passage of `text`, and the first such passage's end.

    Uses the bit-parallel algorithm of Myers (1999), which stores each column of the dynamic programming matrix as bit
    vectors of positive and negative deltas.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, word in enumerate(text, 1):
        match_or_neg = match_masks.get(word, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _generate_edited_pairs(
    length: int, n_edits: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return random sequences and copies of them with `n_edits` random substitutions, deletions or insertions."""
    originals, new_symbols = rng.integers(
        1, 2**64, size=(2, _TRIALS, length + n_edits), dtype=np.uint64
    )
    unchanged, replaced, deleted, inserted = range(4)
    edit_types = np.full(originals.shape, unchanged)
    edit_positions = rng.random((_TRIALS, length)).argsort()[:, :n_edits]
    np.put_along_axis(
        edit_types,
        edit_positions,
        rng.choice([replaced, deleted, inserted], edit_positions.shape),
        axis=1,
    )
    keep_mask = np.stack(
        [
            np.isin(edit_types, [replaced, inserted]),
            np.isin(edit_types, [unchanged, inserted]),
        ],
        axis=-1,
    )
    keep_indices = np.argsort(~keep_mask.reshape(_TRIALS, -1), kind="stable")[
        :, :length
    ]
    symbols = np.stack([new_symbols, originals], axis=-1).reshape(_TRIALS, -1)
    return originals[:, :length], np.take_along_axis(symbols, keep_indices, axis=1)
