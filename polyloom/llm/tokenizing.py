"""Text encoding with a tokenizer file from the `tokenizers` library.

Most words in a corpus are repeats. When a tokenizer is known to respect word boundaries, each task tokenizes every
distinct word once and assembles texts from the cached results, which produces the same ids several times faster.
Words made of plain letters need no pre-tokenization, so they are passed directly to the tokenizer's model.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import string
from dataclasses import dataclass
from itertools import compress, repeat
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from polyloom.llm.arrays import (
    binary_array,
    sizes_to_bounds,
    concat_ranges,
    reduce_rows,
)

# A task clears its word cache when it exceeds this many words or this many token ids.
MEMO_WORDS = 750_000
MAX_CACHED_IDS = 8_000_000

# Normalizer and pre-tokenizer configs that carry no context across the boundaries found by `word_bounds`.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_LEVEL_CONFIGS = [
    (None, _BYTE_LEVEL | {"use_regex": True}),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                _WHITESPACE_NORMALIZER,
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
        },
    ),
]
_CLOSING_PUNCTUATION = ",.;:!?)*#$%&"
_WORDS_PER_CALL = 512
# Latin and Cyrillic letters that are unchanged by NFC and lowercase to a single letter regardless of context.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ]+")
# Byte-to-character mapping of byte-level vocabularies: printable bytes map to themselves, the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n)
    for n in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file. It is serialized with the tasks, so executors do not need the file."""

    definition: str
    size: int
    wordwise: bool
    # Whether a plain word reaches the model unsplit. An added token made of plain letters would split it.
    keeps_plain_words: bool = False

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Read the file `name` in `folder`, which defaults to the environment variable TOKENIZER_DIR."""
        config = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
        )
        config |= {"truncation": None, "padding": None}
        added_tokens = config["added_tokens"]
        is_word_level = (
            config["normalizer"],
            config["pre_tokenizer"],
        ) in _WORD_LEVEL_CONFIGS and all(map(_is_atomic_token, added_tokens))
        definition = json.dumps(config)
        size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        has_added_words = any(
            _PLAIN_WORD.fullmatch(token["content"]) for token in added_tokens
        )
        return cls(
            definition, size, is_word_level, is_word_level and not has_added_words
        )


class Encoder:
    """Encodes batches of texts within one task, without adding special tokens automatically."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._wordwise = vocabulary.wordwise
        self._asks_model = vocabulary.keeps_plain_words
        self._forget()

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        cache_indices, bounds = self._look_up(texts)
        return reduce_rows(
            self._bounds[cache_indices + 1] - self._bounds[cache_indices], bounds
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending `end_id` to each text if given."""
        cache_indices, bounds = self._look_up(texts)
        starts = self._bounds[cache_indices]
        sizes = self._bounds[cache_indices + 1] - starts
        ids = self._ids[concat_ranges(starts, sizes)]
        lengths = reduce_rows(sizes, bounds)
        if end_id is None:
            return ids, sizes_to_bounds(lengths)
        return np.insert(ids, np.cumsum(lengths), end_id), sizes_to_bounds(lengths + 1)

    def _forget(self) -> None:
        self._entries: dict[bytes, int] = {}
        self._ids, self._bounds = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache index of every word and the per-text word offsets, caching any new words."""
        if len(self._entries) > MEMO_WORDS or len(self._ids) > MAX_CACHED_IDS:
            self._forget()
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = b"".join(encoded)
        text_bounds = sizes_to_bounds(
            np.fromiter(map(len, encoded), np.int64, len(encoded))
        )
        word_offsets = (
            word_bounds(data, text_bounds) if self._wordwise else np.unique(text_bounds)
        )
        words = binary_array(
            np.frombuffer(data, np.uint8), word_offsets
        ).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._entries.get, distinct_words, repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = self._learn(distinct_words[cache_misses].tolist())
        return cache_indices[words.indices.to_numpy()], np.searchsorted(
            word_offsets, text_bounds
        )

    def _learn(self, words: list[bytes]) -> np.ndarray:
        """Encode and cache new words, and return their cache indices."""
        texts = list(map(bytes.decode, words))
        is_plain = np.fromiter(
            map(_PLAIN_WORD.fullmatch, texts) if self._asks_model else repeat(False),
            bool,
            len(texts),
        )
        cache_indices = np.zeros(len(words), np.int64)
        for mask, encode in (
            (is_plain, self._by_model),
            (~is_plain, self._by_tokenizer),
        ):
            ids, sizes = encode(list(compress(texts, mask.tolist())))
            cache_indices[mask] = np.arange(len(sizes)) + len(self._bounds) - 1
            self._bounds = np.concatenate(
                [self._bounds, len(self._ids) + np.cumsum(sizes, dtype=np.int64)]
            )
            self._ids = np.concatenate([self._ids, np.array(ids, "<u4")])
        self._entries.update(zip(words, cache_indices.tolist(), strict=True))
        return cache_indices

    def _by_model(self, words: list[str]) -> tuple[list[int], list[int]]:
        """Return token ids and counts for plain words, lowercased and left-stripped if there is a normalizer."""
        if self.tokenizer.normalizer is not None:
            words = [word.lstrip().lower() for word in words]
        ids = []
        sizes = []
        tokenize = self.tokenizer.model.tokenize
        get_id = attrgetter("id")
        for word in words:
            tokens = tokenize(
                codecs.charmap_decode(word.encode(), "strict", _BYTE_ALPHABET)[0]
            )
            ids += map(get_id, tokens)
            sizes.append(len(tokens))
        return ids, sizes

    def _by_tokenizer(self, words: list[str]) -> tuple[list[int], list[int]]:
        """Return token ids and counts for arbitrary words, using the full tokenizer pipeline."""
        ids, sizes = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            sizes += np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            ).tolist()
        return ids, sizes


def word_bounds(data: bytes, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries, starts of whitespace, and closing punctuation after a letter."""

    def byte_mask(characters: str) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(chr(byte) in characters for byte in range(256))), bool
        )

    codes = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[1:-1] = byte_mask(string.whitespace)[1:] & (codes[:-1] > ord(" "))
    # Non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3. Never split after these.
    is_boundary[2:-1] &= codes[:-2] != 0xC2
    is_boundary[3:-1] &= (codes[:-3] < 0xE1) | (codes[:-3] > 0xE3)
    is_boundary[1:-1] |= (
        byte_mask(_CLOSING_PUNCTUATION)[1:] & byte_mask(string.ascii_letters)[:-1]
    )
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def _is_atomic_token(added_token: dict) -> bool:
    """Return whether an added token is never split by `word_bounds` and matches regardless of context."""
    content = added_token["content"].encode()
    is_unsplit = len(word_bounds(b"a" + content + b".", np.zeros(0, np.int64))) == 0
    return is_unsplit and not any(
        added_token[option]
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    )
