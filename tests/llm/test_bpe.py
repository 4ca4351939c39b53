"""Test chunking, chunk merging and corpus encoding against tokenizing each text in full."""

import json
import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from polyloom.llm.bpe import decode_documents, encode_documents, encode_shared_chunks
from polyloom.llm.chunking import WINDOW_BYTES, split_into_chunks
from polyloom.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from polyloom.llm.stitching import EncodedChunk, encode_packed, merge_encoded_chunks
from polyloom.llm.tokenizing import Encoder, Vocabulary
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows

FRAGMENTS = [
    *"ab' .,\n!1Σİé😀",
    "  ",
    "'s",
    "'ll",
    "e\u0301",
    "\u00a0",
    " the",
    " nationality",
    "<|endoftext|>",
    "...",
]


@cache
def encoder_and_tokenizer(name):
    """Load an encoder and its tokenizer. "unsplit" is the byte tokenizer without its regex, so merges can cross word boundaries."""
    vocabulary = Vocabulary.load(BYTE_TOKENIZER if name == "unsplit" else name)
    if name == "unsplit":
        config = json.loads(vocabulary.definition)
        config["pre_tokenizer"]["use_regex"] = False
        vocabulary = Vocabulary(json.dumps(config), vocabulary.size, wordwise=False)
    return Encoder(vocabulary), Tokenizer.from_str(vocabulary.definition)


def test_chunks_cover_each_text_and_are_independent_of_batching():
    texts = [
        (value or "").encode()
        for value in [*EDGE_CASE_TEXTS, "ab" * 5000, "軽😀é" * 40 + text(1, 500)]
    ]
    batch_chunks = split_into_chunks(texts, 64)
    assert batch_chunks == [split_into_chunks([data], 64)[0] for data in texts]
    for data, chunks in zip(texts, batch_chunks, strict=True):
        assert (
            "".join(data[chunk.start : chunk.end].decode() for chunk in chunks)
            == data.decode()
        )
        assert all(chunk.end - chunk.start >= WINDOW_BYTES for chunk in chunks[:-1])


def test_chunks_are_stable_when_passage_is_shifted():
    passage = text("passage", 3000)
    original, shifted = split_into_chunks(
        [passage.encode(), f"x{text(2, 77)}{passage} end".encode()], 256
    )
    assert (
        len(original) > 30
        and len(
            {chunk.digest for chunk in original} - {chunk.digest for chunk in shifted}
        )
        <= 3
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER, "unsplit"])
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=30, max_size=90).map("".join),
    st.randoms(use_true_random=False),
)
@settings(max_examples=300)
def test_merged_chunks_match_full_text_encoding_for_any_boundaries(name, sample, rng):
    encoder, tokenizer = encoder_and_tokenizer(name)
    boundaries = [
        len(sample[:index].encode())
        for index in sorted({0, len(sample), *rng.sample(range(len(sample)), 3)})
    ]
    spans = [
        span
        for span in zip(boundaries, boundaries[1:], strict=False)
        if rng.random() < 0.8
    ]
    ids = encode_packed(encoder, [sample.encode()[start:end] for start, end in spans])
    chunks = [
        EncodedChunk(*span, chunk_ids, margin_words=1)
        for span, chunk_ids in zip(spans, ids, strict=True)
    ]
    expected = plain.packed(tokenizer.encode(sample, add_special_tokens=False).ids)
    assert merge_encoded_chunks(encoder, [b"", sample.encode()], [[], chunks]) == [
        b"",
        expected,
    ]


def test_merge_reuses_chunk_interior_and_widens_mismatched_margin():
    encoder, tokenizer = encoder_and_tokenizer(WORD_TOKENIZER)
    full_text = b"one two three four five six inter" + b"national seven"
    # Put a wrong word in the chunk's interior to verify that the interior is not re-encoded.
    chunk = EncodedChunk(
        0,
        33,
        encode_packed(encoder, [b"one cat three four five six inter"])[0],
        margin_words=1,
    )
    [ids] = merge_encoded_chunks(encoder, [full_text], [[chunk]])
    assert ids == plain.packed(
        tokenizer.encode("one cat three four five six international seven").ids
    )
    assert chunk.margin_words == 2


def test_shared_chunks_are_encoded_once(corpus, word_vocabulary):
    passage = text("shared", 2000)
    documents = corpus([f"{text(seed, 40)} {passage}" for seed in range(60)])
    occurrences, encoded = encode_shared_chunks(
        documents.withColumn("text_hash", F.xxhash64("text")), word_vocabulary, 256
    )
    n_chunks = len(split_into_chunks([passage.encode()], 256)[0])
    assert (
        n_chunks - 2
        <= encoded.count()
        == occurrences.select("digest").distinct().count()
        <= n_chunks + 2
    )
    assert occurrences.count() >= 60 * (n_chunks - 2)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_corpus_round_trip_matches_reference_tokenizer(corpus, name):
    rng = random.Random(5)
    vocabulary = Vocabulary.load(name)
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, value) for i, value in enumerate(EDGE_CASE_TEXTS)),
    ]
    rows += [
        (200 + i, " ".join(apply_random_edits(generate_words("family", 600), 5, rng)))
        for i in range(20)
    ]
    encoded = encode_documents(
        with_clashing_columns(corpus(rows)), vocabulary, chunk_bytes=64
    )
    decoded = decode_documents(encoded.withColumn("decoded", F.lit(0)), vocabulary)
    expected = [
        (
            doc_id,
            len(ids),
            plain.packed(ids),
            plain.tokenizer(name).decode(ids, skip_special_tokens=False),
        )
        for doc_id, ids in (
            (doc_id, plain.token_ids(name, value)) for doc_id, value in rows
        )
    ]
    assert_same_rows(decoded, expected)
    assert_same_rows(encode_documents(corpus(rows), vocabulary, decode=True), expected)


def test_decode_skips_null_and_unknown_ids(frame, word_vocabulary):
    df = frame(
        "token_ids binary", (None,), (plain.packed([2**32 - 1, 320, 49_408, 321]),)
    )
    assert_same_rows(
        decode_documents(df, word_vocabulary).select("decoded"),
        [("",), ("a</w> b</w>",)],
    )


def test_empty_corpus_returns_no_rows(corpus, word_vocabulary):
    assert (
        decode_documents(
            encode_documents(corpus([]), word_vocabulary), word_vocabulary
        ).collect()
        == []
    )
