"""Test encoding, token files and length histograms against the tokenizer library's output for each text."""

import json
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from polyloom.llm import tokenizing
from polyloom.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from polyloom.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from polyloom.llm.token_files import TokenShard, read_token_files, write_token_files
from polyloom.llm.tokenizing import Encoder, Vocabulary
from tests.llm.plain import packed, token_ids
from tests.llm.texts import EDGE_CASE_ROWS, text, with_clashing_columns
from tests.support.compare import assert_same_rows

# Fragments that could make tokenization depend on context across a word boundary.
FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x1c\x00\x85\u00a0\u1680\u2003\u2028\u3000\u200b\u0301\u0338",
    *"aZsΣİé軽😀1²'.,!#&<|>-",
    *["'ll", "  ", "word", "<|endoftext|>", "<|startoftext|>"],
]


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts), 7)
    return [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def named_encoder(request):
    vocabulary = Vocabulary.load(request.param)
    assert vocabulary.wordwise
    return request.param, Encoder(vocabulary)


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text(),
        min_size=1,
        max_size=20,
    )
)
@settings(max_examples=200)
def test_per_word_encoding_matches_full_text_encoding(named_encoder, texts):
    name, encoder = named_encoder
    assert encode_to_lists(encoder, texts) == [
        [*token_ids(name, text), 7] for text in texts
    ]


def test_character_tokenization_matches_library_with_and_without_fast_path(
    named_encoder,
):
    name, encoder = named_encoder
    texts = [f"{char} {char}{char} A{char}b e{char}" for char in map(chr, range(0x500))]
    assert encode_to_lists(encoder, texts) == [
        [*token_ids(name, text), 7] for text in texts
    ]


def test_alphabetic_added_token_is_matched_inside_words(byte_vocabulary, tmp_path):
    config = json.loads(byte_vocabulary.definition)
    config["added_tokens"].append(
        config["added_tokens"][0] | {"id": byte_vocabulary.size, "content": "qzqz"}
    )
    (path := tmp_path / "added.json").write_text(json.dumps(config))
    [ids] = encode_to_lists(
        Encoder(Vocabulary.load(path.name, str(tmp_path))), ["an aqzqzb"]
    )
    assert byte_vocabulary.size in ids and ids == [
        *token_ids(str(path), "an aqzqzb"),
        7,
    ]


def test_cache_eviction_does_not_change_token_ids(byte_vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_WORDS", 5)
    encoder = Encoder(byte_vocabulary)
    for seed in range(3):
        assert encode_to_lists(encoder, [text(seed, 50)]) == [
            [*token_ids(BYTE_TOKENIZER, text(seed, 50)), 7]
        ]


def test_unknown_tokenizer_config_falls_back_to_full_text_encoding(
    byte_vocabulary, tmp_path
):
    config = json.loads(byte_vocabulary.definition)
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "spaced.json").write_text(json.dumps(config))
    texts = ["one,\ntwo.", "", "one,\ntwo."]
    encoder = Encoder(Vocabulary.load(path.name, str(tmp_path)))
    assert encode_to_lists(encoder, texts) == [
        [*token_ids(str(path), text), 7] for text in texts
    ]


@pytest.mark.parametrize(("end_id", "width"), [(0, 2), (70_000, 4)])
def test_token_files_round_trip_all_rows_in_order(
    spark, odd_corpus, byte_vocabulary, tmp_path, end_id, width
):
    output_dir = tmp_path / "token files"
    manifest = write_token_files(
        with_clashing_columns(odd_corpus),
        str(output_dir),
        byte_vocabulary,
        end_id,
        shards=4,
    )
    stored = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, packed([*token_ids(BYTE_TOKENIZER, text), end_id]))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows([(row.doc_id, bytes(row.token_ids)) for row in stored], expected)
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
    ]

    all_tokens = np.concatenate(
        [
            np.memmap(path, f"<u{width}", "r")
            for path in sorted(output_dir.glob("*.tokens"))
        ]
    )
    assert len(all_tokens) == sum(row.n_tokens for row in stored)
    assert all(
        packed(all_tokens[row.start : row.start + row.n_tokens]) == row.token_ids
        for row in stored
    )
    last_entry = max(manifest.collect())
    assert (
        last_entry.shard > 0
        and stored[last_entry.document_base].start == last_entry.token_base
    )
    assert (
        packed(TokenShard(f"file:{output_dir}", last_entry.shard, width).tokens(0, 1))
        == stored[last_entry.document_base].token_ids
    )


def test_empty_token_files_round_trip_and_are_not_overwritten(
    spark, corpus, byte_vocabulary, tmp_path
):
    write_token_files(corpus([]), str(tmp_path), byte_vocabulary, 0)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(corpus(["more"]), str(tmp_path), byte_vocabulary, 0)


def test_histogram_totals_quantiles_and_truncation_match_reference(
    corpus, byte_vocabulary
):
    rows = EDGE_CASE_ROWS + [(100 + seed, text(seed, seed % 7)) for seed in range(80)]
    lengths = sorted(len(token_ids(BYTE_TOKENIZER, text)) for _, text in rows)
    histogram = length_histogram(with_clashing_columns(corpus(rows)), byte_vocabulary)

    def count_retained(limit):
        return sum(min(length, limit) for length in lengths)

    def make_expected_row(length):
        count = lengths.count(length)
        tail = lengths[lengths.index(length) :]
        return (
            length,
            count,
            length * count,
            len(tail),
            sum(tail),
            count_retained(length),
            len(lengths),
            sum(lengths),
        )

    assert_same_rows(histogram, list(map(make_expected_row, set(lengths))))
    probabilities = [0, 0.07, 0.5, 0.99, 1]
    ranks = [max(math.ceil(Fraction(str(p)) * len(lengths)), 1) for p in probabilities]
    quantiles = [
        (float(p), lengths[rank - 1])
        for p, rank in zip(probabilities, ranks, strict=True)
    ]
    assert_same_rows(length_quantiles(histogram, probabilities), quantiles)
    limits = [0, lengths[50], 4096, 10**6]
    totals = [
        (
            limit,
            sum(n > limit for n in lengths),
            count_retained(limit),
            sum(lengths) - count_retained(limit),
        )
        for limit in limits
    ]
    assert_same_rows(truncated_totals(histogram, limits), totals)


def test_length_statistics_handle_empty_corpus(corpus, byte_vocabulary):
    histogram = length_histogram(corpus([]), byte_vocabulary)
    assert histogram.count() == 0
    assert_same_rows(length_quantiles(histogram, [0.5]), [(0.5, None)])
    assert_same_rows(truncated_totals(histogram, [8]), [(8, 0, 0, 0)])


def test_shard_count_scales_with_corpus_size(
    spark, corpus, byte_vocabulary, tmp_path, monkeypatch
):
    monkeypatch.setattr("polyloom.llm.corpus.parallelism", lambda _: 2)
    monkeypatch.setattr("polyloom.llm.corpus.TASK_BYTES", 100)
    assert (
        write_token_files(
            corpus(["ten bytes."] * 120), str(tmp_path), byte_vocabulary, 0
        ).count()
        == 12
    )
    assert read_token_files(spark, str(tmp_path)).rdd.getNumPartitions() == 12
