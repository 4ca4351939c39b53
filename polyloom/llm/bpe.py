"""Byte-pair encoding (BPE) and decoding of a corpus, tokenizing shared passages only once.

1. Split each text into content-defined chunks and group their digests across the corpus.
2. Encode each chunk that appears in multiple documents once, using the document with the lowest id.
3. Join its token ids to all documents that contain it, encode the rest and repair chunk boundaries; see `stitching`.

Only digests, the token ids of shared chunks and the texts that contain a shared chunk are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from polyloom.llm.arrays import sizes_to_bounds, list_array
from polyloom.llm.chunking import Chunk, split_into_chunks
from polyloom.llm.corpus import IdSet, map_text_batches, text_slices, sanitized_text
from polyloom.llm.stitching import (
    ID_BYTES,
    EncodedChunk,
    encode_packed,
    merge_encoded_chunks,
)
from polyloom.llm.tokenizing import Encoder, Vocabulary
from polyloom.plans.skew import join_lookup
from polyloom.plans.workspace import materialize

CHUNK_BYTES = 512

# This join key only routes chunks to rows. A row reuses token ids only if the digest matches one of its own chunks.
_ROW_KEY = ["doc_id", "text_hash"]


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = CHUNK_BYTES,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens` and `token_ids` (packed little-endian uint32 values).

    Token ids match those of the full text, with no truncation or added special tokens; `chunk_bytes`, the mean chunk
    size, only affects reuse. Null or empty text yields no tokens. Rows with duplicate ids or texts are all encoded;
    rows with a null id share no chunks. Other columns are neither read nor returned. Empty input yields no rows.

    If `decode` is true, the same task adds `decoded` as in `decode_documents`, avoiding a second tokenizer in memory.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    chunk_refs, encoded_chunks = encode_shared_chunks(texts, vocabulary, chunk_bytes)
    grouped_chunks = join_lookup(
        chunk_refs, encoded_chunks, ["digest"], "inner"
    ).groupBy(*_ROW_KEY)
    chunks_per_doc = grouped_chunks.agg(
        F.collect_list(F.struct("digest", "ids")).alias("known")
    )
    ids_with_shared_chunks = IdSet(chunk_refs)
    texts_with_chunks = (
        ids_with_shared_chunks.members(texts)
        .join(chunks_per_doc, _ROW_KEY, "left")
        .unionByName(ids_with_shared_chunks.others(texts), allowMissingColumns=True)
    )
    assemble = partial(
        _assemble_token_ids,
        vocabulary=vocabulary,
        chunk_bytes=chunk_bytes,
        decode=decode,
    )
    schema = "doc_id long, n_tokens long, token_ids binary" + (
        ", decoded string" if decode else ""
    )
    return texts_with_chunks.select("doc_id", "text", "known").mapInArrow(
        assemble, schema
    )


def encode_shared_chunks(
    texts: DataFrame, vocabulary: Vocabulary, chunk_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Map rows of `doc_id`, `text` and `text_hash` to shared chunk digests, and each `digest` to its token `ids`."""

    def compute_digests(text_batch: pa.Array) -> pa.Array:
        chunks = split_into_chunks(_as_bytes(text_batch), chunk_bytes)
        return pa.array(
            [sorted({chunk.digest for chunk in doc_chunks}) for doc_chunks in chunks],
            pa.list_(pa.binary()),
        )

    digest = F.explode(map_text_batches(compute_digests, "array<binary>")).alias(
        "digest"
    )
    chunks = materialize(
        texts.filter(F.col("doc_id").isNotNull()).select(*_ROW_KEY, digest)
    )
    doc_id_ranges = chunks.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_digests = doc_id_ranges.filter(F.col("first") < F.col("last")).drop("last")
    chunk_refs = materialize(
        join_lookup(chunks, shared_digests, ["digest"], "inner").distinct()
    )

    first_refs = chunk_refs.filter(F.col("doc_id") == F.col("first"))
    requested_digests = first_refs.groupBy(*_ROW_KEY).agg(
        F.collect_list("digest").alias("wanted")
    )
    source_texts = (
        IdSet(first_refs)
        .members(texts)
        .join(requested_digests, _ROW_KEY)
        .select("text", "wanted")
    )
    encode = partial(
        _encode_requested_chunks, vocabulary=vocabulary, chunk_bytes=chunk_bytes
    )
    encoded_chunks = source_texts.mapInArrow(
        encode, "digest binary, ids binary"
    ).dropDuplicates(["digest"])
    return chunk_refs.drop("first"), materialize(encoded_chunks)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids`, including special tokens, into a `decoded` column.

    Null or empty `token_ids` decode to an empty string, and out-of-vocabulary ids are skipped. Each row is decoded
    independently, regardless of length. An existing `decoded` column is overwritten; all others are preserved.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(Tokenizer.from_str(vocabulary.definition), vocabulary.size)
        for packed_ids in batches:
            yield pa.concat_arrays(
                [
                    decoder.decode(packed_ids[row_slice])
                    for row_slice in text_slices(packed_ids)
                ]
            )

    return encoded.withColumn(
        "decoded", F.arrow_udf(decode, "string")(F.coalesce("token_ids", F.lit(b"")))
    )


class Decoder:
    """Decodes batches of packed token ids within a single task."""

    def __init__(self, tokenizer: Tokenizer, size: int):
        self._tokenizer = tokenizer
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(size + 1)), pa.string()
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to text."""
        rows = packed_ids.to_pylist()
        if self._tokenizer.decoder is not None:
            sequences = [np.frombuffer(row, "<u4").tolist() for row in rows]
            return pa.array(
                self._tokenizer.decode_batch(sequences, skip_special_tokens=False),
                pa.string(),
            )
        # Without a decoder, the tokenizer just joins tokens with spaces. Use Arrow to avoid a Python object per token.
        tokens = self._tokens.take(
            np.minimum(np.frombuffer(b"".join(rows), "<u4"), len(self._tokens) - 1)
        )
        bounds = sizes_to_bounds(pc.binary_length(packed_ids).to_numpy() // ID_BYTES)
        if tokens.null_count:
            tokens, bounds = (
                tokens.drop_null(),
                sizes_to_bounds(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    bounds
                ],
            )
        return pc.binary_join(list_array(tokens, bounds), " ")


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _iter_chunked_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[pa.RecordBatch, list[bytes], list[list[Chunk]]]]:
    """Yield size-limited slices of each batch, along with their texts and chunks."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            texts = _as_bytes(batch["text"][row_slice])
            yield batch[row_slice], texts, split_into_chunks(texts, chunk_bytes)


def _encode_requested_chunks(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    for batch, texts, chunks in _iter_chunked_batches(batches, chunk_bytes):
        requested_digests = set(batch["wanted"].flatten().to_pylist())
        text_by_digest = {
            chunk.digest: text[chunk.start : chunk.end]
            for text, doc_chunks in zip(texts, chunks, strict=True)
            for chunk in doc_chunks
            if chunk.digest in requested_digests
        }
        token_ids = encode_packed(encoder, list(text_by_digest.values()))
        yield pa.record_batch(
            {
                "digest": pa.array(list(text_by_digest), pa.binary()),
                "ids": pa.array(token_ids, pa.binary()),
            }
        )


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    chunk_bytes: int,
    decode: bool,
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    decoder = Decoder(encoder.tokenizer, vocabulary.size) if decode else None
    for batch, texts, chunks in _iter_chunked_batches(batches, chunk_bytes):
        ids_by_digest = dict(
            zip(
                *(field.to_pylist() for field in batch["known"].flatten().flatten()),
                strict=True,
            )
        )
        reused_chunks = [
            [
                EncodedChunk(chunk.start, chunk.end, ids_by_digest[chunk.digest])
                for chunk in doc_chunks
                if chunk.digest in ids_by_digest
            ]
            for doc_chunks in chunks
        ]
        token_ids = pa.array(
            merge_encoded_chunks(encoder, texts, reused_chunks), pa.binary()
        )
        n_tokens = pc.binary_length(token_ids).to_numpy().astype(np.int64) // ID_BYTES
        encoded = pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "token_ids": token_ids}
        )
        yield (
            encoded.append_column("decoded", decoder.decode(token_ids))
            if decoder
            else encoded
        )
