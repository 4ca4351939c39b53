"""Read and write token ids as flat binary files that a training loop can memory-map.

The corpus is stored in shards, in ascending `doc_id` order. For example, shard 7 consists of:

- `shard-000007.tokens`: little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise;
- `shard-000007.offsets`: unsigned 64-bit token offsets of the start of each document and the end of the last;
- `shard-000007.documents`: an Arrow file with the `doc_id` of each document.

The Parquet table `manifest` is written last. It lists the shards with their sizes and base offsets (the prefix sums
of those sizes), so the concatenated token files form one flat array indexed by `token_base + offset`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polyloom.llm.arrays import binary_array, sizes_to_bounds, run_bounds
from polyloom.llm.corpus import estimate_num_partitions, text_slices, sanitized_text
from polyloom.llm.tokenizing import Encoder, Vocabulary
from polyloom.sources.filesystem import (
    Folder,
    join_path,
    resolve_task_filesystem,
    written_from_task,
)

_SHARD_SIZES_SCHEMA = "shard int, token_bytes int, n_documents long, n_tokens long"
_MANIFEST_SCHEMA = f"{_SHARD_SIZES_SCHEMA}, document_base long, token_base long"
_TOKENS_PER_READ = 1 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    shards: int | None = None,
) -> DataFrame:
    """Encode every document, append `end_id`, write the token ids to the empty `folder`, and return the manifest.

    A null or empty text is stored as just `end_id`. Every row is written, including duplicates. Null ids sort first,
    and ties on id are broken by text hash. If `shards` is omitted, an extra pass estimates it from the total text
    size. Texts are never truncated, other columns are not read, and empty input gives an empty manifest.
    """
    spark = documents.sparkSession
    uri = Folder(spark, folder).create_empty()
    token_bytes = 2 if max(vocabulary.size - 1, end_id) < 1 << 16 else 4
    df = documents.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    shards = shards or estimate_num_partitions(
        spark, df.agg(F.sum(F.octet_length("text"))).first()[0]
    )
    df = df.withColumns({"tie": F.xxhash64("text"), "origin": F.spark_partition_id()})
    # Including `origin` in the partition key lets even identical rows be spread across shards.
    partitioned = df.repartitionByRange(shards, "doc_id", "tie", "origin")
    write = partial(
        _write_shard,
        folder=uri,
        vocabulary=vocabulary,
        end_id=end_id,
        token_bytes=token_bytes,
    )
    sizes = (
        partitioned.sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
        .mapInArrow(write, _SHARD_SIZES_SCHEMA)
    )

    shard_window = Window.orderBy("shard")
    base_offsets = {
        "document_base": F.sum("n_documents").over(shard_window) - F.col("n_documents"),
        "token_base": F.sum("n_tokens").over(shard_window) - F.col("n_tokens"),
    }
    sizes.withColumns(base_offsets).write.parquet(join_path(uri, "manifest"))
    return read_manifest(spark, uri)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, which has one row per shard."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(join_path(folder, "manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, its `start` offset in the flat array, `n_tokens`, and `token_ids`.

    `token_ids` holds little-endian unsigned 32-bit integers, regardless of the stored width.
    """
    manifest = read_manifest(spark, folder)
    shards = manifest.repartition(max(manifest.count(), 1))
    read = partial(_read_shards, folder=Folder(spark, folder).uri)
    return shards.mapInArrow(
        read, "doc_id long, start long, n_tokens long, token_ids binary"
    )


class TokenShard:
    """Random-access reader for one shard. Local files are memory-mapped; other filesystems use range reads."""

    def __init__(self, folder_uri: str, shard: int, token_bytes: int):
        fs, prefix = resolve_task_filesystem(_shard_path_prefix(folder_uri, shard))
        open_file = (
            pa.memory_map
            if isinstance(fs, pyarrow.fs.LocalFileSystem)
            else fs.open_input_file
        )
        self._tokens = open_file(f"{prefix}.tokens")
        self._width = token_bytes
        self.offsets = np.frombuffer(
            open_file(f"{prefix}.offsets").read_buffer(), "<i8"
        )
        self.doc_ids = (
            pa.ipc.open_file(open_file(f"{prefix}.documents"))
            .read_all()["doc_id"]
            .combine_chunks()
        )

    def tokens(self, start_doc: int, end_doc: int) -> np.ndarray:
        """Return the token ids of the documents at shard-local indices `[start_doc, end_doc)`."""
        start, stop = (
            int(self.offsets[doc_index]) * self._width
            for doc_index in (start_doc, end_doc)
        )
        self._tokens.seek(start)
        return np.frombuffer(self._tokens.read_buffer(stop - start), f"<u{self._width}")


def _shard_path_prefix(folder: str, shard: int) -> str:
    return join_path(folder, f"shard-{shard:06d}")


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    token_bytes: int,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    encoder = Encoder(vocabulary)
    prefix = _shard_path_prefix(folder, shard)
    doc_ids = []
    lengths = []
    with written_from_task(f"{prefix}.tokens") as stream:
        for batch in chain([first_batch], batches):
            # Copy the document ids so the batch's texts, which share their buffer, can be freed.
            doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
            for part in text_slices(batch["text"]):
                ids, bounds = encoder.encode(batch["text"][part], end_id)
                stream.write(ids.astype(f"<u{token_bytes}").tobytes())
                lengths.append(np.diff(bounds))
    offsets = sizes_to_bounds(np.concatenate(lengths))
    table = pa.table({"doc_id": pa.concat_arrays(doc_ids)})
    with written_from_task(f"{prefix}.offsets") as stream:
        stream.write(offsets.astype("<u8").tobytes())
    with written_from_task(f"{prefix}.documents") as stream, pa.ipc.new_file(
        stream, table.schema
    ) as writer:
        writer.write_table(table)
    sizes = {"n_documents": [len(table)], "n_tokens": offsets[-1:]}
    yield pa.record_batch(
        {"shard": np.int32([shard]), "token_bytes": np.int32([token_bytes]), **sizes}
    )


def _read_shards(
    manifests: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifests):
        shard = TokenShard(folder, entry["shard"], entry["token_bytes"])
        batch_bounds = run_bounds(shard.offsets[1:] // _TOKENS_PER_READ).tolist()
        for start_doc, end_doc in zip(batch_bounds[:-1], batch_bounds[1:], strict=True):
            offsets = shard.offsets[start_doc : end_doc + 1]
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids[start_doc:end_doc],
                    "start": entry["token_base"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": binary_array(
                        shard.tokens(start_doc, end_doc).astype("<u4"),
                        offsets - offsets[0],
                    ),
                }
            )
