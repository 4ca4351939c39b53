"""Look up a small batch of keys in a large history without a full scan.

Rows are sharded by key hash and indexed by a blocked Bloom filter (Putze et al., 2007), in which each key sets a few
bits of one 64-bit word. The filter is a table of words, built by aggregation and probed with a join, so it stays
distributed. It can return false positives but no false negatives, so hits are verified by an exact join on their shards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from polyloom.functions.columns import alias_columns
from polyloom.functions.numeric import sum_or_zero
from polyloom.operators.relational import semi_join
from polyloom.operators.rollups import MergedTable
from polyloom.plans.workspace import materialize_with_metrics
from polyloom.session import parallelism
from polyloom.sources.filesystem import Folder
from polyloom.sources.records import Schema, to_struct_type
from polyloom.sources.table import BatchId, Table
from polyloom.sources.versions import parse_partition_values

# At capacity, these settings use two bytes per key and give a false positive rate of about 1 in 250.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6


class MembershipStore:
    """Sharded store of `schema` rows under `path`, indexed by `key`. The number of `shards` is fixed at creation."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: str,
        shards: int | None = None,
    ):
        folder = Folder(spark, path)
        self._key = key
        self._columns = to_struct_type(schema).names
        shards = int(folder.remember("shards", str(shards or parallelism(spark))))
        self._shard = F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")
        data_table = Table(
            spark, folder.path("rows"), partition_by=["shard"], sort_by=[key]
        )
        data_table.create(
            StructType(list(to_struct_type(schema))).add("shard", "integer")
        )
        self._rows = MergedTable(data_table, lambda df: df)
        bloom_table = Table(
            spark, folder.path("filter"), partition_by=["size"], sort_by=["word"]
        )
        self._filter = MergedTable(
            bloom_table.create("size long, word long, bits long, keys long"),
            _merge_bloom_words,
        )

    def add(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append a batch idempotently. If the Bloom filter would exceed capacity, rebuild it for twice the total key count."""
        df = df.select(*self._columns).dropna(subset=self._key)
        size = self._size()
        # Update the filter before the data so that a stored key is never a false negative.
        if not self._filter.table.has_batch(batch_id):
            counts = self._filter.table.read().select("keys").union(df.select(F.lit(1)))
            total_keys = counts.agg(sum_or_zero("keys")).first()[0]
            if total_keys > KEYS_PER_WORD * size:
                all_keys = (
                    self._rows.table.read()
                    .select(self._key)
                    .union(df.select(self._key))
                )
                self._filter.table.replace(
                    _merge_bloom_words(
                        self._marks(all_keys, 1 + 2 * total_keys // KEYS_PER_WORD)
                    ),
                    batch_id,
                )
            elif size:
                self._filter.merge(self._marks(df, size), batch_id)
        self._rows.add(df.withColumn("shard", self._shard), batch_id)

    def suspects(self, keys: DataFrame) -> DataFrame:
        """Return the distinct candidate keys that pass the Bloom filter, without reading the data table."""
        marks = self._marks(keys.dropna(subset=self._key), self._size() or 1)
        joined = self._filter.table.read().join(
            marks.select(self._key, "word", F.col("bits").alias("_wanted")), "word"
        )
        all_bits_set = F.bit_or(F.col("bits").bitwiseAND(F.col("_wanted"))) == F.max(
            "_wanted"
        )
        return (
            joined.groupBy(self._key)
            .agg(all_bits_set.alias("_is_set"))
            .filter("_is_set")
            .select(self._key)
        )

    def find(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows whose key is in `keys`, scanning only shards with a Bloom filter hit."""
        if not self._size():
            return self._rows.table.read([]).select(*self._columns)
        candidates, metrics = materialize_with_metrics(
            self.suspects(keys), shards=F.collect_set(self._shard)
        )
        stored = self._rows.table.read(
            {f"shard={shard}" for shard in metrics["shards"]}
        )
        return semi_join(stored, candidates, [self._key]).select(*self._columns)

    def _size(self) -> int:
        """Return the number of words in the Bloom filter, or 0 if no key has been added."""
        return max(
            (
                int(parse_partition_values(name)["size"])
                for name in self._filter.table.partitions()
            ),
            default=0,
        )

    def _marks(self, df: DataFrame, size: int) -> DataFrame:
        """Compute each key's word index (`word`) and bitmask (`bits`) for a Bloom filter of `size` words."""
        key_hash = F.xxhash64(self._key, F.lit("bits"))
        bit_positions = (
            F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
            for index in range(BITS_PER_KEY)
        )
        single_bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        )
        bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), single_bits)
        word_index = F.pmod(F.xxhash64(self._key), F.lit(size))
        return df.select(
            self._key,
            *alias_columns(
                size=F.lit(size).cast("long"),
                word=word_index,
                bits=bitmask,
                keys=F.lit(1),
            ),
        )


def _merge_bloom_words(marks: DataFrame) -> DataFrame:
    return marks.groupBy("size", "word").agg(
        *alias_columns(bits=F.bit_or("bits"), keys=F.sum("keys"))
    )
