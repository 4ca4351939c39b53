"""Catalog tables bucketed by one key, so that joins, aggregations and lookups on it do not shuffle stored rows.

These are standard bucketed Spark tables, partitioned by batch and stored as plain Parquet. Each bucket is read by one
task, so a heavy (skewed) key with a large share of the rows would cause a straggler. Heavy keys are written to
separate files, and `apply_per_key` processes them separately.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.plans.ordered import get_large_key_threshold
from polyloom.session import parallelism
from polyloom.sources.catalog import identifier, quote_sql_string, drop_external_table
from polyloom.sources.filesystem import Folder
from polyloom.sources.records import Schema, to_struct_type, from_records
from polyloom.sources.table import BatchId

# A key must have more rows than this many average-sized buckets to count as heavy.
HEAVY_BUCKETS = 2
# Lookups read whole Parquet pages, so use smaller pages than the default.
PAGE_ROWS = 4096

_HEAVY_KEYS_FILE = "_heavy_keys.json"


class KeyedTable:
    """A bucketed external table `name`, such as "shop.orders", stored at `path` and created or registered as needed.

    `key` is a numeric, string or date column. Files are sorted by `sort_by`, which defaults to the key. Tables to be
    joined need the same number of `buckets`; it defaults to the session's parallelism and is fixed at creation.
    Disable `skewed` if no key can be heavy, which saves a pass over each batch. Concurrent writers are not supported.
    Filters on the sort columns can skip Parquet pages of `page_rows` rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: Schema,
        key: str,
        sort_by: Sequence[str] = (),
        buckets: int | None = None,
        skewed: bool = True,
        page_rows: int = PAGE_ROWS,
    ):
        self.spark = spark
        self.name = name
        self.key = key
        self.folder = Folder(spark, path)
        self.buckets = int(
            self.folder.remember("_buckets", str(buckets or parallelism(spark)))
        )
        self._schema = to_struct_type(schema).toNullable()
        self._sort_by = list(sort_by or [key])
        self._skewed = skewed
        self._page_rows = page_rows
        drop_external_table(spark, name)
        spark.sql(
            f"CREATE TABLE {name} ({self._schema.toDDL()}, load_batch STRING, heavy_key BOOLEAN) USING parquet "
            f"PARTITIONED BY (load_batch, heavy_key) CLUSTERED BY ({identifier(key)}) "
            f"SORTED BY ({', '.join(map(identifier, self._sort_by))}) INTO {self.buckets} BUCKETS "
            f"LOCATION {quote_sql_string(self.folder.uri)}"
        )
        self._register(self._batch_folders())

    @property
    def batch_count(self) -> int:
        """The number of batches stored."""
        return len(self._batch_folders())

    def append(
        self, df: DataFrame, batch: BatchId = BatchId("all"), gather: bool = True
    ) -> KeyedTable:
        """Atomically append rows with a non-null key, leaving existing files unchanged. Replayed batches are skipped.

        Rows are shuffled to limit the files per bucket; disable `gather` if they are already partitioned by bucket.
        """
        batch_dir = f"load_batch={_label(batch)}"
        if self.folder.exists(batch_dir):
            return self
        df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema)
        ).dropna(subset=self.key)
        skewed_keys = heavy_keys(df, self.key, self.buckets) if self._skewed else []
        if gather:
            bucket_id = F.pmod(F.hash(self.key), F.lit(self.buckets))
            df = (
                df.withColumn("_bucket", bucket_id)
                .hint("rebalance", "_bucket")
                .drop("_bucket")
            )

        # Spark only supports bucketed writes to tables, so stage the batch in a temporary external table.
        staging_dir = f"_draft_{uuid.uuid4().hex}"
        writer = df.withColumn(
            "heavy_key", self.has_key(skewed_keys)
        ).write.partitionBy("heavy_key")
        writer = writer.bucketBy(self.buckets, self.key).sortBy(*self._sort_by)
        writer = writer.option("parquet.page.row.count.limit", self._page_rows)
        writer.saveAsTable(
            self.name + staging_dir, "parquet", path=self.folder.path(staging_dir)
        )
        drop_external_table(self.spark, self.name + staging_dir)
        self.folder.write_text(
            f"{staging_dir}/{_HEAVY_KEYS_FILE}", json.dumps(skewed_keys)
        )
        self.folder.rename(staging_dir, batch_dir)
        self._register([batch_dir])
        return self

    def read(self, batch: BatchId | None = None) -> DataFrame:
        """Read the whole table or a single batch."""
        return self._buckets(
            F.lit(True) if batch is None else F.col("load_batch") == _label(batch)
        )

    def read_by_bucket(self, batch: BatchId) -> DataFrame:
        """Read a batch with one task per bucket, for operations with high fan-out. Each key must have few rows.

        Spark packs many buckets into one task unless an operator requires a bucketed scan, as grouping by the key does.
        """
        groups = (
            self.read(batch)
            .groupBy(self.key)
            .agg(F.collect_list(F.struct(*self._schema.names)).alias("_rows"))
        )
        return groups.select(F.inline("_rows"))

    def read_as_far_as(self, other: KeyedTable) -> DataFrame:
        """Read only the batches currently committed to both this table and `other`."""
        return self._buckets(
            F.col("load_batch").isin(
                [name.partition("=")[2] for name in other._batch_folders()]
            )
        )

    def lookup(self, *keys: object) -> DataFrame:
        """Read the rows for `keys` using regular file splits, opening only the files of their buckets.

        Spark only prunes buckets in a bucketed scan, so the files are selected by name instead.
        """
        bucket_ids_col = F.array(
            *(F.pmod(F.hash(key), F.lit(self.buckets)) for key in self._literals(keys))
        )
        [(bucket_ids,)] = (
            from_records(self.spark, [(0,)], "one_row int")
            .select(bucket_ids_col)
            .collect()
        )
        file_glob = (
            f"*_{{{','.join(f'{bucket_id:05d}' for bucket_id in set(bucket_ids))}}}.c*"
        )
        reader = self.spark.read.schema(self._schema).options(
            recursiveFileLookup="true", pathGlobFilter=file_glob
        )
        return reader.parquet(self.folder.uri).filter(self.has_key(keys))

    def without(self, *keys: object) -> DataFrame:
        """Read all rows except those for `keys`, which must include all `heavy_keys` since their files are skipped."""
        return self._buckets(~F.col("heavy_key") & ~self.has_key(keys))

    def has_key(self, keys: Collection[object]) -> Column:
        """Return a predicate matching rows whose key is in `keys`."""
        return F.col(self.key).isin(self._literals(keys))

    def heavy_keys(self) -> set[str]:
        """Return the keys that were heavy in any batch, as strings."""
        json_texts = (
            self.folder.read_text(f"{name}/{_HEAVY_KEYS_FILE}")
            for name in self._batch_folders()
        )
        return {key for text in json_texts for key in json.loads(text)}

    def _literals(self, keys: Collection[object]) -> list[Column]:
        return [F.lit(key).cast(self._schema[self.key].dataType) for key in keys]

    def _buckets(self, condition: Column) -> DataFrame:
        # Alias the columns to drop the table qualifier; otherwise Spark loses the bucket partitioning in a union.
        return (
            self.spark.table(self.name)
            .filter(condition)
            .select(*(F.col(n).alias(n) for n in self._schema.names))
        )

    def _batch_folders(self) -> list[str]:
        return [name for name in self.folder.list() if name.startswith("load_batch=")]

    def _register(self, batch_dirs: Sequence[str]) -> None:
        partition_specs = [
            f"PARTITION (load_batch = {quote_sql_string(batch_dir.partition('=')[2])}, {subdir})"
            for batch_dir in batch_dirs
            for subdir in self.folder.list(batch_dir)
            if subdir in ("heavy_key=true", "heavy_key=false")
        ]
        if partition_specs:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(partition_specs)}")


def apply_per_key(
    func: Callable[..., DataFrame],
    table: KeyedTable,
    *others: KeyedTable | DataFrame,
    if_heavy: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Apply `func` to inputs that share a key, passing them in order. It must process each key independently.

    For regular keys, joins, aggregations and windows on the key use the stored buckets; only plain DataFrames in
    `others` are shuffled to match. Keys that are heavy in any input go through a second call, to `if_heavy` if given
    or else `func`, on rows that Spark is free to partition by additional columns.
    """
    inputs = [
        side if isinstance(side, KeyedTable) else side.dropna(subset=table.key)
        for side in (table, *others)
    ]
    skewed_keys = {
        key
        for side in inputs
        for key in (
            side.heavy_keys()
            if isinstance(side, KeyedTable)
            else heavy_keys(side, table.key, table.buckets)
        )
    }
    is_skewed = table.has_key(skewed_keys)

    def split_by_skew(
        side: KeyedTable | DataFrame,
    ) -> tuple[DataFrame, DataFrame | None]:
        if isinstance(side, KeyedTable):
            return side.without(*skewed_keys), (
                side.lookup(*skewed_keys) if skewed_keys else None
            )
        return side.filter(~is_skewed).repartition(
            table.buckets, table.key
        ), side.filter(is_skewed)

    regular_dfs, skewed_dfs = zip(*map(split_by_skew, inputs), strict=True)
    return (
        func(*regular_dfs).unionByName((if_heavy or func)(*skewed_dfs))
        if skewed_keys
        else func(*regular_dfs)
    )


def heavy_keys(df: DataFrame, key: str, buckets: int) -> list[str]:
    """Return the keys with too many rows for one bucket, as strings. There are always fewer than `buckets` of them."""
    counts = df.groupBy(key).agg(F.count("*").alias("_rows"))
    avg_bucket_rows = counts.agg(F.sum("_rows") / buckets).scalar()
    limit = F.greatest(
        F.lit(get_large_key_threshold(df.sparkSession)), HEAVY_BUCKETS * avg_bucket_rows
    )
    return sorted(
        text
        for (text,) in counts.filter(F.col("_rows") > limit)
        .select(F.col(key).cast("string"))
        .collect()
    )


def _label(batch: BatchId) -> str:
    escaped_source = re.sub(
        "[^A-Za-z0-9]", lambda match: f"_{ord(match[0]):x}_", batch.source
    )
    return f"{escaped_source}-{batch.number:010d}"
