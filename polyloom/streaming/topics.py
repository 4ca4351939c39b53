"""Topics: append-only logs that jobs publish to and streams consume."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from polyloom.functions.columns import (
    ColumnOrName,
    as_column,
    evaluate_once,
    alias_columns,
)
from polyloom.functions.variants import conform_to_schema, parse_object, to_json_text
from polyloom.plans.skew import join_lookup, latest_per_key
from polyloom.session import parallelism
from polyloom.sources.filesystem import Folder
from polyloom.sources.records import Schema, to_struct_type
from polyloom.sources.table import BatchId
from polyloom.streaming.runner import AVAILABLE_NOW, Pacing, read_stream

MESSAGE_SCHEMA = "topic string, msg_key string, payload string"


def to_messages(
    df: DataFrame, topic: str, key: ColumnOrName, payload: Column | None = None
) -> DataFrame:
    """Convert rows to keyed messages. The payload defaults to a JSON object of all columns."""
    payload = to_json_text(*df.columns) if payload is None else payload.cast("string")
    return df.select(
        *alias_columns(
            topic=F.lit(topic), msg_key=as_column(key).cast("string"), payload=payload
        )
    )


def decode_payloads(messages: DataFrame, schema: Schema) -> DataFrame:
    """Parse `payload` with `schema` into a new `body` column, which is null unless the payload is a JSON object."""
    parsed_df = messages.withColumn("_json", evaluate_once(parse_object("payload")))
    return parsed_df.withColumn(
        "body", evaluate_once(conform_to_schema("_json", to_struct_type(schema)))
    ).drop("_json")


class FileTopic:
    """A topic backed by a Parquet directory. Writes are atomic, and idempotent when given a batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema = MESSAGE_SCHEMA):
        self._spark = spark
        self._schema = to_struct_type(schema)
        self._folder = Folder(spark, path)
        self._folder.create()

    def has_batch(self, batch_id: BatchId) -> bool:
        """Return whether the batch has already been published."""
        return self._folder.exists(_make_batch_name(batch_id))

    def publish(self, df: DataFrame, batch_id: BatchId | None = None) -> int:
        """Append rows to the topic and return the number written."""
        batch_dir = _make_batch_name(batch_id)
        if self._folder.exists(batch_dir):
            return 0
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        observation = Observation()
        output_df = df.select(
            *(F.col(column.name).cast(column.dataType) for column in self._schema)
        )
        output_df.observe(observation, F.count("*").alias("rows")).write.parquet(
            self._folder.path(staging_dir)
        )
        self._folder.rename(staging_dir, batch_dir)
        return observation.get["rows"]

    def publish_new(
        self,
        df: DataFrame,
        keys: Sequence[str],
        batch_id: BatchId | None = None,
        among: Column | None = None,
    ) -> int:
        """Append only rows whose keys have not been published yet, for example to avoid duplicate alerts.

        `among` is a predicate that every row of `df` must satisfy. It lets the key lookup skip older files.
        """
        published_df = self.read() if among is None else self.read().filter(among)
        return self.publish(
            join_lookup(df, published_df.select(*keys), keys, "left_anti"), batch_id
        )

    def read(self) -> DataFrame:
        """Return all rows published so far."""
        return (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", "true")
            .parquet(self._folder.uri)
        )

    def subscribe(self, trigger: Pacing = AVAILABLE_NOW) -> DataFrame:
        """Stream the topic from the beginning."""
        return read_stream(self._spark, self._folder.uri, self._schema, trigger)


class UpsertTopic:
    """A topic of keyed rows with upsert semantics. The highest `revision` of each key is current.

    A delete is published as a tombstone: a copy of the row with `withdrawn` set.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, keys: Sequence[str]
    ):
        self._columns = to_struct_type(schema).names
        self._keys = list(keys)
        log_schema = StructType(
            [
                *to_struct_type(schema).toNullable(),
                *to_struct_type("revision int, withdrawn boolean"),
            ]
        )
        self.log = FileTopic(spark, path, log_schema)

    def revise(self, df: DataFrame) -> int:
        """Publish the upserts and tombstones needed to match the snapshot `df`, and return their count."""
        old, new = F.col("old"), F.col("new")
        published_df = self._newest().select(
            *self._keys, "revision", "withdrawn", F.struct(*self._columns).alias("old")
        )
        joined_df = published_df.join(
            df.select(*self._keys, F.struct(*self._columns).alias("new")),
            self._keys,
            "full",
        )
        changes_df = joined_df.filter(
            ~F.when(~F.col("withdrawn"), old).eqNullSafe(new)
        ).select(
            *alias_columns(
                row=F.coalesce(new, old),
                revision=F.coalesce("revision", F.lit(0)) + 1,
                withdrawn=new.isNull(),
            )
        )
        return self.log.publish(changes_df.select("row.*", "revision", "withdrawn"))

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._newest().filter(~F.col("withdrawn")).select(*self._columns)

    def _newest(self) -> DataFrame:
        return latest_per_key(self.log.read(), self._keys, ["revision"])


class RetractionTopic:
    """A topic of distinct rows with a `weight` of 1 for an insert and -1 for a retraction.

    A consumer that computes weighted sums can apply corrections without storing earlier rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self._columns = to_struct_type(schema).names
        self.log = FileTopic(
            spark,
            path,
            StructType(list(to_struct_type(schema).toNullable())).add(
                "weight", "integer"
            ),
        )

    def revise(self, df: DataFrame, keys: Sequence[str]) -> int:
        """Publish the inserts and retractions needed to match the snapshot `df`, and return their count.

        All changes for a key are written to one file, so a consumer never sees a partial update for that key.
        """
        negated_df = self.log.read().withColumn("weight", -F.col("weight"))
        combined_df = negated_df.unionByName(
            df.select(*self._columns, F.lit(1).alias("weight"))
        )
        grouped = combined_df.repartition(parallelism(df.sparkSession), *keys).groupBy(
            *self._columns
        )
        return self.log.publish(
            grouped.agg(F.sum("weight").alias("weight")).filter(F.col("weight") != 0)
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Reads and writes Kafka messages. Requires Spark's Kafka connector on the classpath."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def subscribe(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Stream the topics from their earliest offsets."""
        settings = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**settings | self._settings())
            .load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Send each message to its `topic` with at-least-once delivery."""
        records = messages.select(
            "topic", F.col("msg_key").alias("key"), F.col("payload").alias("value")
        )
        records.write.format("kafka").options(**self._settings()).save()

    def _settings(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages identified by topic, partition and offset. Duplicate headers keep the last value."""

    def get_last_header_value(name: Column) -> Column:
        return F.element_at(
            F.filter("headers", lambda header: header["key"] == name), -1
        )["value"].cast("string")

    header_names = F.array_distinct(F.col("headers.key"))
    return records.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.map_from_arrays(
            header_names, F.transform(header_names, get_last_header_value)
        ).alias("headers"),
    )


def _make_batch_name(batch_id: BatchId | None) -> str:
    return (
        f"batch-{quote(batch_id.source, safe='')}-{batch_id.number:010d}"
        if batch_id
        else f"batch-{uuid.uuid4().hex}"
    )
