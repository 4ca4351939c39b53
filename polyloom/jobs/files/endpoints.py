"""Ingestion from paginated REST endpoints. The default fetcher replays recorded pages without network access."""

from __future__ import annotations

import zlib
from collections.abc import Callable

import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.columns import alias_columns
from polyloom.functions.numeric import sum_or_zero
from polyloom.jobs.run import Run
from polyloom.jobs.shop import bucket
from polyloom.plans.skew import latest_per_key
from polyloom.plans.workspace import make_unique_path
from polyloom.sources.files import write_files
from polyloom.sources.filesystem import Folder, resolve_task_filesystem
from polyloom.sources.page_source import PageClient, Response
from polyloom.streaming.ingest import PageIngest

API_BUCKETS = ("api-users", "api-products")

_PAGE_KEY_PATTERN = r"(?s)\A(.+)/[0-9]+\.json\z"
_SHARD_BYTES = 256 << 20
_ROW_GROUP_BYTES = 1 << 20


def api_pages_fetch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    client: PageClient | None = None,
) -> DataFrame:
    """Ingest the pages of all endpoints into a table, and list the pages requested across all runs.

    Each bucket of recorded pages represents a server, and endpoints are passed to the client as "BUCKET/ENDPOINT".
    Rerun the job with the same `output` to resume failed endpoints and ingest new ones.
    """
    recorded_pages = bucket(spark, data_dir, *API_BUCKETS)
    endpoint_names = recorded_pages.select(
        "bucket_name",
        F.regexp_extract("object_key", _PAGE_KEY_PATTERN, 1).alias("name"),
    )
    endpoints = endpoint_names.filter(F.col("name") != "").select(
        F.concat_ws("/", "bucket_name", "name").alias("endpoint")
    )
    ingest = PageIngest(spark, Run(spark, "api_pages_fetch", output).path())
    ingest.run(endpoints, client or PageClient(make_replay_fetcher(recorded_pages)))

    bucket_name, endpoint_name = (
        F.split("endpoint", "/", 2)[index] for index in (0, 1)
    )
    report_cols = ("page", "outcome", "record_count", "stored_total")
    return ingest.report().select(
        "run_no",
        *alias_columns(bucket_name=bucket_name, endpoint=endpoint_name),
        *report_cols,
    )


def make_replay_fetcher(objects: DataFrame) -> Callable[[str, int], Response]:
    """Build a fetcher that returns the latest version of the object "BUCKET/ENDPOINT/PAGE.json".

    Objects are sharded, sorted and written in small row groups, so a task reads little more than the requested page.
    """
    spark = objects.sparkSession
    address = F.concat_ws("/", "bucket_name", "object_key").alias("address")
    num_shards = 1 + objects.agg(sum_or_zero("size_bytes")).first()[0] // _SHARD_BYTES
    latest_versions = latest_per_key(
        objects.select(address, "version_id", "content"), ["address"], ["version_id"]
    )
    sharded = latest_versions.withColumn(
        "shard", F.crc32(F.col("address").cast("binary")) % num_shards
    )
    uri = Folder(spark, make_unique_path(spark, "recorded_pages")).uri
    write_files(
        sharded,
        uri,
        "parquet",
        ["shard"],
        ["address"],
        **{"parquet.block.size": str(_ROW_GROUP_BYTES)},
    )

    def fetch(endpoint: str, page: int) -> Response:
        page_address = f"{endpoint}/{page}.json"
        filesystem, path = resolve_task_filesystem(
            f"{uri}/shard={zlib.crc32(page_address.encode()) % num_shards}"
        )
        if filesystem.get_file_info(path).type == FileType.NotFound:
            return Response(404)
        matches = pq.read_table(
            path,
            columns=["content"],
            filesystem=filesystem,
            filters=[("address", "=", page_address)],
        )
        return (
            Response(200, matches["content"][0].as_py())
            if len(matches)
            else Response(404)
        )

    return fetch
