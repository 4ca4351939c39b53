"""A streaming data source for paginated REST endpoints.

The input is a topic of requests, each for a page range of one endpoint. The offset is the topic's publication count,
and each request file is an input partition, so all fetching runs in tasks and the driver never sees an endpoint.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from polyloom.sources.filesystem import list_from_task, resolve_task_filesystem
from polyloom.sources.jsonlists import iter_array_elements
from polyloom.sources.rest import RETRY_STATUSES

REQUEST_SCHEMA = "run_no int, endpoint string, first_page int, last_page int"
PAGE_SCHEMA = (
    "run_no int, endpoint string, page int, outcome string, records array<string>"
)


class Response(NamedTuple):
    """The status code and body of an HTTP response."""

    status: int
    body: bytes | None = None


@dataclass(frozen=True)
class PageClient:
    """Fetches pages inside tasks by calling `fetch` with an endpoint and a page number.

    Transient failures (a status in `RETRY_STATUSES` or an `OSError`) are retried up to `retries` times with
    exponential backoff.
    """

    fetch: Callable[[str, int], Response]
    retries: int = 3
    backoff_seconds: float = 0.5

    def page(self, endpoint: str, page_number: int) -> tuple[str, list[str]]:
        """Fetch a page and return its outcome and its records as JSON strings.

        The outcome is "records" for an array, top-level or under `items`, or "empty" if it has no elements; "single"
        for any other JSON, treated as one record; and "failed" for an error status or a missing or non-JSON body.
        """
        for attempt in range(self.retries + 1):
            time.sleep(self.backoff_seconds * (2**attempt // 2))
            try:
                status, body = self.fetch(endpoint, page_number)
            except OSError:
                continue
            if status not in RETRY_STATUSES:
                return (
                    _parse_body(body)
                    if 200 <= status < 300 and body
                    else ("failed", [])
                )
        return "failed", []


def read_page_stream(
    spark: SparkSession, requests_uri: str, client: PageClient
) -> DataFrame:
    """Stream the pages requested by a topic. Each range stops at the first page whose outcome is not "records"."""
    short_name = f"pages_{uuid.uuid4().hex}"

    class Pages(DataSource):
        @classmethod
        def name(cls) -> str:
            return short_name

        def schema(self) -> str:
            return PAGE_SCHEMA

        def streamReader(self, schema: StructType) -> PageReader:
            return PageReader(self.options["requests"], client, to_arrow_schema(schema))

    spark.dataSource.register(Pages)
    return spark.readStream.format(short_name).option("requests", requests_uri).load()


@dataclass
class PageReader(DataSourceStreamReader):
    """Incrementally reads the publications in a request directory. Their names must sort in arrival order."""

    requests_uri: str
    client: PageClient
    schema: pa.Schema

    def initialOffset(self) -> dict:
        return {"publications": 0}

    def latestOffset(self) -> dict:
        return {"publications": len(_list_visible_entries(self.requests_uri))}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        publications = _list_visible_entries(self.requests_uri)[
            start["publications"] : end["publications"]
        ]
        return [
            InputPartition(file)
            for publication in publications
            for file in _list_visible_entries(publication)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_task_filesystem(partition.value)
        with pq.ParquetFile(path, filesystem=fs) as request_file:
            for request in (
                row
                for batch in request_file.iter_batches()
                for row in batch.to_pylist()
            ):
                for page in range(request["first_page"], request["last_page"] + 1):
                    outcome, records = self.client.page(request["endpoint"], page)
                    page_row = request | {
                        "page": page,
                        "outcome": outcome,
                        "records": records,
                    }
                    yield pa.RecordBatch.from_pylist([page_row], self.schema)
                    if outcome != "records":
                        break


def _list_visible_entries(folder_uri: str) -> list[str]:
    uris = (
        uri
        for batch in list_from_task(folder_uri)
        for uri in batch["object_key"].to_pylist()
    )
    return sorted(
        uri for uri in uris if not uri.rpartition("/")[2].startswith(("_", "."))
    )


def _parse_body(body: bytes) -> tuple[str, list[str]]:
    try:
        text = body.decode("utf-8-sig")
        try:
            records = list(iter_array_elements(text, "items"))
        except json.JSONDecodeError:
            [record] = iter_array_elements(f"[{text}]")
            return "single", [record]
    except (ValueError, RecursionError):
        return "failed", []
    return ("records" if records else "empty"), records
