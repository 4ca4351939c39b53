"""Paginated REST endpoints, fetched in tasks or replayed from recorded responses.

Pages are rows of `endpoint`, `page` and `body`, and pagination starts at page 1. Records come from a JSON array,
top-level or under `items`, and an empty array ends pagination. Any other JSON body is a single, final record. A
missing page or a non-JSON body ends pagination and marks the endpoint as failed.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyloom.functions.columns import evaluate_once
from polyloom.functions.variants import get_list, parse_json
from polyloom.plans.skew import join_lookup, explode_range
from polyloom.plans.workspace import materialize, materialize_with_metrics
from polyloom.session import parallelism
from polyloom.sources.jsonlists import iter_array_elements

Fetcher = Callable[[str, int], str | None]

# Retryable HTTP status codes.
RETRY_STATUSES = (429, 500, 502, 503, 504)

# Bodies larger than this are split into records before Spark parses them.
_LARGE_BODY_BYTES = 4 << 20


class PagedRecords(NamedTuple):
    """`records` has endpoint, page, record_no, record and complete; `endings` has endpoint, last_page and complete."""

    records: DataFrame
    endings: DataFrame


def parse_response_bodies(pages: DataFrame) -> DataFrame:
    """Add `items`, the record array parsed from the string `body`. If there is none, `body` holds its parsed JSON."""

    def split_bodies(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_try_parse_records(body.as_py()) for body in bodies], pa.list_(pa.string())
        )

    large_body = F.when(F.octet_length("body") > _LARGE_BODY_BYTES, F.col("body"))
    items_df = pages.withColumn(
        "items",
        F.transform(F.arrow_udf(split_bodies, "array<string>")(large_body), parse_json),
    )
    parsed_df = items_df.withColumn(
        "body", evaluate_once(F.when(F.col("items").isNull(), parse_json("body")))
    )
    return parsed_df.withColumn(
        "items", F.coalesce("items", get_list("body"), get_list("body", "$.items"))
    )


def extract_paged_records(pages: DataFrame) -> PagedRecords:
    """Extract each endpoint's records up to its last page, which is found by aggregation, not sequential iteration."""
    parsed_df = materialize(_classify_pages(pages))
    fetched_df = parsed_df.select("endpoint", "page", "outcome")
    expected_df = parsed_df.select(
        "endpoint", F.explode(F.array(F.lit(1), F.col("page") + 1)).alias("page")
    )
    last_pages_df = (
        fetched_df.unionByName(expected_df, allowMissingColumns=True)
        .groupBy("endpoint", "page")
        .agg(F.coalesce(F.max("outcome"), F.lit("failed")).alias("outcome"))
        .filter(F.col("outcome") != "more")
        .groupBy("endpoint")
        .agg(
            F.min("page").alias("last_page"),
            F.min_by(F.col("outcome") == "last", "page").alias("complete"),
        )
    )
    records_df = (
        join_lookup(parsed_df, last_pages_df, ["endpoint"], "inner")
        .filter(F.col("page") <= F.col("last_page"))
        .select(
            "endpoint",
            "page",
            F.posexplode("records").alias("record_no", "record"),
            "complete",
        )
        .withColumn("record_no", F.col("record_no") + 1)
    )
    return PagedRecords(records_df, last_pages_df)


def fetch_pages(
    endpoints: DataFrame,
    fetch: Fetcher,
    max_pages: int | None = None,
    initial_pages: int = 4,
) -> DataFrame:
    """Download the pages of every `endpoint` in parallel, for `extract_paged_records`.

    Page counts are unknown, so pages are requested in rounds that double the page limit. Each round is materialized
    before the next, so losing an executor does not repeat completed downloads. The last round may request pages
    past the end. An endpoint truncated by `max_pages` counts as incomplete.
    """

    def download_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, request in enumerate(batch.to_pylist()):
                body = fetch(request["endpoint"], request["page"])
                yield batch.slice(index, 1).append_column(
                    "body", pa.array([body], pa.string())
                )

    rounds = []
    pending_df = endpoints.select("endpoint").distinct()
    first_page, last_page = 1, initial_pages
    while True:
        last_page = min(last_page, max_pages or last_page)
        requests_df = explode_range(
            pending_df, F.lit(first_page), F.lit(last_page), "page"
        )
        partitioned_df = requests_df.withColumn(
            "page", F.col("page").cast("int")
        ).repartition(parallelism(endpoints.sparkSession), "endpoint", "page")
        rounds.append(
            materialize(
                partitioned_df.mapInArrow(
                    download_pages, "endpoint string, page int, body string"
                )
            )
        )
        progress = (
            _classify_pages(rounds[-1])
            .groupBy("endpoint")
            .agg(F.every(F.col("outcome") == "more").alias("more"))
        )
        pending_df, metrics = materialize_with_metrics(
            progress.filter("more").select("endpoint"), rows=F.count("*")
        )
        if not metrics["rows"] or last_page == max_pages:
            return reduce(DataFrame.unionByName, rounds)
        first_page = last_page + 1
        last_page = last_page * 2


def make_http_fetcher(
    page_param: str = "page",
    query_params: Mapping[str, str | int] | None = None,
    headers: Mapping[str, str] | None = None,
    max_attempts: int = 4,
    backoff_seconds: float = 0.5,
    timeout_seconds: float = 30,
) -> Fetcher:
    """Create a fetcher for URL endpoints. It retries transient errors with backoff and returns None on failure."""
    query_params = {"per_page": 100} if query_params is None else dict(query_params)
    headers = dict(headers or {})

    def fetch(endpoint: str, page: int) -> str | None:
        if urllib.parse.urlsplit(endpoint).scheme not in ("http", "https"):
            raise ValueError(f"not an HTTP endpoint: {endpoint}")
        query = urllib.parse.urlencode(query_params | {page_param: page})
        request = urllib.request.Request(
            f"{endpoint}{'&' if '?' in endpoint else '?'}{query}", headers=headers
        )
        for attempt in range(max_attempts):
            time.sleep(backoff_seconds * (2**attempt - 1))
            try:
                with urllib.request.urlopen(
                    request, timeout=timeout_seconds
                ) as response:
                    return response.read().decode("utf-8-sig", "replace")
            except OSError as error:
                if (
                    isinstance(error, urllib.error.HTTPError)
                    and error.code not in RETRY_STATUSES
                ):
                    return None
        return None

    return fetch


def _try_parse_records(body: str | None) -> list[str] | None:
    try:
        return body and list(iter_array_elements(body, "items"))
    except (json.JSONDecodeError, RecursionError):
        return None


def _classify_pages(pages: DataFrame) -> DataFrame:
    """Return each page with its `records` and its `outcome`: "more", "last" or "failed"."""
    parsed_df = parse_response_bodies(pages.filter(F.col("page") >= 1))
    is_failed = F.col("items").isNull() & F.col("body").isNull()
    return parsed_df.select(
        "endpoint",
        "page",
        F.when(~is_failed, F.coalesce("items", F.array("body"))).alias("records"),
        F.when(is_failed, "failed")
        .when(F.array_size("items") > 0, "more")
        .otherwise("last")
        .alias("outcome"),
    )
