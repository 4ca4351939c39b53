"""Resumable ingestion of paginated endpoints: each one resumes where it failed, and no page is stored twice.

An endpoint's page count is unknown, so a run fetches pages in batches. Each micro-batch of the page source stores its
pages and publishes the requests for the next. An unfinished endpoint requests as many new pages as it has already read,
in ranges fetched by separate tasks. Pages fetched past the end of an endpoint are discarded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.columns import alias_columns
from polyloom.operators.relational import union_tables
from polyloom.plans.ordered import SLICE_COLUMN, KeyedOrder, running_sum
from polyloom.plans.skew import join_lookup, explode_range, latest_per_key
from polyloom.plans.workspace import materialize, materialize_with_metrics
from polyloom.session import parallelism
from polyloom.sources.filesystem import Folder
from polyloom.sources.page_source import REQUEST_SCHEMA, PageClient, read_page_stream
from polyloom.sources.table import BatchId, Table
from polyloom.streaming.runner import run_stream
from polyloom.streaming.topics import FileTopic

_PAGE_KEY_COLUMNS = ["run_no", "endpoint", "page"]


class PageIngest:
    """An ingestion job stored under `path`. The `records` table holds JSON records, and `pages` logs every page visited."""

    def __init__(self, spark: SparkSession, path: str, range_pages: int = 64):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._range_pages = range_pages
        self._requests = FileTopic(spark, self._folder.path("requests"), REQUEST_SCHEMA)
        page_key_schema = "run_no int, endpoint string, page int"
        self.pages = Table(spark, self._folder.path("pages")).create(
            f"{page_key_schema}, outcome string"
        )
        self.records = Table(spark, self._folder.path("records")).create(
            f"{page_key_schema}, record_no int, record string"
        )

    def run(self, endpoints: DataFrame, client: PageClient) -> None:
        """Start each new `endpoint` at page 1, and resume each failed one at the page where it failed.

        If the previous run was interrupted, it is completed first. A run with no requests is not assigned a run number.
        """
        self._finish(client)
        stored_pages = self.pages.read()
        initial_pages = endpoints.select(
            "endpoint",
            *alias_columns(run_no=F.lit(0), page=F.lit(1), outcome=F.lit("failed")),
        ).dropna()
        latest_pages = latest_per_key(
            union_tables([stored_pages, initial_pages]),
            ["endpoint"],
            ["run_no", "page"],
        )
        run_no = 1 + (stored_pages.agg(F.max("run_no")).first()[0] or 0)
        self._request(
            latest_pages.filter(F.col("outcome") == "failed").withColumn(
                "run_no", F.lit(run_no)
            ),
            self._wave(),
        )
        self._finish(client)

    def report(self) -> DataFrame:
        """Return every page visited, with its `record_count` and the endpoint's running total in `stored_total`."""
        record_counts = (
            self.records.read()
            .groupBy(*_PAGE_KEY_COLUMNS)
            .agg(F.count("*").alias("record_count"))
        )
        pages = self.pages.read()
        pages_with_counts = pages.join(record_counts, _PAGE_KEY_COLUMNS, "left").fillna(
            {"record_count": 0}
        )
        order = KeyedOrder.fit(pages, ["endpoint"], ["run_no", "page"])
        return order.running(
            pages_with_counts, stored_total=running_sum("record_count")
        ).drop(SLICE_COLUMN)

    def _wave(self) -> BatchId:
        """Return the ID of the first request batch whose pages are not stored. It shares its micro-batch's number."""
        return BatchId("wave", self.pages.last_batch("stream", -1) + 1)

    def _finish(self, client: PageClient) -> None:
        if not self._requests.has_batch(self._wave()):
            return
        page_stream = read_page_stream(
            self._spark, self._folder.path("requests"), client
        )
        while self._requests.has_batch(self._wave()):
            run_stream(page_stream, self._folder.path("checkpoint"), self._store)

    def _store(self, fetched_pages: DataFrame, batch_id: BatchId) -> None:
        if self.pages.has_batch(batch_id):
            return
        stop_page = F.min(F.when(F.col("outcome") != "records", F.col("page")))
        bounds = materialize(
            fetched_pages.groupBy("run_no", "endpoint").agg(
                *alias_columns(stop=stop_page, following=F.max("page") + 1)
            )
        )
        pages_in_range = join_lookup(
            fetched_pages, bounds, ["run_no", "endpoint"]
        ).filter(F.col("page") <= F.coalesce("stop", "following"))
        records = pages_in_range.select(
            *_PAGE_KEY_COLUMNS, F.posexplode("records").alias("record_no", "record")
        )
        self.records.append(
            records.withColumn("record_no", F.col("record_no") + 1), batch_id
        )
        next_pages = bounds.filter(F.col("stop").isNull()).withColumnRenamed(
            "following", "page"
        )
        self._request(next_pages, BatchId("wave", batch_id.number + 1))
        self.pages.append(
            pages_in_range.select(*_PAGE_KEY_COLUMNS, "outcome"), batch_id
        )

    def _request(self, start_pages: DataFrame, batch_id: BatchId) -> None:
        """Publish page range requests starting at each `endpoint`'s `page`. Empty input publishes nothing."""
        ranges = explode_range(
            start_pages,
            F.lit(0),
            F.greatest(F.col("page") - 2, F.lit(0)) / self._range_pages,
            "range",
        )
        first_page = F.col("page") + F.col("range") * self._range_pages
        page_bounds = alias_columns(
            first_page=first_page, last_page=first_page + self._range_pages - 1
        )
        requests, metrics = materialize_with_metrics(
            ranges.select("run_no", "endpoint", *page_bounds), rows=F.count("*")
        )
        if metrics["rows"]:
            self._requests.publish(
                requests.repartition(min(parallelism(self._spark), metrics["rows"])),
                batch_id,
            )
