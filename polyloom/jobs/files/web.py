"""Jobs that extract text, links and tables from stored web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.jobs.run import Run
from polyloom.jobs.shop import bucket, load
from polyloom.plans.skew import repartition_small_scan
from polyloom.sources.webpages import extract_links, extract_tables, summarise_pages


def html_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, main heading, article text, language and link count from each crawled page."""
    pages = repartition_small_scan(
        load(spark, data_dir, "pages").select("page_id", "html")
    )
    text_selectors = {"title": "title", "heading": "h1", "article_text": "article"}
    return summarise_pages(pages, "html", text_selectors, {"lang": ("html", "lang")})


def html_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the absolute URL and anchor text of each link on the shop's stored pages."""
    page_url = F.concat(F.lit("https://"), "object_key")
    return extract_links(
        bucket(spark, data_dir, "site-pages"), page_url, ["version_id"]
    )


def html_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the cells of all tables on the shop's stored pages as JSON records."""
    cells = extract_tables(bucket(spark, data_dir, "site-pages"), ["version_id"])
    return Run(spark, "html_tables", output).save("cells", cells, "json")
