"""Pagination and schema profiling for the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.jobs.shop import load
from polyloom.operators.documents import field_census
from polyloom.operators.paging import SortKey, page_after, page_at
from polyloom.operators.relational import union_tables

LISTING_ORDER = (
    SortKey("price", descending=True),
    SortKey("product_name"),
    SortKey("product_id"),
)


def product_listing_pages(
    spark: SparkSession, data_dir: str, offset: int = 20, size: int = 10
) -> DataFrame:
    """Return two consecutive catalog pages in descending price order: the first by offset, the second by cursor."""
    products = load(spark, data_dir, "products").select(
        "product_id", "product_name", "price"
    )
    first_page = page_at(products, LISTING_ORDER, size, offset)
    pages = {
        "offset": first_page,
        "cursor": page_after(products, LISTING_ORDER, size, first_page.cursor),
    }
    return union_tables(
        page.rows.select(F.lit(name).alias("paging"), "row_no", *products.columns)
        for name, page in pages.items()
    )


def document_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names, types and frequencies of the semi-structured product specs in each category."""
    field_stats = field_census(load(spark, data_dir, "products"), "specs", ["category"])
    return field_stats.withColumnRenamed("document_count", "product_count")
