"""Search jobs that analyse text at query time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from polyloom.functions.nested import contains
from polyloom.functions.numeric import mean_money
from polyloom.jobs.shop import load
from polyloom.operators.relational import distinct_values
from polyloom.operators.search.facets import (
    elements_facet,
    facets,
    histogram_facet,
    range_facet,
    terms_facet,
)
from polyloom.operators.search.terms import fuzzy_terms, suggest, wildcard
from polyloom.plans.skew import repartition_small_scan
from polyloom.plans.workspace import materialize

NAME_PATTERNS = ("*mouse*", "lap*", "?outer", "über*")
PRICE_RANGES = {"under_50": (None, 50), "50_to_100": (50, 100), "100_up": (100, None)}


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category, brand, tag and price facets for in-stock products rated 4 or higher."""
    hits = load(spark, data_dir, "products").filter(
        (F.col("stock") > 0) & (F.col("rating") >= 4) & ~F.isnan("rating")
    )
    facet_specs = {
        "category": terms_facet("category"),
        "brand": terms_facet("brand"),
        "tag": elements_facet("tags"),
        "price_range": range_facet("price", PRICE_RANGES),
        "price_histogram": histogram_facet("price", 50),
    }
    return facets(
        hits,
        facet_specs,
        min_price=F.min("price"),
        max_price=F.max("price"),
        avg_price=mean_money("price"),
    )
