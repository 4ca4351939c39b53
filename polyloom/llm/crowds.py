"""Find near-duplicate candidates in oversized LSH buckets without an all-pairs comparison.

Millions of pages from one template can share LSH bands without meeting the similarity threshold. Exact prefix and
positional filters (Xiao et al., 2008) prune these pairs. With shingles sorted rarest first, two similar sets must share
one in roughly their first fifth and have enough remaining after it; template shingles sort last and are never join
keys. Remaining pairs must also pass a parity bitmap filter (Sandes et al., 2020). No filter produces false negatives.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polyloom.functions.columns import alias_columns
from polyloom.llm.arrays import list_array, bounds_to_row_indices, struct_array
from polyloom.llm.corpus import map_text_batches, with_struct_fields
from polyloom.llm.signatures import shingle_sets
from polyloom.plans.skew import join_lookup, tiled_join
from polyloom.plans.workspace import materialize

_PARITY_WORDS = 8


def find_candidate_pairs(
    documents: DataFrame, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Return potentially similar pairs from rows with a unique `member` and its `component`, `block` and `text`.

    Each pair consists of the structs `one` and `other`, from different components. The result may contain duplicates.
    """
    schema = "shingles array<long>, size long, parity array<long>"
    shingled_docs = materialize(
        with_struct_fields(
            documents,
            map_text_batches(
                partial(_shingle_sets_with_parity, size=shingle_words), schema
            ),
        ).drop("text")
    )
    postings = shingled_docs.select(
        "member", "size", F.explode("shingles").alias("shingle")
    )
    shared_postings = join_lookup(
        postings,
        postings.groupBy("shingle").count().filter(F.col("count") > 1),
        ["shingle"],
        "inner",
    )
    # A shingle's rank by descending frequency equals the length of the suffix starting at it in rarest-first order.
    frequency_window = Window.partitionBy("member").orderBy(F.desc("count"), "shingle")
    ranked = shared_postings.withColumn(
        "left", F.row_number().over(frequency_window).cast("long")
    )
    prefix_shingles = ranked.filter(
        100 * F.col("left") >= threshold_pct * F.col("size")
    ).select("member", "shingle", "left")
    prefixes = materialize(
        prefix_shingles.join(shingled_docs.drop("shingles"), "member")
    )

    # Documents in a shingle's largest component do not need to be compared with each other.
    cross_component = materialize(
        _find_cross_component_shingles(prefixes, threshold_pct)
    )
    doc_struct = F.struct("member", "component", "block", "size", "left", "parity")
    minority_postings = cross_component.filter(
        F.col("component") != F.col("main")
    ).select("shingle", doc_struct.alias("one"))
    pairs = tiled_join(
        minority_postings,
        cross_component.select("shingle", doc_struct.alias("other")),
        "shingle",
    )

    doc_a, doc_b = F.col("one"), F.col("other")
    total_size = doc_a["size"] + doc_b["size"]
    hamming_distance = sum(
        F.bit_count(doc_a["parity"][word].bitwiseXOR(doc_b["parity"][word]))
        for word in range(_PARITY_WORDS)
    )
    # Each differing bit implies at least one shingle in the symmetric difference of the two sets.
    twice_max_overlap = F.least(
        2 * doc_a["left"], 2 * doc_b["left"], total_size - hamming_distance
    )
    is_candidate = (
        100 + threshold_pct
    ) * twice_max_overlap >= 2 * threshold_pct * total_size
    return pairs.filter(
        (doc_a["component"] != doc_b["component"]) & is_candidate
    ).select(doc_a, doc_b)


def _find_cross_component_shingles(
    prefixes: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return prefix rows whose shingle occurs in multiple components, adding its most frequent component as `main`.

    A row's suffix length bounds the size of the sets it can match. Rows whose bound is below the shingle's smallest
    set, or whose size exceeds every bound for the shingle, are pruned here rather than once per pair.
    """
    size_limit = (100 + threshold_pct) * F.col("left") - threshold_pct * F.col("size")
    scaled_size = threshold_pct * F.col("size")
    component_stats = prefixes.groupBy("shingle", "component").agg(
        *alias_columns(
            count=F.count("*"),
            least_need=F.min(scaled_size),
            most_reach=F.max(size_limit),
        )
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(F.struct("count", "component"))["component"].alias("main"),
        *alias_columns(
            n=F.count("*"),
            least_need=F.min("least_need"),
            most_reach=F.max("most_reach"),
        ),
    )
    postings = join_lookup(
        prefixes, shingle_stats.filter(F.col("n") > 1), ["shingle"], "inner"
    )
    passes_length_filter = (size_limit >= F.col("least_need")) & (
        scaled_size <= F.col("most_reach")
    )
    return postings.filter(passes_length_filter).select(*prefixes.columns, "main")


def _shingle_sets_with_parity(texts: pa.Array, size: int) -> pa.Array:
    """Return each text's shingle set, its size, and a parity bitmap marking hash buckets with an odd shingle count."""
    shingles, bounds = shingle_sets(texts, size)
    num_buckets = 64 * _PARITY_WORDS
    counts = np.bincount(
        bounds_to_row_indices(bounds) * num_buckets
        + (shingles % num_buckets).view(np.int64),
        minlength=len(texts) * num_buckets,
    )
    parity = list_array(
        np.packbits(counts % 2).view(np.int64), _PARITY_WORDS * np.arange(len(bounds))
    )
    return struct_array(
        shingles=list_array(shingles.view(np.int64), bounds),
        size=np.diff(bounds),
        parity=parity,
    )
