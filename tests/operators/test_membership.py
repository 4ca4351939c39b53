"""Test the Bloom filter that prefilters lookups of stored keys."""

import re

from polyloom.operators.membership import MembershipStore
from polyloom.sources.table import BatchId
from tests.support.compare import assert_same_rows


def test_find_has_no_false_negatives_and_reads_only_matching_shards(spark, tmp_path):
    def make_keys(start, end):
        return spark.range(start, end).selectExpr("concat('order-', id) AS key", "id")

    def open_store(num_shards):
        return MembershipStore(
            spark, str(tmp_path), "key string, id long", "key", num_shards
        )

    assert open_store(16).find(make_keys(0, 5)).count() == 0
    for batch_number, key_range in [
        (0, (0, 0)),
        (1, (0, 100)),
        (2, (100, 5000)),
        (3, (5000, 9900)),
        (3, (5000, 9900)),
    ]:
        open_store(16).add(make_keys(*key_range), BatchId("stream", batch_number))
    store = open_store(3)
    assert_same_rows(store.find(make_keys(-50, 12_000)), make_keys(0, 9900))
    assert 0 < store.suspects(make_keys(10_000, 60_000)).count() < 50_000 / 100
    files = store.find(make_keys(9899, 9910)).inputFiles()
    assert len(set(re.findall(r"shard=\d+", " ".join(files)))) == 1
