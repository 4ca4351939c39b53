"""Test that compacting a job's bucketed copy between incremental runs does not change its result."""

import random
from pathlib import Path

import pytest

from polyloom.jobs.run import read_report
from tests.jobs.expected import JOBS, assert_expected_result
from tests.support.shops import append_parquet_file, read_table


@pytest.mark.parametrize(
    ("name", "followed", "others"),
    [
        ("search_phrase_updates", "product_writes", ["products", "web_events"]),
        ("user_activity_retention", "web_events", []),
    ],
)
def test_incremental_run_resumes_from_compacted_copy(
    spark, sample_shop, tmp_path, name, followed, others
):
    shop = str(tmp_path / "shop")
    output = str(tmp_path / "output")
    for table in others:
        append_parquet_file(shop, table, read_table(Path(sample_shop), table))
    rows = list(read_table(Path(sample_shop), followed)) * 2
    random.Random(2).shuffle(rows)

    append_parquet_file(shop, followed, rows[: len(rows) // 2])
    JOBS[name](spark, shop, output, compact_after=1)
    assert read_report(spark, output)["retired_copy"].endswith("copy-000001")
    append_parquet_file(shop, followed, rows[len(rows) // 2 :])
    result = JOBS[name](spark, shop, output).toArrow()
    assert result.num_rows and read_report(spark, output)["processed"] <= len(rows) // 2
    assert_expected_result(name, shop, result)
