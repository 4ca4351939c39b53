"""Test that the bucket count scales with corpus size and each task sorts the postings of at most one bucket."""

import pytest

from polyloom.operators.search import phrases
from polyloom.session import parallelism
from tests.jobs.expected import JOBS

INDEXING_JOBS = [
    "search_phrase_snippets",
    "search_nearby_words",
    "search_quoted_ranked",
]


@pytest.mark.parametrize("name", INDEXING_JOBS)
def test_indexed_bytes_per_task_are_bounded(spark, tmp_path, monkeypatch, name):
    num_buckets = 3 * parallelism(spark)
    text = "it is für"
    monkeypatch.setattr(phrases, "BUCKET_BYTES", 30 * len(text.encode()))
    documents_df = spark.range(30 * num_buckets).selectExpr(
        "id AS doc_id", f"'{text}' AS text"
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    JOBS[name](spark, str(tmp_path), str(tmp_path / "output"))
    for table in ("texts", "postings"):
        task_ids = [
            file.name.split("-")[1]
            for file in tmp_path.glob(f"output/**/{table}/**/part-*")
        ]
        assert len(task_ids) == len(set(task_ids)) == num_buckets
