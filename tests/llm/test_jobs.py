"""Test the corpus jobs and pipeline on the sample tables."""

import hashlib
import math
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

import corpus_pipeline
from polyloom.jobs.registry import get_equivalent_sql
from polyloom.llm import jobs
from polyloom.llm.tables import SCHEMAS
from polyloom.sources.records import to_struct_type
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_ROWS, generate_words, with_clashing_columns
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.shops import read_table, run_duckdb


@pytest.fixture(scope="module")
def folder(sample_shop):
    return str(Path(sample_shop).with_name("sf0.001"))


@pytest.fixture(scope="module")
def rows(folder):
    return sorted(
        (row["doc_id"], row["text"]) for row in read_table(folder, "documents")
    )


def write_tables(output_dir, **tables):
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(to_struct_type(schema))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def contains_benchmark_text(folder, text):
    return any(item["text"] in (text or "") for item in read_table(folder, "benchmark"))


def test_near_duplicates(spark, folder, rows):
    assert_same_rows(
        jobs.near_duplicates(spark, folder), plain.find_near_duplicate_groups(rows, 2)
    )


@pytest.mark.parametrize(
    "job", [jobs.near_duplicates, jobs.repeated_passages, jobs.filter_interactions]
)
def test_job_matches_equivalent_sql(spark, sample_shop, tmp_path, job):
    edge_cases = [
        {"doc_id": -i, "text": text} for i, (_, text) in enumerate(EDGE_CASE_ROWS, 1)
    ]
    documents = [*read_table(sample_shop, "documents"), *edge_cases]
    labels = read_table(sample_shop, "labels")
    result = job(
        spark, write_tables(tmp_path, documents=documents, labels=labels)
    ).toArrow()
    expected = run_duckdb(tmp_path, get_equivalent_sql(job))
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)


def test_token_files(spark, folder, rows):
    ids = {
        doc_id: [*plain.token_ids(jobs.BYTE_TOKENIZER, text), 0]
        for doc_id, text in rows
    }
    offsets = dict(
        zip(ids, accumulate(map(len, ids.values()), initial=0), strict=False)
    )
    expected = [
        (doc_id, offsets[doc_id], len(tokens), zlib.crc32(plain.packed(tokens)))
        for doc_id, tokens in ids.items()
    ]
    assert_same_rows(jobs.token_files(spark, folder), expected)


def test_token_counts(spark, folder, rows):
    lengths = [len(plain.token_ids(jobs.BYTE_TOKENIZER, text)) for _, text in rows]
    result = jobs.token_counts(spark, folder).select(
        "length", "n_documents", "total_tokens"
    )
    assert_same_rows(
        result,
        [(length, lengths.count(length), sum(lengths)) for length in set(lengths)],
    )


def test_secret_scan(spark, sample_shop):
    expected = []
    for row in read_table(sample_shop, "documents"):
        secrets = plain.find_secrets_reference(row["text"])
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in secrets)
        counts = (
            sum(secret[0] == kind for secret in secrets)
            for kind in ("assign", "access", "hex")
        )
        expected.append((row["doc_id"], *counts, sha256(spans), spans))
    assert_same_rows(jobs.secret_scan(spark, sample_shop), expected)


def test_benchmark_contamination(spark, sample_shop):
    expected = [
        (row["doc_id"], contains_benchmark_text(sample_shop, row["text"]))
        for row in read_table(sample_shop, "documents")
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_same_rows(
        jobs.benchmark_contamination(spark, sample_shop).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_quality_rules(spark, sample_shop):
    results_by_id = {
        row.doc_id: row for row in jobs.quality_rules(spark, sample_shop).collect()
    }
    expected = [
        (row["doc_id"], *plain.compute_base_metrics(row["text"]))
        for row in read_table(sample_shop, "documents")
    ]
    assert_same_rows([row[:7] for row in results_by_id.values()], expected)
    labelled = [
        (results_by_id[row["doc_id"]], row["quality"])
        for row in read_table(sample_shop, "labels")
    ]
    correct = [
        row.kept == label
        for row, label in labelled
        if is_held_out(row.doc_id) and not row.base_failed
    ]
    assert sum(correct) >= 0.97 * len(correct) > 0


def test_repeated_passages(spark, folder, rows):
    deduplicated = plain.without_repeated_passages(rows, 50)
    expected = [
        (doc_id, n_words, n_words - len(retained), sha256(" ".join(retained)))
        for doc_id, n_words, retained in deduplicated
    ]
    assert_same_rows(jobs.repeated_passages(spark, folder), expected)


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_classifiers_have_high_per_class_recall_on_held_out_fold(
    spark, sample_shop, job, label
):
    large_sample_dir = str(Path(sample_shop).with_name("sf0.1"))
    predictions = {row.doc_id: row for row in job(spark, large_sample_dir).collect()}
    assert all(
        row.held_out == is_held_out(doc_id) for doc_id, row in predictions.items()
    )
    held_out = [
        row
        for row in read_table(large_sample_dir, "labels")
        if is_held_out(row["doc_id"])
    ]
    for value in (0, 1):
        correct = [
            predictions[row["doc_id"]].predicted == value
            for row in held_out
            if row[label] == value
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.toxicity_scores])
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, folder, tmp_path, job
):
    flipped_labels = [
        row
        | {
            name: 1 - row[name]
            for name in ("quality", "toxic")
            if is_held_out(row["doc_id"])
        }
        for row in read_table(folder, "labels")
    ]
    docs_without_metadata = [
        row | {"lang": None, "source": None}
        for row in reversed(read_table(folder, "documents"))
    ]
    assert_same_rows(
        job(
            spark,
            write_tables(
                tmp_path, documents=docs_without_metadata, labels=flipped_labels
            ),
        ),
        job(spark, folder),
    )


def test_packed_sequences(spark, folder, rows):
    pieces = jobs.packed_sequences(spark, folder).collect()
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(tokens := ids[start : start + 4096]),
            zlib.crc32(plain.packed(tokens)),
        )
        for doc_id, ids in (
            (doc_id, [*plain.token_ids(jobs.WORD_TOKENIZER, text), 1])
            for doc_id, text in rows
        )
        for start in range(0, len(ids), 4096)
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert (
        plain.assert_valid_packing(pieces, 4096)
        <= math.ceil(sum(piece.length for piece in pieces) / 4096) + 1
    )


def test_token_round_trip(spark, folder, rows):
    expected = []
    for doc_id, text in rows:
        ids = plain.token_ids(jobs.WORD_TOKENIZER, text)
        decoded = plain.tokenizer(jobs.WORD_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(plain.packed(ids)).hexdigest(),
                sha256(decoded),
            )
        )
    assert_same_rows(jobs.token_round_trip(spark, folder), expected)


def test_whitened_embeddings(spark, folder):
    table = sorted(read_table(folder, "embeddings"), key=lambda row: row["vec_id"])
    quantized = np.floor(256 * np.array([row["embedding"] for row in table])).astype(
        np.int64
    )
    distinct = np.unique(quantized, axis=0)
    eigenvalues, eigenvectors = (
        array[..., :-5:-1] for array in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    expected = (quantized - distinct.mean(axis=0)) @ eigenvectors / eigenvalues**0.5

    result = (
        jobs.whitened_embeddings(spark, folder).orderBy("vec_id", "component").toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(-1, 4) for name in result.column_names
    }
    assert (actual["component"] == [1, 2, 3, 4]).all() and (
        actual["n"] == len(distinct)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert actual["whitened"] == pytest.approx(
        expected * np.sign(expected[0] * actual["whitened"][0]), abs=1e-9
    )
    assert actual["explained"][0] == pytest.approx(
        eigenvalues / distinct.var(axis=0).sum()
    )
    assert actual["identity_error"].max() < 1e-12


@pytest.mark.parametrize(
    "job", [jobs.token_round_trip, jobs.filter_interactions, jobs.whitened_embeddings]
)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []


def test_pipeline_applies_every_stage_and_preserves_columns(
    spark, folder, frame, tmp_path
):
    edge_cases = [
        (None if doc_id is None else doc_id + 1000, text, None, None, None)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    # Dummy password, not a real credential.
    text_with_secret = " ".join(
        [*generate_words("leaky", 200), "password=made-up-1234"]
    )
    edge_cases.append((2000, text_with_secret, "en", "test", len(text_with_secret)))
    docs = with_clashing_columns(
        frame(SCHEMAS["documents"], *read_table(folder, "documents"), *edge_cases)
    )
    docs = docs.withColumns(
        {
            name: F.lit(name)
            for name in ("score", "Matches", "n_secrets", "kept", "length")
        }
    )
    stage_dfs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], folder).write.parquet(str(tmp_path / name))
        stage_dfs.append(spark.read.parquet(str(tmp_path / name)))
    pieces = stage_dfs.pop().collect()
    assert (
        all(df.dtypes == docs.dtypes for df in stage_dfs)
        and stage_dfs[-1].first()[5:] == docs.first()[5:]
    )
    _, filtered, deduplicated, decontaminated, masked = (
        collect_sorted_rows(df.select("doc_id", "text")) for df in stage_dfs
    )

    assert all(
        (row["doc_id"] in dict(filtered)) == row["quality"]
        for row in read_table(folder, "labels")
    )
    groups = zip(filtered, plain.find_near_duplicate_groups(filtered, 5), strict=True)
    assert_same_rows(
        deduplicated, list({row for row, (*_, is_retained) in groups if is_retained})
    )
    assert_same_rows(
        decontaminated,
        [row for row in deduplicated if not contains_benchmark_text(folder, row[1])],
    )
    assert len(filtered) > len(deduplicated) > len(decontaminated) == len(masked)
    assert (
        set(decontaminated) - set(masked)
        == {row for row in decontaminated if plain.find_secrets_reference(row[1])}
        != set()
    )
    assert not any(plain.find_secrets_reference(text) for _, text in masked)
    assert stage_dfs[-1].where(F.col("n_chars") != F.length("text")).count() == 0
    plain.assert_valid_packing(pieces, 4096)
    n_tokens = sum(
        len(plain.token_ids(jobs.WORD_TOKENIZER, text)) + 1 for _, text in masked
    )
    assert sum(len(piece.token_ids) for piece in pieces) == 4 * n_tokens


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).count() == 0
