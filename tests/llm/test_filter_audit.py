"""Test the streaming filter audit against a reference that applies the filters sequentially to every document."""

import os
import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from polyloom.llm.filter_audit import FilterAudit, update_dedup_state, standard_filters
from polyloom.streaming.runner import Pacing, read_stream
from polyloom.streaming.topics import FileTopic
from tests.llm.plain import split_words
from tests.llm.texts import EDGE_CASE_ROWS, text, with_clashing_columns
from tests.support.compare import assert_same_rows

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def get_failed_filters(doc_id, doc_text, rows):
    doc_text, words = doc_text or "", split_words(doc_text)
    earlier_texts = (
        other or ""
        for other_id, other, _ in rows
        if None not in (other_id, doc_id) and other_id < doc_id
    )
    failures = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", doc_text)) > 10 * len(doc_text),
        "D": re.search("[#$%&*|]", doc_text),
        "E": doc_text in earlier_texts,
    }
    return {letter for letter, failed in failures.items() if failed}


def build_expected_report(rows, labels):
    quality_ids, toxic_ids = (
        {label[0] for label in labels if label[index] == 1} - {None} for index in (1, 2)
    )
    report = []
    for partition in {lang or "" for *_, lang in rows}:
        docs = [
            (doc_id, get_failed_filters(doc_id, value, rows))
            for doc_id, value, lang in rows
            if (lang or "") == partition
        ]
        steps = []
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, letter in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if letter in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if letter not in failed
                ]
                failing = [failed for _, failed in docs if letter in failed]
                removed_by_label = (
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (quality_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    failing.count({letter}),
                    *removed_by_label,
                )
                steps.append((letter, (partition, order, step, *counts)))
        shapley = {
            letter: sum(row[4] for step_letter, row in steps if step_letter == letter)
            for letter in "ABCDE"
        }
        report += [(*row, shapley[letter]) for letter, row in steps]
    return report


@pytest.fixture
def deliver(tmp_path):
    """Return a function that adds (doc_id, text, lang) rows to the corpus as a Parquet file with the latest mtime."""
    (source_dir := tmp_path / "documents").mkdir()
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})

    def write_batch(rows):
        file_index = len(list(source_dir.iterdir()))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), source_dir / f"{file_index}.parquet"
        )
        os.utime(
            source_dir / f"{file_index}.parquet",
            (10**9 + file_index, 10**9 + file_index),
        )

    return write_batch


@pytest.fixture
def audit_so_far(spark, frame, tmp_path, deliver):
    def run_audit(labels=(), expected_bytes=0):
        stream = read_stream(
            spark,
            f"{tmp_path}/documents",
            "doc_id long, text string, lang string",
            Pacing(1),
        )
        audit = FilterAudit(spark, f"{tmp_path}/audit", standard_filters())
        clashing_df = with_clashing_columns(stream).withColumns(
            dict.fromkeys(["part", "mask", "toxic", "copy"], F.lit(1))
        )
        audit.follow(clashing_df, "lang", frame(LABEL_SCHEMA, *labels), expected_bytes)
        return audit

    return run_audit


def test_smaller_id_retracts_masks_of_previous_canonical_rows():
    english = ("en", 1, True, False)
    german = ("de", 1, False, False)
    state = {}
    assert (
        update_dedup_state(state, [("t", 7, *english)] * 2, 16) == [(*english, 1)] * 2
    )
    assert update_dedup_state(state, [("t", 3, *german), ("t", 5, *german)], 16) == [
        (*english, -2),
        ("en", 17, True, False, 2),
        (*german, 1),
        ("de", 17, False, False, 1),
    ]
    assert state == {"t": (3, {german: 1})}


@given(
    st.lists(
        st.lists(
            st.tuples(
                st.sampled_from("xyz"),
                st.integers(-2, 3),
                st.sampled_from(["en", "de"]),
            )
        )
    )
)
def test_incremental_counters_match_full_recount_in_any_arrival_order(batches):
    state, counters, seen = {}, Counter(), []
    for batch in batches:
        for *key, delta in update_dedup_state(
            state, ((*row, 1, True, False) for row in batch), 16
        ):
            counters[tuple(key)] += delta
        seen += batch
        min_ids = dict(
            sorted(((digest, doc_id) for digest, doc_id, _ in seen), reverse=True)
        )
        recount = (
            (partition, 17 if doc_id > min_ids[digest] else 1, True, False)
            for digest, doc_id, partition in seen
        )
        assert counters == Counter(recount)


def test_report_matches_reference_after_out_of_order_files_and_crash(
    deliver, audit_so_far, monkeypatch
):
    rng = random.Random(2)
    base_text = " ".join(f"w{i}" for i in range(100))
    texts = [
        base_text,
        base_text[:-4],
        base_text.upper(),
        f"{base_text} #",
        base_text + " a" * 26,
        base_text + " a" * 27,
    ]
    texts += [None, "", "Abcdefghij", "ABcdefghij", text(1, 150)]
    pairs = [
        *EDGE_CASE_ROWS,
        *((doc_id, rng.choice(texts)) for doc_id in range(100, 220)),
    ]
    pairs += [(2**62 + 2, "large ids"), (2**62 + 1, "large ids")]
    rows = [
        (*pair, rng.choice(["en", "de", "", None]))
        for pair in rng.sample(pairs, len(pairs))
    ]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1]))
        for doc_id, *_ in rng.choices(rows, k=90)
    ]

    deliver(rows[:20])
    deliver(rows[20:60])
    assert_same_rows(
        audit_so_far(labels).report(), build_expected_report(rows[:60], labels)
    )

    def publish_then_crash(*args):
        original_publish(*args)
        raise RuntimeError("simulated crash")

    deliver(rows[60:])
    original_publish = FileTopic.publish
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(FileTopic, "publish", publish_then_crash)
        audit_so_far(labels)
    audit = audit_so_far(labels, expected_bytes=10**10)
    assert_same_rows(audit.report(), build_expected_report(rows, labels))
    assert audit.counters().agg(F.sum("retracted")).first()[0] > 5


def test_empty_corpus_returns_empty_report(deliver, audit_so_far):
    deliver([])
    assert audit_so_far().report().collect() == []


@pytest.mark.parametrize("letters", [["long"], ["E"], list("ABCDFGH")])
def test_rejects_invalid_or_too_many_filter_letters(spark, tmp_path, letters):
    with pytest.raises(ValueError, match="different letters"):
        FilterAudit(spark, str(tmp_path), dict.fromkeys(letters, F.lit(True)))
