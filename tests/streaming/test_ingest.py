"""Tests for paginated API ingestion, using stub functions in place of servers."""

import json

import pytest

from polyloom.sources.page_source import PageClient, Response
from polyloom.sources.table import Table
from polyloom.streaming.ingest import PageIngest
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (b'[1, {"a": [2]}]', ("records", ["1", '{"a": [2]}'])),
        (b'\xef\xbb\xbf{"items": [null]}', ("records", ["null"])),
        (b'{"items": []}', ("empty", [])),
        (b' {"items": 3} ', ("single", ['{"items": 3}'])),
        (b"null", ("single", ["null"])),
        *(
            (invalid, ("failed", []))
            for invalid in (
                None,
                b"",
                b" ",
                b"[1,",
                b"1, 2",
                b"1], [2",
                b"[NaN]",
                b'"\xff"',
            )
        ),
    ],
)
def test_parses_response_body_into_outcome_and_records(body, expected):
    assert PageClient(lambda *_: Response(200, body)).page("endpoint", 1) == expected


@pytest.mark.parametrize(
    ("statuses", "outcome", "left"),
    [
        ([429, 500, 502, 200], "empty", 0),
        ([503, 504, 503, 503, 200], "failed", 1),
        ([404, 200], "failed", 1),
    ],
)
def test_retries_only_transient_errors_up_to_three_times(statuses, outcome, left):
    client = PageClient(lambda *_: Response(statuses.pop(0), b"[]"), backoff_seconds=0)
    assert client.page("endpoint", 1)[0] == outcome and len(statuses) == left


def test_fetches_pages_in_batches_and_resumes_after_outage_and_crash(
    spark, frame, tmp_path, monkeypatch
):
    page_counts = {"long": 6, "short": 1}

    def run_ingest(unavailable_page):
        def fetch(endpoint, page):
            body = json.dumps(
                [page] * 2 if page <= page_counts[endpoint] or page == 9 else []
            ).encode()
            return Response(503 if page == unavailable_page else 200, body)

        ingest = PageIngest(spark, str(tmp_path), range_pages=2)
        ingest.run(
            frame("endpoint string", *zip([*page_counts, "long", None])),
            PageClient(fetch, backoff_seconds=0),
        )
        return ingest

    def append_then_crash(table, *args):
        original_append(table, *args)
        raise RuntimeError("simulated crash")

    run_ingest(unavailable_page=4)
    original_append = Table.append
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Table, "append", append_then_crash)
        run_ingest(unavailable_page=None)
    ingest = run_ingest(unavailable_page=None)
    expected = [
        (1 + (page > 3), "long", page, "records", 2, 2 * page) for page in range(1, 7)
    ]
    expected += [(1, "long", 4, "failed", 0, 6), (2, "long", 7, "empty", 0, 12)]
    assert_same_rows(
        ingest.report(),
        [*expected, (1, "short", 1, "records", 2, 2), (1, "short", 2, "empty", 0, 2)],
    )
    assert ingest.records.read().count() == 14
