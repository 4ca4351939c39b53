"""Tests for REST API pagination. All responses are mocked, so no network access is needed."""

import io
import urllib.error
import urllib.request

import pytest

from polyloom.functions.variants import get_integer
from polyloom.sources import rest
from polyloom.sources.rest import fetch_pages, extract_paged_records, make_http_fetcher
from tests.support.compare import assert_same_rows

RESPONSES = {
    "list": ["[1, 2]", '{"items": [3]}', "[]", "[99]"],
    "single": ["[1]", "2", "[99]"],
    "gap": ["[1]", None, "[99]"],
    "error page": ["<h1>Busy</h1>", "[99]"],
    "long": [f"[{i}]" for i in range(1, 12)] + ["[]"],
}


def fetch_test_pages(frame, **options):
    responses = dict(RESPONSES)

    def fetch(endpoint, page):
        return dict(enumerate(responses[endpoint], 1)).get(page)

    return fetch_pages(
        frame("endpoint string", *((name,) for name in RESPONSES)), fetch, **options
    )


def test_pagination_stops_at_last_page_or_first_failure(frame):
    records, endpoint_statuses = extract_paged_records(fetch_test_pages(frame))
    record_counts = {"list": 3, "single": 2, "gap": 1, "long": 11}
    expected = [
        (name, i) for name, count in record_counts.items() for i in range(1, count + 1)
    ]
    assert_same_rows(records.select("endpoint", get_integer("record")), expected)
    expected_failures = [("gap", 2, False), ("error page", 1, False)]
    assert_same_rows(
        endpoint_statuses,
        [
            ("list", 3, True),
            ("single", 2, True),
            ("long", 12, True),
            *expected_failures,
        ],
    )


def test_endpoint_exceeding_max_pages_is_marked_incomplete(frame):
    endpoint_statuses = extract_paged_records(
        fetch_test_pages(frame, max_pages=5)
    ).endings
    assert_same_rows(
        endpoint_statuses.filter("endpoint = 'long'"), [("long", 6, False)]
    )


@pytest.mark.parametrize(
    ("statuses", "body", "calls"),
    [([503, 429], "[]", 3), ([404], None, 1), ([500] * 9, None, 4)],
)
def test_only_transient_errors_are_retried(monkeypatch, statuses, body, calls):
    requested_urls = []

    def mock_urlopen(request, timeout):
        requested_urls.append(request.full_url)
        if len(requested_urls) <= len(statuses):
            raise urllib.error.HTTPError(
                request.full_url, statuses[len(requested_urls) - 1], "", None, None
            )
        return io.BytesIO(b"[]")

    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    assert (
        make_http_fetcher(backoff_seconds=0)(
            "https://api.example.test/users?active=1", 2
        )
        == body
    )
    assert (
        requested_urls
        == ["https://api.example.test/users?active=1&per_page=100&page=2"] * calls
    )


def test_splitting_large_bodies_before_parsing_yields_same_records(frame, monkeypatch):
    rows = [
        (name, page, body)
        for name, bodies in RESPONSES.items()
        for page, body in enumerate(bodies, 1)
    ]
    pages = frame("endpoint string, page int, body string", *rows)
    expected_df = extract_paged_records(pages).records.withColumn(
        "record", get_integer("record")
    )
    monkeypatch.setattr(rest, "_LARGE_BODY_BYTES", 0)
    assert_same_rows(
        extract_paged_records(pages).records.withColumn(
            "record", get_integer("record")
        ),
        expected_df,
    )
