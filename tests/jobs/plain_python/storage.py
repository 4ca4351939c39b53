"""Sequential reference implementations of the API pagination and object replication jobs."""

import hashlib
import json
import re
from collections import Counter
from itertools import count

from tests.support.compare import utc
from tests.support.shops import read_table


def _versions(shop):
    return sorted(read_table(shop, "stored_objects"), key=lambda row: row["version_id"])


def _classify_response(body):
    try:
        payload = json.loads(body)
    except (TypeError, ValueError):
        return "failed", 0
    items = payload.get("items") if isinstance(payload, dict) else payload
    return (
        ("records" if items else "empty", len(items))
        if isinstance(items, list)
        else ("single", 1)
    )


def simulate_paged_runs(shop, unavailable_pages):
    """Simulate one run per entry in `unavailable_pages`, failing requests for that page number during the run."""
    bodies = {
        (row["bucket_name"], row["object_key"]): row["content"]
        for row in _versions(shop)
    }
    keys = (
        key
        for key in bodies
        if key[0] in ("api-users", "api-products")
        and re.search(r"./\d+\.json\Z", key[1])
    )
    pending = {(server, key.rpartition("/")[0]): 1 for server, key in keys}
    totals = Counter()
    for run_no, unavailable_page in enumerate(unavailable_pages, 1):
        for server, endpoint in list(pending):
            for page in count(pending.pop((server, endpoint))):
                body = (
                    None
                    if page == unavailable_page
                    else bodies.get((server, f"{endpoint}/{page}.json"))
                )
                outcome, record_count = _classify_response(body)
                totals[server, endpoint] += record_count
                yield run_no, server, endpoint, page, outcome, record_count, totals[
                    server, endpoint
                ]
                if outcome == "failed":
                    pending[server, endpoint] = page
                if outcome != "records":
                    break


def api_pages_fetch(shop):
    return simulate_paged_runs(shop, [None])


def get_objects_before(shop, day):
    """Return each object's latest content before `day` by (bucket, key), skipping delete markers and null content."""
    versions = (row for row in _versions(shop) if row["last_modified"] < utc(day))
    latest_versions = {(row["bucket_name"], row["object_key"]): row for row in versions}
    live_objects = {
        key: row["content"]
        for key, row in latest_versions.items()
        if not row["is_delete_marker"]
    }
    return {
        key: content for key, content in live_objects.items() if content is not None
    }


def bucket_replication(shop):
    old = get_objects_before(shop, "2025-01-25")
    new = get_objects_before(shop, "2025-02-01")
    yield from ((*key, "deleted", None, None) for key in old.keys() - new.keys())
    for key, content in new.items():
        action = (
            "added"
            if key not in old
            else "unchanged" if old[key] == content else "updated"
        )
        yield *key, action, len(content), hashlib.sha256(content).hexdigest()
