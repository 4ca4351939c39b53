"""Shared fixture for representing files as DataFrame rows."""

import pytest


@pytest.fixture
def files(frame):
    """Return a factory that builds a DataFrame with `object_key` and `content` columns from a dict."""
    return lambda contents: frame(
        "object_key string, content binary", *contents.items()
    )
