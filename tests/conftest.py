"""Shared fixtures for the Spark session and the sample shop dataset."""

import os
from pathlib import Path

import pytest

from polyloom.session import build_session, session_settings
from polyloom.sources.records import from_records
from tests.support.settings import FORCE_SKEW_HANDLING_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST and a half-hour offset, to catch results that depend on the zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("polyloom-tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_shop():
    """Return the directory containing the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: from_records(spark, rows, schema)


@pytest.fixture
def evaluate(frame):
    """Return a helper that evaluates an expression over values of column `x`, preserving input order."""

    def evaluate_expression(expression, values, data_type="string"):
        df = frame(f"x {data_type}", *((value,) for value in values))
        return df.select(expression).toArrow().column(0).to_pylist()

    return evaluate_expression


@pytest.fixture
def everything_is_hot(spark):
    """Force small inputs through the code paths for skewed keys and high-degree nodes."""
    with session_settings(spark, FORCE_SKEW_HANDLING_SETTINGS):
        yield
