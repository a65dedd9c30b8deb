"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from tallyard.session import session_builder, settings
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with daylight saving to expose UTC assumptions."""
    session = (
        session_builder("tallyard-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("set TEST_DATA_DIR to the folder that holds sf0.01", returncode=4)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Generate small edge-case tables and return their directory."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(output_dir, seed=1)
    return str(output_dir)


@pytest.fixture(scope="session", params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the edge-case and sample data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force large-table code paths by disabling broadcasts and lowering the skew thresholds."""
    monkeypatch.setattr("tallyard.operators.small.BROADCAST_BYTES", -1)
    monkeypatch.setattr("tallyard.operators.joins.PROFILE_FRACTION", 1.0)
    monkeypatch.setattr("tallyard.operators.joins.HOT_KEY_ROWS", 5)
    monkeypatch.setattr("tallyard.operators.joins.ROWS_PER_SALT", 5)
    monkeypatch.setattr("tallyard.plans.clusters.centers._DISTANCES_PER_TASK", 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
