"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, settings

from marketspark.schemas import INPUT_TABLES
from marketspark.session import build_session
from marketspark.sources.store import Store
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables

# Every Hypothesis example triggers Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    """Return the input directory of each dataset by name: a realistic sample, edge-case tables and empty tables."""
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(INPUT_TABLES, ())
        ),
    }


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
