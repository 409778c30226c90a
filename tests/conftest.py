"""Fixtures: a shared SparkSession, the sample tables, and small synthetic edge-case tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from reelmood.session import build_session
from tests.made_up_tables import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--full-size", action="store_true", help="also train every job at full size"
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--full-size"):
        full_size_tests = [
            item for item in items if item.get_closest_marker("full_size")
        ]
        config.hook.pytest_deselected(items=full_size_tests)
        items[:] = [item for item in items if item not in full_size_tests]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Allow one retry per task so tests can inject task failures.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied() -> Path:
    """Return the directory containing the sample tables at each scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def made_up(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("made_up")
    write_tables(data_dir)
    return str(data_dir)
