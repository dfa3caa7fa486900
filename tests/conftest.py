"""Shared fixtures: one local Spark session and the folder of sample tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from visitwatch.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 sample tables (TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="visitwatch-tests-")
    session = build_session("local[4]", "visitwatch-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": f"{work}/checkpoints",
                                   "spark.sql.warehouse.dir": f"{work}/warehouse",
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")
