"""Shared fixtures: one local Spark session per test run and the test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; tests that read those tables need it.  Checkpoints and job outputs
go to a fresh temporary folder of this run.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tasklake.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-")
    session = build_session(
        "local[4]", app_name="tasklake-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{work}/checkpoints",
               "spark.tasklake.outputDir": f"{work}/out",
               "spark.sql.warehouse.dir": f"{work}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    """The smallest scale of the test tables."""
    return os.path.join(data_dir, "sf0.001")
