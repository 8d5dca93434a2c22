"""Shared fixtures: one local Spark session, dataset folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest

from hydroframe.session import build_session

def data_dir(name: str) -> str:
    """A dataset folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"no test data folder {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hydroframe-test-"))
    yield session


@pytest.fixture()
def scratch():
    """A new folder for one test's output."""
    return tempfile.mkdtemp(prefix="hydroframe-out-")
