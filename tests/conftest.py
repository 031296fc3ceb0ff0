"""Shared fixtures: one local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` data folders.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from shoplens.session import build_session

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="shoplens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's own files."""
    return tempfile.mkdtemp(prefix="shoplens-test-")
