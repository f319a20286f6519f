"""Shared fixtures: one local Spark session and the folder of extract tables.

``TEST_DATA_DIR`` names the folder that holds the extract folders (``sf0.001``, ``sf0.01``,
``sf0.1``, and ``odd`` with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from civic_metrics.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the extract folders")
    return root


@pytest.fixture(scope="session")
def data_dir() -> str:
    return data_root()


@pytest.fixture(scope="session")
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="civic-metrics-test-")


@pytest.fixture(scope="session")
def spark(scratch_dir):
    session = build_session(
        "civic_metrics_tests", master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "America/Chicago",
            "civic_metrics.output.dir": os.path.join(scratch_dir, "out"),
            "spark.sql.warehouse.dir": os.path.join(scratch_dir, "warehouse"),
        })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch_dir, "checkpoints"))
    yield session
    session.stop()
