"""Shared fixture: one local session per test run."""

from __future__ import annotations

import tempfile

import pytest


@pytest.fixture(scope="session")
def spark():
    from pitlane.session import build_session
    session = build_session(master="local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            tempfile.mkdtemp(prefix="pitlane-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
