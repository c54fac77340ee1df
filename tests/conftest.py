"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import tempfile

import pytest

from kestrel.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session("kestrel-tests", master="local[*]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    })
    # Use the configured shared folder; only an unconfigured session gets a
    # private one for the tests.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
