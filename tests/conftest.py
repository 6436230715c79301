"""Shared fixtures: one local Spark session and the test-table folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from shelfscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests run on one machine, so a fresh local folder stands in for the
    # shared checkpoint folder a cluster would name.
    extra = {"spark.checkpoint.dir": tempfile.mkdtemp(prefix="shelfscope-ckpt-")}
    session = build_session("local[8]", shuffle_partitions=8, extra=extra)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")
