"""Shared fixtures: one local Spark session per test run and the test-data folders.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the TEST_DATA_DIR
environment variable; tests that need it are skipped when it is unset.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from textlake.session import local_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="textlake-tests-")
    session = local_session(cores=8, shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoint})
    yield session
    session.stop()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
