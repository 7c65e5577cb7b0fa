"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import pytest

from pagewatch.session import local_session


def data_dir(scale: str) -> str:
    """The folder of one scale of the test tables, taken from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session("pagewatch-tests", cores=4, shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")
