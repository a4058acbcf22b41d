"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os

import pytest

from formaflow.runtime import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app_name="formaflow-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]
