"""Shared fixtures: one local Spark session, the table folders and a DuckDB connection over them."""

from __future__ import annotations

import os
import tempfile

import pytest

from quarry.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="quarry-test-ckpt-")
    s = build_session("local[8]", 8, "quarry-tests", {"spark.checkpoint.dir": ckpt})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck001(sf001):
    from tests.oracle import duck_over
    con = duck_over(sf001)
    yield con
    con.close()
