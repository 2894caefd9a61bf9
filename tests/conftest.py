"""Shared fixtures: one local Spark session and the folder of test logs."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from salvo.schemas import LOG_SCHEMA
from salvo.session import ensure_checkpoint_dir, local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session("salvo-tests", cores=4, shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def make_log(spark):
    """Build a keyed log from (key, value, seq, ts_ms) tuples."""

    def build(rows):
        return spark.createDataFrame(list(rows), LOG_SCHEMA)

    return build
