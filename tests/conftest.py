"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from panelcast.session import build_session
    ckpt = tempfile.mkdtemp(prefix="panelcast-test-ckpt-")
    s = build_session("local[4]", "panelcast-tests", shuffle_partitions=8,
                      extra_conf={"spark.checkpoint.dir": ckpt,
                                  "spark.driver.memory": "6g",
                                  "spark.panelcast.output.dir": tempfile.mkdtemp(prefix="panelcast-test-out-")})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")
