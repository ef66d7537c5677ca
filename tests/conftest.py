import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from takeup.operators import joins, ranking
from takeup.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "takeup-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Path to the test dataset with about 10,000 training rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    """Path to the test dataset with about 100,000 training rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def tiny_data_dir():
    """Path to the test dataset with about 1,000 training rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def many_ranges(monkeypatch):
    """Split even a few hundred rows into many range partitions, to simulate a large table."""
    monkeypatch.setattr(ranking, "MIN_ROWS_PER_RANGE", 8)
    monkeypatch.setattr(ranking, "SAMPLES_PER_RANGE", 4)


@pytest.fixture
def no_broadcast(monkeypatch):
    """Treat every lookup table as too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
