"""Shared fixtures for Spark sessions and data directories."""

import os
import uuid
from pathlib import Path

import pytest

from ledgerloom.session import create_local_session
from ledgerloom.settings import HOT_KEY_ROWS, SPAN_WIDTH
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.landing import LandingArea
from tests.support.rows import write_tables

# Force small inputs through the large-scale code paths, in a time zone far from UTC.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS.key: "4",
    SPAN_WIDTH.key: "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(
        8, {"spark.sql.shuffle.partitions": "3"}, memory="6g"
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def huge(spark):
    """Return a session that forces salting, splitting and shuffle joins even on tiny inputs."""
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(sample_root):
    return str(sample_root / "sf0.1")


@pytest.fixture
def ledger(tmp_path_factory):
    """Return a factory that writes rows by table to a data directory; omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("ledger"), tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark, tmp_path):
    return LandingArea(spark, str(tmp_path / "landing"))
