"""Shared fixtures for Spark sessions and test directories."""

import os
from pathlib import Path

import pytest

from tillhouse import Warehouse, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        cores=8,
        settings={
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[8,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            # Test queries are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A time zone with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that forces large-table plans: few broadcasts, no partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "128")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
