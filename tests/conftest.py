"""Fixtures: a local Spark session, the shared sample tables, and generated edge-case and empty tables."""

import os

import pytest

from spinney.operators import ordering, passes
from spinney.runtime import (
    BLOCK_BYTES,
    BROADCAST_BYTES,
    MAX_TASKS,
    build_session,
    session_settings,
)
from tests import made_up_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("spinney-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return made_up_tables.write(
        tmp_path_factory.mktemp("odd"), made_up_tables.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def many_ranges(monkeypatch):
    """Force many range partitions even for small inputs."""
    monkeypatch.setattr(ordering, "ROWS_PER_PROBE", 4)


@pytest.fixture
def tiny_blocks(spark, monkeypatch, many_ranges):
    """Force even small bags to be sharded and their statistics to be aggregated in multiple stages."""
    monkeypatch.setattr(passes, "FAN_IN", 3)
    with session_settings(spark, {BLOCK_BYTES: 3000, MAX_TASKS: 13}):
        yield


@pytest.fixture
def no_broadcasts(spark):
    """Treat every model and lookup table as too large to broadcast."""
    with session_settings(
        spark, {BROADCAST_BYTES: 200, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield
