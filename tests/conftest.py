"""Fixtures for the Spark session, input tables, and limits low enough to split tiny inputs."""

import os
from pathlib import Path

import pytest

from clumpwise import settings
from clumpwise.session import get_session
from tests.support import damage
from tests.support.compare import create_duckdb_views

TINY_LIMITS = {
    settings.TILE_ROWS: 24,
    settings.PROBE_ROWS: 60,
    settings.SPLIT_DEPTH: 3,
    settings.BROADCAST_ROWS: 10,
    settings.HOT_KEY_ROWS: 20,
    settings.TASK_EDGES: 150,
    settings.BLOCK_ROWS: 40,
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="compare the analyses on this folder of tables instead"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        settings={
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.log.level": "ERROR",
        }
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(request, data_root, tmp_path_factory):
    """Return ``--tables``, or a copy of sf0.01 with extra nulls, hot keys and edge-case rows."""
    tables_dir = request.config.getoption("--tables", default=None)
    return tables_dir or damage.write_corrupted_copy(
        data_root / "sf0.01", tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def database(tables):
    return create_duckdb_views(tables)


@pytest.fixture
def tiny_limits(spark):
    """Lower the limits so a few hundred rows exercise the code paths meant for billions."""
    for limit, value in TINY_LIMITS.items():
        spark.conf.set(limit.key, value)
    yield
    for limit in TINY_LIMITS:
        spark.conf.unset(limit.key)
