"""Fixtures for small document tables and limits low enough to split them."""

import pytest

from clumpwise.llm import settings
from clumpwise.sources.tables import create_local_table
from tests.llm.samples import DOCUMENT_SCHEMA, with_conflicting_columns

TINY_LIMITS = {
    settings.BLOCK_BYTES: 20_000,
    settings.SHARD_BYTES: 1_500,
    settings.FREQUENT_PASSAGE_THRESHOLD: 6,
    settings.HOT_PASSAGE_THRESHOLD: 25,
    settings.TILE_VALUES: 4_000,
}


@pytest.fixture
def tiny_blocks(spark, tiny_limits):
    """Lower the limits so a few hundred documents exercise the code paths meant for terabytes."""
    for limit, value in TINY_LIMITS.items():
        spark.conf.set(limit.key, value)
    yield
    for limit in TINY_LIMITS:
        spark.conf.unset(limit.key)


@pytest.fixture(scope="session")
def table(spark):
    """Return a DataFrame factory that adds columns whose names collide with operator columns."""

    def create_df(rows, schema=DOCUMENT_SCHEMA):
        return with_conflicting_columns(
            create_local_table(spark, rows, schema).coalesce(3)
        )

    return create_df
