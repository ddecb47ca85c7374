"""Tests that long-running jobs limit disk usage by retaining only their latest checkpoint."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from clumpwise.sources.scratch import (
    RollingCheckpoint,
    checkpoint,
    get_scratch_folder,
    store,
)
from tests.support.shapes import shape


def list_relay_tables(spark):
    return set(Path(urlparse(get_scratch_folder(spark)).path).glob("relay-*"))


def test_rolling_checkpoint_deletes_only_its_own_superseded_tables(spark):
    rolling_checkpoint = RollingCheckpoint()
    other_dfs = [store(spark.range(3)), RollingCheckpoint().store(spark.range(3))]
    tables_before = list_relay_tables(spark)
    doubled_df = rolling_checkpoint.store(
        rolling_checkpoint.store(other_dfs[0]).selectExpr("2 * id AS id")
    )
    assert len(list_relay_tables(spark) - tables_before) == 1
    assert sorted(row.id for row in doubled_df.collect()) == [0, 2, 4]
    assert [df.count() for df in other_dfs] == [3, 3]
