"""Tests that a task holds one tile and one probe batch, and that batching does not affect results."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clumpwise import settings
from clumpwise.kernels.arrow import to_sparse_entries
from clumpwise.operators.dbscan import Density, dbscan
from clumpwise.operators.neighbors import flag_core_points, store_keyed_points
from clumpwise.operators.tasks import sum_arrays
from clumpwise.operators.tiles import Tiles
from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.shapes import create_1d_points_df, create_points_df, shape


@pytest.fixture
def tiny_batches(spark, monkeypatch):
    """Make batches tiny, and fail any task that hands a kernel more probes at once."""
    original_meet = Tiles.meet

    def guarded_meet(tiles, routed_probes, n_probes, kernel, schema):
        def guarded_kernel(probes, targets):
            if probes.num_rows >= 2 * 7:
                raise MemoryError(f"{probes.num_rows} probes at once")
            return kernel(probes, targets)

        return original_meet(tiles, routed_probes, n_probes, guarded_kernel, schema)

    monkeypatch.setattr(Tiles, "meet", guarded_meet)
    spark.conf.set(settings.BATCH_ROWS.key, 7)
    yield
    spark.conf.unset(settings.BATCH_ROWS.key)


def assert_exact_clusters(spark, shape_name, forward):
    ids, vectors = shape(shape_name)
    result_df = dbscan(create_points_df(spark, ids, vectors), Density(1.0, 5, forward))
    expected = zip(ids, *brute_force.dbscan(ids, vectors, 1.0, 5, forward))
    assert_rows(result_df.select("id", "cluster_id", "role"), list(expected))


def test_probes_routed_to_hot_tile_are_batched(spark, tiny_batches):
    tiles = Tiles.split(store_keyed_points(create_1d_points_df(spark, [0, 1, 2])))
    probes_df = store_keyed_points(
        create_1d_points_df(spark, np.linspace(0, 2, 500))
    ).withColumn("reach", lit(1.0))

    def record_ids(probes, targets):
        yield {
            "probes": [probes["id"].to_pylist()],
            "targets": [targets["id"].to_pylist()],
        }

    schema = "probes array<bigint>, targets array<bigint>"
    calls = tiles.meet(tiles.route(probes_df), 500, record_ids, schema).collect()
    assert [probe for call in calls for probe in call.probes] == list(range(500))
    assert all(call.targets == [0, 1, 2] and len(call.probes) <= 7 for call in calls)


def test_batched_forward_dbscan_matches_brute_force(spark, tiny_batches):
    assert_exact_clusters(spark, "lattice", forward=True)


def test_batched_dbscan_matches_brute_force(spark, tiny_batches):
    assert_exact_clusters(spark, "clumps", forward=False)


def test_batched_approx_dbscan_does_not_split_exact_clusters(spark, tiny_batches):
    ids, vectors = shape("clumps")
    result_pdf = dbscan(
        create_points_df(spark, ids, vectors), Density(1.0, 5, slack=0.1)
    ).toPandas()
    labels, roles = brute_force.dbscan(ids, vectors, 1.0, 5)
    cores_pdf = result_pdf.set_index("id").loc[ids[roles == "core"]]
    assert set(cores_pdf.role) == {"core"}
    assert set(cores_pdf.groupby(labels[roles == "core"]).cluster_id.nunique()) == {1}


def test_batched_neighbor_counts_match_brute_force(spark, tiny_batches):
    ids, vectors = shape("clumps")
    counts = (brute_force.distance_matrix(vectors) < 3).sum(axis=1)
    assert_rows(
        flag_core_points(create_points_df(spark, ids, vectors), 3, 6),
        zip(ids, counts, counts >= 6),
    )


def test_large_partition_is_summed_in_batches(spark):
    n_rows = 150_000
    row_limit = 2 * settings.BATCH_ROWS.default

    def compute_batch_stats(batch):
        yield to_sparse_entries(
            np.array(
                [len(batch), batch["id"].to_numpy().sum(), len(batch) >= row_limit]
            )
        )

    totals = sum_arrays(
        spark.range(n_rows, numPartitions=1), compute_batch_stats, (3,), row_width=20
    )
    assert totals.tolist() == [n_rows, sum(range(n_rows)), 0]
