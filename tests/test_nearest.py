"""Tests that the k-nearest-neighbor search returns exact results."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from clumpwise.kernels.arrow import to_list_array
from clumpwise.kernels.search import KnnKernel
from clumpwise.operators import tiles
from tests.support import brute_force


def test_knn_kernel_is_reusable_across_large_tiles():
    rng = np.random.default_rng(0)
    kernel = KnnKernel(k=5, tolerance=0.0)
    for vectors in rng.integers(-6, 7, (2, 40_000, 5)).astype(float):
        tile = pa.table({"id": np.arange(40_000), "features": to_list_array(vectors)})
        for batch in rng.integers(-9, 10, (2, 40, 5)).astype(float):
            probes = pa.table(
                {"features": to_list_array(batch), "reach": np.full(40, np.inf)}
            )
            (result,) = kernel(probes, tile)
            neighbor_ids = [
                [entry["neighbor"] for entry in row]
                for row in result["found"].to_pylist()
            ]
            distances = brute_force.distance_matrix(batch, vectors)
            assert neighbor_ids == np.argsort(distances, kind="stable")[:, :5].tolist()
