"""Spherical k-means and cosine similarity on bounded blocks of fixed-dimension vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clumpwise.kernels.arrow import Columns
from clumpwise.llm.kernels.overlap import Matcher
from clumpwise.llm.kernels.ragged import unpack_lists

ITERATIONS = 8
BATCH_ROWS = 2048


def _to_scaled_vectors(table: pa.Table) -> np.ndarray:
    """Return the vectors as float64 rows, scaled by powers of two so squaring cannot overflow."""
    rows = (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .astype(float)
        .reshape(table.num_rows, -1)
    )
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return (rows / np.maximum(norms, np.finfo(float).tiny)).astype(np.float32)


def fit_centroids(threshold: float, sample: pa.Table) -> Iterator[Columns]:
    """Fit up to ``fanout`` unit-norm ``centroids`` to a sample with spherical k-means (Lloyd).

    Near-duplicate centroids are merged. Otherwise, a large cluster of near-duplicate vectors would
    attract many centroids and be split across their cells.
    """
    points = _normalize_rows(_to_scaled_vectors(sample.sort_by("draw")))
    centroids = points[: sample["fanout"][0].as_py()]
    for _ in range(ITERATIONS):
        batches = np.split(points, range(BATCH_ROWS, len(points), BATCH_ROWS))
        labels = np.concatenate(
            [(batch @ centroids.T).argmax(axis=1) for batch in batches]
        )
        cluster_sums = np.stack(
            [np.bincount(labels, feature) for feature in points.T], axis=1
        )
        centroids = _normalize_rows(cluster_sums[np.bincount(labels) > 0])
        centroids = centroids[
            ~np.tril(centroids @ centroids.T >= threshold, -1).any(axis=1)
        ]
    yield {"centroids": [centroids.tobytes()]}


def nearest_centroids(probes: int, rows: pa.Table) -> Iterator[Columns]:
    """Find each item's nearest centroids and their distances. One input row holds ``centroids``."""
    items = rows.filter(pc.is_valid(rows["item"]))
    flat_centroids, _ = unpack_lists(rows["centroids"], np.float32)
    for start in range(0, items.num_rows, BATCH_ROWS):
        batch = items.slice(start, BATCH_ROWS)
        points = _normalize_rows(_to_scaled_vectors(batch))
        similarities = points @ flat_centroids.reshape(-1, points.shape[1]).T
        k = min(probes, similarities.shape[1])
        nearest = np.argpartition(similarities, -k, axis=1)[:, -k:]
        distances = np.sqrt(
            np.maximum(2 - 2 * np.take_along_axis(similarities, nearest, axis=1), 0)
        )
        yield {
            "item": np.repeat(batch["item"].to_numpy(), k),
            "child": nearest.ravel(),
            "distance": distances.ravel(),
        }


def cosine_matcher(threshold: float, items: pa.Table) -> Matcher:
    """Build a matcher for vector pairs with float64 cosine similarity of at least ``threshold``."""

    def match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        a, b = (
            _to_scaled_vectors(items.select(["vector"]).take(rows))
            for rows in (left, right)
        )
        norm_products = np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
        return a @ b.T / norm_products >= threshold

    return match
