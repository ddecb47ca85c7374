"""Standardization and principal components, both fitted in a single pass over the vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, zip_with

from clumpwise.kernels.moments import make_affine_transform, cross_products
from clumpwise.operators.tasks import sum_arrays

LOADING_TOLERANCE = 1e-9
VARIANCE_RATIO_TOLERANCE = 1e-12


def _safe_reciprocal(std_dev: np.ndarray) -> np.ndarray:
    return np.divide(1, std_dev, out=np.zeros(len(std_dev)), where=std_dev > 0)


@dataclass(frozen=True, eq=False)
class FeatureSpace:
    """The mean and sample covariance of ``n_rows`` vectors, and the statistics derived from them."""

    n_rows: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, width: int, column: str = "features") -> FeatureSpace:
        """Fit on a column of valid vectors."""
        vectors = df.select(col(column).alias("features"))
        first_row = vectors.first()
        if first_row is None:
            return cls(0, np.zeros(width), np.zeros((width, width)))
        # Shifting by one of the vectors avoids cancellation and makes constant features exactly 0.
        origin = np.array(first_row.features)
        kernel = partial(cross_products, origin=origin)
        gram = sum_arrays(vectors, kernel, (width + 1, width + 1), width)
        n_rows, sums = int(gram[0, 0]), gram[0, 1:]
        scatter_matrix = gram[1:, 1:] - np.outer(sums, sums / n_rows)
        return cls(n_rows, origin + sums / n_rows, scatter_matrix / max(n_rows - 1, 1))

    def without(self, feature_indexes: Sequence[int]) -> FeatureSpace:
        """Return a copy that treats the given features as constant, without rescanning the data."""
        keep_mask = ~np.isin(np.arange(len(self.mean)), feature_indexes)
        return FeatureSpace(
            self.n_rows, self.mean, self.covariance * np.outer(keep_mask, keep_mask)
        )

    @cached_property
    def deviation(self) -> np.ndarray:
        """The sample standard deviation of each feature."""
        return np.sqrt(np.maximum(np.diag(self.covariance), 0))

    @cached_property
    def scale(self) -> np.ndarray:
        """The factor that standardizes each centered feature; 0 for a constant feature."""
        return _safe_reciprocal(self.deviation)

    @cached_property
    def _spectrum(self) -> tuple[np.ndarray, np.ndarray]:
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.covariance * np.outer(self.scale, self.scale)
        )
        eigenvalues = eigenvalues[::-1]
        eigenvectors = eigenvectors[:, ::-1]
        first_nonzero = np.argmax(np.abs(eigenvectors) > LOADING_TOLERANCE, axis=0)
        return np.maximum(eigenvalues, 0), eigenvectors * np.sign(
            eigenvectors[first_nonzero, np.arange(len(eigenvectors))]
        )

    @property
    def loadings(self) -> np.ndarray:
        """The components as unit column vectors, ordered by descending variance.

        Signs are chosen so that each component's first non-negligible loading is positive.
        """
        return self._spectrum[1]

    @property
    def variance_shares(self) -> np.ndarray:
        """Each component's explained variance ratio after standardization; empty if no variance."""
        variances = self._spectrum[0]
        if not variances.any():
            return np.empty(0)
        ratios = variances / variances.sum()
        return np.where(ratios < VARIANCE_RATIO_TOLERANCE, 0.0, ratios)

    def components_for(self, target_ratio: float) -> int:
        """Return the number of leading components needed to explain ``target_ratio`` of variance."""
        cumulative_ratios = np.cumsum(self.variance_shares)
        n_below_target = int(
            np.count_nonzero(
                cumulative_ratios < target_ratio - VARIANCE_RATIO_TOLERANCE
            )
        )
        return min(n_below_target + 1, len(cumulative_ratios))

    def standardize(self, vector: Column) -> Column:
        """Scale each element of the vector to zero mean and unit variance."""
        centered = zip_with(vector, lit(self.mean.tolist()), lambda x, mean: x - mean)
        return zip_with(centered, lit(self.scale.tolist()), lambda x, scale: x * scale)

    def projection(self, n_components: int | None = None) -> Projection:
        """Build a transform that standardizes and projects onto the top components (default: all)."""
        return Projection(self.mean, self.deviation, self.loadings[:, :n_components])


@dataclass(frozen=True, eq=False)
class Projection:
    """A fitted transform from raw vectors to principal component coordinates."""

    mean: np.ndarray
    deviation: np.ndarray
    components: np.ndarray

    def __call__(self, vector: Column | str) -> Column:
        """Project a valid vector. Identical vectors get exactly the same coordinates."""
        transform = make_affine_transform(
            self.mean, _safe_reciprocal(self.deviation)[:, None] * self.components
        )
        return arrow_udf(transform, "array<double>")(vector)

    @classmethod
    def from_dict(cls, data: dict) -> Projection:
        """Deserialize a projection from the output of :meth:`to_dict`."""
        return cls(
            *(np.array(data[name]) for name in ("mean", "deviation", "components"))
        )

    def to_dict(self) -> dict:
        """Return the projection as a JSON-serializable dict of lists."""
        return {name: values.tolist() for name, values in vars(self).items()}
