"""Small synthetic point sets, each covering a different edge case of the distance join."""

import numpy as np

from clumpwise.sources.tables import create_local_table


def _make_blobs(rng, n_dims, n_points=300):
    centres = rng.normal(size=(8, n_dims)) * 3
    return (
        centres[rng.integers(8, size=n_points)]
        + rng.normal(size=(n_points, n_dims)) / n_dims**0.5
    )


def _make_lattice(rng):
    """Generate grid points with many duplicates and many pairs exactly one radius apart."""
    return rng.integers(-5, 6, size=(400, 3)) / 2


def _make_duplicates_and_dense_blob(rng):
    """Generate points of which a third are identical and another third form a dense blob."""
    dense_blob = rng.normal(size=(150, 2)) * 0.01 + [0.99, 0]
    return np.vstack([np.zeros((150, 2)), dense_blob, rng.uniform(-7, 7, (150, 2))])


def _make_chain(rng):
    """Generate one long cluster that spans every tile."""
    return np.cumsum(rng.uniform(0.1, 0.3, (400, 1)), axis=0)


def _make_extreme_values(rng):
    """Generate coordinates whose squares overflow or underflow, and blobs far from the origin."""
    huge = [[1e308, 0, 0]] * 6 + [[-1e308, 1e200, 0], [1e20, 0, 0]]
    tiny = [[0.0, -0.0, 1e-320], [-0.0, 0, 0]]
    return np.vstack(
        [_make_blobs(rng, 3, 150), _make_blobs(rng, 3, 100) + 1e9, huge, tiny]
    )


SHAPE_GENERATORS = {
    "clumps": lambda rng: _make_blobs(rng, 6),
    "wide": lambda rng: _make_blobs(rng, 24) * 0.8,
    "lattice": _make_lattice,
    "pile_and_crowd": _make_duplicates_and_dense_blob,
    "chain": _make_chain,
    "extremes": _make_extreme_values,
}


def shape(name):
    """Return shuffled, widely spaced ids and vectors with core points and gaps at radius 1."""
    rng = np.random.default_rng(7)
    vectors = SHAPE_GENERATORS[name](rng)
    return rng.permutation(len(vectors)) * 10**10, vectors


def create_points_df(spark, ids, vectors, **labels):
    """Create a points DataFrame with an extra bigint column for each keyword argument."""
    schema = ", ".join(
        ["id bigint, features array<double>", *(f"{name} bigint" for name in labels)]
    )
    features = np.asarray(vectors, dtype=float).tolist()
    return create_local_table(spark, zip(ids, features, *labels.values()), schema)


def create_1d_points_df(spark, positions, **labels):
    """Create a DataFrame of one-dimensional points with sequential ids starting at 0."""
    return create_points_df(
        spark, range(len(positions)), [[x] for x in positions], **labels
    )
