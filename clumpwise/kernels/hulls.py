"""PCA-oriented bounding boxes (hulls), which stay tight on point sets that are not axis-aligned."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clumpwise.kernels.arrow import (
    Columns,
    to_list_array,
    table_to_columns,
    to_coordinate_matrix,
)
from clumpwise.kernels.geometry import BOX_MARGIN, is_near_box, squared_norms

PCA_SAMPLE_SIZE = 1024
# Rounding tolerance for a search ball's centre, relative to its largest absolute coordinate.
SEARCH_BALL_TOLERANCE = 1e-13


class OrientedBox(NamedTuple):
    """A bounding box from ``lo`` to ``hi`` in the coordinates ``axes @ (x - origin)``."""

    grp: str
    origin: np.ndarray
    axes: np.ndarray
    lo: np.ndarray | None = None
    hi: np.ndarray | None = None


def principal_axes(points: np.ndarray) -> np.ndarray:
    """Return the rotation matrix onto the principal axes, estimated from a sample of the points."""
    sample = points[:, :: max(1, points.shape[1] // PCA_SAMPLE_SIZE)] - points[:, :1]
    sample /= np.abs(sample).max() or 1
    return np.linalg.eigh(np.atleast_2d(np.cov(sample, bias=True)))[1].T


def choose_frame(sample: pa.Table) -> Iterator[Columns]:
    """Choose a coordinate frame (origin and principal axes) from a sample of a point set."""
    points = to_coordinate_matrix(sample.sort_by("id"))
    yield {"origin": [points[:, 0].tolist()], "axes": [principal_axes(points).tolist()]}


def measure_extents(chunk: pa.Table, hulls: list[OrientedBox]) -> Iterator[Columns]:
    """Compute the min and max projected coordinate of a chunk's points per ``hull`` and ``axis``."""
    points = to_coordinate_matrix(chunk)
    hull_ids = chunk["hull"].to_numpy()
    for hull_id in np.unique(hull_ids):
        hull = hulls[hull_id]
        projected = hull.axes @ (points[:, hull_ids == hull_id] - hull.origin)
        yield {
            "hull": np.full(len(projected), hull_id),
            "axis": np.arange(len(projected)),
            "lo": projected.min(axis=1),
            "hi": projected.max(axis=1),
        }


def keep_exposed(chunk: pa.Table, hulls: list[OrientedBox]) -> Iterator[Columns]:
    """Keep the points that have no hull, or are in range of a lower-numbered hull in their group.

    Each point gets a search ball with centre ``aim`` and radius ``aim_reach``. If exactly one such
    hull is in range, ``sought`` is its index and the ball is centred on its closest point. Because
    a hull is convex, the squared distance to that point can be subtracted from the squared radius.
    """
    points = to_coordinate_matrix(chunk)
    radius = chunk["reach"].to_numpy()
    hull_ids = chunk["hull"].fill_null(-1).to_numpy()
    hull_groups = np.array([hull.grp for hull in hulls])
    n_in_range, target_hull = np.zeros((2, len(hull_ids)), int)
    for hull_id, hull in enumerate(hulls):
        rows = np.flatnonzero(
            (hull_ids > hull_id)
            & (hull_groups == hull.grp)[hull_ids]
            & (n_in_range < 2)
        )
        projected = hull.axes @ (points.take(rows, axis=1) - hull.origin)
        rows = rows[is_near_box(projected, hull.lo, hull.hi, radius[rows])]
        n_in_range[rows] += 1
        target_hull[rows] = hull_id

    ball_centre = points.copy()
    ball_radius = radius.copy()
    for target_id in np.unique(target_hull[n_in_range == 1]):
        hull, rows = hulls[target_id], np.flatnonzero(
            (n_in_range == 1) & (target_hull == target_id)
        )
        projected = hull.axes @ (points.take(rows, axis=1) - hull.origin)
        offsets = projected.clip(hull.lo, hull.hi) - projected
        ball_centre[:, rows] += hull.axes.T @ offsets
        scale = np.sqrt(np.abs(BOX_MARGIN**2 - squared_norms(offsets / radius[rows])))
        ball_radius[rows] = scale * radius[rows] + SEARCH_BALL_TOLERANCE * np.abs(
            ball_centre[:, rows]
        ).max(axis=0)
    ball_columns = {"aim": to_list_array(ball_centre.T), "aim_reach": ball_radius}
    result = pa.table(
        table_to_columns(chunk)
        | ball_columns
        | {"sought": pa.array(target_hull, mask=n_in_range != 1)}
    )
    yield table_to_columns(result.filter((hull_ids < 0) | (n_in_range > 0)))
