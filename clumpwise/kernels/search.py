"""Neighbor search kernels that match a task's probe points against the targets of one tile."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clumpwise.kernels.arrow import (
    Columns,
    to_list_array,
    table_to_columns,
    to_coordinate_matrix,
)
from clumpwise.kernels.geometry import (
    BATCH_PAIRS,
    REDUCE_BATCH_PAIRS,
    KDNode,
    IndexPair,
    find_close_pairs,
    pair_distances,
    build_kd_tree,
    iter_initial_blocks,
    assign_probes_to_subtrees,
    rebatch_pairs,
    iter_candidate_blocks,
    iter_close_pairs,
    iter_pair_batches,
    squared_norms,
)

# Maps each aggregation name to its ufunc and identity element.
REDUCERS = {"sum": (np.add, 0), "min": (np.minimum, np.iinfo(np.int64).max)}


def _make_pair_filter(probes: pa.Table, targets: pa.Table) -> Callable[..., np.ndarray]:
    """Build a filter keeping cross-tile pairs, and same-tile pairs with probe id < target id."""
    probe_ids = probes["id"].to_numpy()
    target_ids = targets["id"].to_numpy()
    is_cross_tile = probes["home"].to_numpy() != probes["tile"].to_numpy()
    return lambda i, j: is_cross_tile[i] | (probe_ids[i] < target_ids[j])


def list_pairs(probes: pa.Table, targets: pa.Table, radius: float) -> Iterator[Columns]:
    """Yield pairs within ``radius``, smaller id first. Same-tile pairs are emitted once."""
    p = to_coordinate_matrix(probes)
    q = to_coordinate_matrix(targets)
    pair_filter = _make_pair_filter(probes, targets)
    probe_ids = probes["id"].to_numpy()
    target_ids = targets["id"].to_numpy()
    for i, j in iter_pair_batches(
        p, q, probes["reach"].to_numpy(), np.full(len(probe_ids), radius)
    ):
        mask = pair_filter(i, j)
        i, j = i[mask], j[mask]
        a, b = probe_ids[i], target_ids[j]
        yield {
            "src": np.minimum(a, b),
            "dst": np.maximum(a, b),
            "distance": pair_distances(p, q, i, j),
        }


def count_by_reach(
    probes: pa.Table, targets: pa.Table, n_steps: int
) -> Iterator[Columns]:
    """Count, per probe, the :func:`list_pairs` results added by each step of its search radius."""
    p = to_coordinate_matrix(probes)
    q = to_coordinate_matrix(targets)
    pair_filter = _make_pair_filter(probes, targets)
    radius = probes["reach"].to_numpy()
    counts = np.zeros((len(radius), n_steps), np.int64)
    step = np.zeros(len(radius), int)
    for rows, cols in iter_candidate_blocks(p, build_kd_tree(q), radius):
        points = p.take(rows, axis=1)
        leaf = q.take(cols, axis=1)
        bbox_offset = points - points.clip(
            leaf.min(axis=1, keepdims=True), leaf.max(axis=1, keepdims=True)
        )
        radius_fraction = np.sqrt(squared_norms(bbox_offset)) / radius[rows]
        step[rows] = np.minimum(radius_fraction * n_steps, n_steps - 1)
        i, j = find_close_pairs(p, q, rows, cols, radius)
        np.add.at(counts, (i, step[i]), pair_filter(i, j))
    yield {"id": probes["id"], "counts": to_list_array(counts)}


def count_by_radius(
    probes: pa.Table, targets: pa.Table, radii: list[float]
) -> Iterator[Columns]:
    """Sum, per probe, the ``value`` of the targets found within each of the ascending ``radii``."""
    p = to_coordinate_matrix(probes)
    q = to_coordinate_matrix(targets)
    search_radius = probes["reach"].to_numpy()
    values = targets["value"].to_numpy()
    histogram = np.zeros((len(search_radius), len(radii)), np.int64)
    for i, j in iter_pair_batches(
        p, q, search_radius, np.full(len(search_radius), radii[-1])
    ):
        np.add.at(
            histogram,
            (i, np.searchsorted(radii, pair_distances(p, q, i, j), "right")),
            values[j],
        )
    yield table_to_columns(probes) | {"counts": to_list_array(histogram.cumsum(axis=1))}


def fold_neighbors(probes: pa.Table, targets: pa.Table, fold: str) -> Iterator[Columns]:
    """Yield the sum or minimum of neighbor ``value`` for each probe with targets in range."""
    reducer, identity = REDUCERS[fold]
    p = to_coordinate_matrix(probes)
    q = to_coordinate_matrix(targets)
    search_radius = probes["reach"].to_numpy()
    values = targets["value"].to_numpy()
    result = np.full(len(search_radius), identity)
    has_neighbor = np.zeros(len(search_radius), bool)

    def reduce_block(rows: np.ndarray, cols: np.ndarray) -> None:
        result[rows] = reducer(result[rows], reducer.reduce(values[cols]))
        has_neighbor[rows] = True

    for rows, cols in iter_candidate_blocks(
        p, build_kd_tree(q), search_radius, reduce_block
    ):
        i, j = find_close_pairs(p, q, rows, cols, search_radius)
        reducer.at(result, i, values[j])
        has_neighbor[i] = True
    yield {"id": probes["id"].to_numpy()[has_neighbor], "value": result[has_neighbor]}


def _encode_exclusion_keys(
    probes: pa.Table, targets: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``family`` as integer keys. A probe must skip targets whose key equals its own."""
    if "family" not in probes.column_names:
        return np.full(probes.num_rows, -1), np.zeros(targets.num_rows, int)
    distinct_keys = probes["family"].unique()
    return tuple(
        pc.index_in(table["family"], distinct_keys).fill_null(-1).to_numpy()
        for table in (probes, targets)
    )


def _keep_nearest(
    i: np.ndarray, j: np.ndarray, d: np.ndarray, k: int, tolerance: float
) -> tuple[np.ndarray, ...]:
    """Return each probe's ``k`` nearest candidates and their ranks, breaking ties by lower ``j``."""
    order = np.argsort(d)
    order = order[np.argsort(i[order] * len(d) + np.arange(len(d)))]
    i, j, d = i[order], j[order], d[order]
    tie_group = np.cumsum(
        (np.diff(i, prepend=-1) != 0) | (np.diff(d, prepend=0) > tolerance)
    )
    rank = np.arange(len(i)) - np.searchsorted(i, i)
    top_k = np.argsort(tie_group * (j.max(initial=0) + 1) + j, kind="stable")[rank < k]
    return i[top_k], j[top_k], d[top_k], rank[rank < k]


class KnnKernel:
    """Kernel that yields each probe with its ``k`` nearest targets and tightened search radius.

    The k-d tree is built once per tile and reused for all of the tile's probe batches.
    """

    def __init__(self, k: int, tolerance: float) -> None:
        self.k, self.tolerance = k, tolerance
        self._targets = self._points = self._tree = None

    def __call__(self, probes: pa.Table, targets: pa.Table) -> Iterator[Columns]:
        if targets is not self._targets:
            self._targets, self._points, self._tree = targets, None, None
            self._points = to_coordinate_matrix(targets)
            self._tree = build_kd_tree(self._points)
        batch_size = max(1, BATCH_PAIRS // self.k)
        for start in range(0, probes.num_rows, batch_size):
            batch = probes.slice(start, batch_size)
            yield _search(
                batch, targets, self._points, self._tree, self.k, self.tolerance
            )


def _iter_knn_candidates(
    p: np.ndarray, q: np.ndarray, tree: KDNode, search_radius: np.ndarray, k: int
) -> Iterator[IndexPair]:
    """Yield batches of pairs within a shrinking radius, searching each probe's own subtree first.

    A batch is about the size of the running top ``k`` per probe that it is merged into. This
    tightens the radius early and keeps superseded candidates from accumulating.
    """
    own_subtrees = list(assign_probes_to_subtrees(p, tree))
    all_rows = np.arange(len(search_radius))
    for assignments in own_subtrees, (
        (np.delete(all_rows, rows), subtree) for rows, subtree in own_subtrees
    ):
        candidates = (
            pairs
            for rows, subtree in assignments
            for pairs in iter_close_pairs(
                p, q, subtree, search_radius, search_radius, rows
            )
        )
        yield from rebatch_pairs(
            candidates, max(REDUCE_BATCH_PAIRS, k * len(search_radius))
        )


def _search(
    probes: pa.Table,
    targets: pa.Table,
    q: np.ndarray,
    tree: KDNode,
    k: int,
    tolerance: float,
) -> Columns:
    p = to_coordinate_matrix(probes)
    search_radius = probes["reach"].to_numpy().copy()
    probe_keys, target_keys = _encode_exclusion_keys(probes, targets)

    def tighten_radius(rows: np.ndarray, kth_distance: np.ndarray) -> None:
        search_radius[rows] = np.minimum(
            search_radius[rows], np.nextafter(kth_distance + tolerance, np.inf)
        )

    for rows, cols in iter_initial_blocks(p, tree):
        if len(cols) >= k:
            approx_scores = squared_norms(q[:, cols]) - 2 * p[:, rows].T @ q[:, cols]
            approx_scores[probe_keys[rows, None] == target_keys[cols]] = np.inf
            candidates = cols[np.argpartition(approx_scores, k - 1, axis=1)[:, :k]]
            exact_distances = pair_distances(
                p, q, rows.repeat(k), candidates.ravel()
            ).reshape(-1, k)
            exact_distances[probe_keys[rows, None] == target_keys[candidates]] = np.inf
            tighten_radius(rows, exact_distances.max(axis=1))

    top_k = np.empty(0, int), np.empty(0, int), np.empty(0)
    for i, j in _iter_knn_candidates(p, q, tree, search_radius, k):
        allowed = probe_keys[i] != target_keys[j]
        i, j = i[allowed], j[allowed]
        merged = map(np.concatenate, zip(top_k, (i, j, pair_distances(p, q, i, j))))
        i, j, d, rank = _keep_nearest(*merged, k, tolerance)
        tighten_radius(i[rank == k - 1], d[rank == k - 1])
        top_k = i, j, d

    i, j, d = top_k
    neighbors = pa.StructArray.from_arrays(
        [targets["id"].to_numpy()[j], d], ["neighbor", "distance"]
    )
    offsets = np.searchsorted(i, np.arange(len(search_radius) + 1)).astype(np.int32)
    return table_to_columns(probes) | {
        "reach": search_radius,
        "found": pa.ListArray.from_arrays(offsets, neighbors),
    }
