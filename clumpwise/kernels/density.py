"""Kernels for the two per-tile stages of DBSCAN; see :mod:`clumpwise.operators.dbscan`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clumpwise.kernels.arrow import Columns, table_to_columns, to_coordinate_matrix
from clumpwise.kernels.forest import merge
from clumpwise.kernels.geometry import (
    REDUCE_BATCH_PAIRS,
    LEAF_SIZE,
    INACTIVE_RADIUS,
    MAX_VALUES_PER_STEP,
    find_close_pairs,
    build_kd_tree,
    iter_initial_blocks,
    rebatch_pairs,
    iter_candidate_blocks,
    iter_close_pairs,
    iter_pair_batches,
)
from clumpwise.kernels.hulls import PCA_SAMPLE_SIZE, principal_axes

# Search every 256th probe, then every 16th, then all: a small sample finds most of the links.
PROBE_STRIDES = (256, 16, 1)
# A connected component is searched separately once it contains this fraction of the targets.
LARGE_COMPONENT_FRACTION = 1 / 32


def _project_points(
    points: np.ndarray, cols: np.ndarray, origin: np.ndarray, axes: np.ndarray
) -> np.ndarray:
    """Project the points at ``cols`` onto ``axes`` relative to ``origin``, in batches."""
    projected = np.empty((len(axes), len(cols)))
    step = max(1, MAX_VALUES_PER_STEP // len(points))
    for start in range(0, len(cols), step):
        batch = slice(start, start + step)
        projected[:, batch] = axes @ (points.take(cols[batch], axis=1) - origin)
    return projected


def _union_close_nodes(
    probes: np.ndarray,
    targets: np.ndarray,
    probe_node: np.ndarray,
    target_node: np.ndarray,
    search_radius: np.ndarray,
    stretch: float,
) -> np.ndarray:
    """Union the nodes of close probes and targets; return the minimum node of each one's component.

    A probe is not compared with a large component that it already belongs to, which avoids most
    pairwise comparisons in dense regions.
    """
    root = np.arange(max(probe_node.max(), target_node.max()) + 1)
    radius = search_radius * stretch

    def search_large_component(rows: np.ndarray, cols: np.ndarray) -> None:
        origin = targets[:, cols[:1]]
        active_radius = search_radius[rows]
        sample = cols[:: max(1, len(cols) // PCA_SAMPLE_SIZE)]
        axes = principal_axes(targets.take(sample, axis=1))
        tree = build_kd_tree(_project_points(targets, cols, origin, axes))
        for candidates, leaf in iter_candidate_blocks(
            _project_points(probes, rows, origin, axes), tree, active_radius
        ):
            i, j = find_close_pairs(
                probes, targets, rows[candidates], cols[leaf], radius
            )
            if len(i):
                merge(root, probe_node[i], target_node[j])
                active_radius[root[probe_node[rows]] == root[target_node[cols[0]]]] = (
                    INACTIVE_RADIUS
                )

    def search_small_components(rows: np.ndarray, cols: np.ndarray) -> None:
        pairs = iter_close_pairs(
            probes, targets, build_kd_tree(targets, cols), search_radius, radius, rows
        )
        for i, j in rebatch_pairs(pairs, REDUCE_BATCH_PAIRS):
            merge(root, probe_node[i], target_node[j])

    for stride in PROBE_STRIDES:
        rows, labels = np.arange(0, len(probe_node), stride), root[target_node]
        sizes = np.bincount(labels)
        is_large = sizes >= max(LEAF_SIZE, LARGE_COMPONENT_FRACTION * len(labels))
        for component in sorted(np.flatnonzero(is_large), key=sizes.item, reverse=True):
            unconnected = rows[root[probe_node[rows]] != root[component]]
            if len(unconnected):
                search_large_component(unconnected, np.flatnonzero(labels == component))
            if probes is targets:
                # In a self-join, this component's pairs were just checked from the other side.
                rows = rows[labels[rows] != component]
        if not is_large[labels].all():
            search_small_components(rows, np.flatnonzero(~is_large[labels]))
    return root


def find_patches(sites: pa.Table, forward: bool, stretch: float) -> Iterator[Columns]:
    """Find a tile's local core points and their connected components.

    A site is flagged ``proven`` if its own tile has enough neighbours to make it a core point.
    Connected ``proven`` sites share a ``patch`` id.
    """
    sites = sites.sort_by("id")
    points = to_coordinate_matrix(sites)
    ids, weight, epsilon, min_pts = (
        sites[name].to_numpy() for name in ("id", "weight", "reach", "min_pts")
    )
    search_radius = epsilon.copy()
    radius = epsilon * stretch
    tree = build_kd_tree(points)
    initial_pairs = (
        find_close_pairs(points, points, *block, radius)
        for block in iter_initial_blocks(points, tree)
    )
    for pairs in initial_pairs, iter_close_pairs(
        points, points, tree, search_radius, radius
    ):
        neighbour_count = np.zeros(len(ids), np.int64)
        for i, j in pairs:
            np.add.at(
                neighbour_count, i, weight[j] * (j >= i) if forward else weight[j]
            )
            rows = i[np.flatnonzero(np.diff(i, prepend=-1))]
            search_radius[rows[neighbour_count[rows] >= min_pts[rows]]] = (
                INACTIVE_RADIUS
            )

    is_core = search_radius == INACTIVE_RADIUS
    patch_ids = ids.copy()
    if is_core.any():
        cores = points.compress(is_core, axis=1)
        nodes = np.arange(is_core.sum())
        patch_ids[is_core] = ids[is_core][
            _union_close_nodes(cores, cores, nodes, nodes, epsilon[is_core], stretch)
        ]
    spread = np.full(len(ids), np.sqrt(points.var(axis=1).mean()))
    yield table_to_columns(sites) | {
        "proven": is_core,
        "patch": patch_ids,
        "tile_spread": spread,
    }


def _find_patch_edges(probes: pa.Table, targets: pa.Table, stretch: float) -> Columns:
    patch_ids, nodes = np.unique(
        np.concatenate([probes["patch"], targets["patch"]]), return_inverse=True
    )
    root = _union_close_nodes(
        to_coordinate_matrix(probes),
        to_coordinate_matrix(targets),
        *np.split(nodes, [probes.num_rows]),
        probes["reach"].to_numpy(),
        stretch,
    )
    is_non_root = root != np.arange(len(root))
    null_columns = dict.fromkeys(
        ("weight", "first_id", "min_pts"), pa.nulls(is_non_root.sum())
    )
    return {
        "src": patch_ids[is_non_root],
        "dst": patch_ids[root[is_non_root]],
    } | null_columns


def _aggregate_contacts(
    sites: pa.Table, neighbours: pa.Table, i: np.ndarray, j: np.ndarray, forward: bool
) -> Columns:
    """Aggregate pairs ``(i, j)`` to total neighbour weight and minimum id per site and patch."""
    ids, min_pts = (sites[name].to_numpy()[i] for name in ("id", "min_pts"))
    neighbour_ids, weight, patch_ids = (
        neighbours[name].to_numpy()[j] for name in ("id", "weight", "patch")
    )
    group_keys = {"src": ids, "dst": patch_ids, "min_pts": min_pts}
    contacts = (
        pa.table(
            group_keys
            | {"weight": weight * (neighbour_ids >= ids) if forward else weight}
        )
        .append_column("id", pa.array(neighbour_ids))
        .group_by(list(group_keys), use_threads=False)
        .aggregate([("weight", "sum"), ("id", "min")])
    )
    return table_to_columns(
        contacts.rename_columns({"weight_sum": "weight", "id_min": "first_id"})
    )


def _iter_site_contacts(
    sites: pa.Table, candidates: pa.Table, forward: bool, bidirectional: bool = False
) -> Iterator[Columns]:
    if not (sites.num_rows and candidates.num_rows):
        return
    radius = sites["reach"].to_numpy()
    for i, j in iter_pair_batches(
        to_coordinate_matrix(sites), to_coordinate_matrix(candidates), radius, radius
    ):
        yield _aggregate_contacts(sites, candidates, i, j, forward)
        if bidirectional:
            yield _aggregate_contacts(candidates, sites, j, i, forward)


def _split_by_proven(sites: pa.Table) -> tuple[pa.Table, pa.Table]:
    return sites.filter(sites["proven"]), sites.filter(pc.invert(sites["proven"]))


def find_contacts(
    probes: pa.Table, targets: pa.Table, forward: bool, stretch: float
) -> Iterator[Columns]:
    """Yield edges between patches, and per-patch neighbour aggregates for each unproven site.

    A ``mutual`` probe also emits the reverse direction for unproven targets, so those targets do
    not need to be replicated to the probe's tile.
    """
    (cores, unproven), (local_cores, local_unproven) = _split_by_proven(
        probes
    ), _split_by_proven(targets)
    if cores.num_rows and local_cores.num_rows:
        yield _find_patch_edges(cores, local_cores, stretch)
    same_tile_probes = unproven.filter(pc.equal(unproven["home"], unproven["tile"]))
    yield from _iter_site_contacts(unproven, local_cores, forward)
    yield from _iter_site_contacts(same_tile_probes, local_unproven, forward)
    yield from _iter_site_contacts(
        unproven.filter(unproven["mutual"]), local_unproven, forward, True
    )
    yield from _iter_site_contacts(
        local_unproven, cores.filter(cores["mutual"]), forward
    )
