"""k-d tree radius search between the probes (query points) and the targets of one task."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clumpwise.kernels.arrow import Columns, to_coordinate_matrix, batch_by_size

LEAF_SIZE = 512
BLOCK_ROWS = 1024
BATCH_PAIRS = 500_000
# Pairs per batch when batches are reduced incrementally, where larger ones bring no benefit.
REDUCE_BATCH_PAIRS = 50_000
# Maximum targets and probes converted to float32 at once, then reused across many leaves.
BRANCH_SIZE = 16_384
BRANCH_ROWS = 8192
# Prune leaves in float32 only if the search radius is in this range and the subtree's bounding
# box diagonal is at most FLOAT32_MAX_SPAN times that radius.
FLOAT32_RADIUS_RANGE = 1e-12, 1e12
FLOAT32_MAX_SPAN = 128
# Probes per matrix product: few enough for the result to fit in the CPU cache.
MATMUL_ROWS = 128
# Maximum coordinate differences in memory at a time, regardless of dimensionality.
MAX_VALUES_PER_STEP = 2**18
# Sentinel search radius for a probe that needs no more neighbours.
INACTIVE_RADIUS = -1.0
# Rounding tolerance for using a bounding box distance in place of point distances.
BOX_MARGIN = 1 + 1e-6
FLOAT32_ERROR = 2 * float(np.finfo(np.float32).eps)
FLOAT32_RANGE = 1e30

IndexPair = tuple[np.ndarray, np.ndarray]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each column."""
    return np.einsum("ij,ij->j", vectors, vectors)


def pair_distances(
    probes: np.ndarray, targets: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Return the distance of each pair, summing in coordinate order to match the SQL expression."""
    squared_distances = np.empty(len(i))
    step = max(1, MAX_VALUES_PER_STEP // len(probes))
    for start in range(0, len(i), step):
        batch = slice(start, start + step)
        squared_distances[batch] = sum(
            np.square(probes.take(i[batch], axis=1) - targets.take(j[batch], axis=1))
        )
    return np.sqrt(squared_distances)


def is_near_box(
    points: np.ndarray, lo: np.ndarray, hi: np.ndarray, search_radius: np.ndarray
) -> np.ndarray:
    """Check whether the box from ``lo`` to ``hi`` is within each point's search radius."""
    return (
        np.sqrt(squared_norms(points - points.clip(lo, hi)))
        <= search_radius * BOX_MARGIN
    )


class KDNode(NamedTuple):
    """A k-d tree node with its target indices (``cols``) and bounding box (``lo``, ``hi``).

    An internal node also has two children (``halves``), split at the value ``cut`` on ``axis``.
    """

    cols: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    halves: tuple = ()
    axis: int = 0
    cut: float = 0.0


def build_kd_tree(targets: np.ndarray, cols: np.ndarray | None = None) -> KDNode:
    """Build a k-d tree by median splits. A node's ``cols`` are those of its leaves, in order."""
    cols = np.arange(targets.shape[1]) if cols is None else cols
    sample = targets.take(cols[:: len(cols) // LEAF_SIZE or 1], axis=1)
    if len(cols) <= LEAF_SIZE:
        return KDNode(
            cols, sample.min(axis=1, keepdims=True), sample.max(axis=1, keepdims=True)
        )
    axis = int(np.argmax(sample.var(axis=1)))
    middle = len(cols) // 2
    cols[:] = cols[np.argpartition(targets[axis, cols], middle)]
    split_value = targets[axis, cols[middle]]
    left = build_kd_tree(targets, cols[:middle])
    right = build_kd_tree(targets, cols[middle:])
    lo = np.minimum(left.lo, right.lo)
    hi = np.maximum(left.hi, right.hi)
    return KDNode(cols, lo, hi, (left, right), axis, split_value)


def _collect_leaves(node: KDNode) -> list[KDNode]:
    return [leaf for child in node.halves for leaf in _collect_leaves(child)] or [node]


def _chunk_rows(rows: np.ndarray, chunk_size: int = BLOCK_ROWS) -> Iterator[np.ndarray]:
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


def assign_probes_to_subtrees(
    probes: np.ndarray, tree: KDNode, max_size: int = BRANCH_SIZE
) -> Iterator[tuple[np.ndarray, KDNode]]:
    """Split the tree into subtrees of up to ``max_size`` targets and yield each with its probes."""
    stack = [(np.arange(probes.shape[1]), tree)]
    while stack:
        rows, node = stack.pop()
        if node.halves and len(node.cols) > max_size:
            is_right = probes[node.axis, rows] >= node.cut
            stack += zip((rows[~is_right], rows[is_right]), node.halves)
        else:
            yield rows, node


def iter_initial_blocks(probes: np.ndarray, tree: KDNode) -> Iterator[IndexPair]:
    """Pair each probe with the targets of its own leaf, as a cheap first pass."""
    for rows, leaf in assign_probes_to_subtrees(probes, tree, LEAF_SIZE):
        yield from ((chunk, leaf.cols) for chunk in _chunk_rows(rows))


def _filter_probes_in_range(
    probes: np.ndarray, rows: np.ndarray, node: KDNode, search_radius: np.ndarray
) -> np.ndarray:
    rows = rows[search_radius[rows] != INACTIVE_RADIUS]
    in_range = (
        chunk[
            is_near_box(
                probes.take(chunk, axis=1), node.lo, node.hi, search_radius[chunk]
            )
        ]
        for chunk in _chunk_rows(rows, 2 * BLOCK_ROWS)
    )
    return np.concatenate([rows[:0], *in_range])


def iter_candidate_blocks(
    probes: np.ndarray,
    tree: KDNode,
    search_radius: np.ndarray,
    on_enclosed: Callable[[np.ndarray, np.ndarray], None] | None = None,
) -> Iterator[IndexPair]:
    """Yield small blocks that cover every pair within its probe's search radius exactly once.

    The caller may reduce ``search_radius`` between blocks. If all targets of a block are guaranteed
    to be in range, the block is passed to ``on_enclosed`` instead, regardless of its size.
    """
    stack = [(np.arange(probes.shape[1]), tree)]
    while stack:
        rows, node = stack.pop()
        rows = _filter_probes_in_range(probes, rows, node, search_radius)
        if on_enclosed and np.linalg.norm(node.hi - node.lo) < 2 * search_radius[
            rows
        ].max(initial=0):
            candidates = probes.take(rows, axis=1)
            max_distance = np.sqrt(
                squared_norms(np.maximum(candidates - node.lo, node.hi - candidates))
            )
            encloses_box = max_distance * BOX_MARGIN < search_radius[rows]
            on_enclosed(rows[encloses_box], node.cols)
            rows = rows[~encloses_box]
        if node.halves and len(rows):
            stack += [(rows, child) for child in node.halves]
        else:
            yield from ((chunk, node.cols) for chunk in _chunk_rows(rows))


class _Float32Block:
    """Probes and targets shifted to a common centre and cast to float32, compared in sub-blocks."""

    def __init__(
        self,
        probes: np.ndarray,
        targets: np.ndarray,
        rows: np.ndarray,
        cols: np.ndarray,
    ) -> None:
        self.probes = probes
        self.targets = targets
        self.rows = rows
        self.cols = cols
        self.centre = targets[:, cols[:1]]
        p = probes.take(rows, axis=1) - self.centre
        q = targets.take(cols, axis=1) - self.centre
        self.pp = squared_norms(p)
        self.qq = squared_norms(q)
        # Overflow is safe: such values exceed FLOAT32_RANGE and are recomputed in float64.
        with np.errstate(over="ignore"):
            self.places = p.astype(np.float32)
            self.right = np.vstack(
                [-2 * q, self.qq, np.ones_like(self.qq)], dtype=np.float32
            )
        self.left = np.ones((len(rows), len(p) + 2), np.float32)
        self.left[:, :-2] = self.places.T

    def reaching(self, leaf: KDNode, search_radius: np.ndarray) -> np.ndarray:
        """Return the block positions of probes that may be in range of the leaf's bounding box."""
        lo, hi = (
            (corner - self.centre).astype(np.float32) for corner in (leaf.lo, leaf.hi)
        )
        offsets = self.places.clip(lo, hi)
        offsets -= self.places
        margin = 1 + (FLOAT32_MAX_SPAN + len(offsets)) * FLOAT32_ERROR
        return np.flatnonzero(
            np.sqrt(squared_norms(offsets)) <= search_radius[self.rows] * margin
        )

    def pairs(
        self, positions: np.ndarray, target_slice: slice, radius: np.ndarray
    ) -> IndexPair:
        """Return the close pairs of the probes at ``positions`` and targets in ``target_slice``."""
        rows = self.rows[positions]
        cols = self.cols[target_slice]
        pp = self.pp[positions]
        radius_sq = np.square(radius[rows])
        scale = pp + self.qq[target_slice].max() + radius_sq
        error_bound = (len(self.probes) + 4) * FLOAT32_ERROR * scale + 1 / FLOAT32_RANGE
        if error_bound.max(initial=0) < FLOAT32_RANGE:
            left = self.left.take(positions, axis=0)
            left[:, -1] = pp - radius_sq - error_bound
            row_idx, col_idx, excess = _find_non_positive(
                left, self.right[:, target_slice]
            )
        else:
            row_idx, col_idx = np.divmod(np.arange(len(rows) * len(cols)), len(cols))
            excess = np.zeros(len(row_idx))
        i, j = rows[row_idx], cols[col_idx]
        borderline = np.flatnonzero(excess >= -2 * error_bound[row_idx])
        if not len(borderline):
            return i, j
        exact_distances = pair_distances(
            self.probes, self.targets, i[borderline], j[borderline]
        )
        false_positives = borderline[exact_distances >= radius[i[borderline]]]
        return np.delete(i, false_positives), np.delete(j, false_positives)


def _find_non_positive(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the rows, columns and values of the non-positive elements of ``left @ right``.

    These are usually rare, so the boolean mask is scanned eight elements at a time as 64-bit words.
    """
    words_per_row = -(-right.shape[1] // 8)
    padded = np.full((len(right), 8 * words_per_row), np.nan, np.float32)
    padded[:, : right.shape[1]] = right
    word_indices = [np.empty(0, int)]
    values = [np.empty((0, 8), np.float32)]
    for start in range(0, len(left), MATMUL_ROWS):
        product = (left[start : start + MATMUL_ROWS] @ padded).reshape(-1, 8)
        (nonzero_words,) = ((product <= 0).view(np.uint64).ravel() != 0).nonzero()
        if len(nonzero_words):
            word_indices.append(nonzero_words + start * words_per_row)
            values.append(product.take(nonzero_words, axis=0))
    word_indices = np.concatenate(word_indices)
    values = np.concatenate(values).ravel()
    rows, (hits,) = word_indices // words_per_row, (values <= 0).nonzero()
    first_columns = 8 * (word_indices - rows * words_per_row)
    hit_words = hits >> 3
    return rows[hit_words], first_columns[hit_words] + (hits & 7), values[hits]


def find_close_pairs(
    probes: np.ndarray,
    targets: np.ndarray,
    rows: np.ndarray,
    cols: np.ndarray,
    radius: np.ndarray,
) -> IndexPair:
    """Return the pairs in a block whose distance is strictly less than their probe's radius.

    A float32 matrix product classifies nearly all pairs. Those within its error bound of the
    radius are recomputed in float64, so the result is exact.
    """
    return _Float32Block(probes, targets, rows, cols).pairs(
        np.arange(len(rows)), slice(None), radius
    )


def _iter_leaf_pairs(
    block: _Float32Block, node: KDNode, search_radius: np.ndarray, radius: np.ndarray
) -> Iterator[IndexPair]:
    target_slice = slice(0, 0)
    for leaf in _collect_leaves(node):
        target_slice = slice(target_slice.stop, target_slice.stop + len(leaf.cols))
        for positions in _chunk_rows(block.reaching(leaf, search_radius)):
            yield block.pairs(positions, target_slice, radius)


def iter_close_pairs(
    probes: np.ndarray,
    targets: np.ndarray,
    tree: KDNode,
    search_radius: np.ndarray,
    radius: np.ndarray,
    rows: np.ndarray | None = None,
) -> Iterator[IndexPair]:
    """Yield the pairs closer than ``radius`` from the blocks within ``search_radius``.

    Equivalent to applying :func:`find_close_pairs` to :func:`iter_candidate_blocks`. The caller may
    reduce either radius during iteration. If ``rows`` is given, only those probes are searched.

    In high dimensions a probe is in range of dozens of leaves, and gathering its coordinates for
    each would cost more than the distances. They are gathered once per subtree instead, where
    precision allows.
    """
    stack = [(np.arange(probes.shape[1]) if rows is None else rows, tree)]
    while stack:
        rows, node = stack.pop()
        rows = _filter_probes_in_range(probes, rows, node, search_radius)
        if not (node.halves and len(rows)):
            for chunk in _chunk_rows(rows):
                yield find_close_pairs(probes, targets, chunk, node.cols, radius)
            continue
        if len(node.cols) <= BRANCH_SIZE:
            min_radius = max(
                FLOAT32_RADIUS_RANGE[0],
                np.linalg.norm(node.hi - node.lo) / FLOAT32_MAX_SPAN,
            )
            use_float32 = (search_radius[rows] >= min_radius) & (
                search_radius[rows] <= FLOAT32_RADIUS_RANGE[1]
            )
            for chunk in _chunk_rows(rows[use_float32], BRANCH_ROWS):
                block = _Float32Block(probes, targets, chunk, node.cols)
                yield from _iter_leaf_pairs(block, node, search_radius, radius)
            rows = rows[~use_float32]
        stack += [(rows, child) for child in node.halves]


def rebatch_pairs(
    pairs: Iterator[IndexPair], batch_size: int = BATCH_PAIRS
) -> Iterator[IndexPair]:
    """Coalesce or split arrays of pairs into batches smaller than twice ``batch_size``."""
    chunks = (
        chunk
        for i, j in pairs
        for chunk in zip(_chunk_rows(i, batch_size), _chunk_rows(j, batch_size))
    )
    for batch in batch_by_size(chunks, batch_size, lambda chunk: len(chunk[0])):
        yield tuple(np.concatenate(side) for side in zip(*batch))


def iter_pair_batches(
    probes: np.ndarray,
    targets: np.ndarray,
    search_radius: np.ndarray,
    radius: np.ndarray,
) -> Iterator[IndexPair]:
    """Build a k-d tree on the targets and yield :func:`iter_close_pairs` in bounded batches."""
    return rebatch_pairs(
        iter_close_pairs(probes, targets, build_kd_tree(targets), search_radius, radius)
    )


def choose_cuts(sample: pa.Table) -> Iterator[Columns]:
    """Choose the splits that recursively bisect a region ``n_halvings`` times, from a sample.

    Node 1 is the whole region and node ``k`` has children ``2k`` and ``2k + 1``. Each split is on
    the axis of greatest spread, at the widest gap near the median, where it separates the fewest
    neighbours. Ids break ties, so even a set of duplicate vectors can be split.
    """
    points = to_coordinate_matrix(sample)
    ids = sample["id"].to_numpy()
    n_nodes = 2 ** sample["n_halvings"][0].as_py()
    split_axes = [0] * n_nodes
    split_values = [np.inf] * n_nodes
    split_ids = [0] * n_nodes
    stack = [(1, np.arange(len(ids)))]
    while stack:
        node, members = stack.pop()
        size = len(members)
        if node >= n_nodes or size < 2:
            continue
        sorted_coords = np.sort(points[:, members], axis=1)
        axis = int(
            np.argmax(sorted_coords[:, -1 - size // 5] - sorted_coords[:, size // 5])
        )
        members = members[np.lexsort((ids[members], points[axis, members]))]
        first = (size - 1) * 45 // 100
        last = (size - 1) * 55 // 100
        pivot = members[
            first + np.argmax(np.diff(sorted_coords[axis, first : last + 2]))
        ]
        split_axes[node], split_values[node], split_ids[node] = (
            axis,
            points[axis, pivot],
            ids[pivot],
        )
        left, right = np.split(members, np.flatnonzero(members == pivot) + 1)
        stack += [(2 * node, left), (2 * node + 1, right)]
    yield {"cut_axis": [split_axes], "cut_value": [split_values], "cut_id": [split_ids]}
