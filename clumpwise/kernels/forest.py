"""Vectorized union-find for the connected components of a bounded batch of edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from clumpwise.kernels.arrow import Columns


def merge(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union each ``src`` vertex with its ``dst`` vertex, updating ``root`` in place.

    Before and after the call, ``root`` maps each vertex to the minimum vertex of its component.
    """
    while True:
        src, dst = root[src], root[dst]
        is_disjoint = src != dst
        if not is_disjoint.any():
            return
        src, dst = src[is_disjoint], dst[is_disjoint]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root[:] = grandparent


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each value's index in them, using one working copy."""
    distinct = np.sort(values, axis=None)
    distinct = np.append(distinct[:1], distinct[1:][distinct[1:] != distinct[:-1]])
    return distinct, np.searchsorted(distinct, values)


def star_edges(edges: pa.Table) -> Iterator[Columns]:
    """Replace the edges with one from each non-root vertex to its component's minimum vertex."""
    groups = edges["grp"].combine_chunks().dictionary_encode()
    ids, endpoints = _factorize(np.stack([edges["src"], edges["dst"]]))
    endpoints += groups.indices.to_numpy().astype(np.int64) * len(ids)
    vertices, endpoints = _factorize(endpoints)
    root = np.arange(len(vertices))
    merge(root, *endpoints)
    is_non_root = root != np.arange(len(vertices))
    yield {
        "grp": groups.dictionary.take(vertices[is_non_root] // len(ids)),
        "src": ids[vertices[is_non_root] % len(ids)],
        "dst": ids[vertices[root[is_non_root]] % len(ids)],
    }
