"""Brute-force reference implementations of the corpus operators in plain Python."""

import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np

LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def tokenize(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWERCASE_TABLE))


def shingles(tokens, width):
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def components(ids, adjacency):
    """Return the smallest ID in each row's connected component. ``adjacency`` must be symmetric."""
    labels = np.arange(len(ids))
    while True:
        min_neighbor_labels = np.where(adjacency, labels, labels[:, None]).min(
            axis=1, initial=len(ids)
        )
        if (np.minimum(min_neighbor_labels, labels) == labels).all():
            break
        labels = np.minimum(min_neighbor_labels, labels)
    min_id_by_label = {}
    for label, row_id in zip(labels, ids):
        if row_id is not None:
            min_id_by_label[label] = min(row_id, min_id_by_label.get(label, row_id))
    return [min_id_by_label.get(label) for label in labels]


def jaccard_rows(rows, width, threshold_pct):
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each row."""
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(tokenize(text), width) for _, text in rows]
    adjacency = np.array(
        [
            [0 < threshold_pct * len(a | b) <= 100 * len(a & b) for b in shingle_sets]
            for a in shingle_sets
        ]
    )
    np.fill_diagonal(adjacency, False)
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            components(ids, adjacency),
            adjacency.sum(axis=1),
        )
    )


def find_repeated_bytes(rows, width):
    """Yield each row's bytes and a mask of those in windows that also occur under a smaller ID."""
    encoded_texts = [(text or "").encode() for _, text in rows]
    min_id_by_window = {}
    for (doc_id, _), data in zip(rows, encoded_texts):
        for start in range(len(data) - width + 1 if doc_id is not None else 0):
            window = data[start : start + width]
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    for (doc_id, _), data in zip(rows, encoded_texts):
        repeated_mask = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1 if doc_id is not None else 0):
            if min_id_by_window[data[start : start + width]] < doc_id:
                repeated_mask[start : start + width] = True
        yield np.frombuffer(data, np.uint8), repeated_mask


def find_true_runs(mask):
    """Return the ``(start, stop)`` of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return list(map(tuple, boundaries.reshape(-1, 2).tolist()))


def compute_contamination_rows(rows, items, width):
    """Yield ``(doc_id, n_words, n_hit, spans, items, contaminated)`` for each row."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    item_shingles = [
        (item_id, shingles(tokenize(text, pattern), width)) for item_id, text in items
    ]
    for doc_id, text in rows:
        tokens = tokenize(text, pattern)
        matched_ids = set()
        hit_mask = np.zeros(len(tokens), bool)
        for item_id, shingle_set in item_shingles:
            size = len(next(iter(shingle_set), ()))
            for start in range(len(tokens)):
                if tuple(tokens[start : start + size]) in shingle_set:
                    hit_mask[start : start + size] = True
                    matched_ids.add(item_id)
        sorted_ids = sorted(map(str, matched_ids - {None}))
        n_hit = int(hit_mask.sum())
        yield doc_id, len(tokens), n_hit, find_true_runs(
            hit_mask
        ), sorted_ids, n_hit > 0 and 20 * n_hit >= len(tokens)
