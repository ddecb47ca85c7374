"""Brute-force NumPy reference implementations that use full distance matrices."""

import csv
import hashlib
import re

import numpy as np
import pandas as pd

from clumpwise import songs

DECIMAL_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def distance_matrix(left, right=None):
    right_t = np.ascontiguousarray((left if right is None else right).T)
    sq_distances = np.zeros((len(left), right_t.shape[1]))
    with np.errstate(over="ignore"):
        for row, point in zip(sq_distances, left):
            row += sum((point[:, None] - right_t) ** 2)
    return np.sqrt(sq_distances, out=sq_distances)


def dbscan(ids, vectors, epsilon, min_pts, forward=False):
    """Return each point's cluster label and role (core, border or noise), in input order."""
    ids = np.asarray(ids)
    adjacency = distance_matrix(vectors) < epsilon
    if forward:
        adjacency &= ids[:, None] <= ids
    return dbscan_from_adjacency(
        ids, adjacency, max(min_pts, 2) if forward else min_pts
    )


def dbscan_from_adjacency(ids, adjacency, min_pts):
    """Run DBSCAN on a possibly asymmetric adjacency matrix; row i marks point i's neighbours."""
    is_core = adjacency.sum(axis=1) >= min_pts
    core_edges = (adjacency | adjacency.T) & is_core
    cluster = np.full(len(ids), -1)
    for start in np.argsort(ids):
        frontier = [start] if is_core[start] and cluster[start] < 0 else []
        while len(frontier):
            cluster[frontier] = ids[start]
            frontier = np.flatnonzero(core_edges[frontier].any(axis=0) & (cluster < 0))
    for point in np.flatnonzero(~is_core):
        core_neighbours = np.flatnonzero(adjacency[:, point] & is_core)
        if len(core_neighbours):
            cluster[point] = cluster[core_neighbours[np.argmin(ids[core_neighbours])]]
    return cluster, np.where(is_core, "core", np.where(cluster >= 0, "border", "noise"))


def summarize_clusters(cluster, role):
    """Return the cluster count, core, border and noise point counts, and largest cluster size."""
    _, sizes = np.unique(cluster[cluster >= 0], return_counts=True)
    role_counts = [int((role == name).sum()) for name in ("core", "border", "noise")]
    return len(sizes), *role_counts, int(sizes.max(initial=0))


def silhouette_samples(vectors, labels):
    unique_labels, cluster_idx = np.unique(labels, return_inverse=True)
    is_member = cluster_idx[:, None] == np.arange(len(unique_labels))
    sums = distance_matrix(vectors) @ is_member
    sizes = is_member.sum(axis=0)
    intra_dist = sums[is_member] / np.maximum(sizes[cluster_idx] - 1, 1)
    inter_dist = np.where(is_member, np.inf, sums / sizes).min(axis=1)
    scale = np.maximum(intra_dist, inter_dist)
    return np.where(
        sizes[cluster_idx] > 1,
        (inter_dist - intra_dist) / np.where(scale > 0, scale, 1),
        0.0,
    )


def compute_quality_scores(vectors, labels):
    """Return the Calinski-Harabasz index, Davies-Bouldin index and mean silhouette score."""
    clusters = [vectors[labels == label] for label in np.unique(labels)]
    n, k = len(vectors), len(clusters)
    if not 2 <= k < n:
        return None, None, None
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    centroid_dists = [
        np.linalg.norm(cluster - centroid, axis=1)
        for cluster, centroid in zip(clusters, centroids)
    ]
    within_ss = sum((dists**2).sum() for dists in centroid_dists)
    between_ss = ((vectors - vectors.mean(axis=0)) ** 2).sum() - within_ss
    scatter = np.array([dists.mean() for dists in centroid_dists])
    separation = distance_matrix(centroids)
    similarity = (scatter[:, None] + scatter) / np.where(
        separation > 0, separation, np.inf
    )
    return (
        between_ss * (n - k) / (within_ss * (k - 1)) if within_ss else 1.0,
        similarity.max(axis=1).mean(),
        silhouette_samples(vectors, labels).mean(),
    )


def tsne(vectors, perplexity=30):
    """Return a 2D embedding from exact t-SNE, using all pairwise affinities and forces."""
    sq_distances = distance_matrix(vectors) ** 2
    n = len(vectors)
    np.fill_diagonal(sq_distances, np.finfo(np.float32).max)
    sq_distances -= sq_distances.min(axis=1, keepdims=True)
    log_precision = np.zeros((n, 1))
    for step in 8 / 2 ** np.arange(20):
        conditional_p = np.exp(-sq_distances * np.exp(log_precision))
        conditional_p /= conditional_p.sum(axis=1, keepdims=True)
        entropy = -(conditional_p * np.log(conditional_p + 1e-300)).sum(
            axis=1, keepdims=True
        )
        log_precision += np.where(entropy > np.log(perplexity), step, -step)
    joint_p = (conditional_p + conditional_p.T) / (2 * n)
    embedding = np.random.default_rng(0).normal(0, 1e-4, (n, 2))
    velocity = 0
    for exaggeration in [12] * 100 + [1] * 400:
        similarity = 1 / (1 + distance_matrix(embedding) ** 2) - np.eye(n)
        weights = (exaggeration * joint_p - similarity / similarity.sum()) * similarity
        force = weights @ embedding - weights.sum(axis=1, keepdims=True) * embedding
        velocity = 0.8 * velocity + n / exaggeration * force
        embedding = embedding + velocity
    return embedding


def compute_sample_mask(ids, fraction):
    hashes = [
        int(hashlib.md5(f"123456:{key}".encode()).hexdigest()[:8], 16) for key in ids
    ]
    return np.array(hashes) < fraction * 2**32


def valid_points(folder, table="points", width=14):
    """Return the ids and vectors of rows whose vector is finite and has ``width`` elements."""
    pdf = pd.read_parquet(f"{folder}/{table}.parquet")
    rows = [
        (key, vector)
        for key, vector in zip(pdf.iloc[:, 0], pdf.iloc[:, 1])
        if vector is not None and len(vector) == width and np.isfinite(vector).all()
    ]
    vectors = np.array([vector for _, vector in rows], dtype=float).reshape(-1, width)
    return np.array([key for key, _ in rows], dtype=np.int64), vectors


def load_song_table(folder, table="songs"):
    return pd.read_parquet(f"{folder}/{table}.parquet").assign(
        id=lambda pdf: pdf.row_id
    )


def parse_song_lines(folder):
    lines = pd.read_parquet(f"{folder}/song_lines.parquet")
    padded = [
        (next(csv.reader([line or ""]), []) + [""] * 23)[:23] for line in lines.raw_line
    ]
    pdf = pd.DataFrame(
        [[f or None for f in fields] for fields in padded], columns=songs.COLUMNS
    )
    for name in songs.MEASURES:
        pdf[name] = [
            float(f) if f and DECIMAL_PATTERN.fullmatch(f) else np.nan
            for f in pdf[name]
        ]
    return pdf.assign(id=lines.line_id)


def extract_song_features(pdf, any_genre=False):
    """Return the valid songs and their 20 unscaled features."""
    has_year = (
        pdf[songs.RELEASE_DATE].astype("string").str.match("[0-9]{4}").fillna(False)
    )
    has_valid_genre = pdf[songs.GENRE].isin(songs.GENRES) | any_genre
    valid_pdf = pdf[
        np.isfinite(pdf[list(songs.MEASURES)]).all(axis=1) & has_year & has_valid_genre
    ]
    columns = [valid_pdf[name] for name in songs.MEASURES]
    columns += [valid_pdf[songs.GENRE] == genre for genre in songs.GENRES]
    columns.append([int(date[:4]) for date in valid_pdf[songs.RELEASE_DATE]])
    return valid_pdf, np.column_stack(columns).astype(float)


class Pca:
    """PCA of standardized features, computed by singular value decomposition."""

    def __init__(self, features):
        self.mean = features.mean(axis=0)
        self.std = np.where(
            np.ptp(features, axis=0) > 0, features.std(axis=0, ddof=1), np.inf
        )
        _, singular_values, axes = np.linalg.svd(
            self.standardize(features), full_matrices=False
        )
        self.shares = singular_values**2 / (singular_values**2).sum()
        self.axes = np.array(
            [axis * np.sign(axis[np.abs(axis) > 1e-9][0]) for axis in axes]
        )

    def standardize(self, features):
        return (features - self.mean) / self.std

    def project(self, features, n_components=14):
        return self.standardize(features) @ self.axes[:n_components].T


def compute_song_pca_points(pdf):
    """Return the valid songs and their projections onto the first 14 principal components."""
    valid_pdf, features = extract_song_features(pdf)
    return valid_pdf, Pca(features).project(features)
