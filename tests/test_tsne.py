"""Test that the t-SNE embedding includes every point and preserves nearest neighbors."""

import numpy as np
from clumpwise.queries.evaluation import tsne_map_2d
from tests.support import brute_force


def find_nearest_neighbors(vectors, k=15):
    return np.argsort(brute_force.distance_matrix(vectors), axis=1)[:, 1 : k + 1]


def compute_neighbor_recall(true_neighbors, embedding):
    return np.mean(
        [
            np.isin(a, b).mean()
            for a, b in zip(true_neighbors, find_nearest_neighbors(embedding))
        ]
    )


def test_embedding_preserves_neighbors_better_than_leading_dimensions(spark, tables):
    ids, vectors = brute_force.valid_points(tables)
    tsne_pdf = tsne_map_2d(spark, tables).toPandas().set_index("id")
    assert sorted(tsne_pdf.index) == sorted(ids)
    embedding = tsne_pdf.loc[ids, ["tsne1", "tsne2"]].to_numpy()
    labels = tsne_pdf.cluster_id[ids].to_numpy()
    assert (labels == brute_force.dbscan(ids, vectors, 2, 20)[0]).all()

    _, unique_indices = np.unique(vectors, axis=0, return_index=True)
    vectors = vectors[unique_indices]
    embedding = embedding[unique_indices]
    labels = labels[unique_indices]
    true_neighbors = find_nearest_neighbors(vectors)
    assert compute_neighbor_recall(true_neighbors, embedding) > max(
        0.6, compute_neighbor_recall(true_neighbors, vectors[:, :2])
    )
    same_cluster = labels[find_nearest_neighbors(embedding, 1)[:, 0]] == labels
    assert same_cluster[labels >= 0].mean() > 0.95
