"""Neighborhood queries: distance joins, point densities and nearest neighbors."""

from pyspark.sql import DataFrame, SparkSession

from clumpwise import songs
from clumpwise.operators import nearest, neighbors, pair_estimates, rings
from clumpwise.plans.song_clustering import find_similar_songs
from clumpwise.plans.song_features import build_song_points
from clumpwise.queries import inputs

N_SIMILAR_SONGS = 5
RADII, MINIMUMS = (sorted(set(values)) for values in zip(*songs.DENSITY_SETTINGS))


def epsilon_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs of points closer than the default epsilon."""
    return neighbors.find_epsilon_pairs(
        inputs.read_valid_points(spark, folder), songs.EPSILON
    )


def epsilon_pairs_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs of high-dimensional embeddings closer than epsilon."""
    epsilon, _ = inputs.EMBEDDING_SETTING
    return neighbors.find_epsilon_pairs(inputs.embeddings(spark, folder), epsilon)


def epsilon_pairs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find epsilon pairs using fewer comparisons, with at least 95% recall and no false positives."""
    return pair_estimates.find_approximate_pairs(
        inputs.read_valid_points(spark, folder), songs.EPSILON
    )


def pair_count_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of song pairs for each epsilon without running the full distance join."""
    return pair_estimates.estimate_pair_counts(
        build_song_points(inputs.read_catalogue(spark, folder)), RADII
    )


def neighbor_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point with the list of its neighbors."""
    return neighbors.find_neighbor_sets(
        inputs.read_valid_points(spark, folder), songs.EPSILON
    )


def core_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact neighborhood size of each 2D point and whether it is a core point."""
    return neighbors.flag_core_points(
        inputs.plane_points(spark, folder), *inputs.LOW_DIM_SETTING
    )


def pivot_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each point to its home ring around the pivot and replicate it to the next ring."""
    rings_df = rings.assign_pivot_rings(
        inputs.read_valid_points(spark, folder), songs.EPSILON
    )
    return rings_df.select("id", "ring", "is_home", "pivot_dist")


def ring_candidate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per ring, the candidate pairs of a ring join and the pairs actually within epsilon."""
    return rings.count_ring_candidates(
        inputs.read_valid_points(spark, folder), songs.EPSILON
    )


def k_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Return, per point and ``min_pts``, the epsilon above which it is core, to help tune epsilon."""
    return nearest.k_distances(inputs.read_valid_points(spark, folder), MINIMUMS)


def similar_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each song's five most similar records from other tracks within the default epsilon."""
    similar_df = find_similar_songs(
        inputs.read_catalogue(spark, folder), N_SIMILAR_SONGS
    )
    return similar_df.withColumnsRenamed({"id": "row_id", "neighbor": "similar_row_id"})
