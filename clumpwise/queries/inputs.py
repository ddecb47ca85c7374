"""Readers that load and prepare the input tables for the queries."""

from pyspark.sql import DataFrame, SparkSession

from clumpwise import songs
from clumpwise.operators.points import as_points, valid_points
from clumpwise.plans.song_features import normalize_catalogue
from clumpwise.sources.tables import read_table, repartition_if_small

POINT_WIDTH = songs.N_COMPONENTS
PLANE_WIDTH = 2
EMBEDDING_WIDTH = 64

# (epsilon, min_pts) for tables where the standard DBSCAN parameters are unsuitable.
LOW_DIM_SETTING = (1.2, 5)
EMBEDDING_SETTING = (1.15, 4)


def song_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw CSV lines, repartitioning small inputs to parallelise the expensive parsing."""
    return repartition_if_small(read_table(spark, folder, "song_lines"))


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed songs table, adding ``id`` and the release year."""
    return normalize_catalogue(read_table(spark, folder, "songs"))


def read_valid_points(spark: SparkSession, folder: str) -> DataFrame:
    """Read the prepared song vectors, dropping invalid ones."""
    return valid_points(read_table(spark, folder, "points"), POINT_WIDTH)


def read_labelled_points(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid song vectors, inner-joined with their held-out category labels."""
    return read_valid_points(spark, folder).join(
        read_table(spark, folder, "point_labels"), "id"
    )


def plane_points(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid 2D points."""
    return valid_points(read_table(spark, folder, "plane_points"), PLANE_WIDTH)


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid embeddings as points with ``id`` and ``features`` columns."""
    embeddings_df = read_table(spark, folder, "embeddings")
    return valid_points(
        as_points(embeddings_df, "vec_id", "embedding"), EMBEDDING_WIDTH
    )
