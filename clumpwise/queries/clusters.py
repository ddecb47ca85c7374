"""DBSCAN clustering queries for songs, prepared points and other tables."""

from pyspark.sql import DataFrame, SparkSession

from clumpwise import songs
from clumpwise.operators import components
from clumpwise.operators.core_index import CoreIndex
from clumpwise.operators.dbscan import Density, dbscan
from clumpwise.operators.sampling import in_portable_sample
from clumpwise.plans import cluster_history, point_clustering, song_clustering
from clumpwise.plans.cluster_store import ClusterStore
from clumpwise.plans.resumable import ResumableClustering
from clumpwise.plans.song_clustering import FORWARD_RULE, STANDARD_RULE
from clumpwise.plans.song_features import build_song_points
from clumpwise.queries import inputs
from clumpwise.session import get_parallelism
from clumpwise.sources.scratch import checkpoint, new_scratch_path
from clumpwise.sources.tables import read_table

LEADING_DIMENSIONS = 3
LOW_DIM_RULE = Density(*inputs.LOW_DIM_SETTING)
EMBEDDING_RULE = Density(*inputs.EMBEDDING_SETTING)
WITHIN_GENRE_RULE = Density(1.7, 10)
LONG_RUN_RULE = Density(1.6, 10)
PART_RULE = Density(0.25, 5)
SLACK_RULE = Density(songs.EPSILON, songs.MIN_PTS, slack=0.1)


def song_clustering_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job: parse the raw song CSV, cluster a 50% sample and write the result."""
    lines = inputs.song_lines(spark, folder)
    return song_clustering.run_song_clustering(
        lines, new_scratch_path(spark, "song_clusters")
    )


def timed_clustering_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run and log one scaling benchmark using all songs and all CPU cores."""
    lines = read_table(spark, folder, "song_lines")
    log_path = new_scratch_path(spark, "run_log")
    return song_clustering.run_timed_clustering(
        lines, get_parallelism(spark), 1.0, log_path
    )


def dbscan_points(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster valid points with the standard parameters and write each one's cluster and role."""
    points = read_table(spark, folder, "points")
    output_path = new_scratch_path(spark, "clusters")
    return point_clustering.run_clustering(
        points, STANDARD_RULE, inputs.POINT_WIDTH, output_path
    )


def dbscan_leading_dims(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster points on their first three dimensions, ignoring the rest of each vector."""
    points = read_table(spark, folder, "points")
    output_path = new_scratch_path(spark, "clusters")
    return point_clustering.run_clustering(
        points, LOW_DIM_RULE, LEADING_DIMENSIONS, output_path, truncate=True
    )


def dbscan_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster points using only neighbours with higher ids, for comparison with the timed runs."""
    return dbscan(inputs.read_valid_points(spark, folder), FORWARD_RULE).drop(
        "features"
    )


def dbscan_plane(spark: SparkSession, folder: str) -> DataFrame:
    """Find arbitrarily shaped clusters in the 2D points."""
    return dbscan(inputs.plane_points(spark, folder), LOW_DIM_RULE).drop("features")


def dbscan_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the embeddings without dimensionality reduction."""
    clustered = dbscan(inputs.embeddings(spark, folder), EMBEDDING_RULE)
    return clustered.selectExpr("id AS vec_id", "cluster_id", "role")


def dbscan_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each genre separately to find subgroups that the genre does not explain."""
    points = (
        inputs.read_labelled_points(spark, folder)
        .drop(songs.SUBGENRE)
        .dropna(subset=songs.GENRE)
    )
    return dbscan(checkpoint(points), WITHIN_GENRE_RULE, by=[songs.GENRE]).drop(
        "features"
    )


def dbscan_mixed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster parts by size, price and type, labelling outliers as noise."""
    parts = read_table(spark, folder, "part")
    return point_clustering.cluster_table(
        parts, "p_partkey", ["p_size", "p_retailprice"], ["p_type"], PART_RULE
    )


def dbscan_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Run approximate DBSCAN on all songs; pairs up to 10% beyond epsilon may be neighbours."""
    points = checkpoint(
        build_song_points(inputs.read_catalogue(spark, folder)).select("id", "features")
    )
    return dbscan(points, SLACK_RULE).selectExpr("id AS row_id", "cluster_id", "role")


def dbscan_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a clustering run after finding the core points, then resume it to completion."""
    points = read_table(spark, folder, "points")
    work_dir = new_scratch_path(spark, "long_run")
    ResumableClustering(
        points, LONG_RUN_RULE, inputs.POINT_WIDTH, work_dir
    ).find_cores()
    return ResumableClustering(
        points, LONG_RUN_RULE, inputs.POINT_WIDTH, work_dir
    ).finish()


def _build_cluster_store(spark: SparkSession, folder: str) -> ClusterStore:
    store = ClusterStore(
        spark,
        new_scratch_path(spark, "store"),
        songs.EPSILON,
        songs.MIN_PTS,
        inputs.POINT_WIDTH,
    )
    store.create(read_table(spark, folder, "points"))
    return store


def dbscan_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into the store and return each valid point's new and previous cluster."""
    updated = _build_cluster_store(spark, folder).apply(
        read_table(spark, folder, "point_feed")
    )
    return updated.dropna(subset="role").select(
        "id", "cluster_id", "role", "previous_cluster_id"
    )


def cluster_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Track which clusters appear, continue, merge, split or end across weekly feed batches."""
    feed = read_table(spark, folder, "point_feed")
    output_path = new_scratch_path(spark, "history")
    return cluster_history.run_history(
        _build_cluster_store(spark, folder), feed, output_path
    )


def extend_sample_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster a 50% sample, then assign the remaining points using the sample's core points."""
    in_sample = in_portable_sample(songs.SAMPLE_FRACTION, songs.SEED)
    points = inputs.read_valid_points(spark, folder).withColumn("in_sample", in_sample)
    clustered = checkpoint(dbscan(points.filter("in_sample"), STANDARD_RULE))
    assigned = CoreIndex.build(clustered).assign(
        points.filter("NOT in_sample"), songs.EPSILON
    )
    return (
        clustered.drop("role")
        .unionByName(assigned)
        .select("id", "in_sample", "cluster_id")
    )


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Merge local cluster labels into global labels using connected components."""
    vertices, edges = (
        read_table(spark, folder, f"label_{suffix}") for suffix in ("vertices", "edges")
    )
    return components.connected_components(vertices, edges)
