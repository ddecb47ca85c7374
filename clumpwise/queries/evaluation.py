"""Cluster evaluation: reports, quality metrics, agreement with held-out labels and experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from clumpwise import songs
from clumpwise.operators import agreement, cluster_reports, experiments, quality
from clumpwise.operators.dbscan import NOISE, dbscan
from clumpwise.operators.grouping import Grouping
from clumpwise.operators.pca import FeatureSpace
from clumpwise.operators.profiling import one_row_each
from clumpwise.operators.silhouette import approximate_silhouettes, silhouettes
from clumpwise.operators.tsne import tsne_map
from clumpwise.plans import point_clustering, song_clustering, song_features
from clumpwise.plans.song_clustering import STANDARD_RULE
from clumpwise.queries import inputs
from clumpwise.sources.scratch import checkpoint, new_scratch_path
from clumpwise.sources.tables import read_table

MODE = "music_mode"
# Features excluded by each ablation variant.
ABLATIONS = {
    "all": (),
    "no_genre": song_features.GENRE_FEATURES,
    "no_genre_mode": (*song_features.GENRE_FEATURES, MODE),
}


def _cluster_points(spark: SparkSession, folder: str) -> DataFrame:
    return dbscan(inputs.read_valid_points(spark, folder), STANDARD_RULE)


def _cluster_points_with_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _cluster_points(spark, folder).join(
        read_table(spark, folder, "point_labels"), "id"
    )


def _group_by_label_column(spark: SparkSession, folder: str) -> Grouping:
    points = inputs.read_labelled_points(spark, folder)
    unpivoted = points.unpivot(
        ["id", "features"], list(songs.CATEGORIES), "label_column", "label"
    )
    return Grouping(unpivoted, "label", by=["label_column"])


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cluster's size, core point count, centroid and scatter."""
    return cluster_reports.cluster_shapes(checkpoint(_cluster_points(spark, folder)))


def core_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point's pre-merge labels: the count and minimum id of its core neighbours."""
    points = inputs.read_valid_points(spark, folder)
    return cluster_reports.core_labels(points, songs.EPSILON, songs.MIN_PTS)


def noise_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the noise points with their distance to the nearest core point."""
    return cluster_reports.noise_outliers(
        inputs.read_valid_points(spark, folder), STANDARD_RULE
    )


def ambiguous_borders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the border points that are reachable from more than one cluster."""
    return cluster_reports.ambiguous_borders(
        inputs.read_valid_points(spark, folder), STANDARD_RULE
    )


def calinski_harabasz(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Calinski-Harabasz index (variance ratio) for genres and for subgenres."""
    scores = quality.calinski_harabasz(_group_by_label_column(spark, folder))
    total_columns = ["n_points", "n_groups", "between_ss", "within_ss"]
    return one_row_each(scores, "label_column", songs.CATEGORIES, total_columns)


def davies_bouldin(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Davies-Bouldin ratio of each genre and subgenre to its most similar group."""
    return quality.davies_bouldin(_group_by_label_column(spark, folder))


def silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each point's exact silhouette coefficient, grouping by genre."""
    return silhouettes(
        Grouping(inputs.read_labelled_points(spark, folder), songs.GENRE)
    )


def silhouette_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each genre's mean silhouette coefficient in linear time."""
    return approximate_silhouettes(
        Grouping(inputs.read_labelled_points(spark, folder), songs.GENRE)
    )


def cluster_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the three cluster quality scores, with noise as its own group and without noise."""
    variants = ["with_noise", "without_noise"]
    variant_points = (
        _cluster_points(spark, folder)
        .withColumn("variant", explode(lit(variants)))
        .filter((col("variant") == "with_noise") | (col("cluster_id") != NOISE))
    )
    scores = quality.quality_scores(
        Grouping(variant_points, "cluster_id", by=["variant"])
    )
    return one_row_each(scores, "variant", variants, ["n_points", "n_groups"])


def cluster_contingency(spark: SparkSession, folder: str) -> DataFrame:
    """Build the contingency table of clusters against the held-out genres and subgenres."""
    return agreement.build_contingency_table(
        _cluster_points_with_labels(spark, folder), songs.CATEGORIES
    )


def cluster_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cluster purity and adjusted Rand index against genres and against subgenres."""
    return agreement.compute_label_agreement(
        _cluster_points_with_labels(spark, folder), songs.CATEGORIES
    )


def tsne_map_2d(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid point's 2D t-SNE coordinates, with cluster and categories for plotting."""
    embedded = tsne_map(checkpoint(_cluster_points(spark, folder)), songs.SEED)
    labelled = embedded.join(read_table(spark, folder, "point_labels"), "id", "left")
    return labelled.select(
        "id", "tsne1", "tsne2", "cluster_id", "role", *songs.CATEGORIES
    )


def song_cluster_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cluster counts and quality scores for a 50% sample of the songs."""
    catalogue = inputs.read_catalogue(spark, folder)
    return song_clustering.run_song_scoring(
        catalogue, new_scratch_path(spark, "song_scores")
    )


def song_cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each song cluster in the original feature units to show what characterises it."""
    points = song_features.build_song_points(
        inputs.read_catalogue(spark, folder)
    ).select("id", "features", songs.GENRE, songs.YEAR, *songs.MEASURES)
    return song_clustering.profile_clusters(dbscan(checkpoint(points), STANDARD_RULE))


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare song clusters using all features, without genre, and without genre and mode."""
    usable_songs = song_features.filter_usable_songs(
        inputs.read_catalogue(spark, folder)
    )
    totals = experiments.feature_ablation(
        song_features.with_raw_features(usable_songs),
        len(song_features.FEATURES),
        {
            variant: song_features.get_feature_indices(names)
            for variant, names in ABLATIONS.items()
        },
        STANDARD_RULE,
        songs.N_COMPONENTS,
    )
    return totals.drop("n_points")


def _load_songs_without_genre_and_mode(spark: SparkSession, folder: str) -> DataFrame:
    feature_columns = [*(name for name in songs.MEASURES if name != MODE), songs.YEAR]
    usable_songs = song_features.filter_usable_songs(
        inputs.read_catalogue(spark, folder)
    )
    raw_points = usable_songs.select("id", array(*feature_columns).alias("features"))
    scaled = FeatureSpace.fit(raw_points, len(feature_columns)).standardize(
        col("features")
    )
    return checkpoint(raw_points.withColumn("features", scaled))


def parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise song clusters for each parameter setting, excluding the genre and mode features."""
    points = _load_songs_without_genre_and_mode(spark, folder)
    return experiments.parameter_sweep(points, songs.DENSITY_SETTINGS).drop("n_points")


def sweep_cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parameter sweep's cluster sizes, to check for fragmentation at smaller radii."""
    points = _load_songs_without_genre_and_mode(spark, folder)
    return experiments.sweep_cluster_sizes(points, songs.DENSITY_SETTINGS)


def parameter_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Score each parameter setting by Calinski-Harabasz index and write the best clustering."""
    points = inputs.read_valid_points(spark, folder)
    output_path = new_scratch_path(spark, "selection")
    return point_clustering.run_parameter_selection(
        points, songs.DENSITY_SETTINGS, output_path
    )


def sample_size_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count neighbour pairs, clusters and noise points per sample size with fixed parameters."""
    points = inputs.read_valid_points(spark, folder)
    totals = experiments.sample_size_sweep(
        points, STANDARD_RULE, songs.SAMPLE_PERCENTS, songs.SEED
    )
    return totals.select(
        "sample_percent", "n_points", "n_pairs", "n_clusters", "n_core", "n_noise"
    )
