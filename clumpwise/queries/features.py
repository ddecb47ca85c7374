"""Feature engineering queries: categorical encoding, standardisation and PCA."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clumpwise import songs
from clumpwise.functions.vectors import norm
from clumpwise.operators import categories
from clumpwise.operators.encoder import CategoryEncoder
from clumpwise.operators.pca import FeatureSpace
from clumpwise.operators.versions import latest
from clumpwise.plans import song_features
from clumpwise.plans.song_features import SongModel
from clumpwise.queries import inputs
from clumpwise.sources.scratch import checkpoint, new_scratch_path
from clumpwise.sources.tables import read_table, create_local_table


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index genres and subgenres by descending frequency, with null indexed last."""
    return categories.build_category_index(
        read_table(spark, folder, "songs"), songs.CATEGORIES
    )


def one_hot_categories(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode genre and subgenre for songs with a known genre."""
    songs_df = read_table(spark, folder, "songs").select("row_id", *songs.CATEGORIES)
    known_genre_songs = songs_df.filter(col(songs.GENRE).isin(*songs.GENRES))
    output_columns = {songs.GENRE: "genre_vector", songs.SUBGENRE: "subgenre_vector"}
    return categories.one_hot_encode(known_genre_songs, output_columns).drop(
        *songs.CATEGORIES
    )


def encode_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each feed event's genre, subgenre and artist with a saved encoder fitted on songs."""
    columns = [*songs.CATEGORIES, "track_artist"]
    encoder_path = new_scratch_path(spark, "encoder")
    CategoryEncoder.fit(read_table(spark, folder, "songs"), columns).save(encoder_path)
    feed = read_table(spark, folder, "song_feed").select("event_id", *columns)
    events = checkpoint(latest(feed, ["event_id"], columns))
    return CategoryEncoder.load(spark, encoder_path).encode(events, ["event_id"])


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each usable song's raw and standardised features.

    Only genres present in the data are one-hot encoded, in order of frequency.
    """
    usable_songs = song_features.filter_usable_songs(
        inputs.read_catalogue(spark, folder)
    )
    genres = categories.collect_values_by_frequency(
        usable_songs, songs.GENRE, len(songs.GENRES)
    )
    raw_points = song_features.with_raw_features(usable_songs, genres)
    space = FeatureSpace.fit(raw_points, width=len(songs.MEASURES) + len(genres) + 1)
    return raw_points.select(
        "row_id", "features", space.standardize(col("features")).alias("scaled")
    )


def prepare_points(spark: SparkSession, folder: str) -> DataFrame:
    """Write the input points for clustering and return them with each vector's norm."""
    catalogue = inputs.read_catalogue(spark, folder)
    output_path = new_scratch_path(spark, "prepared")
    return song_features.run_preparation(catalogue, output_path).withColumn(
        "norm", norm(col("features"))
    )


def pca_explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each component's explained variance ratio, flagging those needed for the target."""
    space = song_features.fit_feature_space(inputs.read_catalogue(spark, folder))
    ratios = space.variance_shares
    n_components = space.components_for(songs.VARIANCE_TARGET)
    rows = [
        (component, ratio, cumulative, component <= n_components)
        for component, (ratio, cumulative) in enumerate(zip(ratios, ratios.cumsum()), 1)
    ]
    schema = (
        "component int, variance_share double, cumulative_share double, kept boolean"
    )
    return create_local_table(spark, rows, schema)


def pca_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loading of each song feature on each retained principal component."""
    space = song_features.fit_feature_space(inputs.read_catalogue(spark, folder))
    rows = [
        (component + 1, song_features.FEATURES[feature], loading)
        for (feature, component), loading in np.ndenumerate(
            space.loadings[:, : songs.N_COMPONENTS]
        )
    ]
    return create_local_table(
        spark, rows, "component int, feature string, loading double"
    )


def pca_map_2d(spark: SparkSession, folder: str) -> DataFrame:
    """Project usable songs onto the first two principal components, keeping their categories."""
    projected = song_features.build_song_points(
        inputs.read_catalogue(spark, folder), n_components=2
    )
    component_exprs = ["features[0] AS pca1", "features[1] AS pca2"]
    return projected.selectExpr("row_id", *component_exprs, *songs.CATEGORIES)


def pca_to_variance_target(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce embeddings with PCA to the variance target, reporting retained and residual norms."""
    points = inputs.embeddings(spark, folder)
    space = FeatureSpace.fit(points, inputs.EMBEDDING_WIDTH)
    n_components = space.components_for(songs.VARIANCE_TARGET)
    retained = F.slice("rotated", 1, n_components)
    residual = F.slice("rotated", n_components + 1, inputs.EMBEDDING_WIDTH)
    return points.withColumn("rotated", space.projection()("features")).select(
        col("id").alias("vec_id"),
        lit(n_components).alias("n_components"),
        retained.alias("reduced"),
        norm(retained).alias("kept_norm"),
        norm(residual).alias("lost_norm"),
    )


def project_new_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Project feed songs into the catalogue's feature space using a saved and reloaded model."""
    model_path = f"{new_scratch_path(spark, 'song_model')}/model.json"
    SongModel.fit(inputs.read_catalogue(spark, folder)).save(spark, model_path)
    feed = song_features.normalize_catalogue(read_table(spark, folder, "song_feed"))
    events = song_features.filter_complete_songs(feed).select(
        "event_id", "row_id", songs.GENRE, songs.YEAR, *songs.MEASURES
    )
    projected = SongModel.load(spark, model_path).transform(
        events.dropDuplicates(["event_id"])
    )
    return projected.select(
        "event_id", "row_id", "features", norm(col("features")).alias("norm")
    )
