"""Song feature vectors: measures, one-hot genres and year, standardised and reduced by PCA."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from clumpwise import songs
from clumpwise.functions.numbers import all_finite, leading_year
from clumpwise.operators.categories import indicator_columns
from clumpwise.operators.pca import FeatureSpace, Projection
from clumpwise.sources.files import StoragePath
from clumpwise.sources.job_files import report_counts
from clumpwise.sources.tables import write_table

GENRE_FEATURES = tuple(f"genre={genre}" for genre in songs.GENRES)
FEATURES = (*songs.MEASURES, *GENRE_FEATURES, songs.YEAR)


def normalize_catalogue(catalogue_df: DataFrame) -> DataFrame:
    """Add the ``id`` and year columns of the cleaned song schema to a typed export."""
    return catalogue_df.withColumns(
        {"id": col("row_id"), songs.YEAR: leading_year(col(songs.RELEASE_DATE))}
    )


def filter_complete_songs(songs_df: DataFrame) -> DataFrame:
    """Return the songs whose measures are all finite and whose year is not null."""
    return songs_df.filter(all_finite(songs.MEASURES) & col(songs.YEAR).isNotNull())


def filter_usable_songs(songs_df: DataFrame) -> DataFrame:
    """Return the complete songs with a known genre, which are used for model fitting."""
    return filter_complete_songs(songs_df.filter(col(songs.GENRE).isin(*songs.GENRES)))


def with_raw_features(
    songs_df: DataFrame, genres: Sequence[str] = songs.GENRES
) -> DataFrame:
    """Add an unscaled ``features`` array of the measures, the one-hot genre and the year."""
    year = col(songs.YEAR).cast("double")
    return songs_df.withColumn(
        "features",
        array(*songs.MEASURES, *indicator_columns(songs.GENRE, genres), year),
    )


def get_feature_indices(names: Sequence[str]) -> list[int]:
    """Return the indices of the named ``FEATURES`` in the raw feature vector."""
    return [FEATURES.index(name) for name in names]


def fit_feature_space(songs_df: DataFrame) -> FeatureSpace:
    """Fit the means, standard deviations and principal components on the usable songs."""
    return FeatureSpace.fit(
        with_raw_features(filter_usable_songs(songs_df)), len(FEATURES)
    )


@dataclass(frozen=True)
class SongModel:
    """A fitted preprocessing model that projects any complete song into the same feature space."""

    genres: Sequence[str]
    projection: Projection

    @classmethod
    def fit(
        cls, songs_df: DataFrame, n_components: int = songs.N_COMPONENTS
    ) -> SongModel:
        """Fit a model on the usable songs in ``songs_df``."""
        return cls(songs.GENRES, fit_feature_space(songs_df).projection(n_components))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SongModel:
        """Load a model written by :meth:`save`."""
        payload = json.loads(StoragePath(spark, path).read_text())
        return cls(tuple(payload["genres"]), Projection.from_dict(payload))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the genres, means, standard deviations and components to a single JSON file."""
        payload = {"genres": list(self.genres)} | self.projection.to_dict()
        StoragePath(spark, path).write_text(json.dumps(payload))

    def transform(self, songs_df: DataFrame) -> DataFrame:
        """Add the projected ``features`` to complete songs. Unknown genres encode as all zeros."""
        raw_df = with_raw_features(songs_df, self.genres)
        return raw_df.withColumn("features", self.projection("features"))


def build_song_points(
    songs_df: DataFrame, n_components: int = songs.N_COMPONENTS
) -> DataFrame:
    """Fit a model on all usable songs and return them with their projected ``features``."""
    return SongModel.fit(songs_df, n_components).transform(
        filter_usable_songs(songs_df)
    )


def run_preparation(songs_df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``points``, ``point_labels`` and ``model.json``; return the points."""
    model = SongModel.fit(songs_df)
    usable_df = filter_usable_songs(songs_df)
    model.save(songs_df.sparkSession, f"{output_dir}/model.json")
    points = write_table(
        model.transform(usable_df).select("id", "features"), output_dir, "points"
    )
    write_table(usable_df.select("id", *songs.CATEGORIES), output_dir, "point_labels")
    n_kept = points.count()
    n_dropped = songs_df.count() - n_kept
    report_counts(
        songs_df.sparkSession,
        output_dir,
        "preparation",
        kept=n_kept,
        left_out=n_dropped,
    )
    return points
