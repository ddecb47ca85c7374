"""End-to-end song analysis: clustering, scoring, cluster profiling and benchmarking."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    min_by,
    struct,
)

from clumpwise import songs
from clumpwise.operators.cluster_reports import cluster_sizes, clustering_totals
from clumpwise.operators.dbscan import NOISE, Density, dbscan
from clumpwise.operators.grouping import Grouping
from clumpwise.operators.nearest import nearest_neighbors
from clumpwise.operators.quality import SCORES, quality_scores
from clumpwise.operators.sampling import in_portable_sample
from clumpwise.plans.song_cleaning import clean_and_report, clean_songs
from clumpwise.plans.song_features import build_song_points
from clumpwise.session import get_parallelism
from clumpwise.sources.run_logs import append_run
from clumpwise.sources.scratch import checkpoint
from clumpwise.sources.tables import (
    create_local_table,
    repartition_if_small,
    write_table,
)

STANDARD_RULE = Density(songs.EPSILON, songs.MIN_PTS)
FORWARD_RULE = Density(songs.EPSILON, songs.MIN_PTS, forward=True)
# Distances within this tolerance are ties; they differ only by rounding error in the projection.
TIE_TOLERANCE = 1e-12


def _prepare_sampled_points(songs_df: DataFrame, fraction: float) -> DataFrame:
    """Fit on all songs before sampling, so that the feature space does not depend on the sample."""
    sample = build_song_points(songs_df).filter(
        in_portable_sample(fraction, songs.SEED)
    )
    return checkpoint(sample.select("id", "features", *songs.CATEGORIES))


def run_song_clustering(
    lines: DataFrame,
    output_dir: str,
    fraction: float = songs.SAMPLE_FRACTION,
    rule: Density = STANDARD_RULE,
) -> DataFrame:
    """Cluster a sample of songs from raw CSV lines, then write and return ``assignments``.

    Each row includes genre and subgenre for comparison with the clusters. Also writes
    ``genre_report`` and ``cluster_sizes``.
    """
    clustered = dbscan(
        _prepare_sampled_points(clean_and_report(lines, output_dir), fraction), rule
    )
    assignments = write_table(
        clustered.select("id", "cluster_id", "role", *songs.CATEGORIES),
        output_dir,
        "assignments",
    )
    write_table(cluster_sizes(assignments), output_dir, "cluster_sizes")
    return assignments


def run_song_scoring(
    songs_df: DataFrame,
    output_dir: str,
    fraction: float = songs.SAMPLE_FRACTION,
    rule: Density = STANDARD_RULE,
) -> DataFrame:
    """Cluster a sample of typed songs and return one row of counts and quality scores.

    Noise is scored as an additional cluster. Writes ``cluster_sizes`` and ``cluster_map``, which
    contains each song's first two principal components for plotting.
    """
    clustered = checkpoint(dbscan(_prepare_sampled_points(songs_df, fraction), rule))
    write_table(cluster_sizes(clustered), output_dir, "cluster_sizes")
    pca_exprs = ["features[0] AS pca1", "features[1] AS pca2"]
    write_table(
        clustered.selectExpr("id", *pca_exprs, "cluster_id", *songs.CATEGORIES),
        output_dir,
        "cluster_map",
    )
    counts = clustering_totals(clustered).select("n_points", "n_clusters", "n_noise")
    scores = quality_scores(Grouping(clustered, "cluster_id")).select(*SCORES)
    row = (*counts.first(), *(scores.first() or [None] * len(SCORES)))
    schema = f"{counts.schema.toDDL()}, {scores.schema.toDDL()}"
    return create_local_table(songs_df.sparkSession, [row], schema)


def run_timed_clustering(
    lines: DataFrame, cores: int, fraction: float, log_path: str | None = None
) -> DataFrame:
    """Run one scaling benchmark: cluster with ``FORWARD_RULE`` and log the runtime.

    The timing covers clustering and checkpointing the result, but not loading or fitting. The
    session must have exactly ``cores`` cores, as from ``get_session(cores)``, or the log would be
    inaccurate. Returns ``point``, ``component`` and ``core_point`` for all non-noise points.
    """
    if cores != (actual_cores := get_parallelism(lines.sparkSession)):
        raise ValueError(
            f"a run on {cores} cores needs such a session, but this one has {actual_cores}"
        )
    points = _prepare_sampled_points(
        checkpoint(clean_songs(repartition_if_small(lines))), fraction
    )
    start_time = time.perf_counter()
    members = checkpoint(
        dbscan(points, FORWARD_RULE)
        .filter(col("cluster_id") != NOISE)
        .selectExpr(
            "id AS point", "cluster_id AS component", "role = 'core' AS core_point"
        )
    )
    if log_path is not None:
        append_run(
            lines.sparkSession,
            log_path,
            cores,
            fraction,
            time.perf_counter() - start_time,
        )
    return members


def profile_clusters(clustered: DataFrame) -> DataFrame:
    """Summarise each song cluster by its most frequent genre and its means in the original units."""
    numeric_columns = (songs.YEAR, *songs.MEASURES)
    genre_totals = clustered.groupBy("cluster_id", songs.GENRE).agg(
        count("*").alias("n"), *(F.sum(name).alias(name) for name in numeric_columns)
    )
    mean_year, *measure_means = (
        expr(f"sum({name}) / sum(n)") for name in numeric_columns
    )
    return genre_totals.groupBy("cluster_id").agg(
        F.sum("n").alias("n_songs"),
        min_by(songs.GENRE, struct(-col("n"), songs.GENRE)).alias("top_genre"),
        (F.max("n") / F.sum("n")).alias("top_genre_share"),
        mean_year.alias("mean_year"),
        array(*measure_means).alias("measure_means"),
    )


def find_similar_songs(
    songs_df: DataFrame, k: int, radius: float = songs.EPSILON
) -> DataFrame:
    """Find each song's ``k`` nearest neighbors within ``radius``, excluding rows of the same track."""
    track_key = coalesce(concat(lit("track "), "track_id"), concat(lit("row "), "id"))
    points = checkpoint(
        build_song_points(songs_df).select("id", "features", track_key.alias("track"))
    )
    return nearest_neighbors(points, points, k, radius, "track", TIE_TOLERANCE)
