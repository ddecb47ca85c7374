"""The batch jobs as commands: ``python -m clumpwise <command> --help`` explains each."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clumpwise import songs
from clumpwise.operators.dbscan import Density
from clumpwise.operators.points import as_points
from clumpwise.plans import (
    csv_loading,
    point_clustering,
    scaling,
    song_cleaning,
    song_clustering,
    song_features,
    song_profile,
)
from clumpwise.plans.resumable import ResumableClustering
from clumpwise.session import get_session
from clumpwise.sources.csv_lines import normalize_lines, read_lines
from clumpwise.sources.run_logs import read_log_lines
from clumpwise.sources.tables import write_table

Arguments = argparse.Namespace


def _rule(args: Arguments) -> Density:
    return Density(args.epsilon, args.min_pts, args.forward, args.slack)


def _points(spark: SparkSession, args: Arguments) -> DataFrame:
    return as_points(spark.read.parquet(args.input), args.id_column, args.vector_column)


def _read_song_lines(spark: SparkSession, args: Arguments) -> DataFrame:
    return normalize_lines(
        read_lines(spark, args.input), songs.COLUMNS, args.delimiter, songs.ALIASES
    )


def profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Profile song CSV files."""
    return song_profile.run_profile(_read_song_lines(spark, args), args.output)


def infer_types(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load any headed CSV files with the types that their fields suggest."""
    return csv_loading.run_typed_load(
        read_lines(spark, args.input), args.output, args.delimiter
    )


def clean(spark: SparkSession, args: Arguments) -> DataFrame:
    """Turn song CSV files into a typed table without corrupt rows."""
    return song_cleaning.run_cleaning(_read_song_lines(spark, args), args.output)


def prepare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Turn a cleaned song table into a point set, and save the fitted model."""
    return song_features.run_preparation(spark.read.parquet(args.input), args.output)


def cluster_songs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cluster a sample of the songs in CSV files."""
    lines = _read_song_lines(spark, args)
    return song_clustering.run_song_clustering(
        lines, args.output, args.fraction, _rule(args)
    )


def score_songs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cluster a sample of a cleaned song table and score the clusters."""
    table = spark.read.parquet(args.input)
    return song_clustering.run_song_scoring(
        table, args.output, args.fraction, _rule(args)
    )


def cluster_points(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cluster a Parquet point set and quarantine its invalid vectors."""
    return point_clustering.run_clustering(
        _points(spark, args), _rule(args), args.dimensions, args.output, args.truncate
    )


def cluster_resumably(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cluster a Parquet point set, carrying on from whatever the output folder holds."""
    run = ResumableClustering(
        _points(spark, args), _rule(args), args.dimensions, args.output
    )
    return run.finish()


def cluster_table(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cluster any Parquet table by its numeric and category columns."""
    columns = args.id_column, args.numeric, args.categories
    table = spark.read.parquet(args.input)
    clustered = point_clustering.cluster_table(
        table, *columns, _rule(args), args.components
    )
    return write_table(clustered, args.output, "assignments")


def timed_run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Time one clustering of song CSV files, and append the time to a log if one is named."""
    cores = args.cores or spark.sparkContext.defaultParallelism
    lines = _read_song_lines(spark, args)
    return song_clustering.run_timed_clustering(lines, cores, args.fraction, args.log)


def scaling_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Turn run logs named speedup*, sizeup* and scaleup* into scaling curves."""
    return scaling.run_scaling_report(read_log_lines(spark, args.input), args.output)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    source, csv, output, rule, sample, keyed, vectors = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    source.add_argument("input", help="file or folder to read")
    source.add_argument(
        "--cores", type=int, help="run on this many cores of this machine"
    )
    csv.add_argument("--delimiter", default=",", help="the character between fields")
    output.add_argument("output", help="folder for the tables that the job writes")
    rule.add_argument(
        "--epsilon", type=float, default=songs.EPSILON, help="neighbour radius"
    )
    rule.add_argument(
        "--min-pts", type=int, default=songs.MIN_PTS, help="points that make a core"
    )
    rule.add_argument(
        "--forward", action="store_true", help="let points see greater ids only"
    )
    rule.add_argument(
        "--slack", type=float, default=0.0, help="share that the radius may stretch"
    )
    sample.add_argument(
        "--fraction",
        type=float,
        default=songs.SAMPLE_FRACTION,
        help="share of songs to cluster",
    )
    keyed.add_argument(
        "--id-column", default="id", help="unique whole numbers other than -1"
    )
    vectors.add_argument(
        "--vector-column", default="features", help="arrays or ML vectors"
    )
    vectors.add_argument(
        "--dimensions", type=int, default=songs.N_COMPONENTS, help="vector width"
    )

    parser = argparse.ArgumentParser(
        prog="clumpwise", description="Density clustering on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        text = run.__doc__
        added = commands.add_parser(
            name, help=text, description=text, parents=[source, *parents]
        )
        added.set_defaults(run=run)
        return added

    for run in (profile, infer_types, clean):
        command(run, csv, output)
    for run in (prepare, scaling_report):
        command(run, output)
    command(cluster_songs, csv, output, rule, sample)
    command(score_songs, output, rule, sample)
    command(cluster_resumably, output, rule, keyed, vectors)
    command(cluster_points, output, rule, keyed, vectors).add_argument(
        "--truncate", action="store_true", help="ignore coordinates beyond --dimensions"
    )
    table = command(cluster_table, output, rule, keyed)
    table.add_argument("--numeric", nargs="+", default=[], help="numeric columns")
    table.add_argument("--categories", nargs="+", default=[], help="category columns")
    table.add_argument("--components", type=int, help="principal components to keep")
    command(timed_run, csv, sample).add_argument("--log", help="run log to append to")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("clumpwise").setLevel(logging.INFO)
    args.run(get_session(args.cores), args).show()
