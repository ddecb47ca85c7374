"""Spatially partitioned history of streamed points, so that a batch reads only nearby points.

The history consists of a few *runs*, each partitioned by tile with a bounding box per tile. Runs
are compacted like the carries of a binary counter: a new run is repeatedly merged with the previous
run while both contain the same number of batches. So ``n`` batches occupy at most ``log2(n) + 1``
runs, and each point is written at most that many times.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from clumpwise.operators.points import encode_group_key
from clumpwise.operators.tiles import TILE_KEYS, Tiles
from clumpwise.sources.tables import create_local_table, table_path, write_table

POINT_SCHEMA = "id bigint, features array<double>"
TILE_BOUNDS_SCHEMA = "grp string, tile bigint, id bigint, features array<double>"
# If a batch is near more tiles than this, scan the full runs instead of listing tile partitions.
MAX_LISTED_TILES = 10_000


def get_runs_before(batch_id: int) -> list[int]:
    """Return the runs covering all earlier batches. A run's ID is its last batch ID plus one."""
    return [
        batch_id >> bit << bit
        for bit in range(batch_id.bit_length())
        if batch_id >> bit & 1
    ]


class PointHistory:
    """Stores batches of points, numbered from 0. A retried batch overwrites only its own run."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def add(self, points: DataFrame, batch_id: int) -> None:
        """Write a batch of materialized points as a new run, compacting earlier runs into it."""
        run_id = batch_id + 1
        runs_to_merge = set(get_runs_before(batch_id)) - set(get_runs_before(run_id))
        tiles = Tiles.split(
            self._read([self._path(old_id) for old_id in runs_to_merge]).unionByName(
                points
            )
        )
        partitioned_df = tiles.points.drop("grp").repartition("tile")
        run_df = write_table(partitioned_df, self._folder, f"run_{run_id}", ["tile"])
        lower_bounds, upper_bounds = (
            array([agg_fn(col("features")[axis]) for axis in range(tiles.width)])
            for agg_fn in (F.min, F.max)
        )
        bounds_df = run_df.groupBy("tile").agg(
            array(lower_bounds, upper_bounds).alias("box")
        )
        corner_exprs = (
            f"'{run_id}' AS grp",
            "tile",
            "tile AS id",
            "explode(box) AS features",
        )
        write_table(
            bounds_df.selectExpr(*corner_exprs), self._folder, f"corners_{run_id}"
        )

    def near(self, query_points: DataFrame, reach: float, before: int) -> DataFrame:
        """Return points from earlier batches whose tile is within ``reach`` of any query point."""
        run_ids = get_runs_before(before)
        if not run_ids:
            return self._read([])
        paths = (table_path(self._folder, f"corners_{run_id}") for run_id in run_ids)
        tile_index = Tiles.load(
            self._spark.read.schema(TILE_BOUNDS_SCHEMA).parquet(*paths)
        )
        queries_per_run = query_points.withColumn(
            "grp", explode(lit(list(map(str, run_ids))))
        )
        routed_df = tile_index.route(
            queries_per_run.withColumn("reach", lit(float(reach)))
        )
        nearby_tiles = routed_df.select(TILE_KEYS).distinct().take(MAX_LISTED_TILES + 1)
        if len(nearby_tiles) > MAX_LISTED_TILES:
            return self._read([self._path(run_id) for run_id in run_ids])
        return self._read(
            [f"{self._path(run_id)}/tile={tile}" for run_id, tile in nearby_tiles]
        )

    def _path(self, run_id: int | str) -> str:
        return table_path(self._folder, f"run_{run_id}")

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self._spark.read.schema(POINT_SCHEMA).option(
            "recursiveFileLookup", True
        )
        points = (
            reader.parquet(*paths)
            if paths
            else create_local_table(self._spark, [], POINT_SCHEMA)
        )
        return points.select(encode_group_key(), "*")
