"""Fixed-radius distance joins. Input points must be valid, and the radius is always exclusive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, lit, sort_array

from clumpwise.kernels.search import fold_neighbors, list_pairs
from clumpwise.operators.points import encode_group_key, require_valid_radius
from clumpwise.operators.tiles import Tiles, is_canonical_direction
from clumpwise.sources.scratch import checkpoint


def store_keyed_points(points: DataFrame) -> DataFrame:
    """Checkpoint a point set as a single group, in the schema required for tiling."""
    return checkpoint(points.select(encode_group_key(), "id", "features"))


def tile_weighted_sites(keyed_points: DataFrame) -> Tiles:
    """Deduplicate and tile vectors, keeping each one's minimum ``id`` and row count (``value``)."""
    sites = keyed_points.groupBy("grp", "features").agg(
        F.min("id").alias("id"), count("*").alias("value")
    )
    return Tiles.split(checkpoint(sites))


def route_to_neighbor_tiles(tiles: Tiles, points: DataFrame, reach: float) -> DataFrame:
    """Route tiled points to their own tile and, in one direction only, to tiles within ``reach``."""
    probes = points.withColumnRenamed("tile", "home").withColumn(
        "reach", lit(float(reach))
    )
    return tiles.route(probes).filter(
        is_canonical_direction() | (col("home") == col("tile"))
    )


def find_pairs_in_tiles(tiles: Tiles, epsilon: float, reach: float) -> DataFrame:
    """Find pairs within ``epsilon``, searching only the bounding boxes within ``reach``."""
    routed_probes = route_to_neighbor_tiles(tiles, tiles.points, reach)
    kernel = partial(list_pairs, radius=float(epsilon))
    pairs = tiles.meet(
        routed_probes, tiles.n_points, kernel, "src bigint, dst bigint, distance double"
    )
    return pairs.drop("grp", "tile")


def find_epsilon_pairs(points: DataFrame, epsilon: float) -> DataFrame:
    """Return each pair within ``epsilon`` once, as ``src`` < ``dst`` with their ``distance``."""
    require_valid_radius(epsilon)
    return find_pairs_in_tiles(
        Tiles.split(store_keyed_points(points)), epsilon, reach=epsilon
    )


def find_neighbor_sets(points: DataFrame, epsilon: float) -> DataFrame:
    """Return each ``id`` with the sorted ids of its ``neighbors`` and their count, ``n_neighbors``."""
    symmetric_pairs = find_epsilon_pairs(points, epsilon).selectExpr(
        "stack(2, src, dst, dst, src) AS (id, neighbor)"
    )
    return (
        symmetric_pairs.unionByName(points.select("id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            sort_array(collect_list("neighbor")).alias("neighbors"),
            count("neighbor").alias("n_neighbors"),
        )
    )


def aggregate_neighbors(
    keyed_points: DataFrame, targets: Tiles, epsilon: float, fold: str
) -> DataFrame:
    """Compute the ``"sum"`` or ``"min"`` of ``value`` over targets within ``epsilon`` of each probe.

    Returns ``grp``, ``id`` and ``value``. Probes with no target in range are omitted.
    """
    require_valid_radius(epsilon)
    probes = keyed_points.withColumn("reach", lit(float(epsilon)))
    routed_probes, enclosed_aggregates = targets.route_or_enclose(probes, fold)
    kernel = partial(fold_neighbors, fold=fold)
    tile_aggregates = targets.meet(
        routed_probes, keyed_points.count(), kernel, "id bigint, value bigint"
    ).drop("tile")
    return (
        tile_aggregates.unionByName(enclosed_aggregates)
        .groupBy("grp", "id")
        .agg(expr(f"{fold}(value) AS value"))
    )


def count_neighbors(probes: DataFrame, targets: DataFrame, epsilon: float) -> DataFrame:
    """Count the same-group targets within ``epsilon`` of each materialized probe.

    Returns ``grp``, ``id`` and ``n_within``. Probes with no target in range are omitted.
    """
    counts = aggregate_neighbors(probes, tile_weighted_sites(targets), epsilon, "sum")
    return counts.withColumnRenamed("value", "n_within")


def count_pairs(keyed_points: DataFrame, epsilon: float) -> DataFrame:
    """Return ``n_points`` and the ``n_pairs`` within ``epsilon`` for each ``grp``.

    The input should be materialized. The pairs are counted without being enumerated.
    """
    per_group = count_neighbors(keyed_points, keyed_points, epsilon).groupBy("grp")
    return per_group.agg(
        count("*").alias("n_points"), expr("sum(n_within - 1) DIV 2 n_pairs")
    )


def flag_core_points(points: DataFrame, epsilon: float, min_pts: int) -> DataFrame:
    """Return each ``id`` with its exact ``n_within`` count, including itself, and ``is_core``."""
    keyed_points = store_keyed_points(points)
    counts = count_neighbors(keyed_points, keyed_points, epsilon).drop("grp")
    return counts.withColumn("is_core", col("n_within") >= min_pts)
