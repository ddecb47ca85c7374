"""Cheaper approximations of the exact distance join. Both estimate their error from the data."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, posexplode

from clumpwise.functions.draws import uniform_hash
from clumpwise.kernels.search import count_by_radius, count_by_reach
from clumpwise.operators.neighbors import (
    store_keyed_points,
    route_to_neighbor_tiles,
    find_pairs_in_tiles,
    tile_weighted_sites,
)
from clumpwise.operators.points import encode_group_key, require_valid_radius
from clumpwise.operators.tiles import Tiles
from clumpwise.sources.tables import create_local_table

N_PROBES = 4096
# Number of evenly spaced fractions of the radius from which the approximate join picks its reach.
REACH_STEPS = 20
# Number of standard errors that must fit within an estimate's error tolerance.
CONFIDENCE_Z_SCORE = 4.5


def _count_probe_neighbors(
    tiles: Tiles, probes: DataFrame, n_probes: int, radii: list[float]
) -> DataFrame:
    """Return one row per probe and searched tile, with the neighbor ``counts`` at each radius."""
    passthrough_schema = probes.drop("grp", "features").schema.toDDL()
    kernel = partial(count_by_radius, radii=radii)
    return tiles.meet(
        tiles.route(probes),
        n_probes,
        kernel,
        f"{passthrough_schema}, counts array<bigint>",
    )


def estimate_min_reach(tiles: Tiles, epsilon: float, recall: float) -> float:
    """Estimate the smallest reach at which the join achieves ``recall`` with high confidence.

    Runs the exact join for a sample of the points and records the reach each pair requires.
    """
    sample_fraction = min(1.0, N_PROBES / max(tiles.n_points, 1))
    routed_probes = route_to_neighbor_tiles(
        tiles,
        tiles.points.filter(uniform_hash("id", "trial") < sample_fraction),
        epsilon,
    )
    kernel = partial(count_by_reach, n_steps=REACH_STEPS)
    tile_counts = tiles.meet(
        routed_probes, N_PROBES, kernel, "id bigint, counts array<bigint>"
    )
    probe_counts = tile_counts.groupBy("id").agg(
        *(F.sum(col("counts")[k]) for k in range(REACH_STEPS))
    )
    cumulative_counts = np.cumsum(
        probe_counts.drop("id").toArrow().columns, axis=0, dtype=float
    )
    # Pairs found above the recall target, per reach and probe. The sum must be significantly positive.
    surplus = cumulative_counts - recall * cumulative_counts[-1]
    meets_recall = surplus.sum(axis=1) >= CONFIDENCE_Z_SCORE * np.sqrt(
        (1 - sample_fraction) * (surplus**2).sum(axis=1)
    )
    n_steps = (
        np.argmax(meets_recall) + 1
        if meets_recall.any() and cumulative_counts.any()
        else REACH_STEPS
    )
    return epsilon * (n_steps / REACH_STEPS)


def find_approximate_pairs(
    points: DataFrame, epsilon: float, recall: float = 0.95
) -> DataFrame:
    """Like :func:`~clumpwise.operators.neighbors.find_epsilon_pairs`, but may miss some pairs.

    Close points rarely differ by the full radius along one axis, so bounding boxes at the edge of
    the radius can be skipped. Limiting the search to :func:`estimate_min_reach` reduces both the
    routed rows and the comparisons. Identical vectors are always paired.
    """
    require_valid_radius(epsilon)
    tiles = Tiles.split(store_keyed_points(points))
    return find_pairs_in_tiles(
        tiles, epsilon, estimate_min_reach(tiles, epsilon, recall)
    )


def _estimate_from_sample(
    sites: Tiles, radii: list[float], n_probes: int
) -> list[tuple]:
    """Return the Horvitz-Thompson estimate of the pair count and its standard error per radius."""
    inclusion_probability = least(lit(1.0), col("value") * (n_probes / sites.n_points))
    probes = (
        sites.points.drop("tile")
        .withColumns({"chance": inclusion_probability, "reach": lit(radii[-1])})
        .filter(uniform_hash("id", "estimate") < col("chance"))
    )
    site_estimates = (
        _count_probe_neighbors(sites, probes, sites.n_points, radii)
        .select(
            "id", "value", "chance", posexplode("counts").alias("position", "count")
        )
        .groupBy("position", "id", "value", "chance")
        .agg(expr("(sum(count) - 1) / 2 * value / chance AS pairs"))
    )
    totals = site_estimates.groupBy("position").agg(
        F.sum("pairs"), expr("sqrt(sum((1 - chance) * pairs * pairs))")
    )
    return [row[1:] for row in sorted(totals.collect())]


def estimate_pair_counts(
    points: DataFrame, radii: Sequence[float], relative_error: float = 0.1
) -> DataFrame:
    """Estimate, per ``epsilon``, the ``n_pairs`` that a distance join of ``n_points`` would return.

    Counts the neighbors of a sample of vectors among all points. The sample grows until the
    estimate is within ``relative_error`` with high confidence; in the worst case it becomes exact.
    """
    radii = sorted(map(float, radii))
    require_valid_radius(radii[0])
    sites = tile_weighted_sites(points.select(encode_group_key(), "id", "features"))
    n_points = sites.points.selectExpr("nvl(sum(value), 0)").first()[0]
    estimates, n_probes = [(0.0, 0.0)] * len(radii), 2 * N_PROBES
    while n_points:
        estimates = _estimate_from_sample(sites, radii, n_probes)
        within_tolerance = all(
            CONFIDENCE_Z_SCORE * std_error < relative_error * n_pairs
            for n_pairs, std_error in estimates
        )
        if within_tolerance or n_probes >= sites.n_points:
            break
        n_probes *= 8
    rows = [
        (radius, n_points, int(n_pairs + 0.5))
        for radius, (n_pairs, _) in zip(radii, estimates)
    ]
    return create_local_table(
        points.sparkSession, rows, "epsilon double, n_points bigint, n_pairs bigint"
    )
