"""Overlapping rings around a pivot: a one-dimensional blocking scheme for points, and its cost.

By the triangle inequality, two points closer than the ring width lie in the same ring or in
adjacent ones. Replicating each point to the next ring therefore ensures that any two neighbors
share a ring. Rings prune poorly in high dimensions, so this library's joins use tiles instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, least, lit, when

from clumpwise.functions.numbers import count_unordered_pairs
from clumpwise.functions.vectors import distance
from clumpwise.operators.neighbors import count_pairs
from clumpwise.operators.points import require_valid_radius
from clumpwise.sources.scratch import checkpoint

# Ring indexes are capped at this value so that distant points do not overflow a 64-bit integer.
MAX_RING_INDEX = float(2**62)


def assign_pivot_rings(points: DataFrame, epsilon: float) -> DataFrame:
    """Return two rows per valid point, with its ``pivot_dist``, a ``ring`` and an ``is_home`` flag.

    The pivot is the point with the smallest id.
    """
    pivot_row = points.orderBy("id").select("features").first()
    pivot = lit(pivot_row.features if pivot_row else []).cast("array<double>")
    home_ring = floor(least(col("pivot_dist") / epsilon, lit(MAX_RING_INDEX)))
    return (
        points.withColumn("pivot_dist", distance(col("features"), pivot))
        .withColumn("is_home", explode(lit([True, False])))
        .withColumn("ring", home_ring + when(col("is_home"), 0).otherwise(1))
    )


def count_ring_candidates(points: DataFrame, epsilon: float) -> DataFrame:
    """Count each ``ring``'s ``n_members``, pairs (``n_candidates``) and matches (``n_close``).

    No pairs are enumerated: candidates are computed from the member count, and matches from a sum
    of neighbor counts.
    """
    require_valid_radius(epsilon)
    members = checkpoint(
        assign_pivot_rings(points, epsilon).selectExpr(
            "string(ring) AS grp", "id", "features"
        )
    )
    return count_pairs(members, epsilon).select(
        col("grp").cast("bigint").alias("ring"),
        col("n_points").alias("n_members"),
        count_unordered_pairs(col("n_points")).cast("bigint").alias("n_candidates"),
        col("n_pairs").alias("n_close"),
    )
