"""Near-duplicate detection for embedding vectors within k-means cells (Abbas et al., 2023).

Each vector is assigned to a few of its nearest cells, so pairs that straddle a cell boundary are
still compared. A table that needs more cells than one k-means fit allows is split hierarchically.
Centroids are fitted in tasks on bounded samples and joined to the vectors, without being collected
to the driver.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clumpwise.functions.draws import uniform_hash
from clumpwise.functions.numbers import is_finite
from clumpwise.llm import settings
from clumpwise.llm.duplicates import CandidateCells, ExactDuplicates
from clumpwise.llm.kernels import cosine
from clumpwise.operators.joins import join_summary
from clumpwise.operators.tasks import map_groups
from clumpwise.sources.scratch import checkpoint, store


@dataclass(frozen=True)
class CellIndexConfig:
    """Index parameters that control the trade-off between cost and recall.

    ``probes``       maximum number of cells a vector is assigned to
    ``cell_rows``    target number of vectors per centroid
    ``max_fanout``   maximum number of centroids per k-means fit
    ``sample_rows``  sampled vectors per centroid; a fit sees at most ``max_fanout`` times this
    """

    probes: int = 4
    cell_rows: int = 256
    max_fanout: int = 1024
    sample_rows: int = 32


def _vector_digest(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if it is empty, zero or not finite."""
    all_finite = forall(vector, lambda x: is_finite(x.cast("double")).eqNullSafe(True))
    hashes = xxhash64(vector).alias("high"), xxhash64(size(vector), vector).alias("low")
    return when(all_finite & exists(vector, lambda x: x != 0), struct(*hashes))


def _split_cells(
    items: DataFrame, remaining_levels: int, threshold: float, index: CellIndexConfig
) -> DataFrame:
    """Run one level of hierarchical k-means and return each ``item`` with its new ``cells``."""
    members = items.select("item", "size", "vector", explode("cells").alias("cell"))
    fanout = ceil((count("*") / index.cell_rows) ** (1 / remaining_levels))
    n_slices = ceil(F.sum("size") / settings.TILE_VALUES.get(items.sparkSession))
    cell_stats = checkpoint(
        members.groupBy("cell").agg(
            count("*").alias("n"),
            F.min("item").alias("first_item"),
            least(fanout, lit(index.max_fanout)).alias("fanout"),
            n_slices.alias("n_slices"),
        )
    )
    members = join_summary(members, cell_stats, ["cell"], "n")
    is_sampled = col("draw") * col("n") < col("fanout") * index.sample_rows
    sample = members.withColumn(
        "draw", uniform_hash("vector", remaining_levels)
    ).filter(is_sampled | (col("item") == col("first_item")))
    fit_kernel = partial(cosine.fit_centroids, threshold)
    centroids = map_groups(
        sample, ["cell", "n_slices"], fit_kernel, "centroids binary"
    ).select(
        "cell",
        "centroids",
        explode(sequence(lit(0), col("n_slices") - 1)).alias("slice"),
    )
    slice_id = pmod(xxhash64("item"), "n_slices").alias("slice")
    slices = members.select("cell", slice_id, "item", "vector").unionByName(
        centroids, True
    )
    assign_kernel = partial(cosine.nearest_centroids, index.probes)
    assignments = map_groups(
        slices,
        ["cell", "slice"],
        assign_kernel,
        "item bigint, child int, distance float",
    )

    candidate = struct("distance", xxhash64("cell", "child").alias("cell"))
    nearest_cells = F.slice(sort_array(collect_list(candidate)), 1, index.probes).alias(
        "best"
    )
    # By the triangle inequality, the nearest centroid of any match lies within this distance.
    max_distance = col("best")[0]["distance"] + 2 * math.sqrt(2 - 2 * threshold)
    cells = F.filter("best", lambda cell: cell["distance"] <= max_distance)["cell"]
    return (
        assignments.groupBy("item")
        .agg(nearest_cells)
        .select("item", cells.alias("cells"))
    )


def cosine_components(
    table: DataFrame,
    threshold: float = 0.95,
    index: CellIndexConfig = CellIndexConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors that share a cell and have a cosine similarity of at least ``threshold``.

    Pairs below the threshold are never linked, and identical vectors always are. A vector that is
    null, empty or zero, or contains a null or non-finite value, has no links. Vectors of different
    dimensions never link. Other columns are ignored. Returns one row per input row, with its id and:

    ``n_links``       the number of other rows linked directly
    ``component_id``  the smallest id in the row's connected component; null if all ids are null
    ``kept``          true for the row with that id, and for only one such row if the id repeats
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, got {threshold}"
        )
    vector = col(vector_column)
    vectors = ExactDuplicates(
        table.select(
            col(id_column).cast("bigint").alias("id"),
            vector.alias("vector"),
            _vector_digest(vector).alias("digest"),
        )
    )
    dimension = size("vector").cast("bigint")
    items = store(
        vectors.distinct("vector").withColumns(
            {"size": dimension, "cells": array(dimension)}
        )
    )
    n_cells = max(items.count() / index.cell_rows, 2)
    for remaining_levels in range(
        math.ceil(math.log(n_cells, index.max_fanout)), 0, -1
    ):
        cells = _split_cells(items, remaining_levels, threshold, index)
        items = store(items.drop("cells").join(cells, "item"))
    links = CandidateCells(items, partial(cosine.cosine_matcher, threshold)).all_links()
    components = vectors.components(links)
    return components.select(
        col("id").alias(id_column), "n_links", "component_id", "kept"
    )
