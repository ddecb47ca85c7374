"""Connected components of an edge table, by randomised graph contraction.

First each task reduces its own edges to star graphs, like a map-side combiner. Then, while too
many edges remain, every vertex is merged into the neighbour with the lowest random hash
(Bögeholz, Brand and Todor, 2020). Each iteration roughly halves the graph, even if it is a path.
It uses only ``min`` aggregates and skew-aware joins, so the edges of a high-degree vertex never
end up in a single partition.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, expr

from clumpwise import settings
from clumpwise.kernels.forest import star_edges
from clumpwise.operators.joins import join_lookup, join_summary
from clumpwise.operators.points import encode_group_key
from clumpwise.operators.tasks import map_chunks, map_groups
from clumpwise.session import get_parallelism
from clumpwise.sources.scratch import checkpoint

EDGE_SCHEMA = "grp string, src bigint, dst bigint"


def _to_star_edges(edges: DataFrame) -> DataFrame:
    chunk_rows = settings.TASK_EDGES.get(edges.sparkSession)
    return map_chunks(
        edges.select("grp", "src", "dst"), star_edges, EDGE_SCHEMA, chunk_rows
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each vertex's ``degree`` and leader: itself or a neighbour, whichever hashes lowest."""
    lower_endpoint = expr(
        f"if(xxhash64({seed}, src) < xxhash64({seed}, dst), src, dst) AS lower"
    )
    endpoints = edges.select(
        "grp", lower_endpoint, explode(array("src", "dst")).alias("id")
    )
    leader = expr(f"min_by(lower, xxhash64({seed}, lower)) AS component")
    return endpoints.groupBy("grp", "id").agg(leader, count("*").alias("degree"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders and drop self-loops."""
    for endpoint in ("src", "dst"):
        joined = join_summary(
            edges,
            leaders.withColumnRenamed("id", endpoint),
            ["grp", endpoint],
            "degree",
        )
        edges = joined.withColumn(endpoint, col("component")).select(
            "grp", "src", "dst"
        )
    return edges.filter("src != dst")


def _relabel(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each vertex in ``component`` with its label, if it has one."""
    lookup = checkpoint(labels.toDF("grp", "component", "label"))
    joined = join_lookup(df, lookup, ["grp", "component"], "left")
    return joined.select("grp", "id", coalesce("label", "component").alias("component"))


def _relabel_by_min_id(labels: DataFrame) -> DataFrame:
    labels = checkpoint(labels)
    keys = ["grp", "component"]
    min_ids = checkpoint(
        labels.groupBy(keys).agg(F.min("id").alias("name"), count("*").alias("n"))
    )
    joined = join_summary(labels, min_ids, keys, "n")
    return joined.select("grp", "id", col("name").alias("component"))


def label_components(edges: DataFrame) -> DataFrame:
    """Label the vertices of ``(grp, src, dst)`` edges with the minimum id in their component.

    Returns ``grp``, ``id`` and ``component``. A vertex that is its own label may be omitted.
    """
    max_edges = settings.TASK_EDGES.get(edges.sparkSession)
    edges = checkpoint(_to_star_edges(edges))
    leader_history = []
    while edges.count() > max_edges:
        leaders = checkpoint(_choose_leaders(edges, seed=len(leader_history)))
        leader_history.append(leaders)
        edges = checkpoint(_to_star_edges(_contract_edges(edges, leaders)))

    stars = map_groups(edges, ["grp"], star_edges, "src bigint, dst bigint")
    labels = stars.toDF("grp", "id", "component")
    for leaders in reversed(leader_history):
        labels = _relabel(leaders, labels)
    return _relabel_by_min_id(labels) if leader_history else labels


def connected_components(
    vertices: DataFrame, edges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``component`` (the component's minimum ``id``) and ``component_size`` to each vertex.

    Edges (``src``, ``dst``) are undirected; those with an endpoint missing from ``vertices`` are
    ignored. With ``by`` columns, which both DataFrames must have, each group is a separate graph.
    """
    spark = vertices.sparkSession
    keyed = vertices.select("*", encode_group_key(by))
    valid_edges = edges.select(encode_group_key(by), "src", "dst").filter("src != dst")
    for endpoint in ("src", "dst"):
        valid_edges = join_lookup(
            valid_edges,
            keyed.select("grp", col("id").alias(endpoint)),
            ["grp", endpoint],
        )
    n_partitions = max(
        get_parallelism(spark), math.ceil(edges.count() / settings.TASK_EDGES.default)
    )
    labels = label_components(valid_edges.repartition(n_partitions, "src", "dst"))

    labelled = keyed.join(labels, ["grp", "id"], "left")
    labelled = checkpoint(labelled.withColumn("component", coalesce("component", "id")))
    keys = ["grp", "component"]
    sizes = checkpoint(labelled.groupBy(keys).agg(count("*").alias("component_size")))
    with_sizes = join_summary(labelled, sizes, keys, "component_size")
    return with_sizes.select(*vertices.columns, "component", "component_size")
