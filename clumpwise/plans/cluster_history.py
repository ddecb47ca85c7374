"""Weekly cluster lineage for an event feed: new, continued, merged, split and ended clusters."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    floor,
    lit,
    sort_array,
    unix_date,
    unix_seconds,
)

from clumpwise.operators.joins import join_summary
from clumpwise.plans.cluster_store import ClusterStore
from clumpwise.sources.scratch import checkpoint
from clumpwise.sources.tables import create_local_table, table_path, write_table

HISTORY_SCHEMA = """week_start date, cluster_id bigint, n_core bigint, parents array<bigint>,
    change string"""
FIRST_MONDAY = datetime.date(1970, 1, 5)
SECONDS_PER_DAY = 86_400


def compute_cluster_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two clusterings by joining their core points on ``id``.

    Returns one row per cluster in ``after`` with ``n_core``, its ``parents`` in ``before`` and the
    ``change``: ``new``, ``merged``, ``split`` (its only parent has other children) or
    ``continued``. Clusters in ``before`` with no children are reported as ``ended``.
    """
    old_cores = before.filter("role = 'core'").select(
        "id", col("cluster_id").alias("parent")
    )
    new_cores = after.filter("role = 'core'").select("id", "cluster_id")
    overlaps = checkpoint(
        new_cores.join(old_cores, "id", "full").groupBy("cluster_id", "parent").count()
    )
    parent_links = overlaps.filter("parent IS NOT NULL")
    count_exprs = count("cluster_id").alias("n_heirs"), count("*").alias("n")
    child_counts = checkpoint(parent_links.groupBy("parent").agg(*count_exprs))
    change_expr = """CASE WHEN count(parent) = 0 THEN 'new' WHEN count(parent) > 1 THEN 'merged'
        WHEN max(n_heirs) > 1 THEN 'split' ELSE 'continued' END AS change"""
    active = (
        join_summary(parent_links, child_counts, ["parent"], "n")
        .unionByName(overlaps.filter("parent IS NULL"), allowMissingColumns=True)
        .filter("cluster_id IS NOT NULL")
        .groupBy("cluster_id")
        .agg(
            F.sum("count").alias("n_core"),
            sort_array(collect_list("parent")).alias("parents"),
            expr(change_expr),
        )
    )
    return active.union(
        child_counts.filter("n_heirs = 0").selectExpr(
            "parent", "0", "array()", "'ended'"
        )
    )


def run_history(store: ClusterStore, events: DataFrame, output_dir: str) -> DataFrame:
    """Apply events to a store in weekly (UTC) batches and return ``cluster_history``.

    Each week with events appends the result of :func:`compute_cluster_changes`, with that week's
    Monday as ``week_start``. Events with a null ``sent_at`` are ignored.
    """
    spark = store.spark
    history_path = table_path(output_dir, "cluster_history")
    epoch_days = unix_seconds(col("sent_at").cast("timestamp")) / SECONDS_PER_DAY
    week = floor((epoch_days - unix_date(lit(FIRST_MONDAY))) / 7)
    dated_events = events.dropna(subset="sent_at").withColumn("week", week)
    events_by_week = write_table(dated_events, output_dir, "events_by_week", ["week"])

    write_table(
        create_local_table(spark, [], HISTORY_SCHEMA), output_dir, "cluster_history"
    )
    before = store.current()
    for (week_index,) in sorted(events_by_week.select("week").distinct().collect()):
        after = store.apply(events_by_week.filter(col("week") == week_index))
        week_start = lit(FIRST_MONDAY + datetime.timedelta(weeks=week_index)).alias(
            "week_start"
        )
        compute_cluster_changes(before, after).select(week_start, "*").write.mode(
            "append"
        ).parquet(history_path)
        before = after
    return spark.read.schema(HISTORY_SCHEMA).parquet(history_path)
