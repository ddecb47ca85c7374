"""Helpers for running Arrow kernels on bounded groups and chunks of rows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clumpwise import settings
from clumpwise.kernels.arrow import (
    MAX_BATCH_ROWS,
    Kernel,
    to_sparse_entries,
    batch_by_size,
    iter_probe_batches,
    run_kernel,
    align_to_runs,
)

CHUNK_VALUES = 4_000_000
CELL_SCHEMA = "cell bigint, value double"


def union_probes_and_targets(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Union probes and targets, distinguishing them with an ``is_probe`` flag."""
    return probes.withColumn("is_probe", lit(True)).unionByName(
        targets.withColumn("is_probe", lit(False)), allowMissingColumns=True
    )


def _keyed_schema(df: DataFrame, keys: list[str], schema: str) -> StructType:
    return StructType(
        [df.schema[key] for key in keys] + StructType.fromDDL(schema).fields
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], kernel: Kernel, schema: str
) -> DataFrame:
    """Run a kernel on each group and add the keys to its output. Groups must be bounded in size."""
    keys = list(keys)
    output_schema = _keyed_schema(df, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run_kernel(
            kernel, pa.Table.from_batches(batches), keys, arrow_schema
        )

    return df.groupBy(keys).applyInArrow(process_group, output_schema)


def _repartition_round_robin(
    df: DataFrame, group_index: Column, n_tasks: int
) -> DataFrame:
    # An odd task count also spreads group indexes whose stride is a power of two.
    n_tasks |= 1
    assigned_df = df.withColumn("task", pmod(group_index, n_tasks).cast("int"))
    return assigned_df.repartitionById(n_tasks, "task")


def map_groups_round_robin(
    df: DataFrame,
    keys: Sequence[str],
    group_index: Column,
    n_tasks: int,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but assign groups to tasks round-robin by ``group_index``.

    Hash partitioning a few large groups would give some tasks several and leave other cores idle.
    """
    return map_groups(
        _repartition_round_robin(df, group_index, n_tasks),
        ["task", *keys],
        kernel,
        schema,
    ).drop("task")


def cogroup_round_robin(
    df: DataFrame,
    keys: Sequence[str],
    group_index: Column,
    n_tasks: int,
    kernel: Kernel,
    schema: str,
    batch_rows: int,
) -> DataFrame:
    """Distribute groups round-robin and run ``kernel(probes, targets)`` on each.

    ``df`` comes from :func:`union_probes_and_targets`. Only the targets are held in memory; the
    probes are streamed in batches of about ``batch_rows``. Both are sorted by ``id`` so that a
    retried task produces the same rows.
    """
    keys = list(keys)
    output_schema = _keyed_schema(df, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for probes, targets in iter_probe_batches(batches, batch_rows):
            yield from run_kernel(kernel, probes, keys, arrow_schema, targets)

    sorted_df = _repartition_round_robin(df, group_index, n_tasks).sortWithinPartitions(
        "task", *keys, "is_probe", "id"
    )
    return sorted_df.groupBy("task", *keys).applyInArrow(process_group, output_schema)


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], n_rows: int, run_length: int
) -> Iterator[pa.Table]:
    return align_to_runs(
        map(pa.Table.from_batches, batch_by_size(batches, n_rows, len)), run_length
    )


def map_chunks(
    df: DataFrame, kernel: Kernel, schema: str, chunk_rows: int, run_length: int = 1
) -> DataFrame:
    """Run a kernel on consecutive chunks of about ``chunk_rows`` rows, without a shuffle.

    Chunk boundaries are aligned so that runs of ``run_length`` related rows are never split.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, chunk_rows, run_length):
            yield from run_kernel(kernel, chunk, [], arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def sum_arrays(
    df: DataFrame,
    kernel: Kernel,
    shape: tuple[int, ...],
    row_width: int,
    run_length: int = 1,
) -> np.ndarray:
    """Sum the small arrays that a kernel computes for each chunk of rows.

    Each row contains ``row_width`` numbers. A task keeps one batch and its partial sum in memory.
    Spark aggregates the partial sums, and only the total is collected to the driver.
    """
    chunk_rows = min(
        settings.BATCH_ROWS.get(df.sparkSession), CHUNK_VALUES // row_width
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(CELL_SCHEMA))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape).ravel()
        for chunk in _iter_chunks(batches, chunk_rows, run_length):
            for entries in run_kernel(kernel, chunk, [], arrow_schema):
                np.add.at(
                    partial_sum, entries["cell"].to_numpy(), entries["value"].to_numpy()
                )
        yield from pa.table(to_sparse_entries(partial_sum), arrow_schema).to_batches(
            MAX_BATCH_ROWS
        )

    partial_sums_df = df.mapInArrow(sum_partition, CELL_SCHEMA)
    cell_totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[cell_totals["cell"].to_numpy()] = cell_totals["value"].to_numpy()
    return total
