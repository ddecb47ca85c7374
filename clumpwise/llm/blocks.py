"""Helpers that let corpus operators run kernels on size-bounded blocks of text."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clumpwise.kernels.arrow import MAX_BATCH_ROWS, Columns, Kernel, run_kernel
from clumpwise.llm import settings
from clumpwise.llm.kernels.streams import rebatch_by_bytes
from clumpwise.operators.tasks import map_groups
from clumpwise.session import get_parallelism
from clumpwise.sources.scratch import store

# Estimated per-row overhead in a block, excluding the text.
ROW_BYTES = 64
MAX_GROUPS_PER_TASK = 16
# Fraction of a block that duplicates of one row may fill before they are spread across blocks.
MAX_DUPLICATE_FRACTION = 1 / 8


def estimate_row_bytes() -> Column:
    """Estimate the size of a row in bytes: its ``text`` plus a fixed overhead."""
    return zeroifnull(octet_length("text")) + ROW_BYTES


def map_partitions_with_kernel(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Run a kernel once per partition, on an iterator of size-bounded Arrow tables."""
    max_bytes = settings.BLOCK_BYTES.get(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(rebatch_by_bytes(batches, max_bytes)):
            table = pa.table(columns).select(arrow_schema.names).cast(arrow_schema)
            yield from table.to_batches(MAX_BATCH_ROWS)

    return df.mapInArrow(run, schema)


def kernel_to_column(
    spark: SparkSession,
    kernel: Callable[[pa.Table], Columns],
    schema: str,
    *inputs: Column | str,
) -> Column:
    """Build a struct column from a kernel that returns one output row per row of ``inputs``."""
    max_bytes = settings.BLOCK_BYTES.get(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for table in rebatch_by_bytes(
            map(pa.RecordBatch.from_struct_array, arrays), max_bytes
        ):
            output = (
                pa.table(kernel(table)).select(arrow_schema.names).cast(arrow_schema)
            )
            yield from output.to_struct_array().chunks

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return arrow_udf(run, schema).asNondeterministic()(struct(*inputs))


def choose_group_count(
    spark: SparkSession, total_size: int | None, group_size: int
) -> int:
    """Return the number of groups to split a workload into, with at least one per core."""
    return max(math.ceil((total_size or 0) / group_size), get_parallelism(spark))


def repartition_round_robin(df: DataFrame, key: str, n_groups: int) -> DataFrame:
    """Spread groups numbered from 0 evenly across partitions, which hashing would not do."""
    spark = df.sparkSession
    target_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_parallelism(spark)
    )
    n_partitions = max(
        min(target_partitions, n_groups), n_groups // MAX_GROUPS_PER_TASK
    )
    return df.repartitionById(n_partitions, key)


def map_bundles(
    df: DataFrame, keys: list[str], n_bundles: int, kernel: Kernel, schema: str
) -> DataFrame:
    """Hash many small groups into bundles by ``keys`` and run a kernel on each bundle."""
    bundled = df.withColumn("bundle", pmod(xxhash64(*keys), n_bundles).cast("int"))
    partitioned = repartition_round_robin(bundled, "bundle", n_bundles)
    return map_groups(partitioned, ["bundle"], kernel, schema).drop("bundle")


class TextBlocks:
    """Documents partitioned into size-bounded blocks, with corpus-wide fingerprint lookups.

    Duplicate texts are spread across blocks, even if they share an id, and a block requests each
    fingerprint only once, so frequent passages skew neither blocks nor buckets.
    """

    def __init__(self, docs: DataFrame):
        spark = docs.sparkSession
        max_bytes = settings.BLOCK_BYTES.get(spark)
        rows = docs.withColumn("block", xxhash64("doc_id", "text"))
        row_bytes = estimate_row_bytes()
        bytes_by_hash = rows.groupBy("block").agg(
            F.sum(row_bytes).alias("size"), F.max(row_bytes).alias("one")
        )
        total_bytes, max_duplicate_bytes = bytes_by_hash.selectExpr(
            "sum(size)", "nvl(max(size - one), 0)"
        ).first()
        if max_duplicate_bytes > MAX_DUPLICATE_FRACTION * max_bytes:
            # Identical rows need a surrogate id. Materialize it so it is stable across task retries.
            rows = store(
                docs.withColumn("block", xxhash64(monotonically_increasing_id()))
            )
        self.count = choose_group_count(spark, total_bytes, max_bytes)
        block = pmod("block", self.count).cast("int")
        self._rows = repartition_round_robin(
            rows.withColumn("block", block), "block", self.count
        )

    def ask(
        self, request_kernel: Kernel, request_fields: str, response_kernel: Kernel
    ) -> DataFrame:
        """Shuffle ``request_kernel(n_buckets, block)`` output to ``response_kernel(bucket)``."""
        schema = f"bucket int, {request_fields}"
        requests = map_groups(
            self._rows, ["block"], partial(request_kernel, self.count), schema
        )
        buckets = repartition_round_robin(requests, "bucket", self.count)
        return map_groups(
            buckets, ["bucket"], response_kernel, "block int, answers binary"
        )

    def with_replies(
        self, responses: DataFrame, kernel: Kernel, schema: str
    ) -> DataFrame:
        """Run ``kernel(responses, block)`` on each block, reusing the shuffle from :meth:`ask`."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def run(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            batches = run_kernel(
                partial(kernel, block_responses), block, [], arrow_schema
            )
            return pa.Table.from_batches(batches, arrow_schema)

        responses_by_block = repartition_round_robin(
            responses, "block", self.count
        ).groupBy("block")
        return (
            self._rows.groupBy("block")
            .cogroup(responses_by_block)
            .applyInArrow(run, schema)
        )
