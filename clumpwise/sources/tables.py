"""Read and write Parquet tables stored as ``<folder>/<name>.parquet``."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clumpwise.session import get_parallelism
from clumpwise.sources.files import StoragePath

ROW_GROUP_BYTES = 128 * 2**20


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table stored as either a single file or a directory of files."""
    return spark.read.parquet(table_path(folder, name))


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table with ``df`` and read it back."""
    path = table_path(folder, name)
    df.write.mode("overwrite").partitionBy(list(partition_by)).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(df.columns) if partition_by else stored_df


def write_tables(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, so that their small Spark jobs overlap."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(builders[name](), folder, name)

    with ThreadPoolExecutor(len(builders)) as pool:
        # Each thread inherits its own copy of the caller's Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(build_and_write), name)
            for name in builders
        ]
    return {name: future.result() for name, future in zip(builders, futures)}


def is_write_complete(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table has a ``_SUCCESS`` marker from a completed write."""
    return StoragePath(spark, f"{table_path(folder, name)}/_SUCCESS").exists()


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few driver-side rows, such as settings or column names."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a freshly read table across all cores if it may have fewer row groups than cores.

    Spark divides a small table into about one split per core, but most splits can be empty.
    """
    spark, files = df.sparkSession, df.inputFiles()
    cores = get_parallelism(spark)
    file_sizes = (StoragePath(spark, unquote(file)).size() for file in files)
    is_small = 0 < len(files) < cores and sum(file_sizes) < cores * ROW_GROUP_BYTES
    return df.repartition(cores) if is_small else df
