"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="clumpwise-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the scratch directory and truncate its lineage.

    ``DataFrame.checkpoint`` keeps the size estimate of the plan that it replaces. Joins multiply
    these estimates, so over a chain of checkpoints their digit count grows exponentially until
    query planning stalls. To drop the estimate, the checkpointed RDD is wrapped in a new DataFrame.
    """
    spark = df.sparkSession
    get_scratch_folder(spark)
    checkpointed_jdf = df.checkpoint()._jdf
    rdd = checkpointed_jdf.logicalPlan().rdd()
    schema = checkpointed_jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(rdd, schema, False), spark
    )


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the scratch directory and read it back.

    Unlike a checkpoint, the table has size statistics and supports column pruning. Spark deletes
    the upstream shuffle files right after the write, so a job needs disk for one step at a time.
    """
    return _write(df, new_scratch_path(df.sparkSession, "table"))


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_cleanup)
    return spark.read.schema(df.schema).parquet(path)


class RollingCheckpoint:
    """Materializes successive results of an iterative computation, keeping only the latest."""

    def __init__(self) -> None:
        self._newest: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Like :func:`store`, but delete the previous call's table after writing the new one."""
        spark = df.sparkSession
        path = new_scratch_path(spark, "relay")
        stored_df = _write(df, path)
        if self._newest:
            previous_path = spark._jvm.org.apache.hadoop.fs.Path(self._newest)
            previous_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                previous_path, True
            )
        self._newest = path
        return stored_df
