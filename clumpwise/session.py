"""SparkSession factory with the recommended configuration for clumpwise jobs."""

from pyspark.sql import SparkSession

# Streaming deduplication keeps every event ID in state, so use RocksDB to keep it off the heap.
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    If ``cores`` is given, run in local mode with that many cores; otherwise use the master set by
    ``spark-submit``. The operators also work with any session you create yourself.
    """
    builder = SparkSession.builder.appName("clumpwise").config(map=DEFAULTS)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    return builder.config(map=settings or {}).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism
