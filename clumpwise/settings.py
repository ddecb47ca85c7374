"""Size limits that keep tasks and broadcasts bounded.

They affect how work is distributed, never the results. Override a limit through its Spark config
key, for example ``--conf spark.clumpwise.tileRows=32768``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark config entry with a default and a minimum value."""

    key: str
    default: int
    minimum: int = 1

    def get(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if it is unset."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < self.minimum:
            raise ValueError(f"{self.key} must be at least {self.minimum}, got {value}")
        return value


# Points per tile for vectors of up to 16 dimensions; reduced for higher dimensions.
TILE_ROWS = IntSetting("spark.clumpwise.tileRows", 65_536)
# Probe rows that one task compares with a tile. A tile with more is replicated across tasks.
PROBE_ROWS = IntSetting("spark.clumpwise.visitorRows", 400_000)
# Probe rows that a task holds in memory at a time, for vectors of up to 16 dimensions.
BATCH_ROWS = IntSetting("spark.clumpwise.batchRows", 30_000)
# Average number of tiles probed per core point above which DBSCAN runs a pre-pass to prune probes.
CORE_VISITS = IntSetting("spark.clumpwise.coreVisits", 4, minimum=0)
# Maximum levels of binary splits derived from one sample. Larger inputs are resampled per region.
SPLIT_DEPTH = IntSetting("spark.clumpwise.splitDepth", 10)
# Maximum row count for broadcasting a narrow table. Larger tables use a shuffle join.
BROADCAST_ROWS = IntSetting("spark.clumpwise.broadcastRows", 250_000)
# Row count above which a join key is treated as skewed and handled separately.
HOT_KEY_ROWS = IntSetting("spark.clumpwise.hotKeyRows", 50_000)
# Graph edges that one task merges at a time.
TASK_EDGES = IntSetting("spark.clumpwise.taskEdges", 500_000)
# Points per block in all-pairs distance computations, such as the exact silhouette.
BLOCK_ROWS = IntSetting("spark.clumpwise.blockRows", 32_768)
# Replicated rows that an all-pairs comparison shuffles at once. Larger inputs take multiple passes.
WAVE_ROWS = IntSetting("spark.clumpwise.waveRows", 16_000_000)
