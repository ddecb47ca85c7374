"""Size limits for the corpus operators. They affect how work is partitioned, not the results."""

from clumpwise.settings import IntSetting

# Bytes of text that a task holds in memory at a time. A larger document is still loaded whole.
BLOCK_BYTES = IntSetting("spark.clumpwise.llm.blockBytes", 8 * 2**20)
# Bytes indexed by one suffix array, at most one megabyte.
SHARD_BYTES = IntSetting("spark.clumpwise.llm.shardBytes", 2**18)
# Skew thresholds: occurrence counts above which a passage is distributed across tasks in smaller
# pieces (frequent) or as individual windows (hot).
FREQUENT_PASSAGE_THRESHOLD = IntSetting("spark.clumpwise.llm.busyPassage", 1_000)
HOT_PASSAGE_THRESHOLD = IntSetting("spark.clumpwise.llm.hotPassage", 60_000)
# Number of shingles or coordinates per side of a similarity comparison tile.
TILE_VALUES = IntSetting("spark.clumpwise.llm.tileValues", 2**19)
