"""Parquet table sink for streaming jobs."""

import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clumpwise.operators.versions import latest
from clumpwise.sources.files import StoragePath
from clumpwise.sources.tables import (
    is_write_complete,
    create_local_table,
    table_path,
    write_table,
)

# Batch ID assigned to rows that existed before the stream started.
INITIAL_BATCH_ID = -1
SNAPSHOT_INTERVAL = 50
BATCH_FOLDER_PATTERN = re.compile(r"batch_(-?\d+)\.parquet")

MergeFn = Callable[[DataFrame], DataFrame]


def merge_latest_by_key(keys: Sequence[str]) -> MergeFn:
    """Return a merge function for update-mode jobs that keeps the latest batch's row per key."""
    return partial(latest, keys=keys, version=["batch_id"])


class BatchTable:
    """A table with one folder per micro-batch, so a retried batch overwrites only its own rows.

    Without ``merge_fn`` the table is append-only. With it, the table is merge-on-read: each batch
    stores a delta that ``merge_fn`` reduces to one row per key at read time, so write cost depends
    only on the batch size. Every ``snapshot_interval`` batches a full snapshot is written instead,
    and reads start from the latest snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge_fn: MergeFn | None = None,
        snapshot_interval: int = SNAPSHOT_INTERVAL,
    ):
        self._spark = spark
        self._folder = folder
        self._empty = create_local_table(spark, [], f"{schema}, batch_id bigint")
        self._merge = merge_fn
        self._snapshot_interval = snapshot_interval

    def write(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch and return the written rows."""
        df = batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        df = df.select(self._empty.columns)
        if self._is_snapshot(batch_id):
            df = self._merge(df.union(self._stored(before=batch_id)))
        write_table(df, self._folder, self._name(batch_id))
        return self._scan([batch_id]).drop("batch_id")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table as of the last complete batch, or just prior to batch ``before``."""
        df = self._stored(before)
        return (self._merge(df) if self._merge else df).drop("batch_id")

    def batch_ids(self) -> list[int]:
        """Return the sorted IDs of complete batches. Only the last write can be incomplete."""
        names = StoragePath(self._spark, self._folder).names()
        ids = sorted(
            int(match[1])
            for match in map(BATCH_FOLDER_PATTERN.fullmatch, names)
            if match
        )
        last_incomplete = ids and not is_write_complete(
            self._spark, self._folder, self._name(ids[-1])
        )
        return ids[:-1] if last_incomplete else ids

    def _stored(self, before: int | None) -> DataFrame:
        ids = [
            batch_id
            for batch_id in self.batch_ids()
            if before is None or batch_id < before
        ]
        start_id = max(filter(self._is_snapshot, ids), default=INITIAL_BATCH_ID)
        return self._scan([batch_id for batch_id in ids if batch_id >= start_id])

    def _scan(self, ids: list[int]) -> DataFrame:
        paths = [table_path(self._folder, self._name(batch_id)) for batch_id in ids]
        return (
            self._spark.read.schema(self._empty.schema).parquet(*paths)
            if ids
            else self._empty
        )

    def _is_snapshot(self, batch_id: int) -> bool:
        return (
            self._merge is not None
            and batch_id > 0
            and batch_id % self._snapshot_interval == 0
        )

    @staticmethod
    def _name(batch_id: int) -> str:
        return f"batch_{batch_id}"
