"""Base class and helpers for checkpointed streaming jobs with exactly-once batch writes."""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clumpwise.kernels.arrow import first_of_each
from clumpwise.operators.tasks import map_chunks

COMPACTION_ROWS = 100_000


def once_per_event(stream: DataFrame, key: str = "event_id") -> DataFrame:
    """Deduplicate events by ``key``, no matter how late a duplicate arrives.

    Streaming ``dropDuplicates`` shuffles all copies of an event to one task, so each task first
    deduplicates its own rows to limit skew.
    """
    kernel = partial(first_of_each, key=key)
    return map_chunks(
        stream, kernel, stream.schema.toDDL(), COMPACTION_ROWS
    ).dropDuplicates([key])


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``folder``.

    A new instance with the same folder resumes from the checkpoint.
    """

    input_schema: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a failure, this is retried with the same rows and ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query on any stream with ``input_schema``, passing options to ``trigger``."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.store)
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, input_path: str) -> None:
        """Process the Parquet files added to ``input_path`` since the last run, then stop."""
        stream = self.spark.readStream.schema(self.input_schema).parquet(input_path)
        self.start(stream, availableNow=True).awaitTermination()

    def replay(self, archive_df: DataFrame, n_deliveries: int = 2) -> DataFrame:
        """Backfill from an archived feed and return the result.

        All rows are delivered in ``n_deliveries`` random splits. The job stops and resumes between
        splits, as it would between scheduled runs.
        """
        input_path = f"{self.folder}/inbox"
        for split_df in archive_df.randomSplit([1.0] * n_deliveries, seed=0):
            split_df.write.mode("append").parquet(input_path)
            self.catch_up(input_path)
        return self.result()
