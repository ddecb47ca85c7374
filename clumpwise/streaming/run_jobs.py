"""Streaming aggregation of run logs while an experiment is still appending to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from clumpwise.functions.numbers import sample_std
from clumpwise.sources.run_logs import parse_runs
from clumpwise.streaming.batch_table import BatchTable, merge_latest_by_key
from clumpwise.streaming.job import StreamJob

SETTING_COLUMNS = ("log_name", "cores", "percentage")


class RunTimes(StreamJob):
    """Maintains runtime statistics for each experiment setting. Malformed lines are skipped."""

    input_schema = "line_id bigint, log_name string, raw_line string"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BatchTable(
            spark,
            f"{folder}/summary",
            "log_name string, cores int, percentage double, n_runs bigint, mean_runtime double,"
            " std_runtime double, min_runtime double, max_runtime double",
            merge_latest_by_key(SETTING_COLUMNS),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_df = parse_runs(stream).filter("is_valid")
        # The state store treats -0.0 and 0.0 as different keys; adding 0 normalizes both to 0.0.
        runs = valid_df.withColumn("percentage", expr("percentage + 0"))
        return runs.groupBy(*SETTING_COLUMNS).agg(
            count("*").alias("n_runs"),
            avg("runtime").alias("mean_runtime"),
            sample_std("runtime").alias("std_runtime"),
            F.min("runtime").alias("min_runtime"),
            F.max("runtime").alias("max_runtime"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return ``n_runs`` and the runtime mean, stddev, min and max per log and setting."""
        return self.table.read()
