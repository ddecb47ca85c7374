"""JSON metadata files that a job writes alongside its tables."""

import json
import logging

from pyspark.sql import SparkSession

from clumpwise.sources.files import StoragePath

log = logging.getLogger(__name__)


def report_counts(
    spark: SparkSession, folder: str, job_name: str, **counts: int
) -> None:
    """Log what a job kept and dropped, and store it as ``<job>_counts.json`` for monitoring."""
    counts_json = json.dumps(counts)
    log.info("%s: %s", job_name, counts_json)
    StoragePath(spark, f"{folder}/{job_name}_counts.json").write_text(counts_json)


def bind_folder_parameters(spark: SparkSession, folder: str, parameters: dict) -> None:
    """Save ``parameters`` in ``folder`` on first use; raise ``ValueError`` if they later differ."""
    manifest = StoragePath(spark, f"{folder}/parameters.json")
    if not manifest.exists():
        manifest.write_text(json.dumps(parameters))
    saved_parameters = json.loads(manifest.read_text())
    if saved_parameters != parameters:
        raise ValueError(
            f"{folder} holds progress for {saved_parameters}, not for {parameters}"
        )
