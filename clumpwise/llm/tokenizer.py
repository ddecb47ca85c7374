"""Locate tokenizer definitions and broadcast them to the executors."""

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

from clumpwise.sources.files import StoragePath

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, by default the local ``TOKENIZER_DIR``."""
    folder = folder or f"file://{os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}"
    return f"{folder}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file (a few megabytes) so executors need no local copy."""
    return spark.sparkContext.broadcast(
        {"definition": StoragePath(spark, path).read_text()}
    )
