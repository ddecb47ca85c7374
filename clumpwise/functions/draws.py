"""Pseudo-random values hashed from a row's key, deterministic across retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

HASH_RANGE = 2**32


def portable_hash(key: Column, seed: int) -> Column:
    """Hash a key to an integer below ``HASH_RANGE``.

    Uses the first eight hex digits of the MD5 of ``seed:key``, so any tool that supports MD5 can
    reproduce the same samples.
    """
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def uniform_hash(key: Column | str, seed: int | str) -> Column:
    """Cheaply hash a key to a uniform value in [0, 1). Different seeds give independent values."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)
