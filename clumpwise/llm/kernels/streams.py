"""Splitting a task's stream of Arrow record batches into size-limited tables."""

from collections.abc import Iterable, Iterator

import pyarrow as pa


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield non-empty tables in row order. Only a single-row table may exceed ``max_bytes``."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            half = batch.num_rows // 2
            yield from rebatch_by_bytes(
                [batch.slice(0, half), batch.slice(half)], max_bytes
            )
        elif batch.num_rows:
            yield pa.Table.from_batches([batch])
