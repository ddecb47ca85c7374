"""Helpers for batching rows and converting them between Arrow and NumPy.

A kernel takes Arrow tables and yields dictionaries of equal-length columns. Points are stored as
a matrix with one row per coordinate and one column per point.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Columns = dict[str, np.ndarray | pa.Array | pa.ChunkedArray | list]
Kernel = Callable[..., Iterator[Columns]]

MAX_BATCH_ROWS = 65_536


def to_coordinate_matrix(table: pa.Table, column: str = "features") -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a (dimensions, points) matrix."""
    vectors, start = table[column], 0
    matrix = np.empty(
        (len(vectors[0]), table.num_rows), vectors.type.value_type.to_pandas_dtype()
    )
    for chunk in vectors.chunks:
        flat = pc.list_flatten(chunk).to_numpy(zero_copy_only=False)
        matrix[:, start : start + len(chunk)] = flat.reshape(len(chunk), len(matrix)).T
        start += len(chunk)
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_sparse_entries(values: np.ndarray) -> Columns:
    """Return the flat index (``cell``) and ``value`` of each non-zero element of an array."""
    indices = np.flatnonzero(values)
    return {"cell": indices, "value": values.ravel()[indices]}


def table_to_columns(table: pa.Table) -> Columns:
    """Convert a table to a dictionary of columns, for kernels that pass their input through."""
    return dict(zip(table.column_names, table.columns))


def first_of_each(chunk: pa.Table, key: str) -> Iterator[Columns]:
    """Deduplicate a chunk on an integer key, keeping the first row for each value."""
    _, first_indices = np.unique(chunk[key].to_numpy(), return_index=True)
    yield table_to_columns(chunk.take(first_indices))


def batch_by_size(
    items: Iterable, target_size: int, size_fn: Callable[..., int]
) -> Iterator[list]:
    """Group consecutive items into non-empty batches with a total size of about ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch_size:
        yield batch


def align_to_runs(tables: Iterable[pa.Table], run_length: int) -> Iterator[pa.Table]:
    """Rebatch rows into non-empty tables whose row counts are multiples of ``run_length``."""
    remainder = []
    for table in tables:
        table = pa.concat_tables([*remainder, table])
        n_aligned = table.num_rows - table.num_rows % run_length
        remainder = [table.slice(n_aligned)] * (n_aligned < table.num_rows)
        if n_aligned:
            yield table.slice(0, n_aligned)


def run_kernel(
    kernel: Kernel,
    table: pa.Table,
    keys: list[str],
    schema: pa.Schema,
    *other_tables: pa.Table,
) -> Iterator[pa.RecordBatch]:
    """Run a kernel, add the grouping ``keys`` to each output row and cast to ``schema``."""
    # Very large coordinates overflow to infinity, which the kernels treat as out of range.
    with np.errstate(over="ignore", invalid="ignore"):
        for columns in kernel(table, *other_tables):
            n_rows = len(next(iter(columns.values())))
            columns |= {key: pa.repeat(table[key][0], n_rows) for key in keys}
            output = pa.table({name: columns[name] for name in schema.names})
            yield from output.cast(schema).to_batches(MAX_BATCH_ROWS)


def iter_probe_batches(
    batches: Iterable[pa.RecordBatch], batch_rows: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Buffer a group's targets and stream its probes. Rows must be sorted by ``is_probe``.

    Yields about ``batch_rows`` probes at a time with all targets, or nothing if a side is empty.
    The target table is the same object each time, so a kernel can cache data derived from it.
    """
    target_batches = []

    def iter_probe_slices() -> Iterator[pa.RecordBatch]:
        seen_probe = False
        for batch in batches:
            n_targets = batch["is_probe"].false_count
            if n_targets:
                if seen_probe or batch["is_probe"][:n_targets].true_count:
                    raise ValueError(
                        "the targets of a group must come before its probes"
                    )
                target_batches.append(batch[:n_targets])
            for start in range(n_targets, len(batch), batch_rows):
                seen_probe = True
                yield batch.slice(start, batch_rows)

    target_table = None
    for probe_slices in batch_by_size(iter_probe_slices(), batch_rows, len):
        if target_batches:
            target_table = target_table or pa.Table.from_batches(target_batches)
            yield pa.Table.from_batches(probe_slices), target_table
