"""Pack tokenized documents into as few training sequences as possible, splitting only documents
that exceed the sequence capacity.

Only the length histogram is collected and only the resulting plan is broadcast; both are bounded
by the sequence capacity. Each piece is assigned to a slot based on its rank by length.
"""

from collections import Counter
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clumpwise.llm.blocks import map_partitions_with_kernel
from clumpwise.llm.kernels.pieces import cut_pieces
from clumpwise.llm.patterns import PackingPlan, plan_packing
from clumpwise.llm.tokenizer import broadcast_tokenizer
from clumpwise.operators.ranking import with_row_number
from clumpwise.sources.scratch import store
from clumpwise.sources.tables import create_local_table

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
SLOT_SCHEMA = """length bigint, first_sequence bigint, first_offset bigint, per_sequence bigint,
    first_rank bigint, last_rank bigint"""


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize ``text``, append ``eos_token_id``, and split documents longer than ``capacity``.

    A null or empty text yields only the EOS token. Columns other than ``doc_id`` and ``text`` are
    ignored. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, and ``ids`` as little-endian unsigned 32-bit integers.
    """
    if capacity < 1:
        raise ValueError(f"the capacity must be at least 1, got {capacity}")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    kernel = partial(cut_pieces, tokenizer_bc, capacity, eos_token_id)
    return map_partitions_with_kernel(
        docs.select("doc_id", "text"), kernel, PIECE_SCHEMA
    )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_bin = when(col("length").between(1, capacity), col("length")).otherwise(0)
    lengths, counts = pieces.groupBy(length_bin).count().toArrow().columns
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[lengths.to_numpy()] = counts.to_numpy()
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}"
        )
    return histogram


def _build_slot_table(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Build one row per pattern and piece length, mapping a range of ranks to sequence slots."""
    placements, n_sequences = [], 0
    for pattern, count in sorted(plan.items()):
        for length, per_sequence in Counter(pattern).items():
            offset = sum(pattern[: pattern.index(length)])
            placements.append(
                (length, n_sequences, offset, per_sequence, count * per_sequence)
            )
        n_sequences += count
    slots, rank = [], 0
    for *placement, n_pieces in sorted(placements):
        slots.append((*placement, rank, rank + n_pieces - 1))
        rank += n_pieces
    return create_local_table(spark, slots, SLOT_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence based on ``length``.

    Sequences are numbered from 0 and filled contiguously. Every row gets its own slot, including
    duplicates. Pieces of equal length are ordered by a hash of ``keys``, which mixes the documents
    deterministically. Existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    rows = store(
        pieces.select(
            struct("*").alias("row"),
            "length",
            xxhash64(*keys).alias("draw"),
            monotonically_increasing_id().alias("row_id"),
        )
    )
    slots = _build_slot_table(
        pieces.sparkSession, plan_packing(_compute_length_histogram(rows, capacity))
    )
    assignments = (
        with_row_number(rows.drop("row"), "rank", ["length", "draw", "row_id"])
        .join(broadcast(slots), "length")
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "row_id",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    row = col("row")
    for name in "sequence_id", "offset":
        row = row.withField(name, col(name))
    return rows.join(assignments, "row_id").select(row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x)).alias(
            "ids"
        ),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
