"""Splitting tokenized documents into chunks of bounded length."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from clumpwise.kernels.arrow import Columns
from clumpwise.llm.kernels.encoder import get_worker_encoder
from clumpwise.llm.kernels.ragged import (
    lengths_to_offsets,
    parent_indices,
    pack_lists,
    concat_ranges,
)


def cut_pieces(
    shared, capacity: int, end_id: int, tables: Iterator[pa.Table]
) -> Iterator[Columns]:
    """Tokenize each document, append ``end_id`` and split it into chunks of ``capacity`` tokens.

    The last chunk of a document holds the remainder and may be shorter.
    """
    for docs in tables:
        token_ids, offsets = get_worker_encoder(shared).encode(docs["text"])
        n_tokens = np.diff(offsets) + 1
        n_chunks = -(-n_tokens // capacity)
        row = parent_indices(lengths_to_offsets(n_chunks))
        chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        length = np.minimum(n_tokens[row] - chunk_idx * capacity, capacity)
        yield {
            "doc_id": docs["doc_id"].take(row),
            "piece": chunk_idx,
            "start": chunk_idx * capacity,
            "length": length,
            "ids": pack_lists(
                np.insert(token_ids, offsets[1:], end_id).astype("<u4"),
                lengths_to_offsets(length),
            ),
        }
