"""A segment tree over a text, whose leaves are runs of pre-tokens between safe split points."""

import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from clumpwise.kernels.arrow import Columns, batch_by_size
from clumpwise.llm.kernels.encoder import CachingEncoder, get_worker_encoder
from clumpwise.llm.kernels.ragged import iter_strings

LEAF_CHARS = 256
# Match LEAF_CHARS characters and extend to the next safe split point, or match the whole
# remainder if it is at most twice that long.
LEAF_PATTERN = re.compile(
    rf".{{1,{2 * LEAF_CHARS}}}+\Z|.{{{LEAF_CHARS}}}.*?(?:(?<=\S)(?=[ \n])|\Z)",
    re.DOTALL,
)
BATCH_CHARS = 2**22


def _build_segment_tree(leaves: list[int]) -> list[int]:
    """Build an array-backed tree: node 1 is the root, and node ``n`` sums ``2n`` and ``2n + 1``."""
    nodes = [0] * len(leaves) + leaves
    for node in range(len(leaves) - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes


def _update_leaf(nodes: list[int], leaf: int, value: int) -> None:
    node = len(nodes) // 2 + leaf
    delta = value - nodes[node]
    while node:
        nodes[node] += delta
        node //= 2


class TokenTree:
    """Character and token counts for every subtree. Edited leaves are ``stale`` until recounted."""

    def __init__(self, texts: list[str], token_counts: list[int], stale: set[int]):
        self._lay_out(texts, token_counts, stale)

    def _lay_out(
        self, texts: list[str], token_counts: list[int], stale: set[int]
    ) -> None:
        n_padding = 2 ** max(len(texts) - 1, 0).bit_length() - len(texts)
        self.texts, self.stale = texts + [""] * n_padding, stale
        self.chars = _build_segment_tree(list(map(len, self.texts)))
        self.tokens = _build_segment_tree(token_counts + [0] * n_padding)

    @classmethod
    def over(cls, text: str) -> "TokenTree":
        """Build a tree from a text, with every leaf marked stale."""
        texts = LEAF_PATTERN.findall(text)
        return cls(texts, [0] * len(texts), set(range(len(texts))))

    @classmethod
    def load(cls, text: str, serialized: bytes) -> "TokenTree":
        """Deserialize the tree that :meth:`dump` produced for this text."""
        tree = cls([], [], set())
        tree.chars, tree.tokens = (
            np.frombuffer(serialized, "<u4").reshape(2, -1).tolist()
        )
        if tree.chars[1] != len(text):
            raise ValueError("a text was changed without its token tree")
        offsets = accumulate(tree.chars[len(tree.chars) // 2 :], initial=0)
        tree.texts = [text[start:stop] for start, stop in pairwise(offsets)]
        return tree

    def dump(self) -> bytes:
        """Serialize all counts as little-endian 32-bit integers."""
        return np.array([self.chars, self.tokens], "<u4").tobytes()

    def _locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position``, clamped to the text's end, and its start offset."""
        position = min(position, self.chars[1] - 1)
        node, start = 1, 0
        while node < len(self.texts):
            node *= 2
            if start + self.chars[node] <= position:
                node, start = node + 1, start + self.chars[node]
        return node - len(self.texts), start

    def edit(self, position: int, n_deleted: int, inserted: str) -> None:
        """Replace a character range. Out-of-range positions and lengths are clamped to the text."""
        position = max(min(position, self.chars[1]), 0)
        end = position + max(n_deleted, 0)
        # Include one unchanged character on each side so the region's split points stay safe.
        (first, start), (last, _) = self._locate(max(position - 1, 0)), self._locate(
            end
        )
        region = "".join(self.texts[first : last + 1])
        texts = LEAF_PATTERN.findall(
            region[: position - start] + inserted + region[end - start :]
        )
        n_added = len(texts) - (last + 1 - first)
        if n_added > 0:
            self._insert_leaves(last + 1, n_added)
        for leaf, text in enumerate(texts + [""] * -n_added, first):
            self.texts[leaf] = text
            self.stale.add(leaf)
            _update_leaf(self.chars, leaf, len(text))

    def _insert_leaves(self, index: int, count: int) -> None:
        """Insert empty leaves at ``index`` and rebuild the tree from the existing counts."""
        end = max(self._locate(self.chars[1])[0] + 1, index)
        texts = self.texts[:end]
        token_counts = self.tokens[len(self.texts) :][:end]
        texts[index:index], token_counts[index:index] = [""] * count, [0] * count
        stale = {leaf + count * (leaf >= index) for leaf in self.stale if leaf < end}
        self._lay_out(texts, token_counts, stale)


def _recount_stale_leaves(encoder: CachingEncoder, trees: list[TokenTree]) -> None:
    """Encode the stale leaves of all trees in one batch and propagate their token counts."""
    leaves = [(tree, leaf) for tree in trees for leaf in tree.stale]
    _, offsets = encoder.encode(
        pa.array([tree.texts[leaf] for tree, leaf in leaves], pa.string())
    )
    for (tree, leaf), count in zip(leaves, np.diff(offsets).tolist()):
        _update_leaf(tree.tokens, leaf, count)


def _iter_token_counts(
    shared, docs: Iterable[tuple[int | None, TokenTree]]
) -> Iterator[Columns]:
    for batch in batch_by_size(
        docs, BATCH_CHARS, lambda doc: doc[1].chars[1] + LEAF_CHARS
    ):
        doc_ids, trees = zip(*batch)
        _recount_stale_leaves(get_worker_encoder(shared), trees)
        yield {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "text": ["".join(tree.texts).encode() for tree in trees],
            "n_tokens": [tree.tokens[1] for tree in trees],
            "n_encoded": [
                sum(len(tree.texts[leaf]) for leaf in tree.stale) for tree in trees
            ],
            "tree": [tree.dump() for tree in trees],
        }


def _rows(tables: Iterator[pa.Table], *columns: str) -> Iterator[tuple]:
    for table in tables:
        yield from zip(
            iter_strings(table["text"]), *(table[name].to_pylist() for name in columns)
        )


def plant_trees(shared, tables: Iterator[pa.Table]) -> Iterator[Columns]:
    """Encode each text in full and build its token tree."""
    docs = ((doc_id, TokenTree.over(text)) for text, doc_id in _rows(tables, "doc_id"))
    return _iter_token_counts(shared, docs)


def edit_trees(shared, tables: Iterator[pa.Table]) -> Iterator[Columns]:
    """Apply an ordered stream of edits to their token trees.

    Rows must be grouped by ``doc_id`` and ``slice``, with all ``tree`` rows before the edits.
    """

    def iter_edited_trees() -> Iterator[tuple[int | None, TokenTree]]:
        rows = _rows(tables, "doc_id", "slice", "tree", "position", "n_deleted")
        for (doc_id, _), group in groupby(rows, itemgetter(1, 2)):
            trees = []
            for text, _, _, serialized, position, n_deleted in group:
                if serialized is not None:
                    trees.append(TokenTree.load(text, serialized))
                else:
                    for tree in trees:
                        tree.edit(position, n_deleted, text)
            yield from ((doc_id, tree) for tree in trees)

    return _iter_token_counts(shared, iter_edited_trees())
