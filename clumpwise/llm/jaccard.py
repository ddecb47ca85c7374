"""An exact self-join of documents on the Jaccard similarity of their word shingles.

The intersection sizes are the entries of ``A @ A.T``, where ``A`` is the sparse document-by-shingle
matrix. Bounds derived from the set sizes prune that product down to small blocks:

1. Count every shingle across the corpus. Prune documents that share too few shingles with others,
   and deduplicate identical sets.
2. Apply prefix filtering: two sets can only link if they share one of their rarest shingles
   (Bayardo, Ma and Srikant, 2007). These shingles are grouped into cells, so that near duplicates
   usually share just one cell.
3. Multiply the rows of each cell in size-bounded blocks, and discard pairs below their bound.

Shingles are compared by 64-bit hashes. Links are never sampled or capped. Counting the links in a
large cluster of similar but distinct texts is quadratic, and is distributed across tasks. Dropping
duplicates needs no counts, so it skips pairs that are already known to be connected.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, count, explode, struct

from clumpwise.llm.blocks import TextBlocks
from clumpwise.llm.duplicates import CandidateCells, ExactDuplicates
from clumpwise.llm.kernels import shingles
from clumpwise.llm.kernels.tally import total_counts
from clumpwise.llm.keys import document_key, join_results
from clumpwise.operators.joins import join_summary
from clumpwise.sources.scratch import checkpoint, store

SET_SCHEMA = """id bigint, document struct<doc_id: bigint, text_hash: bigint>, size bigint,
    digest binary, shingles binary, prefix array<bigint>"""


def _build_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    blocks = TextBlocks(docs.select("doc_id", "text", document_key()))
    frequencies = blocks.ask(
        partial(shingles.count_shingles, width),
        "keys binary, counts binary",
        partial(total_counts, shingles.KEY_TYPE, shingles.COUNT_TYPE),
    )
    kernel = partial(shingles.describe_sets, width, threshold)
    return blocks.with_replies(frequencies, kernel, SET_SCHEMA)


def _propagate_labels(prefixes: DataFrame) -> DataFrame:
    """Assign each shingle shared by several prefixes to the cell of their minimum ``label``.

    Returns each item with its shared shingles, their ``cells``, and the minimum cell as ``label``.
    """
    postings = prefixes.select("item", "label", explode("prefix").alias("shingle"))
    cells = postings.groupBy("shingle").agg(
        F.min("label").alias("cell"), count("*").alias("n")
    )
    assignments = join_summary(
        postings.drop("label"), checkpoint(cells.filter("n > 1")), ["shingle"], "n"
    )
    return assignments.groupBy("item").agg(
        collect_list("shingle").alias("prefix"),
        collect_set("cell").alias("cells"),
        F.min("cell").alias("label"),
    )


def _build_candidates(
    docs: DataFrame, width: int, threshold: float
) -> tuple[ExactDuplicates, CandidateCells]:
    """Return the documents' deduplicated shingle sets and the candidate cells to compare."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"need width >= 1 and 0 < threshold <= 1, got {width} and {threshold}"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    shingle_sets = ExactDuplicates(_build_shingle_sets(docs, width, threshold_ratio))
    prefixes = shingle_sets.distinct("prefix").select(
        "item", "prefix", col("item").alias("label")
    )
    # The second pass merges the extra cells caused by edits that a few near duplicates share.
    for _ in range(2):
        prefixes = _propagate_labels(checkpoint(prefixes))
    items = store(
        shingle_sets.distinct("size", "shingles").join(
            prefixes.select("item", "cells"), "item"
        )
    )
    return shingle_sets, CandidateCells(
        items, partial(shingles.jaccard_matcher, threshold_ratio)
    )


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than ``width``
    words is a single shingle; a null or blank text has no shingles and no links. Columns other than
    ``doc_id`` and ``text`` are ignored. Returns one row per input row, including duplicates:

    ``doc_id``, ``n_shingles``
    ``component_id``  the smallest id in the row's connected component; null if all ids are null
    ``n_links``       the number of other rows linked directly
    """
    shingle_sets, cells = _build_candidates(docs, width, threshold)
    return shingle_sets.components(cells.all_links()).select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, per component of :func:`jaccard_components`.

    The row with the smallest id is kept. Rows with the same id and text are deduplicated.
    """
    shingle_sets, cells = _build_candidates(docs, width, threshold)
    representatives = (
        shingle_sets.components(cells.spanning_links())
        .filter("kept")
        .select("document")
    )
    rows = docs.select(document_key(), struct("*").alias("row"))
    retained_rows = join_results(rows, store(representatives.distinct()), "inner")
    # Spark also applies this limit before the shuffle, so each task sends one row per document.
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    return (
        retained_rows.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .select("row.*")
    )
