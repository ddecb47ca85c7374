"""Exact substring deduplication: remove passages found in an earlier document (Lee et al., 2022).

Comparing every pair of shards in a corpus would be quadratic, so text is partitioned into shards
by content:

1. Count anchors, a few per window, across the corpus. They prune text that cannot be a duplicate
   and give equal windows the same partition key (``family``). No window is lost to sampling.
2. Each task receives whole families and splits them into shards. It builds a suffix array and LCP
   array per shard, and merges shards that share a family by binary search.
3. Join only the matched spans, not the texts, back to the documents.

Hashes are used only for partitioning; window equality is always checked on the bytes.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    length,
    octet_length,
    size,
    struct,
    when,
    zeroifnull,
)

from clumpwise.llm import settings
from clumpwise.llm.blocks import (
    ROW_BYTES,
    TextBlocks,
    choose_group_count,
    map_bundles,
    kernel_to_column,
)
from clumpwise.llm.kernels import anchors
from clumpwise.llm.kernels.spans import cut_spans
from clumpwise.llm.kernels.suffixes import find_repeats
from clumpwise.llm.keys import document_key, join_results
from clumpwise.sources.scratch import store

SEGMENT_SCHEMA = """block int, stretch int, doc_id bigint, start int, length int, repeated boolean,
    document struct<doc_id: bigint, text_hash: bigint>, piece bigint, family bigint, bytes binary"""
SPAN_REMOVAL_SCHEMA = "spans array<struct<start: int, stop: int>>, kept binary"


def _split_into_segments(docs: DataFrame, width: int) -> DataFrame:
    spark = docs.sparkSession
    keyed_docs = docs.select(col("doc_id").cast("bigint"), "text", document_key())
    blocks = TextBlocks(
        keyed_docs.filter(f"doc_id IS NOT NULL AND octet_length(text) >= {width}")
    )
    thresholds = settings.FREQUENT_PASSAGE_THRESHOLD.get(
        spark
    ), settings.HOT_PASSAGE_THRESHOLD.get(spark)
    routes = blocks.ask(
        partial(anchors.count_anchors, width),
        "keys binary, counts binary, zones binary",
        partial(anchors.choose_routes, *thresholds),
    )
    return store(
        blocks.with_replies(
            routes, partial(anchors.cut_stretches, width), SEGMENT_SCHEMA
        )
    )


def _search(pieces: DataFrame, width: int) -> DataFrame:
    """Find the spans of each piece that also occur in earlier documents.

    "Earlier" is relative to the first document in the block that contains the piece.
    """
    spark = pieces.sparkSession
    (total_bytes,) = pieces.select(F.sum(col("length") + ROW_BYTES)).first()
    return map_bundles(
        pieces.select("block", "piece", "doc_id", "family", "bytes"),
        ["family"],
        choose_group_count(spark, total_bytes, settings.BLOCK_BYTES.get(spark)),
        partial(find_repeats, width, settings.SHARD_BYTES.get(spark)),
        "block int, piece bigint, start int, length int",
    )


def _map_spans_to_outer(
    spans: DataFrame, inner_key: str, segments: DataFrame, outer_key: str
) -> DataFrame:
    """Convert spans within ``inner_key`` texts to spans of the enclosing ``outer_key`` texts."""
    partial_spans = (
        segments.filter("NOT repeated")
        .select("block", inner_key, outer_key, col("start").alias("origin"))
        .join(spans, ["block", inner_key])
        .selectExpr("block", outer_key, "origin + start AS start", "length")
    )
    return partial_spans.unionByName(
        segments.filter("repeated").select(partial_spans.columns)
    )


def _find_spans(docs: DataFrame, width: int) -> DataFrame:
    """Return the possibly overlapping duplicate ``spans`` of each ``document`` that has any."""
    segments = _split_into_segments(docs, width)
    piece_spans = _search(segments.filter("bytes IS NOT NULL"), width)
    stretch_spans = _map_spans_to_outer(
        piece_spans, "piece", segments.filter("piece IS NOT NULL"), "stretch"
    )
    document_spans = _map_spans_to_outer(
        stretch_spans, "stretch", segments.filter("piece IS NULL"), "document"
    )
    span = struct("start", (col("start") + col("length")).alias("stop"))
    return store(
        document_spans.groupBy("document").agg(collect_set(span).alias("spans"))
    )


def _remove_spans(docs: DataFrame, width: int, whole_characters: bool) -> DataFrame:
    """Return each input ``row`` with a ``cut`` struct of its removed spans and remaining bytes."""
    if width < 2:
        raise ValueError(f"a repeat must be at least 2 bytes wide, got {width}")
    rows = docs.select(document_key(), struct("*").alias("row"))
    kernel = partial(cut_spans, whole_characters)
    removal = kernel_to_column(
        docs.sparkSession,
        kernel,
        SPAN_REMOVAL_SCHEMA,
        col("row.text").alias("text"),
        "spans",
    )
    return join_results(rows, _find_spans(docs, width)).select(
        "row", removal.alias("cut")
    )


def find_repeated_spans(docs: DataFrame, width: int = 50) -> DataFrame:
    """Find all bytes covered by a ``width``-byte substring that also occurs in a lower ``doc_id``.

    Texts are compared as UTF-8 bytes, null is treated as empty, and matching uses the original
    input. Repeats within a document or between rows with the same id do not count. Rows with a
    null id are excluded from matching. Other columns are ignored. Returns one row per input row:

    ``doc_id``, ``n_bytes``
    ``spans``  the maximal runs of duplicate bytes, as zero-based ``[start, stop)`` ranges
    ``kept``   the remaining bytes, concatenated; multi-byte characters may be split
    """
    n_bytes = zeroifnull(octet_length("row.text")).cast("bigint").alias("n_bytes")
    return _remove_spans(docs, width, whole_characters=False).select(
        "row.doc_id", n_bytes, "cut.*"
    )


def remove_repeated_spans(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``, keeping all columns.

    A partially covered character is removed entirely, and a row is dropped if all its text is
    removed. Rows without duplicate spans, including null and empty texts, are unchanged.
    """
    is_unchanged = size("cut.spans") == 0
    text = when(is_unchanged, col("row.text")).otherwise(col("cut.kept").cast("string"))
    rows = _remove_spans(docs, width, whole_characters=True).filter(
        is_unchanged | (length("cut.kept") > 0)
    )
    return rows.select(col("row").withField("text", text).alias("row")).select("row.*")
