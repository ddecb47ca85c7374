"""Incremental token counts, updated after edits without re-tokenizing whole documents.

Each document has a segment tree. Its leaves are runs of pre-tokens, about 256 characters long,
and each node stores the character and token counts of its subtree. An edit descends the tree to
the affected leaves, re-tokenizes only those, and updates their ancestors' sums. The counts always
match those of a full re-tokenization.

Both public functions return a table that can be persisted and edited again:

``doc_id``, ``text``
``n_tokens``   the number of tokens in the text, excluding special tokens
``n_encoded``  the number of characters tokenized by this call
``tree``       the segment tree
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from clumpwise.llm import settings
from clumpwise.llm.blocks import map_partitions_with_kernel, estimate_row_bytes
from clumpwise.llm.kernels.token_tree import edit_trees, plant_trees
from clumpwise.llm.tokenizer import broadcast_tokenizer
from clumpwise.operators.joins import join_lookup
from clumpwise.sources.scratch import store

TOKEN_COUNT_SCHEMA = (
    "doc_id bigint, text string, n_tokens bigint, n_encoded bigint, tree binary"
)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the tokens in each row's ``text`` and build its segment tree, without a shuffle.

    A null text becomes empty. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    return map_partitions_with_kernel(
        docs.select("doc_id", "text"),
        partial(plant_trees, tokenizer_bc),
        TOKEN_COUNT_SCHEMA,
    )


def _in_slices(docs: DataFrame, edits: DataFrame, texts: DataFrame) -> DataFrame:
    """Union documents and edits, salting ids that are skewed in ``texts`` with a ``slice`` column.

    Each slice gets about one block of the id's rows and a copy of all its edits.
    """
    key = struct(col("doc_id").cast("bigint").alias("doc_id")).alias("key")
    n_blocks = ceil(
        F.sum(estimate_row_bytes()) / settings.BLOCK_BYTES.get(docs.sparkSession)
    )
    slice_counts = texts.groupBy(key).agg(least(count("*"), n_blocks).alias("n_slices"))
    skewed_keys = store(slice_counts.filter("n_slices > 1"))
    if skewed_keys.isEmpty():
        return docs.unionByName(edits, allowMissingColumns=True).withColumn(
            "slice", lit(0)
        )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = join_lookup(df.select("*", key), skewed_keys, ["key"], "left").fillna(
            {"n_slices": 1}
        )
        return joined.select(*df.columns, expr(salt_expr).alias("slice"))

    numbered_docs = store(docs.withColumn("number", monotonically_increasing_id()))
    salted_docs = add_salt(numbered_docs, "pmod(xxhash64(number), n_slices)").drop(
        "number"
    )
    replicated_edits = add_salt(edits, "explode(sequence(0, n_slices - 1))")
    return salted_docs.unionByName(replicated_edits, allowMissingColumns=True)


def apply_edits(
    counted_docs: DataFrame,
    edits: DataFrame,
    tokenizer_path: str,
    source: DataFrame | None = None,
) -> DataFrame:
    """Apply ``edits`` and update the token counts. The tokenizer must match the original count's.

    An edit replaces ``n_deleted`` characters at the zero-based ``position`` with ``inserted``.
    The edits of a ``doc_id`` apply to every row with that id in ``edit_no`` order, with ties broken
    by ``position``, ``n_deleted`` and ``inserted``. Each applies to the result of the previous one.
    Rows are streamed through the task, so there is no limit on edits per document or rows per id.

    A null length or insertion is treated as empty, and out-of-bounds ranges are clamped to the
    text. An edit with a null id, a null position or an unknown id is a no-op.

    The ids and texts are first scanned to detect skew. If ``counted_docs`` is not materialized,
    pass its input documents as ``source`` so that this scan does not tokenize them again.
    """
    texts = counted_docs if source is None else source
    valid_edits = edits.dropna(subset=["doc_id", "position"]).select(
        "doc_id",
        "edit_no",
        "position",
        zeroifnull("n_deleted").alias("n_deleted"),
        col("inserted").alias("text"),
    )
    rows = (
        _in_slices(counted_docs.select("doc_id", "text", "tree"), valid_edits, texts)
        .repartition("doc_id", "slice")
        .sortWithinPartitions(
            "doc_id", "slice", isnull("tree"), *valid_edits.columns[1:]
        )
    )
    tokenizer_bc = broadcast_tokenizer(counted_docs.sparkSession, tokenizer_path)
    return map_partitions_with_kernel(
        rows, partial(edit_trees, tokenizer_bc), TOKEN_COUNT_SCHEMA
    )
