"""Queries that apply the corpus operators to a folder of tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from clumpwise.llm.contamination import find_contamination
from clumpwise.llm.embeddings import cosine_components
from clumpwise.llm.jaccard import jaccard_components
from clumpwise.llm.language import fit_language_model, identify_language
from clumpwise.llm.likelihood import score_likelihood
from clumpwise.llm.main_text import extract_main_text
from clumpwise.llm.packing import pack_pieces, tokenize_and_split
from clumpwise.llm.repeats import find_repeated_spans
from clumpwise.llm.tokenizer import resolve_tokenizer_path
from clumpwise.sources.tables import read_table, repartition_if_small

PACKING_TOKENIZER = "word_bpe_49k.json"
HELD_OUT_FOLD = 2


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents"))


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the held-out evaluation fold; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(HELD_OUT_FOLD)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the labels.

    ``held_out`` flags the remaining quarter, which can be used to measure accuracy.
    """
    docs = _read_documents(spark, folder)
    model = fit_language_model(docs.filter(~_is_held_out(4)))
    texts = docs.select("doc_id", _is_held_out(4).alias("held_out"), "text")
    return identify_language(texts, model).drop("text")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by a Jaccard similarity of at least 0.9 on 3-word shingles."""
    return jaccard_components(
        read_table(spark, folder, "documents"), width=3, threshold=0.9
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's log10 probability under a Markov model fit on 6/7 of the corpus."""
    return score_likelihood(_read_documents(spark, folder), _is_held_out(7))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings by cosine similarity >= 0.95 and flag each group's lowest id as ``kept``."""
    components = cosine_components(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )
    return components.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report what 50-byte substring deduplication removes per document, and hash the remainder."""
    return find_repeated_spans(read_table(spark, folder, "documents"), width=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = tokenize_and_split(
        _read_documents(spark, folder), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing its host's template boilerplate."""
    texts = extract_main_text(repartition_if_small(read_table(spark, folder, "pages")))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matched items.

    A document is ``contaminated`` if at least 5% of its words are covered.
    """
    overlap = find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
