"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from clumpwise.llm.contamination import drop_contaminated
from clumpwise.llm.jaccard import drop_near_duplicates
from clumpwise.llm.language import fit_language_model, filter_identified_languages
from clumpwise.llm.packing import pack_pieces, tokenize_and_split
from clumpwise.llm.queries import PACKING_TOKENIZER
from clumpwise.llm.repeats import remove_repeated_spans
from clumpwise.llm.tokenizer import resolve_tokenizer_path
from clumpwise.sources.scratch import store
from clumpwise.sources.tables import read_table, repartition_if_small


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``."""
    return filter_identified_languages(docs, fit_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50+ bytes seen in an earlier document, and drop documents left empty."""
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return remove_repeated_spans(docs, width=50).withColumn("n_chars", n_chars)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark`` passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ``ids`` and position in a 2,048-token sequence."""
    packed_df = pack_pieces(
        tokenize_and_split(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    )
    columns = (
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )
    return packed_df.withColumn("ids_crc32", crc32("ids")).select(*columns)


STAGES = [
    ("language", filter_language),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, repartition_if_small(docs), sf_dir))
    return docs
