"""Language identification with calibrated scores and a rejection threshold.

The classifier is fitted on a bounded sample of labelled texts. Inference then reads each text in
full within its partition, without a shuffle.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from clumpwise.functions.draws import uniform_hash
from clumpwise.llm.blocks import kernel_to_column
from clumpwise.llm.kernels import subwords
from clumpwise.llm.kernels.ragged import unpack_lists
from clumpwise.llm.kernels.subwords import LanguageModel
from clumpwise.operators.joins import join_summary
from clumpwise.sources.scratch import checkpoint

UNDETERMINED = "und"
# Every Nth example is held out from training to calibrate the scores.
CALIBRATION_STRIDE = 8


def _sample_balanced_examples(docs: DataFrame, max_examples: int) -> DataFrame:
    """Sample deduplicated examples, roughly balanced across the languages that have enough data."""
    labelled_df = docs.select(col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    lang_counts_df = checkpoint(labelled_df.groupBy("lang").count())
    max_per_language = max_examples / max(lang_counts_df.count(), 1)
    sampled_df = (
        join_summary(labelled_df, lang_counts_df, ["lang"], "count")
        .withColumn("turn", uniform_hash("text", "language") * col("count"))
        .filter((col("turn") < max_per_language) & col("text").rlike(r"\p{L}"))
    )
    example = kernel_to_column(
        docs.sparkSession, subwords.snippets, "example binary", "text"
    )["example"]
    examples_df = (
        sampled_df.select("turn", "lang", example.alias("example")).dropna().distinct()
    )
    return examples_df.orderBy("turn", "lang").limit(max_examples)


def fit_language_model(
    docs: DataFrame, max_examples: int = 8_000
) -> LanguageModel | None:
    """Fit a classifier that predicts ``lang`` from ``text``; return None if no rows are usable.

    Rows with no language or no letters are ignored, and duplicate texts count once. At most
    ``max_examples`` texts are used. Executors reduce each to 2 KB of snippets sampled across the
    text, and only those snippets are collected to the driver.
    """
    sample = _sample_balanced_examples(docs, max_examples).toArrow()
    if not sample.num_rows:
        return None
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    examples = unpack_lists(sample["example"], np.uint32)[0].reshape(
        len(labels), subwords.SNIPPETS, -1
    )
    held_out = np.arange(1, len(labels) + 1) % CALIBRATION_STRIDE == 0
    model = subwords.train(tuple(languages), examples[~held_out], labels[~held_out])
    return (
        subwords.calibrate(model, examples[held_out], labels[held_out])
        if held_out.any()
        else model
    )


def identify_language(
    docs: DataFrame, model: LanguageModel | None, min_score: float = 0.5
) -> DataFrame:
    """Predict the language of each row's ``text``, adding or overwriting the following columns.

    ``lang_pred``  the most likely language; ``und`` if the text is null or has no letters, or if
                   there is no model. Ties resolve to the first language in sort order.
    ``score``      the calibrated probability that the prediction is correct; 0 for ``und``
    ``rejected``   true for ``und`` or a score below ``min_score``, e.g. for an unseen script
    """
    spark = docs.sparkSession
    prediction = struct(
        lit(None).cast("string").alias("lang_pred"), lit(0.0).alias("score")
    )
    if model is not None:
        # Safe to broadcast: the bucket count and embedding dimensions fix the model size at 8 MB.
        broadcast_model = spark.sparkContext.broadcast(model)
        schema = "lang_pred string, score double"
        prediction = kernel_to_column(
            spark, lambda texts: broadcast_model.value.predict(texts), schema, "text"
        )
    result = col("lang_pred")
    return docs.withColumn("lang_pred", prediction).withColumns(
        {
            "lang_pred": coalesce(result["lang_pred"], lit(UNDETERMINED)),
            "score": result["score"],
            "rejected": result["lang_pred"].isNull() | (result["score"] < min_score),
        }
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel | None, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`identify_language` does not reject, unchanged."""
    nested_df = docs.select("text", struct("*").alias("row"))
    return (
        identify_language(nested_df, model, min_score)
        .filter("NOT rejected")
        .select("row.*")
    )
