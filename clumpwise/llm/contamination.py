"""Finding and removing benchmark passages in training documents, with built-in functions only.

The hashes of the benchmark's word windows are broadcast as a set of bounded size. Documents are
scanned where they lie, and only windows whose hash is in the set go on to be compared, word for
word, with the benchmark.

Words are what lies between ASCII characters other than letters and digits, with A to Z in lower
case. A *window* is ``width`` consecutive words of an item, or the whole of a shorter item. A word
of a document is *hit* if it lies in an occurrence of a window.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from clumpwise.llm.keys import document_key, join_results
from clumpwise.operators.joins import join_lookup
from clumpwise.sources.scratch import store

SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD_PATTERN = f"[^{SEPARATORS}]+"
WORD_WITH_SEPARATORS_PATTERN = f"{WORD_PATTERN}[{SEPARATORS}]*"
# A hash set has so many rows at most, each with a bit for 64 hash values.
SET_ROWS = 2**21


def _words(text: str) -> Column:
    lowered = translate(text, ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def _windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Each distinct ``window``, with the ``items`` that hold it."""
    items = benchmark.select(
        col("item_id").cast("string"), _words("text").alias("words")
    )
    last_start = greatest(size("words") - width + 1, lit(1))
    return store(
        items.filter(size("words") > 0)
        .select("*", explode(sequence(lit(1), last_start)).alias("start"))
        .groupBy(F.slice("words", col("start"), width).alias("window"))
        .agg(collect_set("item_id").alias("items"))
    )


def _hash_bucket(value: Column) -> Column:
    return pmod(xxhash64(value), SET_ROWS).alias("slot")


def _find_candidate_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """The ``window`` at each ``start`` in a ``document`` whose hash is that of a benchmark's."""
    window = col("window")
    bit = expr("shiftleft(1L, int(shiftrightunsigned(xxhash64(window), 58)))")
    hash_set = windows.groupBy(_hash_bucket(window)).agg(bit_or(bit).alias("bits"))
    # Short items give windows of many lengths; a word starts only those that it can start.
    openings = windows.groupBy(_hash_bucket(window[0])).agg(
        collect_set(size(window)).alias("sizes")
    )
    return (
        docs.select(document_key(), _words("text").alias("words"))
        .select("*", posexplode_outer("words").alias("start", "word"))
        .withColumn("slot", _hash_bucket(col("word")))
        .join(broadcast(openings), "slot")
        .select("document", "words", "start", explode("sizes").alias("size"))
        .selectExpr("document", "start", "slice(words, start + 1, size) AS window")
        .withColumn("slot", _hash_bucket(window))
        .join(broadcast(hash_set), "slot")
        .filter(col("bits").bitwiseAND(bit) != 0)
        .select("document", "start", "window")
    )


def _consecutive_ranges(places: Column) -> Column:
    """The maximal runs in sorted whole numbers, each from ``start`` up to ``stop``."""
    firsts = F.filter(
        places, lambda place, i: ~get(places, i - 1).eqNullSafe(place - 1)
    )
    lasts = F.filter(places, lambda place, i: ~get(places, i + 1).eqNullSafe(place + 1))
    return zip_with(
        firsts, lasts, lambda a, b: struct(a.alias("start"), (b + 1).alias("stop"))
    )


def _collect_sorted_union(lists: Column | str) -> Column:
    return sort_array(array_distinct(flatten(collect_set(lists))))


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, width: int
) -> DataFrame:
    """``n_hit``, ``spans`` and ``items`` of each ``document`` that has a hit."""
    if width < 1:
        raise ValueError(f"a window must have at least 1 word, got {width}")
    windows = _windows(benchmark, width)
    verified = join_lookup(
        store(_find_candidate_windows(docs, windows)), windows, ["window"]
    )
    covered = sequence("start", col("start") + size("window") - 1)
    return store(
        verified.groupBy("document")
        .agg(
            _collect_sorted_union(covered).alias("places"),
            _collect_sorted_union("items").alias("items"),
        )
        .withColumns(
            {"n_hit": size("places"), "spans": _consecutive_ranges(col("places"))}
        )
        .drop("places")
    )


def _is_contaminated(n_words: Column, min_share: float) -> Column:
    return when(col("n_hit") > 0, col("n_hit") / n_words >= min_share).otherwise(False)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 13, min_share: float = 0.05
) -> DataFrame:
    """Report what each row of ``docs`` (``doc_id``, ``text``) holds of the ``benchmark``.

    A null text has no words. Items that share an ``item_id`` count as one, and an item with a null
    id hits words without being listed. Other columns are ignored. Returns one row per input row:

    ``doc_id``, ``n_words``, ``n_hit``
    ``spans``         the maximal runs of hit words, from ``start`` up to ``stop``, counted from 0
    ``items``         the ids of the items with a window in the text, as sorted strings
    ``contaminated``  whether words are hit, and at least ``min_share`` of them
    """
    n_words = (
        zeroifnull(regexp_count("text", lit(WORD_PATTERN)))
        .cast("bigint")
        .alias("n_words")
    )
    rows = docs.select("doc_id", document_key(), n_words)
    return join_results(rows, _find_benchmark_hits(docs, benchmark, width)).select(
        "doc_id",
        "n_words",
        zeroifnull("n_hit").cast("bigint").alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("items", array()).alias("items"),
        _is_contaminated(col("n_words"), min_share).alias("contaminated"),
    )


def _join_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, width: int
) -> DataFrame:
    rows = docs.select(document_key(), struct("*").alias("row"))
    return join_results(rows, _find_benchmark_hits(docs, benchmark, width))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 13, min_share: float = 0.05
) -> DataFrame:
    """The rows of ``docs`` that :func:`find_contamination` does not mark, unchanged."""
    contaminated = _is_contaminated(
        regexp_count("row.text", lit(WORD_PATTERN)), min_share
    )
    return (
        _join_benchmark_hits(docs, benchmark, width)
        .filter(~contaminated)
        .select("row.*")
    )


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = 13
) -> DataFrame:
    """All rows and columns of ``docs``, without the hit words and the separators after them."""
    text, spans = col("row.text"), col("spans")
    words = when(
        spans.isNotNull(),
        regexp_extract_all(text, lit(WORD_WITH_SEPARATORS_PATTERN), 0),
    )
    rows = _join_benchmark_hits(docs, benchmark, width).withColumn("words", words)
    between = zip_with(
        array_prepend(spans["stop"], 0),
        array_append(spans["start"], size("words")),
        lambda start, stop: F.slice("words", start + 1, stop - start),
    )
    lead = regexp_extract(text, f"^[{SEPARATORS}]*", 0)
    rest = coalesce(concat(lead, array_join(flatten(between), "")), text)
    return rows.select(col("row").withField("text", rest).alias("row")).select("row.*")
