"""Extract the main text of web pages by template induction (Arasu and Garcia-Molina, 2003).

A *token* is an element or text block qualified by its DOM path. Its *occurrence vector* holds its
count in each page of a host. Tokens generated by the same part of a template have the same vector
and form an *equivalence class*. The pages are scanned three times, in place:

1. Hash the occurrence vectors. The hashes aggregate like counts, regardless of host size.
   Frequent tokens with equal hashes form the classes.
2. Check on each page that the classes are consistently ordered and nested, and measure the prose
   in their slots. The classes that are valid on all pages make up the template.
3. Extract from each page the slot that holds the host's prose, excluding template boilerplate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    every,
    lower,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from clumpwise.llm.blocks import map_partitions_with_kernel
from clumpwise.llm.kernels import templates
from clumpwise.operators.joins import join_lookup, join_summary
from clumpwise.sources.scratch import checkpoint

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]+)"


def _host_hash() -> Column:
    """Return a hash of the URL's host. A page without a host is treated as its own host."""
    hostname = lower(regexp_extract("url", HOST_PATTERN, 1))
    return when(hostname != "", xxhash64(hostname)).otherwise(
        xxhash64("page_id", "html")
    )


def _find_frequent_tokens(
    pages: DataFrame, hosts: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return the tokens that meet their host's minimum support, each with its ``class_id``.

    The result per host is bounded by its average token count per page divided by ``min_share``.
    """
    keyed_pages = pages.select(
        "host", xxhash64("page_id", "html").alias("page"), "html"
    )
    schema = "host bigint, page bigint, token bigint, count int"
    entry_hash = xxhash64("page", "count").cast("decimal(19)")
    tokens = checkpoint(
        map_partitions_with_kernel(keyed_pages, templates.count_tokens, schema)
        .groupBy("host", "token")
        .agg(
            xxhash64(F.sum(entry_hash)).alias("class_id"),
            count("*").alias("support"),
            (F.max("count") > 1).alias("repeats"),
        )
        .filter(col("support") >= min_pages)
    )
    frequent = join_lookup(tokens, hosts, ["host"]).filter(
        f"support >= {min_share} * n_pages"
    )
    return checkpoint(frequent.drop("support", "n_pages"))


def _join_templates(pages: DataFrame, hosts: DataFrame, tokens: DataFrame) -> DataFrame:
    template = collect_list(struct(*tokens.drop("host").columns)).alias("template")
    summary = checkpoint(
        hosts.join(tokens.groupBy("host").agg(template), "host", "left")
    )
    return join_summary(pages, summary, ["host"], "n_pages")


def _find_valid_tokens(
    pages: DataFrame, hosts: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Return the tokens of the valid equivalence classes, with their mean ``prose``."""
    schema = "host bigint, token bigint, token_order bigint, prose double, loose double"
    candidates = _join_templates(pages.select("host", "html"), hosts, tokens)
    order = col("token_order")
    token_stats = (
        map_partitions_with_kernel(
            candidates.filter("template IS NOT NULL"), templates.examine_classes, schema
        )
        .groupBy("host", "token")
        .agg(
            (every(order.isNotNull()) & (F.min(order) == F.max(order))).alias("valid"),
            avg("prose").alias("prose"),
            avg("loose").alias("loose"),
        )
    )
    return tokens.join(token_stats.filter("valid").drop("valid"), ["host", "token"])


def extract_main_text(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.1
) -> DataFrame:
    """Extract the article text of ``pages`` (``page_id``, ``url``, ``html``), one block per line.

    A template token must occur on at least ``min_pages`` pages and ``min_share`` of its host's
    pages. If the host has too few pages or the URL is null, extraction falls back to the page's
    own layout. Elements marked up as menus, ads, comments or similar are always excluded.

    Character references are decoded, and whitespace within a block is collapsed to one space.
    Returns ``page_id``, ``url`` and ``text`` for every input row, including duplicates; the text
    is empty if the page is null or has no article. Other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html", _host_hash().alias("host"))
    hosts = checkpoint(pages.groupBy("host").agg(count("*").alias("n_pages")))
    template = _find_valid_tokens(
        pages, hosts, _find_frequent_tokens(pages, hosts, min_pages, min_share)
    )
    schema = "page_id bigint, url string, text string"
    return map_partitions_with_kernel(
        _join_templates(pages, hosts, template), templates.extract_texts, schema
    )
