"""Turning threads that quote each other into conversations, with built-in functions only.

Quoted lines begin with one ``>`` per level. The passages of each level are normalised, hashed and
joined to the message that first wrote them. That gives every message the one it answers, and the
conversation is then laid out so that an answer follows what it answers.

No step gathers a conversation in one task, and the texts are shuffled once at most.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_union,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    format_string,
    get,
    isnull,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from clumpwise.llm.keys import join_results
from clumpwise.operators.joins import join_lookup
from clumpwise.operators.ranking import with_row_number
from clumpwise.sources.scratch import checkpoint, store

QUOTE_PREFIX_PATTERN = r"^[ \t]*>[> \t]*"
# Code between fences is never a quotation. A line such as "Ann wrote:" goes with the one below it.
FENCED_CODE_PATTERN = r"^```(?s:.*?)^```"
ATTRIBUTION_PATTERN = r"^.*\bwrote:[ \t\r]*\n(?=\s*>)"
QUOTATION_PATTERN = rf"(?md)({FENCED_CODE_PATTERN})|{ATTRIBUTION_PATTERN}|{QUOTE_PREFIX_PATTERN}.*+(?:\s*\n)?"
# The markers around a message in the ChatML format.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"


def _message_key() -> Column:
    """``message``: a never-null key that sorts by conversation and time, null turns last."""
    return struct(
        struct("conv_id").alias("thread"),
        isnull("turn").alias("undated"),
        "turn",
        xxhash64("role", "text").alias("content"),
    ).alias("message")


def _hash_passages(messages: DataFrame) -> DataFrame:
    """The hashed paragraphs and lines at each ``depth`` of a message; its own words have depth 0.

    Paragraphs still match if a quotation is wrapped anew, and lines if it is shortened.
    """

    def depth_of(line: Column) -> Column:
        return regexp_count(regexp_extract(line, QUOTE_PREFIX_PATTERN, 0), lit(">"))

    def at_depth(line: Column, index: Column) -> Column:
        own = get("depths", index) == col("depth")
        return when(own, regexp_replace(line, QUOTE_PREFIX_PATTERN, "")).otherwise("")

    prose = regexp_replace(
        "text", f"(?md){FENCED_CODE_PATTERN}|{ATTRIBUTION_PATTERN}", ""
    )
    paragraphs = split(array_join("level", "\n"), r"\n\s*\n")
    letters = lower(regexp_replace("passage", r"[^\p{L}\p{N}]+", ""))
    return (
        messages.select(_message_key(), split(prose, "\n").alias("lines"))
        .withColumn("depths", transform("lines", depth_of))
        .withColumn("depth", explode(array_distinct("depths")))
        .select("message", "depth", transform("lines", at_depth).alias("level"))
        .select(
            "message",
            "depth",
            explode(array_union(paragraphs, "level")).alias("passage"),
        )
        .select("message", "depth", letters.alias("letters"))
        .selectExpr(
            "message",
            "depth",
            "xxhash64(letters) AS passage",
            "length(letters) AS size",
        )
    )


def _find_quotation_links(messages: DataFrame) -> DataFrame:
    """Per quoting ``message``: its ``quote_depth``, the turns ``quoted``, and its ``source``."""
    passages = (
        store(_hash_passages(messages)).filter("size > 0").select("message.thread", "*")
    )
    keys = ["thread", "passage"]
    quotes = passages.filter("depth > 0")
    originals = (
        passages.filter("depth = 0").groupBy(keys).agg(F.min("message").alias("source"))
    )
    earlier = when(col("source") < col("message"), col("source")).alias("source")
    votes = (
        join_lookup(quotes, store(originals), keys, "left")
        .groupBy("message", "depth", earlier)
        .agg(F.sum("size").alias("size"))
    )
    found = col("source").isNotNull()
    claim = when(found, struct((-col("depth")).alias("nearness"), "size", "source"))
    quoted = when(found, struct("depth", "source.turn"))
    return votes.groupBy("message").agg(
        F.max("depth").alias("quote_depth"),
        sort_array(collect_set(quoted)).alias("quoted"),
        F.max(claim)["source"].alias("source"),
    )


def _build_reply_tree(messages: DataFrame) -> DataFrame:
    """Each distinct ``message`` as a ``node``, numbered in time, with its ``parent`` if any."""
    nodes = store(
        with_row_number(messages.select(_message_key()).distinct(), "node", ["message"])
    )
    links = store(_find_quotation_links(messages))
    targets = nodes.selectExpr(
        "message AS source", "struct(node, message.turn) AS target"
    )
    answered = join_lookup(links.filter("source IS NOT NULL"), targets, ["source"])
    previous = nodes.selectExpr("node + 1 AS node", "message AS previous")
    follows = "if(previous.thread = message.thread, struct(node - 1 AS node, previous.turn), NULL)"
    return store(
        nodes.join(links.drop("source"), "message", "left")
        .join(answered.select("message", "target"), "message", "left")
        .join(previous, "node", "left")
        .withColumn("target", coalesce("target", expr(follows)))
        .withColumns({"parent": col("target.node"), "reply_to": col("target.turn")})
        .drop("target", "previous")
    )


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """A walk round each tree as a linked list: every ``step`` and the step ``before`` it.

    Step ``2n`` enters node ``n`` and counts 1; step ``2n + 1`` leaves it and counts 0.
    """
    replies = tree.select("node", "parent").dropna()
    ranked = with_row_number(replies, "rank", ["parent", "node"])
    siblings = ranked.join(
        ranked.selectExpr("rank + 1 AS rank", "parent", "node AS elder"),
        ["rank", "parent"],
    )
    youngest = replies.groupBy(col("parent").alias("node")).agg(
        F.max("node").alias("youngest")
    )
    steps = """inline(array(
        struct(2 * node AS step, nvl(2 * elder + 1, 2 * parent) AS before, 1L AS count),
        struct(2 * node + 1 AS step, nvl(2 * youngest + 1, 2 * node) AS before, 0L AS count)))"""
    return (
        tree.join(siblings.select("node", "elder"), "node", "left")
        .join(youngest, "node", "left")
        .selectExpr(steps)
    )


def _compute_preorder_positions(tree: DataFrame) -> DataFrame:
    """Each node's ``position`` in depth-first order, by pointer jumping (Tarjan and Vishkin, 1985).

    Each pass doubles the stretch that a step has counted, so the passes grow only with the
    logarithm of the longest conversation, and a step drops out once it reaches the start.
    """
    steps = checkpoint(_build_euler_tour(tree))
    finished = [steps.filter("before IS NULL")]
    while (
        not (pending := steps.filter("before IS NOT NULL"))
        .filter("step % 2 = 0")
        .isEmpty()
    ):
        earlier = reduce(DataFrame.union, finished, pending).toDF(
            "before", "further", "more"
        )
        jumped = pending.join(earlier, "before")
        steps = checkpoint(
            jumped.selectExpr("step", "further AS before", "count + more AS count")
        )
        finished.append(steps.filter("before IS NULL"))
    entries = reduce(DataFrame.union, finished).filter("step % 2 = 0")
    return entries.selectExpr("step DIV 2 AS node", "count - 1 AS position")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Order ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) by reply and drop the quotes.

    A message answers the earlier one of its conversation that it quotes at the least depth; among
    several, the one quoted at greatest length, then the latest. Without such a quotation it
    answers the message before it. Returns one row per input row, with those four columns and:

    ``position``     its place in the conversation, from 0: answers follow a message depth first,
                     the earlier answer before the later
    ``reply_to``     the turn that it answers; null for the first message
    ``quote_depth``  the deepest level of its quotations, found or not; 0 without any
    ``quoted``       the ``depth`` and ``turn`` of each message found in them

    A null text stays null. Null turns come last, tied turns in the order of a hash, and null
    conversation ids form one conversation. Repeated rows share a position. Other columns are
    ignored.
    """
    tree = _build_reply_tree(messages)
    bare = regexp_replace("text", QUOTATION_PATTERN, "$1")
    own = when(bare != col("text"), btrim(bare, lit(" \t\r\n"))).otherwise(col("text"))
    rows = messages.select(_message_key(), "role", own.alias("text"))
    placed = tree.join(_compute_preorder_positions(tree), "node")
    return join_results(rows, placed, "inner", "message", ["thread", "turn"]).select(
        "message.thread.conv_id",
        "position",
        "message.turn",
        "role",
        "text",
        "reply_to",
        zeroifnull("quote_depth").alias("quote_depth"),
        coalesce("quoted", array()).alias("quoted"),
    )


def build_transcripts(linked: DataFrame, max_messages: int = 1000) -> DataFrame:
    """Write linked messages as ChatML: ``conv_id``, ``part``, ``n_messages`` and ``transcript``.

    A conversation of more than ``max_messages`` goes on in further parts. Repeated rows are
    written once, a null text as empty and a null role as ``unknown``.
    """
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = coalesce("text", lit(""))
    message = struct(
        "position", format_string(CHAT_TEMPLATE, role, text).alias("markup")
    )
    in_order = sort_array(collect_set(message))
    return linked.groupBy("conv_id", expr(f"position DIV {max_messages} AS part")).agg(
        size(in_order).alias("n_messages"),
        array_join(in_order["markup"], "").alias("transcript"),
    )
