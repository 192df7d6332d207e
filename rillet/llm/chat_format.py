"""Chat formatting: every branch of a reply tree as one conversation, in a template that can be read back.

A reply tree is a set of messages, each naming the message that it replies to.
Its branches run from a root to a leaf. They are enumerated by self-joins that
double the distance covered each time, so a branch of n messages takes log2(n)
rounds. Branches are ranked by the sum of their messages' scores.

A turn reads ``### role: text </turn>`` and a line feed. Inside roles and
texts, the control strings are escaped by two-character codes (below), which
``unescape`` undoes. The loss mask covers the assistant's texts. All of it is
built-in functions, joins and grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.common import cut

TURN_START, ROLE_END, TURN_END = "### ", ": ", " </turn>\n"
#: Control strings and their codes. A backslash has one too, so every backslash in an escaped text starts a code.
CODES = [("\\", "\\s"), ("###", "\\h"), ("</turn>", "\\t")]


#: A role ends at its colon, so colons inside a role have a code as well.
ROLE_CODES = [*CODES, (":", "\\c")]


def escape(text: Column, codes: list[tuple[str, str]] = CODES) -> Column:
    for plain, code in codes:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column, codes: list[tuple[str, str]] = CODES) -> Column:
    for plain, code in reversed(codes):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def thread(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text), each turn answering the one before.

    Turns are taken in order of turn, then role and text; equal rows stay separate turns.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(in_order).cast("long").alias("message_id"), "role", "text"
    ).select(
        "tree_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def _jumps(links: DataFrame) -> tuple[list[DataFrame], DataFrame | None]:
    """Links up the trees over 1, 2, 4, ... messages, and the roots to be made where replies run in a circle.

    ``links`` has tree_id, message_id and above. A jump over as many messages as
    the largest tree has links can only exist if it ends in a circle, and its way
    leads around the circle. The smallest message there becomes a root.
    """
    largest = links.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    jumps, levels, step = cut(links.withColumn("least", F.col("message_id"))), [], 1
    while not jumps.isEmpty():
        levels.append(jumps)
        if step > largest:
            inside = jumps.select("tree_id", F.col("above").alias("message_id")).distinct()
            return levels, jumps.where("message_id = least").join(inside, ["tree_id", "message_id"], "left_semi").select("tree_id", "message_id")
        near = jumps.select("tree_id", F.col("message_id").alias("below"), F.col("above").alias("message_id"), F.col("least").alias("passed"))
        jumps = cut(near.join(jumps, ["tree_id", "message_id"]).select("tree_id", F.col("below").alias("message_id"), "above", F.least("passed", "least").alias("least")))
        step *= 2
    return levels, None


def branches(messages: DataFrame) -> DataFrame:
    """``(tree_id, leaf, message_id, up)``: the messages of every root-to-leaf path, ``up`` steps above the leaf.

    A message whose parent is null, unknown or itself is a root. Where messages
    answer each other in a circle, the one with the smallest id is a root.
    """
    ids = cut(messages.select("tree_id", "message_id", "parent_id").distinct())
    known = ids.select("tree_id", F.col("message_id").alias("parent_id")).distinct()
    links = ids.where("parent_id != message_id").join(known, ["tree_id", "parent_id"]).select("tree_id", "message_id", F.col("parent_id").alias("above"))
    levels, roots = _jumps(links)
    if roots is not None:
        links = cut(links.join(roots, ["tree_id", "message_id"], "left_anti"))
        levels, _ = _jumps(links)
    answered = links.select("tree_id", F.col("above").alias("message_id")).distinct()
    leaves = ids.select("tree_id", "message_id").distinct().join(answered, ["tree_id", "message_id"], "left_anti")
    paths = cut(leaves.select("tree_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("up")))
    for level, jumps in enumerate(levels):
        further = paths.join(jumps, ["tree_id", "message_id"]).select(
            "tree_id", "leaf", F.col("above").alias("message_id"), (F.col("up") + 2**level).alias("up")
        )
        paths = cut(paths.unionByName(further))
    return paths


def rank_branches(paths: DataFrame, messages: DataFrame, keep: int | None = None) -> DataFrame:
    """``(tree_id, leaf, score, rank)``: branches by descending total score, ties by leaf; the best ``keep`` or all."""
    scores = messages.select("tree_id", "message_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    total = paths.join(scores, ["tree_id", "message_id"]).groupBy("tree_id", "leaf").agg(F.sum("score").alias("score"))
    ranked = total.withColumn("rank", F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf")))
    return ranked if keep is None else ranked.where(F.col("rank") <= keep)


def format_branches(messages: DataFrame, keep: int | None = None) -> DataFrame:
    """One row per chosen branch: ``tree_id, leaf, score, rank, formatted, loss``.

    ``messages`` has tree_id, message_id, parent_id, role, text and score;
    other columns are ignored. (tree_id, message_id) names a message; of rows
    that share it, one is taken. Null roles and texts are empty, null scores 0.
    Rows without a tree_id or message_id belong to no tree. ``loss`` lists the
    spans of ``formatted``, as (start, length) in characters from 0, that an
    assistant wrote. No messages give no rows.
    """
    named = cut(
        messages.where("tree_id IS NOT NULL AND message_id IS NOT NULL")
        .select("tree_id", "message_id", "parent_id", "role", "text", "score").dropDuplicates(["tree_id", "message_id"])
    )
    paths = branches(named)
    chosen = rank_branches(paths, named, keep)
    said = named.select(
        "tree_id", "message_id", (F.coalesce("role", F.lit("")) == "assistant").alias("learned"),
        F.concat(F.lit(TURN_START), escape(F.coalesce("role", F.lit("")), ROLE_CODES), F.lit(ROLE_END)).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
    )
    turns = paths.join(chosen, ["tree_id", "leaf"]).join(said, ["tree_id", "message_id"])
    before = Window.partitionBy("tree_id", "leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("head") + F.length("body") + len(TURN_END)
    placed = turns.withColumn("start", F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head"))
    turn = F.struct(
        "start", F.concat("head", "body", F.lit(TURN_END)).alias("turn"), F.length("body").alias("length"), "learned"
    )
    spans = F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return (
        placed.groupBy("tree_id", "leaf", "score", "rank").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("tree_id", "leaf", "score", "rank", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"), spans.alias("loss"))
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    whole = F.filter(F.split(formatted, TURN_END), lambda turn: turn != "")
    return F.transform(
        whole,
        lambda turn: F.struct(
            unescape(F.substring(turn, F.lit(len(TURN_START) + 1), F.locate(ROLE_END, turn) - 1 - len(TURN_START)), ROLE_CODES).alias("role"),
            unescape(F.substring(turn, F.locate(ROLE_END, turn) + len(ROLE_END), F.length(turn))).alias("text"),
        ),
    )


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, joined."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
