"""Format the best branches of reply trees as chat conversations."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.llm.common import arrow_column, keep

# A turn is "### role: text</turn>\n".  Inside role and text a backslash goes
# before every backslash and every string that the template uses.
TEMPLATE = "### {}: {}</turn>\n"
_CONTROL = re.compile(r"\\|###|</turn>")
_ROLE_CONTROL = re.compile(r"\\|###|</turn>|:")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")
_TURN = re.compile(r"### ((?:[^\\:]|\\\\|\\###|\\</turn>|\\:)*+): "
                   r"((?:[^\\<]++|\\\\|\\###|\\</turn>|<(?!/turn>))*+)</turn>\n")
LEARNED_ROLE = "assistant"


def format_turns(roles: list[str], texts: list[str]) -> tuple[str, list[dict]]:
    """The conversation as one text, and where the texts to learn from stand in it."""
    out, mask, at = [], [], 0
    for role, text in zip(roles, texts):
        safe = _CONTROL.sub(r"\\\g<0>", text)
        turn = TEMPLATE.format(_ROLE_CONTROL.sub(r"\\\g<0>", role), safe)
        if role == LEARNED_ROLE:
            end = at + len(turn) - len("</turn>\n")
            mask.append({"start": end - len(safe), "end": end})
        out.append(turn)
        at += len(turn)
    return "".join(out), mask


def read_turns(formatted: str) -> list[dict]:
    """Undo ``format_turns``."""
    turns, at = [], 0
    while at < len(formatted):
        m = _TURN.match(formatted, at)
        turns.append({"role": _ESCAPED.sub(r"\1", m[1]), "text": _ESCAPED.sub(r"\1", m[2])})
        at = m.end()
    return turns


def branches(messages: DataFrame) -> DataFrame:
    """(tree, leaf, node, up): every message on the way from each leaf to its root.

    ``messages`` has tree, node and parent.  Each self-join doubles the distance
    that is covered, so a thread of a thousand replies takes ten of them.
    """
    parents = messages.select("tree", F.col("parent").alias("node")).distinct()
    # A parent that isn't in the tree makes its reply a root.
    jump = keep(messages.where("parent is not null and parent != node").alias("m").join(
        messages.select("tree", F.col("node").alias("parent")).distinct(), ["tree", "parent"])
        .select("tree", "node", F.col("parent").alias("above")), "parents")
    paths = keep(messages.join(parents, ["tree", "node"], "left_anti")
                 .select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up")), "leaves")
    longest = messages.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step < longest:
        higher = paths.join(jump, ["tree", "node"]).select(
            "tree", "leaf", F.col("above").alias("node"), (F.col("up") + step).alias("up"))
        paths = keep(paths.union(higher), "paths")
        further = jump.select("tree", F.col("node").alias("start"), F.col("above").alias("node"))
        jump = keep(further.join(jump, ["tree", "node"])
                    .select("tree", F.col("start").alias("node"), "above"), "jumps")
        if jump.isEmpty():
            break
        step *= 2
    return paths


def conversations(messages: DataFrame, best: int = 1) -> DataFrame:
    """One formatted conversation per tree and chosen branch.

    ``messages`` has tree, node, parent (null for the first), role, text and
    score.  A branch runs from the root to a message without replies; branches
    rank by their mean score, then by length, then by the smaller leaf, and the
    ``best`` first of each tree are formatted.  Returns tree, leaf, rank, score,
    formatted, and mask: the spans (code points) of the assistant's texts.

    Null roles and texts count as empty, null scores as 0.  Messages in a loop
    of parents have no root and belong to no branch.  (tree, node) must be unique.
    """
    paths = branches(messages)
    rows = paths.join(messages.select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("score")),
                      ["tree", "node"])
    ranked = rows.groupBy("tree", "leaf").agg(F.avg("score").alias("score"),
                                              F.count("*").alias("length"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(
        F.desc("score"), F.desc("length"), "leaf"))
    chosen = ranked.withColumn("rank", rank).where(F.col("rank") <= best)
    turns = (paths.join(chosen, ["tree", "leaf"])
             .join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
             .groupBy("tree", "leaf", "rank", "score")
             .agg(F.sort_array(F.collect_list(F.struct(
                 (-F.col("up")).alias("at"), F.coalesce("role", F.lit("")).alias("role"),
                 F.coalesce("text", F.lit("")).alias("text")))).alias("turns")))

    def function(roles: pa.Array, texts: pa.Array) -> pa.Array:
        both = [format_turns(r, t) for r, t in zip(roles.to_pylist(), texts.to_pylist())]
        return pa.array([{"formatted": f, "mask": m} for f, m in both], pa.struct([
            ("formatted", pa.string()),
            ("mask", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    made = arrow_column(messages, function, "struct<formatted: string, mask: array<struct<"
                        "start: int, end: int>>>", F.col("turns.role"), F.col("turns.text"))
    return turns.withColumn("made", made).select("tree", "leaf", "rank", "score", "made.*")


def threads(turns: DataFrame) -> DataFrame:
    """Messages of linear conversations (conv_id, turn, role, text): each replies
    to the one before.  Rows of equal turn follow each other by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order)
    return turns.select(F.col("conv_id").alias("tree"), node.alias("node"),
                        F.when(node > 1, node - 1).alias("parent"), "role", "text",
                        F.lit(0.0).alias("score"))


def read_back(formatted: DataFrame) -> Column:
    """A column for the result of ``conversations``: the turns that ``formatted``
    holds and the texts under ``mask``, both without escapes."""
    def function(texts: pa.Array, masks: pa.Array) -> pa.Array:
        return pa.array([{"turns": read_turns(t), "learned": [
            _ESCAPED.sub(r"\1", t[s["start"]:s["end"]]) for s in mask]}
            for t, mask in zip(texts.to_pylist(), masks.to_pylist())], pa.struct([
                ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                ("learned", pa.list_(pa.string()))]))

    return arrow_column(formatted, function, "struct<turns: array<struct<role: string, "
                        "text: string>>, learned: array<string>>", "formatted", "mask")
