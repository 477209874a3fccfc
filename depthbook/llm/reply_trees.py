"""Conversations for training, made from trees of replies.

Every path from a first message to a last reply is a branch. Branches are found by joins
that double the distance to an ancestor each time, ranked by the scores of their messages,
and each chosen branch is formatted as one conversation:

    [INST]role[/INST]text</s>   for every message, one after the other

Where a role or a text holds one of these control strings itself, a backslash goes behind its
first character; strings that have backslashes there already get one more. Reading takes one
away again, so any text survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthbook.session import materialize

OPEN, MIDDLE, END = "[INST]", "[/INST]", "</s>"
CONTROL = r"([\[<])(\\*)(/?INST\]|/?s>)"
ESCAPED = r"([\[<])\\(\\*)(/?INST\]|/?s>)"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def branch_messages(messages: DataFrame) -> DataFrame:
    """``tree_id``, ``leaf``, ``message_id`` and ``back`` (replies from there to the leaf) of every
    message of every branch.

    A message answers ``parent_id``, which must be smaller than its own id, as replies come
    later; any other value, or a parent that doesn't exist, makes it a first message.
    """
    links = materialize(messages.select("tree_id", "message_id", "parent_id"), "reply-links")
    known = links.select("tree_id", F.col("message_id").alias("parent_id"))
    jumps = materialize(links.where("parent_id < message_id").join(known, ["tree_id", "parent_id"], "left_semi")
                        .select("tree_id", F.col("message_id").alias("at"), F.col("parent_id").alias("up")), "reply-jumps")
    leaves = links.join(jumps.select("tree_id", F.col("up").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    reached = leaves.select("tree_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).alias("back"))
    distance = 1
    while not jumps.isEmpty():
        further = (reached.join(jumps.withColumnRenamed("at", "message_id"), ["tree_id", "message_id"])
                   .select("tree_id", "leaf", F.col("up").alias("message_id"), (F.col("back") + distance).alias("back")))
        reached = materialize(reached.unionAll(further), "reply-paths")
        jumps = materialize(jumps.join(jumps.select("tree_id", F.col("at").alias("up"), F.col("up").alias("top")), ["tree_id", "up"])
                            .select("tree_id", "at", F.col("top").alias("up")), "reply-jumps")
        distance *= 2
    return reached


def conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """The best ``branches`` of each reply tree as formatted conversations; all if None.

    ``messages`` has ``tree_id`` and ``message_id`` (BIGINT, unique together and not null),
    ``parent_id``, ``role``, ``text`` and ``score``. Null roles and texts count as empty, null
    scores as 0. Returns ``tree_id``, ``branch`` (rank by mean score from 1, ties to the smaller
    last id), ``formatted``, and ``parts``: the pieces of ``formatted`` in order, each with
    ``loss``, which is true for the texts that a model learns to write. Other columns are ignored.
    """
    body = messages.select("tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    # A branch is one row of the result, so its messages have to come together.
    paths = (branch_messages(messages).join(body, ["tree_id", "message_id"]).groupBy("tree_id", "leaf")
             .agg(F.avg("score").alias("score"), F.sort_array(F.collect_list(F.struct(
                 (-F.col("back")).alias("place"), "role", "text"))).alias("turns")))
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf")
    ranked = paths.withColumn("branch", F.row_number().over(best))
    if branches is not None:
        ranked = ranked.where(F.col("branch") <= branches)
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    parts = F.flatten(F.transform("turns", lambda turn: F.array(
        piece(F.concat(F.lit(OPEN), escaped(turn["role"]), F.lit(MIDDLE)), F.lit(False)),
        piece(escaped(turn["text"]), turn["role"] == TRAINED_ROLE), piece(F.lit(END), F.lit(False)))))
    return ranked.select("tree_id", "branch", parts.alias("parts")).select(
        "tree_id", "branch", F.array_join("parts.text", "").alias("formatted"), "parts")


def turns_of(formatted: Column | str) -> Column:
    """The messages of a formatted conversation, read back as an array of ``role`` and ``text``."""
    rows = F.split(formatted, END)
    # What follows the last end mark is empty.
    halves = F.transform(F.slice(rows, 1, F.size(rows) - 1), lambda row: F.split(row, r"\[/INST\]"))
    return F.transform(halves, lambda half: F.struct(
        unescaped(F.substring(half[0], len(OPEN) + 1, 2_147_483_647)).alias("role"), unescaped(half[1]).alias("text")))


def messages_in_turn(turns: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as reply trees without forks.

    Rows are put in order by turn, then by role and text, nulls first, so rows that repeat a
    turn all stay. Each message answers the one before it.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("bigint").alias("message_id"),
                        "role", "text").withColumn("parent_id", F.col("message_id") - 1).withColumn("score", F.lit(None).cast("double"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: sizes and digests of the turns and of the text
    under the loss mask, to prove that a training set holds what was put in."""
    done = conversations(messages_in_turn(turns)).select(
        F.col("tree_id").alias("conv_id"), turns_of("formatted").alias("turns"), "formatted",
        # Each text by itself: the end of one and the start of the next can look like an escaped control string.
        F.array_join(F.transform(F.filter("parts", lambda p: p["loss"]), lambda p: unescaped(p["text"])), "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
