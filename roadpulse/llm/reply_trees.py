"""Training conversations from reply trees.

A message answers another one, so the messages of a tree make many conversations, one for each path from its first message
to a reply that nobody answered.  Branches are ranked by score and the best are kept.

Paths are found by self-joins that double their stride: after the joins for strides 1, 2, 4, ... each message knows its
ancestors that far up, and every unanswered reply collects its path from them in as many joins.  Only ids take part; texts
join the finished paths.

In the formatted text each turn starts with its role in ``<|...|>`` and ends with ``<|end|>``.  A ``<|`` inside a text would
look like a mark, so it is written ``<\\p``, and a backslash as two; reading reverses both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.workspace import materialize

END = "<|end|>\n"
#: Roles whose texts a model learns to write.
LEARNT_ROLES = ("assistant",)


def escaped(text: Column, mark: str) -> Column:
    """``text`` without ``mark``, a string that ends in a pipe."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(mark), F.lit(mark[:-1] + "\\p"))


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    parts = F.split(text, r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda part: F.replace(part, F.lit("\\p"), F.lit("|"))), "\\")


def passed_over(messages: DataFrame, branches: int) -> DataFrame:
    """The replies (tree_id, message_id) that are not among the ``branches`` best-scored ones to their message, ties by id.

    Spark keeps as many per task before the shuffle, so a message with very many replies stays small.
    """
    replies = messages.filter("parent_id IS NOT NULL").select("tree_id", "parent_id", "message_id", "score")
    ranked = Window.partitionBy("tree_id", "parent_id").orderBy(F.col("score").desc_nulls_last(), "message_id")
    best = replies.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= branches)
    return replies.select("tree_id", "message_id").join(best, ["tree_id", "message_id"], "left_anti")


def reply_paths(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Every path of a tree as rows (tree_id, leaf_id, message_id, steps), ``steps`` counted from the last message.

    ``messages`` (tree_id, message_id, parent_id) must be unique.  A message whose parent is missing starts a path; messages
    that answer each other in a circle, and answers to these, have no first message and are left out.
    """
    known = messages.select("tree_id", F.col("message_id").alias("up"))
    links = messages.select("tree_id", "message_id", F.col("parent_id").alias("up")).join(known, ["tree_id", "up"], "left_semi")
    strides = [materialize(spark, links, "reply_trees")]
    most_doublings = messages.count().bit_length()
    while len(strides) <= most_doublings and not strides[-1].isEmpty():
        half = strides[-1]
        further = half.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("top"))
        doubled = half.join(further, ["tree_id", "up"]).select("tree_id", "message_id", F.col("top").alias("up"))
        strides.append(materialize(spark, doubled, "reply_trees"))
    endless = strides[-1].select("tree_id", "message_id")  # still going after more steps than there are messages

    answered = strides[0].select("tree_id", F.col("up").alias("message_id"))
    leaves = messages.select("tree_id", "message_id").join(answered, ["tree_id", "message_id"], "left_anti")
    leaves = leaves.join(endless, ["tree_id", "message_id"], "left_anti")
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("bigint").alias("steps"))
    for doublings in reversed(range(len(strides) - 1)):
        above = paths.join(strides[doublings], ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("up").alias("message_id"), (F.col("steps") + 2**doublings).alias("steps")
        )
        paths = materialize(spark, paths.unionByName(above), "reply_trees")
    return paths


def format_reply_trees(spark: SparkSession, messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One formatted conversation for each path of each tree in ``messages``.

    ``messages`` has tree_id, message_id (unique within its tree), parent_id (null: first message), role, text and score.
    With ``branches``, only that many of the best-scored replies to each message are followed.  A null role or text counts as
    empty.  Further columns are ignored; an empty table gives no rows.

    Returns tree_id, leaf_id (the path's last message) and ``pieces``, an array of (text, learn) that make up the formatted
    conversation when joined; ``learn`` marks the texts that a model should learn to write.
    """
    links = messages.select("tree_id", "message_id", "parent_id")
    if branches is None:
        paths = reply_paths(spark, links)
    else:  # paths stop at a reply that is passed over, and those that do so are dropped
        stops = materialize(spark, passed_over(messages, branches), "reply_trees").withColumn("stops", F.lit(True))
        links = links.join(stops, ["tree_id", "message_id"], "left")
        paths = reply_paths(spark, links.withColumn("parent_id", F.when(F.col("stops").isNull(), F.col("parent_id"))))
        stopped = paths.join(stops, ["tree_id", "message_id"], "left_semi").select("tree_id", "leaf_id")
        paths = paths.join(stopped, ["tree_id", "leaf_id"], "left_anti")
    texts = messages.select(
        "tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    turns = paths.join(texts, ["tree_id", "message_id"]).select("tree_id", "leaf_id", F.struct(-F.col("steps"), "role", "text").alias("turn"))
    piece = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    pieces = lambda turn: F.array(
        piece(F.concat(F.lit("<|"), escaped(turn["role"], "|"), F.lit("|>\n")), F.lit(False)),
        piece(escaped(turn["text"], "<|"), turn["role"].isin(*LEARNT_ROLES)),
        piece(F.lit(END), F.lit(False)),
    )
    ordered = turns.groupBy("tree_id", "leaf_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select("tree_id", "leaf_id", F.flatten(F.transform("turns", pieces)).alias("pieces"))


def formatted_text(pieces: str) -> Column:
    """The formatted conversation."""
    return F.array_join(F.col(pieces)["text"], "")


def learnt_text(pieces: str) -> Column:
    """All text that the model should learn to write, as it was before formatting."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["learn"]), lambda p: unescaped(p["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    turns = F.filter(F.split(formatted, r"<\|end\|>\n", -1), lambda t: t != "")
    header = lambda t: F.instr(t, "|>")
    return F.transform(
        turns,
        lambda t: F.struct(
            unescaped(F.substring(t, F.lit(3), header(t) - 3)).alias("role"),
            unescaped(F.substring(t, header(t) + 3, F.length(t))).alias("text"),
        ),
    )
