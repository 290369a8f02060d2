"""The tree of shared conversation beginnings, and the tokens that it saves.

Conversations that start with the same turns can share their processing.  Every distinct beginning is a node; its
conversations are those that start with it.

A turn becomes a 16-byte big-endian id (the length of its text, then a digest), a conversation the string of its ids.
Each task puts batches of these strings into an adaptive radix tree (:mod:`roadpulse.llm.radix_tree`) and returns what the
batch knows of each node; nodes are met only where a whole id ends.  Spark adds up the batches.  So a beginning that a third
of all conversations share is one row per batch, and no task holds more than a batch of ids.  Sums over subtrees need each
node once, though many batches may know it: it is counted where its smallest conversation lies, which a first pass finds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.radix_tree import RadixTree
from roadpulse.workspace import materialize

#: Bytes of a turn id; its first four are the length of the turn's text in bytes.
ID_BYTES = 16
#: Conversation ids of one stretch of this length are joined to text before they travel.
IDS_PER_PIECE = 4096
#: Nodes above this share of all nodes in children are few, and sent to every task.
HOT_PARENT_SHARE = 1000

_NODES = pa.schema(
    [("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("first", pa.int64()), ("n_convs", pa.int64()),
     ("n_leaves", pa.int64()), ("all_bytes", pa.int64()), ("once_bytes", pa.int64())]
)
_NODES_DDL = "node binary, parent binary, depth long, first long, n_convs long, n_leaves long, all_bytes long, once_bytes long"


def _batch_nodes(keys: pa.RecordBatch) -> pa.RecordBatch:
    """Every node of one batch of conversations, with sums over the batch's part of its subtree.

    ``top`` is the least depth of the nodes that a conversation stands for, and ``leaf`` marks those that none continues.
    """
    tree = RadixTree()
    columns = [keys.column(name).to_pylist() for name in ("key", "first", "copies", "top", "leaf")]
    for key, *value in zip(*columns):
        tree.insert(key, value)
    never = 2**62
    start = hashlib.md5()
    node, parent, above, depth, size = [start.digest()], [None], [0], [0], [0]
    first, copies, top, leaves = [never], [0], [never], [0]
    waiting = [(tree.root, b"", start, 0)]
    while waiting:
        at, path, digest, row = waiting.pop()
        path += at.path
        while len(path) >= ID_BYTES:
            digest = digest.copy()
            digest.update(path[:ID_BYTES])
            node.append(digest.digest())
            parent.append(node[row])
            above.append(row)
            depth.append(depth[row] + 1)
            size.append(int.from_bytes(path[:4], "big"))
            first.append(never)
            copies.append(0)
            top.append(never)
            leaves.append(0)
            row, path = len(node) - 1, path[ID_BYTES:]
        for smallest, count, owned_from, is_leaf in at.values:
            first[row], copies[row] = min(first[row], smallest), copies[row] + count
            top[row] = top[row] if owned_from is None else min(top[row], owned_from)
            leaves[row] += bool(is_leaf)
        if at.children is not None:
            waiting.extend((child, path + bytes((label,)), digest, row) for label, child in at.children.items())
    all_bytes, once_bytes = [0] * len(node), [0] * len(node)
    for row in range(len(node) - 1, -1, -1):  # a row stands after the one above it
        all_bytes[row] += copies[row] * size[row]
        once_bytes[row] += size[row] if top[row] <= depth[row] else 0
        if row:
            up = above[row]
            first[up], top[up] = min(first[up], first[row]), min(top[up], top[row])
            copies[up] += copies[row]
            leaves[up] += leaves[row]
            all_bytes[up] += all_bytes[row]
            once_bytes[up] += once_bytes[row]
    return pa.record_batch([node, parent, depth, first, copies, leaves, all_bytes, once_bytes], schema=_NODES)


def _nodes(keys: DataFrame) -> DataFrame:
    """The nodes of distinct conversations (key, first, copies, top, leaf), added up over all batches."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_batch_nodes(batch) for batch in batches if batch.num_rows)

    # Neighbours in key order share their beginnings, so a batch of them has few nodes in common with the next.
    parts = keys.sortWithinPartitions("key").mapInArrow(grow, _NODES_DDL)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "all_bytes", "once_bytes")]
    return parts.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("first").alias("first"), *sums
    )


def _ends(paths: DataFrame) -> DataFrame:
    """Per node where conversations end: the SHA-256 of their ids, ascending and comma-joined.

    Ids travel as pieces of text in order and are hashed one after another, so no group is ever held whole.
    """
    pieces = paths.groupBy(F.unhex(F.md5("key")).alias("node"), F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, hashed = None, None
        for batch in batches:
            nodes, sums = [], []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == current:
                    hashed.update(b"," + ids.encode())
                    continue
                if current is not None:
                    nodes.append(current)
                    sums.append(hashed.hexdigest())
                current, hashed = node, hashlib.sha256(ids.encode())
            yield pa.record_batch([pa.array(nodes, pa.binary()), pa.array(sums, pa.string())], names=["node", "ends_sha256"])
        if current is not None:
            yield pa.record_batch([[current], [hashed.hexdigest()]], names=["node", "ends_sha256"])

    dealt = pieces.repartition("node").sortWithinPartitions("node", "piece")
    return dealt.select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def _with_parent(nodes: DataFrame) -> DataFrame:
    """Each node with its parent's smallest conversation.

    All nodes together have one child fewer than there are nodes, so at most ``HOT_PARENT_SHARE`` of them can have more than
    that share of all children.  These go to every task; the other parents are joined in a shuffle.
    """
    parents = nodes.filter("n_children > 0").select(
        F.col("node").alias("parent"), F.col("first").alias("parent_conv_id"), "n_children"
    )
    many = nodes.select(F.count(F.lit(1)) / HOT_PARENT_SHARE).scalar()
    hot = F.broadcast(parents.filter(F.col("n_children") > many).drop("n_children"))
    below_hot = nodes.join(hot, "parent")
    others = nodes.filter("depth > 0").join(hot, "parent", "left_anti").join(parents.drop("n_children"), "parent")
    root = nodes.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    return below_hot.unionByName(others).unionByName(root)


def conversation_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns stand in the order of ``turn``, nulls first, those with equal numbers in the order of their ids; a null role or
    text counts as empty, repeated rows as turns of their own.  ``conversations`` (conv_id) may name further conversations
    that have no turns.  No conversations give no rows.  Further columns are ignored.  A conversation's ids, 16 bytes per
    turn, must fit in memory; its texts need not.

    Returns conv_id (the node's smallest conversation), depth, parent_conv_id, n_convs, n_children, n_leaves (nodes without
    children in the subtree, itself included), saved_tokens (over the subtree, the bytes of each node's last text times the
    conversations beyond the first) and ends_sha256 (of the comma-joined ids of conversations that end here).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), 1, 2 * (ID_BYTES - 4))
    turn_id = F.concat(F.lpad(F.hex(F.octet_length(text)), 8, "0"), digest)
    ids = turns.select("conv_id", F.struct("turn", turn_id.alias("id")).alias("turn"))
    paths = ids.groupBy("conv_id").agg(F.unhex(F.array_join(F.array_sort(F.collect_list("turn"))["id"], "")).alias("key"))
    if conversations is not None:
        paths = conversations.select("conv_id").distinct().join(paths, "conv_id", "left")
        paths = paths.withColumn("key", F.coalesce("key", F.lit(b"")))
    paths = materialize(spark, paths, "conversation_trie")
    keys = paths.groupBy("key").agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    keys = materialize(spark, keys, "conversation_trie")

    found = _nodes(keys.withColumns({"top": F.lit(None).cast("bigint"), "leaf": F.lit(False)}))
    found = materialize(spark, found.select("node", "parent", "depth", "first"), "conversation_trie")
    children = found.filter("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    tops = found.groupBy("first").agg(F.min("depth").alias("top"))
    marked = (
        keys.join(tops, "first", "left")
        .withColumn("node", F.unhex(F.md5("key")))
        .join(children, "node", "left")
        .select("key", "first", "copies", "top", F.col("n_children").isNull().alias("leaf"))
    )
    nodes = _nodes(marked).join(children, "node", "left").join(_ends(paths), "node", "left")
    nodes = nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = _with_parent(materialize(spark, nodes, "conversation_trie"))
    return nodes.select(
        F.col("first").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("all_bytes") - F.col("once_bytes")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
