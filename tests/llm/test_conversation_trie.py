"""The tree of shared beginnings against plain Python, and the radix tree against a dictionary."""

import hashlib
import random

from roadpulse.llm.conversation_trie import conversation_trie
from roadpulse.llm.radix_tree import DirectChildren, IndexedChildren, RadixTree, SortedChildren


def plain_trie(conversations):
    """Nodes by their turns, from {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [b for b in below if not any(o[: len(b)] == b and len(o) > len(b) for o in below)]
        saved = sum((len(members[b]) - 1) * len(b[-1][1].encode()) for b in below if b)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


COLUMNS = "conv_id bigint, turn bigint, role string, text string, node string"


def test_trie_equals_plain_python(spark):
    # Made-up turns for the test.
    rng = random.Random(2)
    texts = ["", "a", "hello", "größer", "x" * 3000, "b"]
    conversations = {}
    for conv in range(150):
        start = list(conversations[rng.choice(list(conversations))]) if conversations and rng.random() < 0.7 else []
        start = start[: rng.randint(0, 8)]
        conversations[conv * 997 - 5000] = start + [(rng.choice(["user", "assistant", ""]), rng.choice(texts)) for _ in range(rng.randint(0, 3))]
    conversations |= {200000 + copy: conversations[-5000] for copy in range(9000, 0, -1)}  # a large group of copies
    conversations[7] = [("user", "long")] * 400
    rows = [(conv, turn, role or None, text or None, "clash") for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # many batches know each beginning
    try:
        got = _rows(conversation_trie(spark, spark.createDataFrame(rows, COLUMNS), ids))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == plain_trie(conversations)


def test_turn_order_and_empty_tables(spark):
    rows = [(1, 3, "user", "c", ""), (1, None, "user", "a", ""), (1, 1, "user", "b", ""), (1, 1, "user", "b", "")]
    got = _rows(conversation_trie(spark, spark.createDataFrame(rows, COLUMNS)))
    assert got == plain_trie({1: [("user", t) for t in "abbc"]})
    assert _rows(conversation_trie(spark, spark.createDataFrame([], COLUMNS))) == []


def test_radix_tree_keeps_every_key():
    rng = random.Random(4)
    keys = {bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 6))) for _ in range(300)}
    keys |= {b"wide" + bytes((i,)) + b"tail" for i in range(256)} | {b"mid" + bytes((i,)) for i in range(40)} | {b"few" + bytes((i,)) for i in range(9)}
    tree = RadixTree()
    for key in rng.sample(sorted(keys), len(keys)):
        tree.insert(key, key)
    found, layouts, waiting = set(), set(), [(tree.root, b"")]
    while waiting:
        node, path = waiting.pop()
        path += node.path
        layouts.add(type(node.children))
        assert all(value == path for value in node.values)
        assert node.values or node is tree.root or len(list(node.children.items())) > 1  # no node without a purpose
        found.update(node.values)
        if node.children is not None:
            labels = [label for label, _ in node.children.items()]
            assert labels == sorted(labels)
            waiting.extend((child, path + bytes((label,))) for label, child in node.children.items())
    assert found == keys
    assert {SortedChildren, IndexedChildren, DirectChildren} <= layouts
