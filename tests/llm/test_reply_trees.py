"""Reply trees against plain Python, and the format as an exact round trip."""

import random

from pyspark.sql import functions as F

from roadpulse.llm.reply_trees import format_reply_trees, formatted_text, learnt_text, read_turns

COLUMNS = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double, `pieces` string"


def plain_paths(messages, branches=None):
    """{(tree, leaf): [(role, text), ...]} by walking down from every first message."""
    ids = {(m[0], m[1]) for m in messages}
    replies, paths = {}, {}
    for m in messages:
        replies.setdefault((m[0], m[2]) if (m[0], m[2]) in ids else (m[0], "first"), []).append(m)
    rank = lambda m: (m[5] is None, -(m[5] or 0), m[1])

    def walk(tree, message, path):
        path = path + [(message[3] or "", message[4] or "")]
        below = sorted(replies.get((tree, message[1]), []), key=rank)[:branches]
        for reply in below:
            walk(tree, reply, path)
        if not below:
            paths[tree, message[1]] = path

    for (tree, parent), firsts in replies.items():
        if parent == "first":
            for message in firsts:
                walk(tree, message, [])
    return paths


def _formatted(spark, messages, branches=None):
    table = spark.createDataFrame(messages, COLUMNS)
    turns = read_turns(formatted_text("pieces"))
    rows = format_reply_trees(spark, table, branches).select("tree_id", "leaf_id", turns.alias("turns"), learnt_text("pieces").alias("learnt"))
    return {(r.tree_id, r.leaf_id): ([tuple(t) for t in r.turns], r.learnt) for r in rows.collect()}


def test_paths_equal_plain_python(spark):
    # Made-up messages whose texts hold the format's own control strings.
    rng = random.Random(6)
    pieces = ["<|end|>\n", "<|", "|>", "\\", "\\p", "<\\p", "p", "<", "|", "\n", "größer ", "<|assistant|>\n", "&"]
    messages = []
    for tree in range(12):
        for number in range(rng.choice([1, 3, 30])):
            parent = rng.randrange(number) if number else None
            text = rng.choice([None, "".join(rng.choice(pieces) for _ in range(rng.randint(0, 9)))])
            role = rng.choice(["user", "assistant", None, "a|>\\b<|end|>\n"])
            messages.append((tree, number, parent, role, text, rng.choice([None, 0.5, 1.0]), "clash"))
    messages += [(50, n, n - 1 if n else None, "assistant" if n % 2 else "user", f"{n} ", None, "") for n in range(150)]  # a long chain
    messages += [(51, n, 0 if n else None, "user", "reply", n % 5 / 4, "") for n in range(400)]  # one message with all the replies
    messages += [(52, 3, 99, "user", "its parent is missing", None, "")]
    circle = [(53, 1, 2, "user", "a", None, ""), (53, 2, 1, "user", "b", None, ""), (53, 3, 2, "user", "c", None, "")]
    for branches in (None, 1, 2):
        got = _formatted(spark, messages + circle, branches)
        expected = plain_paths(messages, branches)
        assert {key: turns for key, (turns, _) in got.items()} == expected
        assert all(learnt == "".join(text for role, text in expected[key] if role == "assistant") for key, (_, learnt) in got.items())


def test_empty_table(spark):
    assert _formatted(spark, []) == {}


def test_no_mark_inside_a_text(spark):
    rows = [(1, 1, None, "user", "<<|end|>\n <|<|", None, "")]
    text = format_reply_trees(spark, spark.createDataFrame(rows, COLUMNS)).select(formatted_text("pieces")).first()[0]
    assert text.count("<|") == 2 and text.startswith("<|user|>\n") and text.endswith("<|end|>\n")
