"""The tagger of personal data on held-out texts, in forms that the patterns miss."""

import numpy as np
from pyspark.sql import functions as F

from roadpulse.llm.personal_data import KINDS, find_personal_data, passes_luhn, pattern_spans, rewritten, train_tagger

WORDS = "we met at the old bridge and order no 4471 came on 12.05.2019 at noon . the dot on page 17 was red , call or write to us".split()


def _made_up(kind, rng):
    """An invented address or number that the patterns find."""
    name = lambda: "".join(rng.choice(list("abcdefghijklmnoprstuvw"), rng.integers(4, 9)))
    digits = lambda n: "".join(str(d) for d in rng.integers(0, 10, n))
    if kind == 0:
        return f"{name()}.{name()}@{name()}.{rng.choice(['org', 'com', 'example.net'])}"
    if kind == 1:
        return ".".join(str(part) for part in rng.integers(1, 255, 4))
    if kind == 2:
        number = next(n for n in iter(lambda: "4" + digits(15), None) if passes_luhn(n))
        return " ".join(number[i : i + 4] for i in range(0, 16, 4))
    return f"+4{digits(1)} {digits(3)} {digits(4)} {digits(3)}"


def _texts(count, rng, rewrite):
    rows = []
    for number in range(count):
        before, after = (" ".join(rng.choice(WORDS, rng.integers(5, 60))) for _ in range(2))
        kind = int(rng.integers(8))
        if kind >= len(KINDS):
            rows.append((number, f"{before} {after}", None))
            continue
        span = _made_up(kind, rng)
        span = rewritten(kind, span, rng) if rewrite else span
        rows.append((number, f"{before} {span} {after}", f"{KINDS[kind]}:{len(before) + 1}:{len(before) + 1 + len(span)}"))
    return rows


def test_tagger_finds_what_patterns_miss(spark):
    rng = np.random.default_rng(1)
    known = [(1000 + i, text) for i, text, _ in _texts(4000, rng, rewrite=False)]
    held_out = _texts(150, rng, rewrite=True)
    held_out += [(300, "you reach anna.berg at example dot org on most days", "email:10:38"), (301, "call (020) 7946 0958 today", "phone:5:20")]
    docs = spark.createDataFrame(known + [(i, text) for i, text, _ in held_out], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in find_personal_data(spark, docs).collect()}
    wanted = {(i, span) for i, _, span in held_out if span}
    found = {(i, span) for i, _, _ in held_out for span in spans[i].split(",") if span}
    assert len(found & wanted) >= 0.8 * len(wanted), (len(found & wanted), len(wanted))
    assert len(found & wanted) >= 0.9 * len(found), sorted(found - wanted)[:5]
    # The patterns' own spans are all still there.
    for i, text in known:
        assert {f"{KINDS[k]}:{s}:{e}" for s, k, e in pattern_spans(text)} <= set(spans[i].split(","))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "no data here")], "doc_id long, text string")
    assert train_tagger(docs.select(F.col("text").alias("body"))) is None
    assert {r.spans for r in find_personal_data(spark, docs).collect()} == {""}
