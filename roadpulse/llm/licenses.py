"""Licence notices in documents, found by diagonal voting.

Every run of ``K`` words of a document is joined with the same runs of known notices.  Each hit votes for its diagonal
(document position less notice position), and neighbouring diagonals are one copy, since a word added or left out moves the
rest by one.  Copies with enough votes are then aligned with the notice word by word.  One counts when enough of the notice's
words are there and all that tell licences apart, when no further term of the licence's name stands beside them, and when a
notice of one sentence stands in one.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from itertools import chain, product
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.expressions import ascii_lower, computed_once, running_total, words

#: Words in a run.
K = 2

#: Published notices as authors place them in their texts: (label, wording).
NOTICES = [
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "Apache License, Version 2.0"),
    ("apache-2.0", "Apache License 2.0"),
    ("apache-2.0", "Apache 2.0 License"),
    ("apache-2.0", "License: Apache-2.0"),
    ("boost", "Boost Software License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided"),
    ("bsd", "BSD License"),
    ("bsd", "BSD 2-Clause"),
    ("bsd", "BSD 3-Clause"),
    ("cc0", "CC0 1.0 Universal"),
    ("epl", "Eclipse Public License"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "GNU GPL"),
    ("gpl", "under the GPL"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("isc", "ISC License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit", "MIT License"),
    ("mit", "License: MIT"),
    ("mit", "Licensed under MIT"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("mpl-2.0", "Mozilla Public License 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
#: Terms that a Creative Commons licence can add to attribution: short name, and the ways to write it out.
CC_TERMS = {"nc": ["NonCommercial", "Non-Commercial"], "nd": ["NoDerivatives", "NoDerivs"], "sa": ["ShareAlike", "Share-Alike"]}
for _terms in ([], ["nc"], ["nd"], ["sa"], ["nc", "nd"], ["nc", "sa"]):
    _label = "-".join(["cc-by", *_terms])
    NOTICES.append((_label, _label.replace("cc-", "CC ").upper()))
    NOTICES += [(_label, " ".join(["Creative Commons Attribution", *written])) for written in product(*[CC_TERMS[t] for t in _terms])]
#: Words of these terms.  One beside a copy that its notice lacks makes it another licence.
TERM_WORDS = frozenset(re.findall("[a-z]+", " ".join([*CC_TERMS, *chain(*CC_TERMS.values())]).lower())) - {"non"}
#: Words that tell licences apart: a copy must have those of its notice.
NAMES = TERM_WORDS | frozenset("2 affero apache attribution boost bsd cc0 eclipse general gpl isc lesser mit mozilla unencumbered".split())
#: Least share of a notice's runs that vote for a copy; a word left out breaks two runs.
LEAST_VOTES = 1 / 3
#: Where one sentence ends and the next begins.
SENTENCE_END = r"(?<=[.!?])\s+(?=\p{Lu})"


def _sentences(text: Column) -> Column:
    """The words of each sentence."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), SENTENCE_END, -1), lambda s: words(s, ascii_lower))


def notice_positions(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """All runs of ``K`` words of the notices: notice, label, its words, whether it is one sentence, position and hash."""
    table = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, label string, body string")
    worded = computed_once(table, sentences=_sentences(F.col("body")), wording=words(F.col("body")))
    one = (F.size("sentences") == 1).alias("one_sentence")
    return worded.select("notice", "label", "wording", one, F.posexplode(_runs(F.col("wording"))).alias("at", "hash"))


def _runs(w: Column) -> Column:
    runs = F.transform(F.slice(w, F.lit(1), F.size(w) - (K - 1)), lambda x, i: F.xxhash64(x, *[F.get(w, i + j) for j in range(1, K)]))
    return F.when(F.size(w) >= K, runs)


def _places(w: Column, phrase: str) -> Column:
    """Positions where the phrase's words stand one after the other."""
    first, *rest = phrase.split()
    here = lambda x, i: reduce(and_, [F.get(w, i + 1 + j) == r for j, r in enumerate(rest)], x == first)
    places = F.filter(F.transform(w, lambda x, i: F.when(here(x, i), i)), lambda i: i.isNotNull())
    return F.when(F.array_contains(w, first), places).otherwise(F.array().cast("array<int>"))


def align(text: list[str], wording: list[str], slack: int) -> tuple[float, int, int] | None:
    """The best copy of a wording in a few words of text: covered share, first and last position.

    The words must come in the wording's order, with at most ``slack`` words added or left out between two of them, or
    half the wording's length if that is less.  None where a word of :data:`NAMES` is missing.
    """
    slack = min(slack, len(wording) // 2)
    ends = []  # best alignment up to each pair of equal words: names, words, start, position in text, position in wording
    for pos, word in enumerate(text):
        for at in [i for i, other in enumerate(wording) if other == word]:
            before = [e for e in ends if e[3] < pos and e[4] < at and abs(pos - at - e[3] + e[4]) <= slack]
            names, count, start, *_ = max(before, default=(0, 0, pos))
            ends.append((names + (word in NAMES), count + 1, start, pos, at))
    names, count, first, last, _ = max(ends, default=(0, 0, 0, 0, 0))
    return (count / len(wording), first, last) if names == sum(w in NAMES for w in wording) else None


def _aligner(slack: int) -> Callable[..., Column]:
    return F.udf(lambda text, wording: align(text, wording, slack), "covered double, first int, last int", useArrow=True)


def find_notices(
    spark: SparkSession, texts: DataFrame, notices: list[tuple[str, str]], *, slack: int = 3, coverage: float = 0.8
) -> DataFrame:
    """Copies of the notices in ``texts`` (key, w: its words, ends: number of words up to each sentence's end).

    Returns key, label, first_word, last_word and covered.  Diagonals at most ``slack`` words apart are one copy;
    ``coverage`` is the least share of the notice's words.
    """
    length = F.size("wording")
    start = F.greatest(F.col("diagonal") - length, F.lit(0))
    around = F.slice("w", start + 1, F.col("diagonal") + 2 * length - start)
    # a copy lacks at most this many words, so all other distinct words of the notice stand around it
    lacking = F.floor(F.round(length * (1 - coverage), 9))
    inner_ends = F.filter("ends", lambda e: (e > start) & (e < start + F.size(around)))
    hits = (
        texts.select("key", "w", "ends", F.posexplode(_runs(F.col("w"))).alias("pos", "hash"))
        .join(F.broadcast(notice_positions(spark, notices)), "hash")
        .withColumn("diagonal", F.col("pos") - F.col("at"))
        .filter(F.size(F.array_except("wording", around)) <= lacking)
        .select("key", "notice", "label", "wording", "diagonal", "pos", start.alias("start"), around.alias("around"),
                F.when(F.col("one_sentence"), F.transform(inner_ends, lambda e: e - start)).alias("ends"))
    )
    place = ["label", "wording", "start", "around", "ends"]
    votes = hits.groupBy("key", "notice", "diagonal").agg(
        F.count_distinct("pos").alias("votes"), F.first(F.struct(*place)).alias("place")
    )
    along = Window.partitionBy("key", "notice").orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(along) > slack).cast("int"), F.lit(0))
    copies = (
        votes.withColumn("apart", apart)
        .withColumn("copy", F.sum("apart").over(along))
        .groupBy("key", "notice", "copy")
        .agg(F.sum("votes").alias("votes"), F.max_by("place", "votes").alias("place"))
        .select("key", "votes", "place.*")
        .filter(F.col("votes") >= (length - K + 1) * LEAST_VOTES)
    )
    found = copies.withColumn("found", _aligner(slack)("around", "wording")).filter(F.col("found.covered") >= coverage)
    first, last = F.col("found.first"), F.col("found.last")
    sentence_end = F.coalesce(F.array_min(F.filter("ends", lambda e: e > last)), F.size("around"))
    beside = F.slice("around", first + 1, F.least(last + 3, sentence_end) - first)
    other_term = F.exists(beside, lambda w: w.isin(*TERM_WORDS) & ~F.array_contains("wording", w))
    two_sentences = F.coalesce(F.exists("ends", lambda e: (e > first) & (e <= last)), F.lit(False))
    return found.filter(~two_sentences & ~(F.col("label").startswith("cc-") & other_term)).select(
        "key", "label", (F.col("start") + first).alias("first_word"), (F.col("start") + last).alias("last_word"), "found.covered"
    )


def scan_licenses(
    spark: SparkSession,
    docs: DataFrame,
    *,
    phrases: dict[str, str],
    notices: list[tuple[str, str]] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence labels of each document, one row per input row.

    ``phrases`` map wordings that count wherever they stand to their labels; ``notices`` are searched by diagonal
    voting.  Returns id, ``n_words``, ``n_base`` (places of all phrases), the smallest and largest start of a phrase,
    ``base_labels`` (of phrases), ``labels`` (of both) and ``score``, the best covered share of a notice.

    Null and empty texts have no words and no labels; repeated rows are each reported; other columns are ignored.
    """
    read = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    split = computed_once(read, key=F.xxhash64("id", "body"), sentences=_sentences(F.col("body")))
    ends = running_total(F.transform("sentences", lambda s: F.size(s)))
    worded = computed_once(split, w=F.flatten("sentences"), ends=ends).select("id", "key", "w", "ends")
    found = find_notices(spark, worded, notices)
    labels = found.groupBy("key").agg(F.collect_set("label").alias("labels"), F.max("covered").alias("score"))

    placed = computed_once(worded, **{f"p{i}": _places(F.col("w"), p) for i, p in enumerate(phrases)})
    all_places = F.concat(*[F.col(f"p{i}") for i in range(len(phrases))])
    named = F.array_compact(F.array(*[F.when(F.size(f"p{i}") > 0, F.lit(v)) for i, v in enumerate(phrases.values())]))
    digest = placed.select(
        "id",
        "key",
        F.size("w").cast("bigint").alias("n_words"),
        F.size(all_places).cast("bigint").alias("n_base"),
        F.array_min(all_places).cast("bigint").alias("first_word"),
        F.array_max(all_places).cast("bigint").alias("last_word"),
        F.array_sort(F.array_distinct(named)).alias("base"),
    )
    return digest.join(labels, "key", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("labels", F.array().cast("array<string>")))), ",").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
