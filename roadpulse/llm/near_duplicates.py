"""Near-duplicate documents by an inverted join of signature coordinates.

A document's signature has :data:`COORDINATES` values, each a MinHash over three hash functions.  Documents are posted
under each (coordinate, value) pair; two documents that resemble each other collide in many coordinates.  Pairs that
collide at least ``t`` times are wanted, and these must collide within any ``COORDINATES - t + 1`` coordinates, so only
that prefix is posted and the others are skipped; they are merged in when a pair's collisions are counted.  Pairs above
the threshold are confirmed on their full shingle sets.

Groups of copies may be very large, so a posting list is never expanded into all its pairs: its members are compared
with the list's first and last member, and afterwards only members that are still in different groups are.  Those
meet under a bound that no link can break: two sets differ in at least as many shingles as their parity bits do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.expressions import maybe_among
from roadpulse.operators.components import connected_components
from roadpulse.workspace import materialize

COORDINATES = 24
#: Hash functions combined in one coordinate.
WIDTH = 3
#: Each bit tells whether an odd number of a set's shingles falls on it.
PARITY_BITS = 2048
#: Chance to overlook a pair that is exactly as similar as asked.
MISSED = 1e-5
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words of a UTF-8 text, ASCII letters in lower case.

    Fewer words make one shingle, none make none.  Words are what ASCII white space separates.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(n, len(words))
    if not n:
        return hashes
    runs = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        runs = (runs ^ (runs >> np.uint64(29))) * _MIX + hashes[i : len(words) - n + 1 + i]
    return np.unique(runs)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The signature of a non-empty shingle set, its coordinate's number mixed into each value."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 2**63, COORDINATES * WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(len(factors), 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[at : at + 4096, None] * factors).min(axis=0))
    values = np.arange(COORDINATES, dtype=np.uint64)
    for i in range(WIDTH):
        values = (values ^ (values >> np.uint64(31))) * _MIX + least[i::WIDTH]
    return values.view(np.int64)


def parity(shingles: np.ndarray) -> np.ndarray:
    """The parity bits of a shingle set."""
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def collisions_needed(similarity: float) -> int:
    """The most collisions that a pair of this similarity reaches but for a chance of :data:`MISSED`."""
    p, below, t = similarity**WIDTH, 0.0, 0
    while t < COORDINATES:
        below += math.comb(COORDINATES, t) * p**t * (1 - p) ** (COORDINATES - t)
        if below > MISSED:
            break
        t += 1
    return max(1, t)


def _signed(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, n) for t in batch["body"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch(
                [
                    batch["id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    pa.array([parity(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                names=["id", "n_shingles", "digest", "signature", "parity"],
            )

    return run


def _listed(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, n).view(np.int64) for t in batch["body"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch["id"], pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return run


def _both(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` (a, b) with the columns of ``table`` (id, ...) of either side, as a_<name> and b_<name>."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("id").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns]), side)
    return pairs


def group_near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """The group of each document: id, ``n_shingles``, ``component_id``, ``kept``; one row per input row.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``similarity``; a group is all that links reach.  ``component_id`` is its smallest id and ``kept`` marks the
    document with that id.

    Ids are bigint.  Null, empty and wordless texts have no shingles and are alone in their group.  Rows that repeat an
    id are one document, linked if any of its texts is.  Rows without an id link with nothing: their component is null
    and they are kept.  Other columns are ignored.
    """
    percent = round(similarity * 100)
    read = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("body"))
    schema = "id bigint, n_shingles bigint, digest binary, signature array<bigint>, parity array<bigint>"
    signed = materialize(spark, read.mapInArrow(_signed(shingle_words), schema), "near_duplicates")

    # equal sets are one class, which its smallest id stands for
    usable = signed.filter("id is not null and n_shingles > 0")
    classes = usable.groupBy("digest").agg(F.min("id").alias("class"))
    members = materialize(spark, usable.join(classes, "digest").select("id", "class"), "near_duplicates")
    firsts = usable.join(classes, "digest").filter("id = class").select("id", "n_shingles", "signature", "parity")

    t = collisions_needed(similarity)
    posted = firsts.select("id", F.explode(F.slice("signature", F.lit(1), F.lit(COORDINATES - t + 1))).alias("value"))
    ends = posted.groupBy("value").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shared = ends.filter("first < last")
    postings = materialize(spark, posted.join(shared, "value"), "near_duplicates")

    collisions = reduce(add, [(F.col("a_signature")[i] == F.col("b_signature")[i]).cast("int") for i in range(COORDINATES)])
    small, large = F.least("a_n_shingles", "b_n_shingles"), F.greatest("a_n_shingles", "b_n_shingles")
    differing = reduce(add, [F.bit_count(F.col("a_parity")[i].bitwiseXOR(F.col("b_parity")[i])) for i in range(PARITY_BITS // 64)])

    def links(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct()
        likely = (
            _both(pairs, firsts, "n_shingles", "signature", "parity")
            .filter((small * 100 >= large * percent) & (collisions >= t))
            .filter(differing * (100 + percent) <= (small + large) * (100 - percent))
        )
        likely = materialize(spark, likely.select("a", "b"), "near_duplicates")
        # full sets are read only of the documents that are still in a pair
        wanted = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        texts = maybe_among(read, wanted).join(wanted, "id", "left_semi")
        sets = materialize(spark, texts.mapInArrow(_listed(shingle_words), "id bigint, shingles array<bigint>"), "near_duplicates")
        common = F.size(F.array_intersect("a_shingles", "b_shingles"))
        union = F.size("a_shingles") + F.size("b_shingles") - common
        return _both(likely, sets, "shingles").filter(common * 100 >= union * percent).select("a", "b")

    to_ends = F.explode(F.array("first", "last"))
    near = links(postings.select(F.col("id").alias("a"), to_ends.alias("b")))
    # an id that stands on several texts links their classes
    by_id = members.groupBy("id").agg(F.min("class").alias("class"), F.collect_set("class").alias("classes"))
    same = by_id.filter(F.size("classes") > 1).select(F.col("class").alias("a"), F.explode("classes").alias("b"))
    linked = materialize(spark, near.unionByName(same), "near_duplicates")
    groups = connected_components(spark, linked)
    rest = _still_apart(spark, postings, firsts, groups, percent)
    if not rest.isEmpty():
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = connected_components(spark, materialize(spark, known.unionByName(links(rest)), "near_duplicates"))
    found = by_id.join(groups.withColumnRenamed("node", "class"), "class", "left")
    found = found.select("id", F.coalesce("component", "class").alias("component"))
    least = found.groupBy("component").agg(F.min("id").alias("component_id"))
    grouped = found.join(least, "component").select("id", "component_id")
    component = F.coalesce("component_id", "id")
    return signed.join(grouped, "id", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _still_apart(
    spark: SparkSession, postings: DataFrame, firsts: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """Pairs that share a posting list, are neither in one group nor yet compared, and may be linked by their bounds.

    Most members of a long list are in one group, its main one; only the others meet all members, which costs the length
    of the list for each of them and not its square.
    """
    inner = postings.filter("id <> first and id <> last").select("value", "id")
    groups = groups.select(F.col("node").alias("id"), F.col("component").alias("group"))
    inner = inner.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    inner = materialize(spark, inner, "near_duplicates")
    counted = inner.groupBy("value", "group").agg(F.count("*").alias("n"))
    mixed = counted.groupBy("value").agg(F.count("*").alias("groups"), F.max_by("group", F.struct("n", "group")).alias("main"))
    mixed = mixed.filter("groups > 1").select("value", "main")
    members = inner.join(mixed, "value").join(firsts.select("id", "n_shingles", "parity"), "id")
    bits = range(PARITY_BITS // 64)

    def side(df: DataFrame, s: str) -> DataFrame:
        # a column for each number, because an array would be looked up anew for each bit word of each pair
        named = [F.col(c).alias(f"{s}_{c}") for c in ("id", "group", "n_shingles")]
        return df.select("value", *named, *[F.col("parity")[i].alias(f"{s}_{i}") for i in bits])

    differing = reduce(add, [F.bit_count(F.col(f"a_{i}").bitwiseXOR(F.col(f"b_{i}"))) for i in bits])
    # sets of this similarity differ in at most (1 - s) / (1 + s) of their summed sizes
    allowed = (F.col("a_n_shingles") + F.col("b_n_shingles")) * (100 - percent)
    a, b = side(members.filter("group <> main"), "a"), side(members, "b").withColumnRenamed("value", "b_value")
    close = [F.col("value") == F.col("b_value"), F.col("a_group") != F.col("b_group"), differing * (100 + percent) <= allowed]
    pairs = a.join(b, close).select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b"))
    return materialize(spark, pairs.distinct(), "near_duplicates")
