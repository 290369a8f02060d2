"""Benchmark items inside documents.

Items are short and documents long, so the search asks for containment, not resemblance: which share of an item's
shingles a document holds.  Each item keeps a MinHash sketch, its smallest shingle hashes.  Items are partitioned by
size, and a partition's sketches are long enough that a document holding the wanted share of an item must hold at
least one hash of its sketch.  Only the sketches travel to all documents.  Those that hold one of their hashes are read
once more and compared with the whole item.  Items shorter than a shingle are looked up among the documents' runs of as
many words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.expressions import computed_once, maybe_among, shingles, words
from roadpulse.workspace import materialize

#: Hashes searched for at a time; they are broadcast, at some 50 bytes each.
HASHES_AT_A_TIME = 500_000


def item_sketches(worded: DataFrame, *, shingle_words: int, containment: float) -> DataFrame:
    """``worded`` items (w: their words) with all their shingles as ``held`` and the smallest of these as ``sketch``.

    A sketch is as long as the item's size partition needs.  Items shorter than a shingle are left out.
    """
    sized = computed_once(worded.filter(F.size("w") >= shingle_words), held=F.array_sort(shingles(F.col("w"), shingle_words)))
    # partitions double in size; the largest item of one may lack this many shingles, so one more cannot all be missing
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("held"))))
    needed = (F.floor(F.round(largest * (1 - containment), 9)) + 1).cast("int")
    return sized.drop("w").withColumn("sketch", F.slice("held", F.lit(1), needed))


def _find_short_items(worded: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """Pairs of document in ``worded`` (id, w) and item in ``items`` (item, w) whose words stand in it one after the other."""
    own_length = F.coalesce(*[F.when(F.size("w") == n, shingles(F.col("w"), n)) for n in lengths])
    posts = items.select("item", F.array_join("w", " ").alias("wording"), F.explode(own_length).alias("hash"))
    runs = F.flatten(F.array(*[shingles(F.col("w"), n) for n in lengths]))
    spaced = lambda text: F.concat(F.lit(" "), text, F.lit(" "))
    return (
        worded.select("id", "w", F.explode(runs).alias("hash"))
        .join(F.broadcast(posts), "hash")
        .filter(F.contains(spaced(F.array_join("w", " ")), spaced(F.col("wording"))))
        .select("id", "item", F.lit(1).cast("bigint").alias("n_shingles"), F.lit(1.0).alias("share"))
        .distinct()
    )


def find_items(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    containment: float = 0.8,
) -> DataFrame:
    """Pairs of document and item where the document holds at least ``containment`` of the item's word shingles.

    Returns the ids, ``n_shingles`` of the item and the ``containment`` found.  ``items`` is the query set: its hashes are
    worked through in blocks of :data:`HASHES_AT_A_TIME`, however long an item is, and each block meets all documents.

    An item of fewer than ``shingle_words`` words counts as one shingle and is found where all its words stand one after
    the other; null, empty and wordless texts match nothing; repeated rows with one id give one pair; other columns are
    ignored.
    """
    spark = docs.sparkSession
    # texts are told apart by their hash, so that copies are looked at once and rows without an id count too
    read = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("body"), F.xxhash64(text_col).alias("id"))
    wanted = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("body"), F.xxhash64(item_text_col).alias("item_text"))
    wanted = computed_once(wanted, w=words(F.col("body"))).drop("body")
    sketches = materialize(spark, item_sketches(wanted, shingle_words=shingle_words, containment=containment), "items")
    posts = sketches.select("item_text", F.explode("sketch").alias("hash"))
    worded = computed_once(read, w=words(F.col("body"))).drop("body")
    posted = worded.select("id", F.explode(shingles(F.col("w"), shingle_words)).alias("hash"))
    blocks = max(1, -(-posts.count() // HASHES_AT_A_TIME))
    hits = [
        posted.join(F.broadcast(posts.filter(F.pmod("hash", F.lit(blocks)) == block)), "hash").select("id", "item_text")
        for block in range(blocks)
    ]
    candidates = materialize(spark, reduce(DataFrame.unionByName, hits).distinct(), "item_candidates")

    again = maybe_among(read, candidates.select("id").distinct())
    held = computed_once(computed_once(again, w=words(F.col("body"))).drop("body"), in_doc=shingles(F.col("w"), shingle_words))
    share = F.size(F.array_intersect("held", "in_doc")) / F.size("held")
    found = (
        held.select("doc", "id", "in_doc")
        .join(candidates, "id")
        .join(sketches.select("item", "item_text", "held"), "item_text")
        .select(F.col("doc").alias("id"), "item", F.size("held").cast("bigint").alias("n_shingles"), share.alias("share"))
        .filter(F.col("share") >= containment)
        .distinct()
    )
    short = wanted.filter((F.size("w") > 0) & (F.size("w") < shingle_words)).select("item", "w")
    sizes = short.groupBy(F.size("w").alias("size")).count().collect()
    lengths = sorted(r["size"] for r in sizes)
    blocks = -(-sum(r["count"] for r in sizes) // HASHES_AT_A_TIME)
    for block in range(blocks):
        part = short.filter(F.pmod(F.xxhash64("w"), F.lit(blocks)) == block)
        found = found.unionByName(_find_short_items(worded.select(F.col("doc").alias("id"), "w"), part, lengths))
    return found.select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "n_shingles", F.col("share").alias("containment")
    )
