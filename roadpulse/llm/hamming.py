"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes are cut into segments, and each segment has an index.  If two codes differ in at most ``m * (r + 1) - 1`` bits,
one of their ``m`` segments differs in at most ``r`` bits.  The search therefore looks up all segment values within
radius 0, then 1, 2, ... and a query is finished as soon as its k-th verified distance is within what the radius covers.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.workspace import materialize

BITS = 64


def sign_code(vector: Column) -> Column:
    """64-bit code of a vector: bit i tells whether components i, i + 64, ... sum to more than 0.

    NULL for a vector that is null, empty or has a null component.
    """
    bits = F.transform(
        F.sequence(F.lit(0), F.lit(BITS - 1)),
        lambda b: F.when(
            F.aggregate(F.filter(vector, lambda x, i: i % BITS == b), F.lit(0.0), lambda s, x: s + x) > 0,
            F.call_function("shiftleft", F.lit(1).cast("bigint"), b),
        ).otherwise(F.lit(0).cast("bigint")),
    )
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull())
    return F.when(usable, F.aggregate(bits, F.lit(0).cast("bigint"), lambda x, y: x.bitwiseOR(y)))


def _segments(n_codes: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment; about as many values per segment as there are codes."""
    width = min(16, max(8, n_codes.bit_length()))
    count = -(-BITS // width)
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _segment(code: Column, first: int, width: int) -> Column:
    return F.shiftrightunsigned(code, first).bitwiseAND(F.lit((1 << width) - 1).cast("bigint"))


def nearest_codes(
    spark: SparkSession, rows: DataFrame, queries: DataFrame, *, k: int = 10, id_col: str = "vec_id"
) -> DataFrame:
    """The ``k`` rows nearest to each query by Hamming distance, exact: query id, neighbour, distance, rank.

    Both tables have ``id_col`` and a bigint ``code``.  A query's own id is no neighbour of it.  Ties go to the smaller
    id.  Rows without id or code are left out; rows that repeat an id and code count once; with fewer than ``k`` other
    rows, all are returned.
    """
    usable = F.col("id").isNotNull() & F.col("code").isNotNull()
    all_rows = rows.select(F.col(id_col).alias("id"), "code").filter(usable).distinct()
    asked = queries.select(F.col(id_col).alias("query"), F.col("code").alias("wanted")).dropna().distinct()
    # equal codes are searched for once, and of a code's rows only the k + 1 smallest ids can be an answer
    by_id = Window.partitionBy("code").orderBy("id")
    members = materialize(spark, all_rows.withColumn("nth", F.row_number().over(by_id)).filter(F.col("nth") <= k + 1), "hamming")
    codes = materialize(spark, members.groupBy("code").agg(F.min("id").alias("least"), F.count("*").alias("members")), "hamming")
    size = codes.agg(F.count("*").alias("codes"), F.sum("members").alias("rows")).first()
    enough, segments = min(k + 1, size["rows"] or 0), _segments(size["codes"])
    numbered = lambda code: F.array(*[F.struct(F.lit(i).alias("segment"), _segment(code, *s).alias("value")) for i, s in enumerate(segments)])
    index = codes.select("code", "least", "members", F.inline(numbered(F.col("code"))))

    searching = asked.select("wanted").distinct().withColumn("worst", F.lit(BITS))
    best, finished = None, []
    for radius in range(max(w for _, w in segments) + 1):
        masks = spark.createDataFrame(
            [(i, sum(1 << b for b in bits)) for i, (_, w) in enumerate(segments) for bits in combinations(range(w), radius)],
            "segment int, mask bigint",
        )
        probes = (
            searching.select("wanted", "worst", F.inline(numbered(F.col("wanted"))))
            .join(F.broadcast(masks), "segment")
            .select("wanted", "worst", "segment", F.col("value").bitwiseXOR(F.col("mask")).alias("value"))
        )
        distance = F.bit_count(F.col("wanted").bitwiseXOR(F.col("code")))
        near = [probes.segment == index.segment, probes.value == index.value, distance <= F.col("worst")]
        new = probes.join(index, near).select("wanted", "code", "least", "members", distance.alias("distance")).distinct()
        pool = new if best is None else best.unionByName(new).distinct()
        order = Window.partitionBy("wanted").orderBy("distance", "least")
        best = materialize(spark, pool.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= k + 1).drop("nth"), "hamming")
        covered = len(segments) * (radius + 1) - 1
        reached = Window.partitionBy("wanted").orderBy("distance", "least")
        kth = F.min(F.when(F.col("held") >= enough, F.col("distance")))
        state = best.withColumn("held", F.sum("members").over(reached)).groupBy("wanted").agg(kth.alias("kth"))
        state = materialize(spark, searching.select("wanted").join(state, "wanted", "left"), "hamming")
        done = state.filter(F.col("kth") <= covered)
        finished.append(best.join(done.select("wanted"), "wanted", "left_semi"))
        searching = state.filter("kth is null or kth > " + str(covered)).select("wanted", F.coalesce("kth", F.lit(BITS)).alias("worst"))
        best = best.join(searching.select("wanted"), "wanted", "left_semi")
        if searching.isEmpty():
            break
    for part in finished[1:]:
        finished[0] = finished[0].unionByName(part)
    answers = asked.join(finished[0].select("wanted", "code", "distance"), "wanted").join(members.select("code", "id"), "code")
    ranked = Window.partitionBy("query").orderBy("distance", "id")
    return (
        answers.filter(F.col("id") != F.col("query"))
        .withColumn("rank", F.row_number().over(ranked))
        .filter(F.col("rank") <= k)
        .select(F.col("query").alias("query_id"), F.col("id").alias("neighbour_id"), "distance", "rank")
    )
