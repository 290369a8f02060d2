"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.workspace import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for all linked nodes of ``links`` (a, b: bigint), a written table; the component is one of its nodes.

    Each round moves every node to a neighbour and contracts the links, until none is left.  Neighbours are chosen in
    another order each round, so long chains shrink by a share and not by a link.
    """
    links = links.filter("a <> b").select("a", "b")
    labels, mask = None, 0
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.col(c).bitwiseXOR(F.lit(mask).cast("bigint"))
        moves = ends.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("best"))
        moves = moves.select("node", F.least("best", order("node")).bitwiseXOR(F.lit(mask).cast("bigint")).alias("to"))
        moves = materialize(spark, moves, "components")
        at = moves.select(F.col("node").alias("component"), "to")
        if labels is None:
            labels = moves.select("node", F.col("to").alias("component"))
        else:
            labels = labels.join(at, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        contracted = (
            links.join(moves.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(moves.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .filter("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        links = materialize(spark, contracted, "components")
        mask = (mask * 6364136223846793005 + 1442695040888963407) % 2**63
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))
