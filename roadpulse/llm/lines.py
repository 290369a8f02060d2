"""Boilerplate lines, found by how many sites carry them.

The sites of a line are counted in a HyperLogLog sketch per line, which merges as it is aggregated; only lines whose
estimate is too near the limit to be sure are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.workspace import materialize

_LG_K = 12


def _split(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def spread_lines(lines: DataFrame, *, min_sites: int) -> DataFrame:
    """Hashes of lines found on at least ``min_sites`` sites, from ``lines`` (line, site)."""
    unsure = 5 * 1.04 / 2 ** (_LG_K / 2)
    estimated = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(_LG_K))).alias("sites"))
    low, high = min_sites * (1 - unsure) - 1, min_sites * (1 + unsure) + 1
    near = estimated.filter(F.col("sites").between(low, high)).select("line")
    exact = lines.join(near, "line", "left_semi").distinct().groupBy("line").agg(F.count("*").alias("sites"))
    return estimated.filter(F.col("sites") > high).unionByName(exact.filter(F.col("sites") >= min_sites)).select("line")


def drop_spread_lines(
    spark: SparkSession,
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    min_sites: int = 10,
) -> DataFrame:
    """The documents without lines that stand on ``min_sites`` or more sites, and ``lines_removed``.

    They go whatever their share of the text.  Only a document without any other line stays whole: it is itself a widely
    copied page, of which near-duplicate removal can keep one.  Lines compare without the spaces around them; blank lines
    always stay.  All rows and columns stay; a column already named ``lines_removed`` is replaced.  Null and empty texts
    stay as they are; a null site counts as no site; repeated rows are treated alike.
    """
    columns = [c for c in docs.columns if c.lower() != "lines_removed"]
    key = F.xxhash64(id_col, text_col)
    lines = (
        docs.select(key.alias("key"), F.xxhash64(site_col).alias("site"), F.col(site_col).isNull().alias("nowhere"), F.explode(_split(F.col(text_col))).alias("body"))
        .filter(F.trim("body") != "")
        .select("key", F.when(~F.col("nowhere"), F.col("site")).alias("site"), _line_hash(F.col("body")).alias("line"))
    )
    spread = materialize(spark, spread_lines(lines.filter("site is not null").select("line", "site"), min_sites=min_sites), "lines")
    drops = lines.select("key", "line").join(spread, "line").groupBy("key").agg(F.collect_set("line").alias("drops"))

    text = F.col(f"doc.{text_col}")
    kept = F.filter(_split(text), lambda x: (F.trim(x) == "") | ~F.array_contains("drops", _line_hash(x)))
    joined = (
        docs.select(F.struct(*[f"`{c}`" for c in columns]).alias("doc"), key.alias("key"))
        .join(drops, "key", "left")
        .withColumn("kept", F.when(F.col("drops").isNotNull(), kept))
    )
    cleaned = F.array_join("kept", "\n")
    removes = F.coalesce(F.exists("kept", lambda x: F.trim(x) != ""), F.lit(False))
    removed = F.when(removes, F.size(_split(text)) - F.size("kept")).otherwise(0)
    return joined.select(
        *[(F.when(removes, cleaned).otherwise(text) if c == text_col else F.col(f"doc.`{c}`")).alias(c) for c in columns],
        removed.alias("lines_removed"),
    )
