"""Repetition of documents so that sources reach target weights.

Each source has a rate, the mean number of times its documents are to appear.  A document's count is drawn from the
Poisson distribution with that mean by inverting it at a number hashed from the document, so a rerun gives the same mix
and no count depends on other rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def poisson_steps(rate: float) -> list[float]:
    """Cumulative probabilities of 0, 1, 2, ... up to where the rest is below what a 53-bit number can tell."""
    steps, total, k = [], 0.0, 0
    while k <= rate or 1 - total > 1e-15 and k < rate + 12 * math.sqrt(rate) + 40:
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate > 0 else float(k == 0)
        steps.append(min(total, 1.0))
        k += 1
    return steps


def repetition_rates(
    docs: DataFrame, weights: dict[str, float], *, source_col: str, text_col: str, epochs: float = 1.0
) -> dict[str | None, float]:
    """Mean count per listed source, and under None that of all others together.

    Weights are shares of the mixed text's length.  Sources that are not listed share what is left of 1 in proportion
    to their own lengths; listed sources without text give their weight to the rest.
    """
    listed = F.when(F.col(source_col).isin(*weights), F.col(source_col))
    size = F.coalesce(F.length(text_col), F.lit(0)).cast("bigint")
    rows = docs.select(listed.alias("s"), size.alias("n")).groupBy("s").agg(F.sum("n").alias("n")).collect()
    sizes = {r["s"]: r["n"] for r in rows if r["n"]}
    wanted = {s: weights[s] if s is not None else max(0.0, 1 - sum(weights.values())) for s in sizes}
    whole = sum(wanted.values())
    return {s: epochs * w / whole * sum(sizes.values()) / sizes[s] for s, w in wanted.items()} if whole else {}


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float],
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    epochs: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """The documents repeated towards ``weights`` and globally shuffled, with ``repetition`` counting from 1.

    ``epochs`` scales the mixed length against the input's.  All columns stay; a column already named ``repetition`` is
    replaced.  A null source belongs to the sources not listed; null and empty texts add no length and are repeated as
    their source is; rows that repeat an id and text get the same count; an empty table stays empty.
    """
    rates = repetition_rates(docs, weights, source_col=source_col, text_col=text_col, epochs=epochs)
    drawn = _uniform(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)))
    steps = F.lit(None)
    for source, rate in rates.items():
        chosen = F.array(*[F.lit(p) for p in poisson_steps(rate)])
        others = ~F.coalesce(F.col(source_col).isin(*weights), F.lit(False))
        steps = F.coalesce(F.when(others if source is None else F.col(source_col) == source, chosen), steps)
    count = F.coalesce(F.size(F.filter(steps.cast("array<double>"), lambda p: p < drawn)), F.lit(0))
    columns = [c for c in docs.columns if c.lower() != "repetition"]
    counted = docs.select(F.struct(*[f"`{c}`" for c in columns]).alias("doc"), count.alias("n")).filter("n > 0")
    repeated = counted.select("doc", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("repetition"))
    place = F.xxhash64(F.lit(seed + 1), F.col(f"doc.{id_col}"), "repetition", F.col(f"doc.{text_col}"))
    shuffled = repeated.withColumn("place", place)
    return shuffled.repartition("place").sortWithinPartitions("place").select("doc.*", "repetition")


def _uniform(h: Column) -> Column:
    """A number strictly between 0 and 1 from a 64-bit hash."""
    return (F.shiftrightunsigned(h, 12) + F.lit(0.5)) / F.lit(float(2**52))
