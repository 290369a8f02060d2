"""Approximate statistics for dashboards.

Percentiles and distinct counts use Spark's mergeable sketches
(``percentile_approx``'s quantile summaries and HyperLogLog++), which combine
map-side, so a hot segment never gathers its readings in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.plans.network import top_k
from roadpulse.schema import KEY

# Quantile-sketch accuracy: rank error at most n / ACCURACY.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_speed_percentiles(delayed: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """15th, 50th and 85th percentile speeds per segment-day, with the exact reading count."""
    q = F.percentile_approx("speed", [0.15, 0.5, 0.85], accuracy)
    out = (
        delayed.filter(F.col("speed").isNotNull())
        .groupBy(*KEY)
        .agg(F.count("speed").alias("n"), q.alias("q"))
    )
    return out.select(
        *KEY, "n", F.col("q")[0].alias("p15"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p85")
    )


def approx_distinct_segments_hourly(readings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Distinct segments reporting per day and hour, by HyperLogLog++."""
    return (
        readings.filter(F.col("observed_at").isNotNull())
        .groupBy("date", F.floor(F.col("minute") / 60).cast("int").alias("hour"))
        .agg(F.approx_count_distinct("segment_id", rsd).alias("segments"))
    )


def top_slow_segments(slow: DataFrame, k: int = 20) -> DataFrame:
    """Per day, the ``k`` segments with the most slow readings.

    Counts are exact: a per-(day, segment) count combines map-side into one
    row per segment and task, which is already as small as a sketch would
    be, and the top-k limit is applied per task before the final shuffle.
    """
    counts = slow.groupBy("date", "segment_id").agg(F.count(F.lit(1)).alias("slow_count"))
    ranked = top_k(counts, ["date"], [F.col("slow_count").desc(), F.col("segment_id").asc()], k)
    return ranked.select("date", "segment_id", "slow_count")


def planning_time_index(delayed: DataFrame, quantile: float = 0.95, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per segment and hour of day over all days: the near-worst travel time against free flow.

    ``p95_travel_minutes`` is the approximate ``quantile`` of travel time,
    ``free_flow_minutes`` the mean of ``60 * miles / reference_speed``, and
    ``planning_time_index`` their ratio -- how much time to plan for a trip
    to arrive on time on all but the worst days.
    """
    free_flow = F.lit(60.0) * F.try_divide(F.col("miles"), F.col("reference_speed"))
    usable = delayed.filter(
        F.col("travel_minutes").isNotNull() & (F.col("reference_speed") > 0) & F.col("miles").isNotNull()
    )
    out = usable.groupBy("segment_id", F.floor(F.col("minute") / 60).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("travel_minutes", quantile, accuracy).alias("p95_travel_minutes"),
        F.avg(free_flow).alias("free_flow_minutes"),
    )
    return out.withColumn(
        "planning_time_index", F.try_divide(F.col("p95_travel_minutes"), F.col("free_flow_minutes"))
    )
