"""Comparing feeds of several periods, such as the same week of successive years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.delay import readings_with_delay
from roadpulse.operators.episodes import detect_episodes
from roadpulse.operators.slow import slow_readings
from roadpulse.plans.report import MIN_READINGS
from roadpulse.schema import KEY

MEASURES = {"speed_ratio": "mean_speed", "delay_ratio": "mean_delay", "episode_ratio": "daily_episode_minutes"}


def period_measures(readings: DataFrame, segments: DataFrame, min_readings: int = MIN_READINGS) -> DataFrame:
    """Per segment, over its days with more than ``min_readings`` valid readings: their number, the mean speed and delay of
    all readings on them, and the minutes a day that it spends in bottlenecks."""
    days = (
        readings_with_delay(readings, segments)
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("speed").alias("speed"),
            F.sum("reference_delay").alias("delay"),
            F.count("reference_delay").alias("delay_n"),
        )
        .filter(F.col("n") > min_readings)
    )
    slow = detect_episodes(slow_readings(readings)).groupBy(*KEY).agg(F.sum("duration_minutes").alias("episode_minutes"))
    return (
        days.join(slow, KEY, "left")
        .groupBy("segment_id")
        .agg(
            F.count(F.lit(1)).alias("days"),
            (F.sum("speed") / F.sum("n")).alias("mean_speed"),
            F.try_divide(F.sum("delay"), F.sum("delay_n")).alias("mean_delay"),
            (F.coalesce(F.sum("episode_minutes"), F.lit(0)) / F.count(F.lit(1))).alias("daily_episode_minutes"),
        )
    )


def period_changes(periods: dict[int, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Each segment's measures per period (number -> readings and segments), as a ratio to its latest earlier period.

    A segment that is missing from the period before is compared with the one before that.
    """
    measured = None
    for period, (readings, segments) in periods.items():
        rows = period_measures(readings, segments).withColumn("period", F.lit(period))
        measured = rows if measured is None else measured.unionByName(rows)
    in_order = Window.partitionBy("segment_id").orderBy("period")
    ratios = {name: F.try_divide(F.col(of), F.lag(of).over(in_order)) for name, of in MEASURES.items()}
    return measured.withColumns({"previous_period": F.lag("period").over(in_order), **ratios}).select(
        "segment_id", "period", "days", *MEASURES.values(), "previous_period", *ratios
    )
