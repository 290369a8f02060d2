"""Slow readings and slow-minute multiplicities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.delay import SLOW_RATIO, is_slow
from roadpulse.schema import KEY


def slow_readings(readings: DataFrame, ratio: float = SLOW_RATIO) -> DataFrame:
    """Readings with a clock time and ``speed < ratio * reference_speed``, strictly.

    Taken from the raw feed: score, closure and the map play no part, a speed
    of 0 is slow against a positive reference, and repeated rows stay.
    """
    return readings.filter(
        F.col("observed_at").isNotNull() & is_slow(F.col("speed"), F.col("reference_speed"), ratio)
    ).select("segment_id", "observed_at", "date", "minute", "speed", "reference_speed")


def slow_minute_counts(slow: DataFrame) -> DataFrame:
    """``(segment_id, date, minute, n)``: how many slow readings fall in each minute.

    This is the compact form of a segment-day's sorted slow-minute list: at
    most 1,440 rows per segment-day however many readings it has, built by an
    aggregate that combines map-side before the shuffle.
    """
    return slow.groupBy(*KEY, "minute").agg(F.count(F.lit(1)).alias("n"))


def slow_minute_lists(slow: DataFrame) -> DataFrame:
    """Per segment-day, its slow minutes in ascending order, one element per reading.

    The list is rebuilt from the per-minute counts, so the grouped state is
    bounded by the 1,440 minutes of a day rather than by the readings.
    """
    counts = slow_minute_counts(slow)
    pairs = F.sort_array(F.collect_list(F.struct("minute", "n")))
    expanded = F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["minute"], p["n"].cast("int"))))
    return counts.groupBy(*KEY).agg(expanded.alias("slow_minutes"))
