"""Valid readings and per-reading delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.delay import SLOW_RATIO, delay_hours, floor_at_zero, is_slow
from roadpulse.operators.dimension import join_segments
from roadpulse.schema import KEY


def valid_readings(readings: DataFrame) -> DataFrame:
    """Readings with a usable clock time and a positive speed (NULL speed is not valid)."""
    return readings.filter(F.col("observed_at").isNotNull() & (F.col("speed") > 0))


def readings_with_delay(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Valid readings on mapped segments, with ``miles`` and both delays in hours (see :func:`add_delays`).

    Unmapped segments drop out; repeated rows are kept.
    """
    return add_delays(join_segments(valid_readings(readings), segments, ["miles"]))


def add_delays(readings: DataFrame) -> DataFrame:
    """Readings that know their segment's ``miles``, with both delays in hours.

    ``reference_delay`` is measured against free-flow speed and
    ``average_delay`` against typical speed; each is floored at 0 per reading,
    and is NULL when an input is NULL or the baseline speed is 0.
    """
    travel, miles = F.col("travel_minutes"), F.col("miles")
    return readings.withColumns(
        {
            "reference_delay": floor_at_zero(delay_hours(travel, miles, F.col("reference_speed"))),
            "average_delay": floor_at_zero(delay_hours(travel, miles, F.col("average_speed"))),
        }
    )


def reading_delay(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Per valid reading on a mapped segment: its delays against both baselines."""
    return readings_with_delay(readings, segments).select(
        "segment_id",
        "observed_at",
        "date",
        "minute",
        "score",
        "speed",
        "travel_minutes",
        "miles",
        "reference_delay",
        "average_delay",
    )


def delay_totals(
    readings: DataFrame,
    segments: DataFrame,
    by: dict | None = None,
    ratio: float = SLOW_RATIO,
) -> DataFrame:
    """Totals of valid readings on mapped segments, one row per segment, day and group.

    ``by`` names further grouping columns (name -> expression over canonical readings).  Per group: ``n`` (readings),
    ``speed_sum``, ``speed_min``, ``slow_n`` (readings below ``ratio`` of free flow), ``reference_delay`` and
    ``average_delay`` (summed, floored per reading, NULL when every delay is NULL).  Coarser rollups sum these columns.
    """
    by = by or {}
    slow = F.coalesce(is_slow(F.col("speed"), F.col("reference_speed"), ratio), F.lit(False))
    delayed = readings_with_delay(readings, segments)
    return delayed.groupBy(*KEY, *[expression.alias(name) for name, expression in by.items()]).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("speed").alias("speed_sum"),
        F.min("speed").alias("speed_min"),
        F.count_if(slow).alias("slow_n"),
        F.sum("reference_delay").alias("reference_delay"),
        F.sum("average_delay").alias("average_delay"),
    )
