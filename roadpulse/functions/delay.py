"""Delay arithmetic and the slow-reading test.

Travel times are minutes, lengths miles and speeds mph, so a delay is in hours:
the time taken minus the time the segment takes at a baseline speed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reading is slow when its speed is below this share of free-flow speed.
SLOW_RATIO = 0.6


def delay_hours(travel_minutes: Column, miles: Column, baseline_speed: Column) -> Column:
    """``travel / 60 - miles / baseline``; NULL when an input is NULL or the baseline is 0."""
    return travel_minutes / F.lit(60.0) - F.try_divide(miles, baseline_speed)


def floor_at_zero(delay: Column) -> Column:
    """Negative delays become 0 per reading; NULL stays NULL."""
    return F.when(delay < 0, F.lit(0.0)).otherwise(delay)


def is_slow(speed: Column, reference_speed: Column, ratio: float = SLOW_RATIO) -> Column:
    """Strict test ``speed < ratio * reference``; NULL (not slow) when either is NULL."""
    return speed < F.lit(ratio) * reference_speed
