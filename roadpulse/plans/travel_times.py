"""Travel times by quarter hour: how long roads take end to end, and how reliable each segment is.

A segment's travel time in a quarter hour is the mean of its readings then, however many there are.  Readings collapse to
these means before they meet the map, so a segment with many readings weighs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.delay import valid_readings
from roadpulse.plans.jams import named_roads
from roadpulse.schema import KEY

#: Periods of the week by clock time: name, whether at weekends, first and last hour.
RELIABILITY_PERIODS = [("morning", False, 6, 9), ("midday", False, 10, 15), ("evening", False, 16, 19), ("weekend", True, 6, 19)]
#: A segment is reliable while its slow trips (80th percentile) stay below this multiple of its normal ones (50th).
RELIABLE_BELOW = 1.5


def quarter_hour_travel(readings: DataFrame) -> DataFrame:
    """Mean ``travel_minutes`` per segment, day and ``quarter`` (0 to 95), over valid readings that have one."""
    quarter = F.floor(F.col("minute") / 15).cast("int").alias("quarter")
    timed = valid_readings(readings).filter(F.col("travel_minutes").isNotNull())
    return timed.groupBy(*KEY, quarter).agg(F.avg("travel_minutes").alias("travel_minutes"))


def road_travel_times(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Per road, direction, day and quarter hour with readings: the time from end to end.

    The measured segments' travel times are scaled from their miles to those of the whole road, so unmeasured stretches
    are driven at the measured pace.
    """
    roads = named_roads(segments).filter("miles > 0").select("segment_id", "road", "bearing", "miles")
    lengths = roads.groupBy("road", "bearing").agg(F.sum("miles").alias("road_miles"))
    measured = (
        quarter_hour_travel(readings)
        .join(roads, "segment_id")
        .groupBy("road", "bearing", "date", "quarter")
        .agg(F.sum("miles").alias("measured_miles"), F.sum("travel_minutes").alias("measured_minutes"))
    )
    whole = F.col("measured_minutes") * F.col("road_miles") / F.col("measured_miles")
    return measured.join(lengths, ["road", "bearing"]).select(
        "road", "bearing", "date", "quarter", "measured_miles", "road_miles", whole.alias("travel_minutes")
    )


def _percentile(ordered: Column, percent: int) -> Column:
    """The value at rank ``percent * n / 100``, rounded up, of an ascending array; NULL for an empty one."""
    return F.get(ordered, F.ceil(F.size(ordered) * percent / F.lit(100)).cast("int") - 1)


def travel_time_reliability(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment: the ratio of slow to normal travel times in each period of the week, and whether all are reliable.

    A segment's travel times of a period are one value per quarter hour, at most 56 a day.
    """
    weekend, hour = F.dayofweek("date").isin(1, 7), F.floor(F.col("quarter") / 4)
    times = quarter_hour_travel(readings.filter("travel_minutes > 0"))
    of_period = lambda at_weekend, first, last: (weekend == F.lit(at_weekend)) & hour.between(first, last)
    lists = times.groupBy("segment_id").agg(
        *[F.sort_array(F.collect_list(F.when(of_period(*when), F.col("travel_minutes")))).alias(name)
          for name, *when in RELIABILITY_PERIODS]
    )
    ratios = {f"{name}_ratio": _percentile(F.col(name), 80) / _percentile(F.col(name), 50) for name, *_ in RELIABILITY_PERIODS}
    rated = lists.select("segment_id", *[ratio.alias(name) for name, ratio in ratios.items()])
    reliable = F.greatest(*ratios) < RELIABLE_BELOW
    return (
        rated.filter(F.coalesce(*ratios).isNotNull())
        .join(segments.select("segment_id", "miles", "frc"), "segment_id")
        .select("segment_id", "miles", "frc", *ratios, reliable.alias("reliable"))
    )


def reliable_share(reliability: DataFrame) -> DataFrame:
    """Per road class: miles of the rated segments, and the share of them that is reliable (NULL without miles)."""
    return (
        reliability.groupBy("frc")
        .agg(
            F.count(F.lit(1)).alias("segments"),
            F.sum("miles").alias("miles"),
            F.coalesce(F.sum(F.when(F.col("reliable"), F.col("miles"))), F.lit(0.0)).alias("reliable_miles"),
        )
        .withColumn("reliable_share", F.try_divide("reliable_miles", "miles"))
    )
