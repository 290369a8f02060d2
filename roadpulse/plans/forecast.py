"""Travel times half an hour ahead, forecast for every quarter hour of a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.delay import readings_with_delay

QUARTERS = 96
#: The latest quarter hour that has ended 30 minutes before another begins is the third before it.
LEAD = 3
#: Speed assumed on a segment without any earlier reading.
UNKNOWN_MPH = 45.0


def travel_time_forecast(readings: DataFrame, segments: DataFrame, date: dt.date) -> DataFrame:
    """Actual, last known and forecast travel minutes per segment and quarter hour of ``date``.

    Covers the segments that have readings on an earlier date.  The forecast is the mean of three figures, as far as they
    are known: the last travel time, the mean of all earlier ones and the mean around the same time of the day before.
    All three are taken over frames that end :data:`LEAD` quarter hours back, so later readings cannot reach them.  A
    segment without any reading before that gets its length at :data:`UNKNOWN_MPH`, or a minute if it has none.
    """
    day = F.lit(date)
    known = (
        readings_with_delay(readings.filter(F.col("date") <= day), segments)
        .filter("travel_minutes > 0")
        .groupBy("segment_id", (F.date_diff("date", day) * QUARTERS + F.floor(F.col("minute") / 15)).cast("bigint").alias("at"))
        .agg(F.avg("travel_minutes").alias("actual"))
    )
    asked = known.filter("at < 0").select("segment_id").distinct()
    asked = asked.select("segment_id", F.explode(F.expr(f"sequence(0L, {QUARTERS - 1}L)")).alias("at"))
    # An asked quarter hour may stand beside its known one: the frames go by quarter hour and skip rows without a time.
    grid = known.unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)

    by_time = Window.partitionBy("segment_id").orderBy("at")
    earlier = by_time.rangeBetween(Window.unboundedPreceding, -LEAD)
    day_before = by_time.rangeBetween(-QUARTERS - 2, -QUARTERS + 2)
    figures = grid.withColumns(
        {
            "actual_minutes": F.max("actual").over(by_time.rangeBetween(0, 0)),
            "last_minutes": F.last("actual", ignorenulls=True).over(earlier),
            "usual": F.avg("actual").over(earlier),
            "day_before": F.avg("actual").over(day_before),
        }
    ).filter("asked")
    mean = (F.col("last_minutes") + F.col("usual") + F.coalesce("day_before", "usual")) / 3
    unknown = F.when(F.col("miles") > 0, F.col("miles") * 60 / UNKNOWN_MPH).otherwise(1.0)
    return figures.join(segments.select("segment_id", "miles"), "segment_id").select(
        "segment_id",
        day.alias("date"),
        F.col("at").cast("int").alias("quarter"),
        "actual_minutes",
        "last_minutes",
        F.coalesce(mean, unknown).alias("forecast_minutes"),
    )
