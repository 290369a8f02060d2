"""Coverage and tier statistics per segment and day.

Scores rank data quality: 10 is history only, 20 mixed, 30 real time.  All
statistics of a segment-day come from one grouped aggregate with conditional
expressions, so the feed is shuffled once, after map-side partial aggregation
has reduced every segment-day -- however hot -- to one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.delay import readings_with_delay, valid_readings
from roadpulse.schema import KEY, TIER_STAT_FIELDS


def in_tier(tier: int) -> Column:
    """Whether a reading has quality score ``tier`` (10, 20 or 30)."""
    return F.col("score") == tier


def _tier_count(tier: int) -> Column:
    """Readings of a tier; NULL rather than 0 when there are none."""
    return F.nullif(F.count_if(in_tier(tier)), F.lit(0))


def tier_stat_columns(tier: int, confidence: bool = False) -> list[Column]:
    """Aggregates of one tier over rows of a delayed-readings frame.

    Means skip NULLs; delay sums are NULL when every delay is NULL.
    """
    member = in_tier(tier)
    cols = [_tier_count(tier).alias(f"count_{tier}")]
    cols += [F.avg(F.when(member, F.col(f))).alias(f"{f}_{tier}") for f in TIER_STAT_FIELDS]
    cols += [F.sum(F.when(member, F.col(f))).alias(f"{f}_{tier}") for f in ("reference_delay", "average_delay")]
    if confidence:
        cols.append(F.avg(F.when(member, F.col("confidence"))).alias(f"confidence_{tier}"))
    return cols


def daily_counts(readings: DataFrame, segments: DataFrame, tier: int | None = None) -> DataFrame:
    """Valid readings per mapped segment and day, of one tier or of all; counted before the map is looked at."""
    valid = valid_readings(readings)
    name = "total_count"
    if tier is not None:
        valid, name = valid.filter(in_tier(tier)), f"count_{tier}"
    counts = valid.groupBy(*KEY).agg(F.count(F.lit(1)).alias(name))
    return counts.join(segments.select("segment_id"), "segment_id", "left_semi")


def tier_profile(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Every tier statistic of a segment-day side by side, for segment-days with valid readings on mapped segments.

    A tier without readings leaves its columns NULL, its count included.
    """
    return readings_with_delay(readings, segments).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("total_count"),
        _tier_count(10).alias("count_10"),
        *tier_stat_columns(20),
        *tier_stat_columns(30, confidence=True),
    )


def segment_coverage(segments: DataFrame, counts: DataFrame) -> DataFrame:
    """Every mapped segment with its daily counts; a silent segment gets one row with NULL date."""
    return segments.select("segment_id").join(counts, "segment_id", "left").select(
        "segment_id", "date", "total_count"
    )


# Reference SQL (DuckDB dialect) of the delayed valid readings and the tier
# profile, over CTEs ``readings`` (canonical) and ``segments`` (clean release).
DELAYED_CTES_SQL = """delayed AS (
  SELECT r.*, s.miles,
         CASE WHEN d.ref_delay < 0 THEN 0.0 ELSE d.ref_delay END AS reference_delay,
         CASE WHEN d.avg_delay < 0 THEN 0.0 ELSE d.avg_delay END AS average_delay
  FROM readings r JOIN segments s ON r.segment_id = s.segment_id,
  LATERAL (SELECT r.travel_minutes / 60.0 - s.miles / nullif(r.reference_speed, 0) AS ref_delay,
                  r.travel_minutes / 60.0 - s.miles / nullif(r.average_speed, 0) AS avg_delay) d
  WHERE r.observed_at IS NOT NULL AND r.speed > 0
), profile AS (
  SELECT segment_id, date, count(*) AS total_count,
         nullif(count(*) FILTER (WHERE score = 10), 0) AS count_10,
         nullif(count(*) FILTER (WHERE score = 20), 0) AS count_20,
         avg(speed) FILTER (WHERE score = 20) AS speed_20,
         avg(average_speed) FILTER (WHERE score = 20) AS average_speed_20,
         avg(reference_speed) FILTER (WHERE score = 20) AS reference_speed_20,
         avg(travel_minutes) FILTER (WHERE score = 20) AS travel_minutes_20,
         sum(reference_delay) FILTER (WHERE score = 20) AS reference_delay_20,
         sum(average_delay) FILTER (WHERE score = 20) AS average_delay_20,
         nullif(count(*) FILTER (WHERE score = 30), 0) AS count_30,
         avg(speed) FILTER (WHERE score = 30) AS speed_30,
         avg(average_speed) FILTER (WHERE score = 30) AS average_speed_30,
         avg(reference_speed) FILTER (WHERE score = 30) AS reference_speed_30,
         avg(travel_minutes) FILTER (WHERE score = 30) AS travel_minutes_30,
         sum(reference_delay) FILTER (WHERE score = 30) AS reference_delay_30,
         sum(average_delay) FILTER (WHERE score = 30) AS average_delay_30,
         avg(confidence) FILTER (WHERE score = 30) AS confidence_30
  FROM delayed GROUP BY segment_id, date
)"""


def tier_from_profile(profile: DataFrame, tier: int) -> DataFrame:
    """The columns of one tier for segment-days that have readings of it."""
    cols = [c for c in profile.columns if c.endswith(f"_{tier}")]
    return profile.filter(F.col(f"count_{tier}").isNotNull()).select(*KEY, *cols)
