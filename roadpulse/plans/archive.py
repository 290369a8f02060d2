"""A quarter-hour archive of readings.

The archive keeps sums and counts instead of readings, and the minutes of slow ones, so that daily reports can be made
from it after the raw feeds are gone.  Its size grows with segments and time, not with the readings per minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.delay import SLOW_RATIO, is_slow
from roadpulse.operators.delay import add_delays
from roadpulse.operators.dimension import join_segments
from roadpulse.operators.episodes import episode_sessions, summary_from_sessions
from roadpulse.plans.ingest import write_by_date
from roadpulse.plans.report import DETAIL_COLUMNS, MIN_READINGS, attach_episodes, well_covered
from roadpulse.schema import KEY, TIER_STAT_FIELDS

QUARTER_MINUTES = 15
#: Values kept as a sum and the number of readings that have them.
AVERAGED = ["average_speed", "reference_speed", "travel_minutes", "confidence"]


def quarter_hours(readings: DataFrame, segments: DataFrame, ratio: float = SLOW_RATIO) -> DataFrame:
    """One row per segment, day, quarter hour and score with readings on mapped segments.

    Sums and counts cover valid readings alone; ``slow_minutes`` lists the minute of each slow reading, those with speed 0
    included.  Slow readings are counted for each of the quarter's minutes, so a hot segment is reduced to one row per
    quarter before the shuffle.
    """
    timed = add_delays(join_segments(readings.filter("observed_at is not null"), segments))
    valid = F.col("speed") > 0
    slow = is_slow(F.col("speed"), F.col("reference_speed"), ratio)
    over_valid = lambda name: F.when(valid, F.col(name))
    minute = F.col("minute") % QUARTER_MINUTES
    counted = timed.groupBy(*KEY, F.floor(F.col("minute") / QUARTER_MINUTES).cast("int").alias("quarter"), "score").agg(
        F.count_if(valid).alias("readings"),
        F.sum(over_valid("speed")).alias("speed_sum"),
        *[how(over_valid(c)).alias(f"{c}_{name}") for c in AVERAGED for name, how in (("sum", F.sum), ("count", F.count))],
        F.sum(over_valid("reference_delay")).alias("reference_delay"),
        F.sum(over_valid("average_delay")).alias("average_delay"),
        F.array(*[F.count_if(slow & (minute == m)) for m in range(QUARTER_MINUTES)]).alias("slow"),
    )
    repeated = F.transform("slow", lambda n, m: F.array_repeat(F.col("quarter") * QUARTER_MINUTES + m, n.cast("int")))
    # Most quarters have no slow reading; building their lists from 15 empty ones would take much of the time.
    minutes = F.when(F.array_max("slow") > 0, F.flatten(repeated)).otherwise(F.array().cast("array<int>"))
    return counted.withColumn("slow_minutes", minutes).drop("slow")


def write_archive(archive: DataFrame, path: str) -> None:
    """Store quarter hours in one folder per date; dates that ``archive`` holds replace the stored ones."""
    write_by_date(archive.hint("rebalance", F.col("date")), path)


def report_from_archive(archive: DataFrame, detail: str = "spans", min_readings: int = MIN_READINGS) -> DataFrame:
    """The daily report of one feed's quarter hours, equal to the one made from its readings."""

    def tier(score: int, with_confidence: bool) -> list:
        of = lambda name: F.sum(F.when(F.col("score") == score, F.col(name)))
        means = [(f, "readings" if f == "speed" else f"{f}_count") for f in TIER_STAT_FIELDS]
        means += [("confidence", "confidence_count")] if with_confidence else []
        return [
            F.nullif(F.coalesce(of("readings"), F.lit(0)), F.lit(0)).alias(f"count_{score}"),
            *[F.try_divide(of(f"{name}_sum"), of(count)).alias(f"{name}_{score}") for name, count in means],
            *[of(delay).alias(f"{delay}_{score}") for delay in ("reference_delay", "average_delay")],
        ]

    profile = archive.groupBy(*KEY).agg(
        F.sum("readings").alias("total_count"), tier(10, False)[0], *tier(20, False), *tier(30, True)
    )
    slow = archive.select(*KEY, F.explode("slow_minutes").alias("minute")).groupBy(*KEY, "minute").agg(F.count("*").alias("n"))
    first = 0 if detail == "basic" else 2
    summary = summary_from_sessions(episode_sessions(slow), first=first, ends=detail == "spans")
    return attach_episodes(well_covered(profile, min_readings), summary).select(*DETAIL_COLUMNS[detail])
