"""Half-hour-ahead travel times: no look ahead, and better than the last known time."""

import datetime as dt

from pyspark.sql import functions as F

from roadpulse import jobs
from roadpulse.plans.forecast import travel_time_forecast

DAY = dt.date(2019, 11, 4)


def test_forecast_beats_the_last_travel_time(spark, sf_mid):
    rows = jobs.travel_time_forecast(spark, sf_mid).collect()
    assert len(rows) == len({(r.segment_id, r.quarter) for r in rows}) and len(rows) % 96 == 0
    assert all(r.forecast_minutes > 0 for r in rows)
    both = [r for r in rows if r.actual_minutes is not None and r.last_minutes is not None]
    error = lambda name: sum(abs(r.actual_minutes - r[name]) for r in both)
    assert len(both) > 1000 and error("forecast_minutes") < 0.95 * error("last_minutes")


def test_later_readings_change_nothing(spark, sf_small):
    readings, segments = jobs.current_readings(spark, sf_small), jobs.release_segments(spark, sf_small, "18_2")
    for quarter in (0, 1, 40):
        cut_off = F.lit(dt.datetime(2019, 11, 4) + dt.timedelta(minutes=15 * quarter - 30)).cast("timestamp_ntz")
        clock = F.col("date").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("minute"))
        changed = readings.withColumn("travel_minutes", F.when(clock >= cut_off, F.col("travel_minutes") * 7 + 1).otherwise(F.col("travel_minutes")))
        known = lambda df: {
            r.segment_id: (r.last_minutes, r.forecast_minutes)
            for r in travel_time_forecast(df, segments, DAY).filter(F.col("quarter") == quarter).collect()
        }
        assert known(readings) == known(changed) != {}


def test_segment_known_only_after_the_cut_off(spark):
    at = dt.datetime(2019, 11, 3, 23, 50)
    readings = spark.createDataFrame(
        [(i, at, at.date(), 1430, 30, 40.0, 50.0, 50.0, 2.0) for i in (1, 2)],
        "segment_id bigint, observed_at timestamp_ntz, date date, minute int, score int, speed double, average_speed double, "
        "reference_speed double, travel_minutes double",
    )
    segments = spark.createDataFrame([(1, 1.5), (2, None)], "segment_id bigint, miles double")
    rows = {(r.segment_id, r.quarter): r for r in travel_time_forecast(readings, segments, DAY).collect()}
    assert [(rows[s, 0].last_minutes, rows[s, 0].forecast_minutes) for s in (1, 2)] == [(None, 2.0), (None, 1.0)]
    assert rows[1, 2].last_minutes == rows[1, 2].forecast_minutes == 2.0


def test_quarter_hours_are_grouped_once(spark):
    """A second grouping of all quarter hours would hold them in memory twice."""
    names = "segment_id bigint, observed_at timestamp_ntz, date date, minute int, speed double, average_speed double, reference_speed double, travel_minutes double"
    plan = travel_time_forecast(spark.createDataFrame([], names), spark.createDataFrame([(1, 1.5)], "segment_id bigint, miles double"), DAY)
    assert "max(asked" not in plan._jdf.queryExecution().analyzed().toString()
