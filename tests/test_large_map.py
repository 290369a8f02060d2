"""Delay rollups give the same rows whether the segment table is broadcast or too large for it."""

import os

import pytest
from pyspark.sql import functions as F

from roadpulse import jobs
from roadpulse.operators.delay import delay_totals, readings_with_delay
from roadpulse.operators.dimension import fits_broadcast
from roadpulse.operators.episodes import detect_episodes
from roadpulse.operators.slow import slow_readings
from roadpulse.plans import network as net
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    d = os.path.join(data_root, "odd")
    readings = jobs.current_readings(spark, d)
    segments = jobs.release_segments(spark, d, jobs.CURRENT_RELEASE)
    return readings, segments, detect_episodes(slow_readings(readings))


def _both(inputs, by, rollup):
    readings, segments, episodes = inputs
    small = rollup(delay_totals(readings, segments, by=by), episodes, segments)
    rows = small.collect()
    assert rows
    spark = readings.sparkSession
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        large = rollup(delay_totals(readings, segments, by=by), episodes, segments)
        assert_same_rows(rows, large.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_hourly_profile(inputs):
    _both(inputs, net.by_hour(), lambda w, e, s: net.hourly_speed_profile(w))


def test_slow_share(inputs):
    _both(inputs, net.by_hour(), lambda w, e, s: net.slow_share_by_hour(w))


def test_tier_mix(inputs):
    _both(inputs, net.by_score(), lambda w, e, s: net.tier_mix_by_day(w))


def test_delay_ranking(inputs):
    _both(inputs, None, lambda w, e, s: net.segment_delay_ranking(w))


def test_totals(inputs):
    _both(inputs, None, lambda w, e, s: net.segment_totals_all_days(w, e))


def test_road_rollup(inputs):
    _both(inputs, None, lambda w, e, s: net.road_delay_rollup(w, e, s))


def test_episode_delay(inputs):
    _both(inputs, net.by_minute(), lambda w, e, s: net.episode_delay(e, w))


def test_hot_segment_is_spread_over_tasks(spark):
    """All readings stand on one segment; without a broadcast the join still deals them to many tasks."""
    readings = spark.range(20000).selectExpr(
        "7L AS segment_id",
        "timestamp_ntz'2019-11-03 00:00:00' + make_dt_interval(0, 0, 0, id % 86400) AS observed_at",
        "30D AS speed", "2D AS travel_minutes", "40D AS reference_speed", "35D AS average_speed",
    )
    segments = spark.createDataFrame([(7, 1.0), (8, 2.0)], "segment_id bigint, miles double")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    assert fits_broadcast(spark.createDataFrame([], "segment_id bigint").limit(0))
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        assert not fits_broadcast(segments)
        tasks = readings_with_delay(readings, segments).groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(t["count"] for t in tasks) == 20000
    assert len(tasks) >= 4 and max(t["count"] for t in tasks) < 10000
