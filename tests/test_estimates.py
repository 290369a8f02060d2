"""Sketch accuracy, learned baselines and alerts."""

import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse import jobs
from roadpulse.plans.approx import approx_distinct_segments_hourly, approx_speed_percentiles


def test_percentiles_within_rank_error(spark, sf_mid):
    delayed = jobs._current_delayed(spark, sf_mid)
    got = {(r.segment_id, r.date): r for r in approx_speed_percentiles(delayed).collect()}
    exact = delayed.groupBy("segment_id", "date").agg(F.sort_array(F.collect_list("speed")).alias("s")).collect()
    assert len(got) == len(exact) > 0
    for r in exact:
        s, n = r.s, len(r.s)
        g = got[(r.segment_id, r.date)]
        assert g.n == n
        for q, v in ((0.15, g.p15), (0.5, g.p50), (0.85, g.p85)):
            lo = s.index(v) + 1
            hi = n - s[::-1].index(v)
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            assert lo <= target + slack and hi >= target - slack, (q, v, lo, hi, target)


def test_planning_time_index_quantile_within_rank_error(spark, sf_mid):
    from roadpulse.plans.approx import planning_time_index

    delayed = jobs._current_delayed(spark, sf_mid)
    got = {(r.segment_id, r.hour): r for r in planning_time_index(delayed).collect()}
    usable = delayed.filter(F.col("travel_minutes").isNotNull() & (F.col("reference_speed") > 0) & F.col("miles").isNotNull())
    exact = usable.groupBy("segment_id", F.floor(F.col("minute") / 60).cast("int").alias("hour")).agg(
        F.sort_array(F.collect_list("travel_minutes")).alias("t"),
        F.avg(F.lit(60.0) * F.col("miles") / F.col("reference_speed")).alias("ff"),
    ).collect()
    assert len(exact) == len(got) > 0
    for r in exact:
        g = got[(r.segment_id, r.hour)]
        n = len(r.t)
        lo, hi = r.t.index(g.p95_travel_minutes) + 1, n - r.t[::-1].index(g.p95_travel_minutes)
        target, slack = math.ceil(0.95 * n), math.ceil(0.01 * n)
        assert lo <= target + slack and hi >= target - slack
        assert g.readings == n and g.free_flow_minutes == pytest.approx(r.ff)


def test_distinct_segments_within_five_percent(spark, sf_mid):
    readings = jobs.current_readings(spark, sf_mid)
    approx = {(r.date, r.hour): r.segments for r in approx_distinct_segments_hourly(readings).collect()}
    exact = (
        readings.filter(F.col("observed_at").isNotNull())
        .groupBy("date", F.floor(F.col("minute") / 60).cast("int").alias("hour"))
        .agg(F.count_distinct("segment_id").alias("n"))
        .collect()
    )
    assert len(exact) == len(approx) > 0
    for r in exact:
        assert abs(approx[(r.date, r.hour)] - r.n) <= 0.05 * r.n


def test_top_slow_segments_match_exact_counts(spark, sf_mid):
    got = jobs.approx_top_slow_segments(spark, sf_mid).collect()
    slow = jobs._slow_readings(jobs.current_readings(spark, sf_mid))
    counts = {(r.date, r.segment_id): r.n for r in slow.groupBy("date", "segment_id").agg(F.count("*").alias("n")).collect()}
    for r in got:
        assert counts[(r.date, r.segment_id)] == r.slow_count
    for day in {d for d, _ in counts}:
        top = sorted((c for (d, _), c in counts.items() if d == day), reverse=True)
        mine = sorted((r.slow_count for r in got if r.date == day), reverse=True)
        assert mine == top[:20]


def _daily_pattern_rows(days, segments=6, seed=3):
    # Made-up readings with a clear time-of-day pattern per segment.
    rng = random.Random(seed)
    rows = []
    for d in days:
        for s in range(segments):
            for m in range(0, 1440, 3):
                base = 60 - (25 if 420 <= m < 540 and s % 2 == 0 else 0) - 2 * s
                rows.append((s, f"{d}T{m // 60:02d}:{m % 60:02d}:00", base + rng.gauss(0, 2), 60.0))
    return rows
