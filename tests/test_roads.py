"""Jams, map history, road travel times, reliability and period changes against plain Python on small rows."""

import datetime as dt
import math
import random

import pytest

from roadpulse.plans.jams import jam_members, road_jams
from roadpulse.plans.map_history import VALUES, history_at_once, load_release, read_history
from roadpulse.plans.periods import period_changes
from roadpulse.plans.travel_times import reliable_share, road_travel_times, travel_time_reliability
from roadpulse.schema import READINGS_SCHEMA, SEGMENTS_SCHEMA

DAY = dt.date(2020, 4, 3)


def _readings(spark, rows):
    """Canonical readings from (segment, date, minute, speed, travel minutes)."""
    full = []
    for segment, date, minute, speed, travel in rows:
        values = {"segment_id": segment, "observed_at": dt.datetime.combine(date, dt.time(minute // 60, minute % 60)), "date": date,
                  "minute": minute, "speed": speed, "average_speed": 50.0, "reference_speed": 60.0, "travel_minutes": travel,
                  "score": 30, "source_file": "day"}
        full.append(tuple(values.get(f.name) for f in READINGS_SCHEMA.fields))
    return spark.createDataFrame(full, READINGS_SCHEMA)


def _segments(spark, rows):
    return spark.createDataFrame(rows, SEGMENTS_SCHEMA)


# ---------------------------------------------------------------- jams


def _grid_jams(episodes):
    """Jams of one road and day by marking every minute: (start, end, episodes, segments, peak, peak minute)."""
    slow = [set() for _ in range(1441)]
    joined = [False] * 1441
    for segment, start, end in episodes:
        for minute in range(start, end + 1):
            slow[minute].add(segment)
            joined[minute] = joined[minute] or minute > start
    jams, minute = [], 0
    while minute < 1440:
        if not slow[minute]:
            minute += 1
            continue
        start = minute
        while minute + 1 < 1440 and joined[minute + 1]:
            minute += 1
        inside = [e for e in episodes if start <= e[1] <= minute]
        peak = max(range(start, minute + 1), key=lambda m: (len(slow[m]), -m))
        jams.append((start, minute, len(inside), len({e[0] for e in inside}), len(slow[peak]), peak))
        minute += 1
    return jams


def test_jams_equal_a_minute_grid(spark):
    rng = random.Random(5)
    roads = {"chain": [(1, 10, 20), (2, 20, 30), (3, 28, 40), (4, 41, 50)], "alone": [(5, 0, 1439)]}
    for number in range(40):
        episodes = []
        for segment in range(rng.randint(1, 12)):
            minute = rng.randint(0, 400)
            while minute < 1430 and len(episodes) < 60:
                end = min(1439, minute + rng.randint(4, 90))
                episodes.append((100 * (number + 1) + segment, minute, end))
                minute = end + rng.randint(11, 500)
        roads[f"road {number}"] = episodes
    segments, rows = [], []
    for road, episodes in roads.items():
        for segment in sorted({e[0] for e in episodes}):
            name = road.upper() if segment % 2 else f"  {road.replace(' ', '   ')} "
            segments.append((segment, 1.0, name, "NB", 1, None))
        rows += [(segment, DAY, 1, start, end, end - start + 1) for segment, start, end in episodes]
    # Left out: a blank road name, no direction, an unknown segment.
    segments += [(90, 1.0, "  ", "NB", 1, None), (91, 1.0, "chain", None, 1, None)]
    rows += [(segment, DAY, 1, 0, 1000, 1001) for segment in (90, 91, 92)]
    columns = "segment_id bigint, date date, episode_no int, start_minute int, end_minute int, duration_minutes int"
    jams = road_jams(jam_members(spark.createDataFrame(rows, columns), _segments(spark, segments))).collect()
    expected = [(road, number + 1, *jam) for road, episodes in roads.items() for number, jam in enumerate(_grid_jams(episodes))]
    got = [(j.road, j.jam_no, j.start_minute, j.end_minute, j.episodes, j.segments, j.peak_segments, j.peak_minute) for j in jams]
    assert sorted(got) == sorted(expected)
    assert [g[2:4] for g in sorted(got) if g[0] == "chain"] == [(10, 40), (41, 50)]


# ---------------------------------------------------------------- map history


def _plain_history(releases):
    rows = []
    for segment in {s for _, listed in releases for s in listed}:
        version, last = 0, None
        for name, listed in releases:
            values = listed.get(segment)
            if values is not None and values == last:
                rows[-1][3] = name
            elif values is not None:
                version += 1
                rows.append([segment, version, name, name, values])
            last = values
    return sorted((s, v, first, last, last == releases[-1][0], *values) for s, v, first, last, values in rows)


def test_map_history_grows_release_by_release(spark, tmp_path):
    rng = random.Random(3)
    plain, tables = [], []
    for name in ["a", "b", "c", "d"]:
        listed = {s: (rng.choice([1.0, 2.0, None]), rng.choice(["main st", None]), "NB", 1, rng.choice(["Lee", "lee"]))
                  for s in range(60) if rng.random() < 0.8}
        written = {None: None, "main st": rng.choice(["Main St", " MAIN  st "])}
        rows = [(s, miles, written[road], *rest) for s, (miles, road, *rest) in listed.items()]
        plain.append((name, listed))
        tables.append((name, _segments(spark, rows)))
    path = str(tmp_path / "history")
    stored = lambda: sorted((tuple(r) for r in read_history(spark, path).collect()), key=lambda r: r[:2])
    for count, (name, segments) in enumerate(tables, 1):
        load_release(spark, path, segments, name)
        assert stored() == _plain_history(plain[:count])
    once = history_at_once(tables)
    assert once.columns[-5:] == VALUES
    assert sorted((tuple(r) for r in once.collect()), key=lambda r: r[:2]) == stored()
    load_release(spark, path, tables[-1][1], "d")
    assert stored() == _plain_history(plain)
    # A corrected delivery of the latest release replaces the first one; older releases are closed.
    load_release(spark, path, tables[0][1], "d")
    assert stored() == _plain_history([*plain[:3], ("d", plain[0][1])])
    with pytest.raises(ValueError, match="older"):
        load_release(spark, path, tables[1][1], "b")


# ---------------------------------------------------------------- travel times


def test_silent_stretches_are_driven_at_the_measured_pace(spark):
    segments = _segments(spark, [(1, 1.0, "Oak Ave", "NB", 1, None), (2, 3.0, "oak  ave", "NB", 1, None), (3, 2.0, "OAK AVE", "NB", 1, None),
                                 (4, 5.0, "Oak Ave", "SB", 1, None), (5, 0.0, "Oak Ave", "NB", 1, None)])
    readings = _readings(spark, [(1, DAY, 0, 30.0, 2.0), (1, DAY, 14, 30.0, 4.0), (2, DAY, 3, 30.0, 5.0), (2, DAY, 15, 30.0, 6.0),
                                 (5, DAY, 3, 30.0, 9.0), (3, DAY, 3, 30.0, None), (3, DAY, 3, 0.0, 7.0)])
    rows = {r.quarter: r for r in road_travel_times(readings, segments).collect()}
    assert set(rows) == {0, 1}
    assert (rows[0].measured_miles, rows[0].road_miles, rows[0].travel_minutes) == (4.0, 6.0, pytest.approx((3 + 5) * 6 / 4))
    assert rows[1].travel_minutes == pytest.approx(6 * 6 / 3)


def test_reliability_takes_percentiles_by_rank(spark):
    monday, rng, rows, expected = dt.date(2020, 4, 6), random.Random(8), [], {}
    rank = lambda values, percent: sorted(values)[math.ceil(percent * len(values) / 100) - 1]
    for segment in range(1, 15):
        times = [rng.randint(10, 40) / 8 for _ in range(segment)]
        for number, travel in enumerate(times):
            rows.append((segment, monday, 360 + 15 * number, 30.0, travel))  # 06:00 onwards, up to 09:15
        expected[segment] = rank(times, 80) / rank(times, 50)
    rows += [(20, monday, 60, 30.0, 1.0), (21, monday - dt.timedelta(days=1), 700, 30.0, 1.0)]
    segments = _segments(spark, [(s, 1.0 + s, "r", "NB", s % 3 or None, None) for s in [*range(1, 15), 20, 21]])
    rated = travel_time_reliability(_readings(spark, rows), segments)
    got = {r.segment_id: r for r in rated.collect()}
    assert {s: r.morning_ratio for s, r in got.items() if s < 20} == pytest.approx(expected)
    assert all(r.reliable == (expected[s] < 1.5) and r.evening_ratio is None for s, r in got.items() if s < 20)
    assert 20 not in got and got[21].weekend_ratio == 1.0 and got[21].midday_ratio is None
    for share in reliable_share(rated).collect():
        members = [r for r in got.values() if r.frc == share.frc]
        assert share.reliable_share == pytest.approx(sum(r.miles for r in members if r.reliable) / sum(r.miles for r in members))


def test_a_segment_missing_from_the_middle_period_is_compared_with_the_first(spark):
    day = lambda segment, speed, count=6: [(segment, DAY, m, speed, 1.0) for m in range(count)]
    segments = _segments(spark, [(1, 1.0, "r", "NB", 1, None), (2, 1.0, "r", "NB", 1, None)])
    periods = {2018: day(1, 40.0) + day(2, 50.0), 2019: day(1, 20.0) + day(2, 10.0, count=5), 2020: day(1, 30.0) + day(2, 25.0)}
    rows = period_changes({year: (_readings(spark, readings), segments) for year, readings in periods.items()}).collect()
    got = {(r.segment_id, r.period): (r.previous_period, r.speed_ratio, r.episode_ratio) for r in rows}
    assert got == {(1, 2018): (None, None, None), (1, 2019): (2018, 0.5, None), (1, 2020): (2019, 1.5, 1.0),
                   (2, 2018): (None, None, None), (2, 2020): (2018, 0.5, None)}
