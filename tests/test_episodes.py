import random

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.episodes import detect_episodes, episode_summary, first_episodes
from roadpulse.operators.slow import slow_minute_lists
from tests.sequential import scan_episodes

# Hand-traced slow-minute lists with their episodes.
VECTORS = {
    "G1": ([4, 35, 36, 37, 38, 39, 47, 64, 78, 79, 80, 81, 82, 83, 140], [(35, 47), (78, 83)]),
    "G2": ([1, 2, 3, 4], []),
    "G3": ([0, 1, 2, 3, 4], [(0, 4)]),
    "G4": ([10, 11, 12, 13, 14, 24], [(10, 24)]),
    "G5": ([10, 11, 12, 13, 14, 25], [(10, 14)]),
    "G6": ([1, 8, 10, 11, 12, 13, 14], [(10, 14)]),
    "G7": ([0, 2, 4, 6, 8, 10], []),
    "G8": ([1, 2, 3, 4, 5, 15, 16, 17, 18, 19], [(1, 19)]),
    "G9": ([1, 2, 3, 4, 5, 16, 17, 18, 19, 20, 40, 41, 42, 43, 44, 45], [(1, 5), (16, 20), (40, 45)]),
    "G10": ([1, 2, 3, 3, 4, 5], []),
    "G11": ([1, 1, 1, 1, 5], [(1, 5)]),
    "G12": ([60, 60, 61, 61, 62, 62, 63, 63, 64, 64], []),
    "G13": ([1435, 1436, 1437, 1438, 1439], [(1435, 1439)]),
    "G14": ([1, 2, 3, 4, 5, 15, 25, 35], [(1, 35)]),
}


def _slow_frame(spark, lists):
    rows = []
    for seg, minutes in lists.items():
        for m in minutes:
            rows.append((seg, m))
    df = spark.createDataFrame(rows, "segment_id bigint, minute int")
    return df.withColumn("date", F.lit("2024-01-01").cast("date"))


def _episodes_by_segment(df):
    got = {}
    for r in df.collect():
        got.setdefault(r.segment_id, []).append((r.episode_no, r.start_minute, r.end_minute, r.duration_minutes))
    return {k: sorted(v) for k, v in got.items()}


def test_sequential_model_matches_vectors():
    for name, (minutes, expected) in VECTORS.items():
        assert scan_episodes(minutes) == expected, name


def test_vectors(spark):
    lists = {i: VECTORS[name][0] for i, name in enumerate(VECTORS)}
    got = _episodes_by_segment(detect_episodes(_slow_frame(spark, lists)))
    for i, name in enumerate(VECTORS):
        expected = [(k + 1, s, e, e - s + 1) for k, (s, e) in enumerate(VECTORS[name][1])]
        assert got.get(i, []) == expected, name


def test_summary_counts_and_nulls(spark):
    lists = {i: VECTORS[name][0] for i, name in enumerate(VECTORS)}
    rows = {r.segment_id: r for r in episode_summary(_slow_frame(spark, lists)).collect()}
    assert len(rows) == len(VECTORS)
    for i, name in enumerate(VECTORS):
        eps = VECTORS[name][1]
        assert rows[i].episode_count == len(eps), name
        if eps:
            assert rows[i].mean_duration == pytest.approx(sum(e - s + 1 for s, e in eps) / len(eps)), name
        else:
            assert rows[i].mean_duration is None, name


def test_first_spans(spark):
    lists = {0: VECTORS["G3"][0], 1: VECTORS["G6"][0], 2: VECTORS["G9"][0], 3: VECTORS["G2"][0]}
    rows = {r.segment_id: r for r in first_episodes(_slow_frame(spark, lists), ends=True).collect()}
    assert (rows[0].episode_1_start, rows[0].episode_1_end, rows[0].episode_2_start, rows[0].episode_2_end) == (0, 4, 0, 0)
    assert (rows[1].episode_1_start, rows[1].episode_1_end) == (10, 14)
    assert (rows[2].episode_count, rows[2].episode_2_start, rows[2].episode_2_end) == (3, 16, 20)
    assert rows[2].mean_duration == pytest.approx(16 / 3)
    assert (rows[3].episode_count, rows[3].mean_duration, rows[3].episode_1_start) == (0, None, 0)


def test_distinct_minutes(spark):
    lists = {0: [1, 2, 3, 3, 4, 5], 1: [1, 1, 1, 1, 5]}
    got = _episodes_by_segment(detect_episodes(_slow_frame(spark, lists), distinct_minutes=True))
    assert got == {0: [(1, 1, 5, 5)]}


def test_many_episodes_in_one_day(spark):
    minutes = []
    for k in range(26):
        base = k * 40
        minutes += list(range(base, base + 5))
    got = _episodes_by_segment(detect_episodes(_slow_frame(spark, {7: minutes})))
    assert len(got[7]) == 26
    assert got[7][-1] == (26, 1000, 1004, 5)


def test_random_lists_match_sequential_model(spark):
    rng = random.Random(7)
    lists = {}
    for seg in range(300):
        size = rng.randint(0, 60)
        start = rng.randint(0, 1300)
        cur = start
        mins = []
        for _ in range(size):
            cur += rng.choice([0, 1, 1, 1, 1, 2, 3, 5, 9, 10, 11, 12, 30])
            if cur > 1439:
                break
            mins.append(cur)
        if mins:
            lists[seg] = sorted(mins)
    got = _episodes_by_segment(detect_episodes(_slow_frame(spark, lists)))
    for seg, mins in lists.items():
        expected = [(k + 1, s, e, e - s + 1) for k, (s, e) in enumerate(scan_episodes(mins))]
        assert got.get(seg, []) == expected, (seg, mins)


def test_slow_minute_lists_keep_repeats(spark):
    df = _slow_frame(spark, {5: [3, 1, 2, 2, 9]})
    rows = slow_minute_lists(df).collect()
    assert [r.slow_minutes for r in rows] == [[1, 2, 2, 3, 9]]


def test_row_order_and_partitioning_do_not_matter(spark):
    rng = random.Random(11)
    lists = {}
    for seg in range(120):
        cur = rng.randint(0, 1200)
        mins = []
        for _ in range(rng.randint(1, 50)):
            cur += rng.choice([0, 0, 1, 1, 1, 2, 4, 10, 11, 25])
            if cur <= 1439:
                mins.append(cur)
        lists[seg] = mins
    df = _slow_frame(spark, lists)
    base = _episodes_by_segment(detect_episodes(df))
    shuffled = df.orderBy(F.rand(3)).repartition(13)
    assert _episodes_by_segment(detect_episodes(shuffled)) == base
    one = df.coalesce(1)
    assert _episodes_by_segment(detect_episodes(one)) == base


def test_overnight_episodes_link_across_midnight(spark):
    from roadpulse.operators.episodes import overnight_episodes, sessions_from_slow

    rows = []

    def add(seg, day, minutes):
        rows.extend((seg, day, m) for m in minutes)

    add(1, "2024-01-01", range(1430, 1440))  # runs into midnight ...
    add(1, "2024-01-02", range(0, 4))  # ... and resumes right after it: one event
    add(2, "2024-01-01", range(1420, 1426))
    add(2, "2024-01-02", range(6, 12))  # 21 minutes apart: two separate episodes
    add(3, "2024-01-01", [1400, 1405, 1410, 1415, 1420, 1435])  # last session has no onset
    add(3, "2024-01-02", range(0, 6))
    add(4, "2024-01-01", range(1430, 1440))  # through two midnights, with a slow minute at least every ten minutes
    add(4, "2024-01-02", range(0, 1440, 10))
    add(4, "2024-01-03", range(0, 4))
    df = spark.createDataFrame(rows, "segment_id bigint, date string, minute int").withColumn("date", F.to_date("date"))
    got = sorted(tuple(r) for r in overnight_episodes(sessions_from_slow(df)).collect())
    import datetime as dt

    assert got == [
        (1, dt.date(2024, 1, 1), 1430, dt.date(2024, 1, 2), 3, 14),
        (4, dt.date(2024, 1, 1), 1430, dt.date(2024, 1, 3), 3, 10 + 1440 + 4),
    ]
