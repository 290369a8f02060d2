"""Congestion areas over a few hand-placed segments."""

import datetime as dt
import math
import random

from roadpulse.plans.areas import congestion_areas, near_segments

DAY, NEXT = dt.date(2019, 11, 3), dt.date(2019, 11, 4)
ENDS = "segment_id bigint, start_lat double, start_long double, end_lat double, end_long double"


def test_chains_of_near_segments_form_one_area(spark):
    # 0.04 degrees of latitude are 2.8 miles: 1-2-3 form a chain, 4 is far away, 5 has no coordinates
    ends = spark.createDataFrame(
        [(1, 38.0, -95.0, 38.0, -95.0), (2, 38.04, -95.0, 38.04, -95.0), (3, 38.08, -95.0, 38.08, -95.0), (4, 39.0, -95.0, 39.0, -95.0)],
        ENDS,
    )
    names = [(1, "Main  St"), (2, "main st"), (3, None), (4, " "), (5, "Elm St")]
    segments = spark.createDataFrame(names, "segment_id bigint, road_name string")
    episodes = spark.createDataFrame(
        [
            (1, DAY, 100, 110), (2, DAY, 110, 130), (3, DAY, 130, 140), (4, DAY, 100, 140), (5, DAY, 100, 140),
            (1, DAY, 500, 510), (2, DAY, 511, 520),  # near, but without a common minute
            (1, NEXT, 100, 110), (3, NEXT, 100, 110),  # linked only through segment 2, which flows on this day
        ],
        "segment_id bigint, date date, start_minute int, end_minute int",
    )
    got = sorted(tuple(r) for r in congestion_areas(spark, episodes, segments, ends).collect())
    assert got == [
        (DAY, 1, 100, 140, 3, 3, 1), (DAY, 1, 500, 510, 1, 1, 1), (DAY, 2, 511, 520, 1, 1, 1), (DAY, 4, 100, 140, 1, 1, 0),
        (NEXT, 1, 100, 110, 1, 1, 1), (NEXT, 3, 100, 110, 1, 1, 0),
    ]
    assert congestion_areas(spark, episodes.limit(0), segments, ends).count() == 0


def test_near_segments_equal_all_distances(spark):
    draw = random.Random(5)
    at = lambda: (38 + draw.random() * 0.4, -180 + draw.random() * 0.4 if draw.random() < 0.5 else 180 - draw.random() * 0.4)
    rows = [(i, *at(), *at()) for i in range(80)]

    def miles(p, q):
        (a, b), (c, d) = [[math.radians(v) for v in x] for x in (p, q)]
        h = math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2
        return 2 * 3959 * math.asin(math.sqrt(h))

    near = lambda r, s: any(miles(p, q) <= 3 for p in (r[1:3], r[3:5]) for q in (s[1:3], s[3:5]))
    expected = {(r[0], s[0]) for r in rows for s in rows if r[0] < s[0] and near(r, s)}
    assert expected
    assert {tuple(r) for r in near_segments(spark.createDataFrame(rows, ENDS)).collect()} == expected
