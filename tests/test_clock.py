"""The clock parser against a plain-Python statement of its rule on generated texts."""

import datetime as dt
import random
import re

from roadpulse.functions.clock import clock_offset, clock_time, minute_of_day, reading_date

SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}")


def model(text):
    if text is None:
        return None
    head = text[:19]
    if not SHAPE.fullmatch(head):
        return None
    try:
        return dt.datetime.strptime(head.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _texts(n=3000, seed=17):
    rng = random.Random(seed)
    out = [None, "", "NULL", "not a time", "2019-11-3 7:5", "03/11/2019 07:05"]
    for _ in range(n):
        y, mo, d = rng.choice([2018, 2019, 2020, 2000, 1900, 9999]), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        sep = rng.choice(["T", " ", "T", "t", "_"])
        text = f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}"
        kind = rng.random()
        if kind < 0.2:
            text = text[: rng.randint(0, len(text))]
        elif kind < 0.35:
            i = rng.randint(0, len(text) - 1)
            text = text[:i] + rng.choice("x -:/.9") + text[i + 1:]
        text += rng.choice(["", "Z", "-06:00", "-05:00", ".000-05:00", ".123", " junk", "+01:00"])
        out.append(text)
    return out


def test_clock_time_matches_the_rule(spark):
    texts = _texts()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    ts = clock_time("t")
    rows = df.select("i", ts.alias("ts"), reading_date(ts).alias("d"), minute_of_day(ts).alias("m")).collect()
    assert len(rows) == len(texts)
    parsed = 0
    for r in rows:
        want = model(texts[r.i])
        assert r.ts == want, texts[r.i]
        if want is None:
            assert r.d is None and r.m is None
        else:
            parsed += 1
            assert r.d == want.date() and r.m == want.hour * 60 + want.minute
    assert parsed > 500


def test_clock_offset(spark):
    texts = ["2019-11-03T01:30:00-05:00", "2019-11-03T01:30:00.000-06:00", "2019-11-03T01:30:00Z", "2019-11-03 01:30:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.o for r in df.select(clock_offset("t").alias("o")).collect()] == ["-05:00", "-06:00", "Z", "", None]
