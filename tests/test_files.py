"""File-level behaviour: dialects, header binding, clock parsing, bad values, map conflicts."""

import csv
import os
import tempfile

import pytest

from roadpulse.operators.delay import readings_with_delay
from roadpulse.operators.episodes import detect_episodes
from roadpulse.operators.slow import slow_readings
from roadpulse.plans.report import daily_report
from roadpulse.schema import READINGS_COLUMNS, SPANS_REPORT_COLUMNS
from roadpulse.sources.feeds import canonical_readings, detect_dialect, read_feed
from roadpulse.sources.segments import segment_map_release
from tests.fixtures import golden_day_rows, golden_segments

CURRENT_HEADER = ["code", "time", "speed", "average", "reference", "travelTimeMinutes", "score", "c-value"]


def _write_csv(rows, header, name="feed.csv"):
    folder = tempfile.mkdtemp(prefix="feed-")
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])
    return path


def _segments(spark):
    segs = spark.createDataFrame(golden_segments(), "XDSegID bigint, Miles double")
    return segment_map_release(segs, release=None)[0]


def _report_dicts(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0], str(r[1])))


def test_both_dialects_give_the_same_report(spark):
    legacy = _write_csv(golden_day_rows(), ["Code", "CentralTime", "Speed", "Average", "Reference", "Travel", "Score", "C-Value"])
    current = _write_csv(golden_day_rows(), CURRENT_HEADER)
    a = daily_report(read_feed(spark, legacy, fmt="csv"), _segments(spark))
    b = daily_report(read_feed(spark, current, fmt="csv"), _segments(spark))
    assert _report_dicts(a) == _report_dicts(b)
    assert len(_report_dicts(a)) == 3


def test_columns_bound_by_name_not_position(spark):
    header = ["Unused", "Score", "Travel", "Reference", "Average", "Speed", "CentralTime", "Code", "C-Value"]
    order = [None, 6, 5, 4, 3, 2, 1, 0, 7]
    rows = [[("x" if i is None else r[i]) for i in order] for r in golden_day_rows()]
    shuffled = read_feed(spark, _write_csv(rows, header), fmt="csv")
    plain = read_feed(
        spark,
        _write_csv(golden_day_rows(), ["Code", "CentralTime", "Speed", "Average", "Reference", "Travel", "Score", "C-Value"]),
        fmt="csv",
    )
    assert _report_dicts(daily_report(shuffled, _segments(spark))) == _report_dicts(daily_report(plain, _segments(spark)))


def test_legacy_clock_is_central_time_not_time(spark):
    # The older dialect may carry a "Time" column that is not the clock.
    df = spark.createDataFrame(
        [("101", "2018-11-04T23:30:10-06:00", "2018-11-05T05:30:10Z", "30")], "Code string, CentralTime string, Time string, Speed string"
    )
    assert detect_dialect(df.columns) == "legacy"
    r = canonical_readings(df).first()
    assert (str(r.date), r.minute) == ("2018-11-04", 23 * 60 + 30)


@pytest.mark.parametrize("tz", ["UTC", "America/Chicago"])
def test_clock_as_written_whatever_the_session_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        texts = ["2019-11-03T01:30:00Z", "2019-11-03T01:30:00-06:00", "2019-11-03T01:30:00.123-05:00", "2019-11-03 01:30:59"]
        df = spark.createDataFrame([(1, t) for t in texts], "code bigint, time string")
        rows = canonical_readings(df, "current").collect()
        assert {(str(r.date), r.minute) for r in rows} == {("2019-11-03", 90)}
        assert {str(r.observed_at)[:16] for r in rows} == {"2019-11-03 01:30"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_unusable_times_and_numbers_become_null(spark):
    texts = ["", "NULL", "not a time", "2019-11-3 7:5", "03/11/2019 07:05", "2019-02-30T07:00:00", "2019-11-03T24:00:00", None,
             "ERR " + "#" * 196]
    df = spark.createDataFrame([("7", t, "abc") for t in texts], "code string, time string, speed string")
    rows = canonical_readings(df, "current").collect()
    assert len(rows) == len(texts)
    assert all(r.observed_at is None and r.date is None and r.minute is None for r in rows)
    assert all(r.speed is None and r.segment_id == 7 for r in rows)


def test_zero_or_null_baselines_give_null_delay(spark):
    rows = [(1, "2019-11-03T07:00:00", 30.0, 0.0, 60.0, 2.0), (1, "2019-11-03T07:01:00", 30.0, None, 0.0, 2.0)]
    df = spark.createDataFrame(rows, "code bigint, time string, speed double, average double, reference double, travel_time_minutes double")
    segs = spark.createDataFrame([(1, 1.0)], "segment_id bigint, miles double")
    out = readings_with_delay(canonical_readings(df, "current"), segs).orderBy("minute").collect()
    assert len(out) == 2
    assert out[0].average_delay is None and out[0].reference_delay == pytest.approx(2 / 60 - 1 / 60)
    assert out[1].average_delay is None and out[1].reference_delay is None


def test_slow_test_is_strict(spark):
    rows = [(1, "2019-11-03T07:00:00", 36.0, 60.0), (1, "2019-11-03T07:01:00", 35.9, 60.0), (1, "2019-11-03T07:02:00", 0.0, 60.0),
            (1, "2019-11-03T07:03:00", None, 60.0), (1, "2019-11-03T07:04:00", 10.0, None)]
    df = spark.createDataFrame(rows, "code bigint, time string, speed double, reference double")
    assert sorted(r.minute for r in slow_readings(canonical_readings(df, "current")).collect()) == [421, 422]


def test_unusual_scores_count_in_total_only(spark):
    rows = [(1, f"2019-11-03T07:{m:02d}:00", 50.0, 60.0, 1.0, s) for m, s in enumerate([40, None, 40, None, 10, 20])]
    df = spark.createDataFrame(rows, "code bigint, time string, speed double, reference double, travel_time_minutes double, score int")
    segs = spark.createDataFrame([(1, 1.0)], "segment_id bigint, miles double")
    r = daily_report(canonical_readings(df, "current"), segs).first()
    assert (r.total_count, r.count_10, r.count_20, r.count_30) == (6, 1, 1, None)


def test_repeated_map_ids_are_rejected(spark):
    m = spark.createDataFrame(
        [(1, "18_1", 1.0, "A St"), (1, "18_1", 1.0, "A St"), (2, "18_1", 1.0, "B St"), (2, "18_1", 2.0, "B St"),
         (3, "18_1", None, None), (3, "18_1", None, None), (2, "18_2", 5.0, "B St")],
        "XDSegID bigint, release string, Miles double, RoadName string",
    )
    segments, rejects = segment_map_release(m, "18_1")
    assert sorted((r.segment_id, r.miles) for r in segments.collect()) == [(1, 1.0), (3, None)]
    assert sorted((r.XDSegID, r.Miles) for r in rejects.collect()) == [(2, 1.0), (2, 2.0)]


def test_twenty_six_episodes_in_one_day(spark):
    rows = []
    for k in range(26):
        for m in range(k * 50, k * 50 + 5):
            rows.append((5, f"2019-11-03T{m // 60:02d}:{m % 60:02d}:00", 10.0, 60.0))
    df = spark.createDataFrame(rows, "code bigint, time string, speed double, reference double")
    assert detect_episodes(slow_readings(canonical_readings(df, "current"))).count() == 26


def test_header_only_gives_empty_report_with_full_schema(spark):
    path = _write_csv([], ["Code", "CentralTime", "Speed", "Average", "Reference", "Travel", "Score", "C-Value"])
    report = daily_report(read_feed(spark, path, fmt="csv"), _segments(spark))
    assert report.columns == SPANS_REPORT_COLUMNS
    assert report.count() == 0


def test_canonical_schema(spark):
    df = spark.createDataFrame([(1, "2019-11-03T07:00:00")], "code bigint, time string")
    r = canonical_readings(df, "current")
    assert r.columns == READINGS_COLUMNS
    types = dict(r.dtypes)
    assert types["observed_at"] == "timestamp_ntz" and types["minute"] == "int" and types["segment_id"] == "bigint"


def test_segment_csv_with_text_columns(spark):
    path = _write_csv([[101, "1.0", "A St"], [102, "2.5", "B St"], [102, "2.5", "B St"], [103, "x", "C St"]],
                      ["XDSegID", "Miles", "RoadName"], name="map.csv")
    from roadpulse.sources.segments import read_segment_map

    segments, rejects = segment_map_release(read_segment_map(spark, path, fmt="csv"), release=None)
    got = sorted((r.segment_id, r.miles, r.road_name) for r in segments.collect())
    assert got == [(101, 1.0, "A St"), (102, 2.5, "B St"), (103, None, "C St")]
    assert rejects.count() == 0


def test_repeated_rows_are_counted_exactly(spark):
    from roadpulse.plans.quality import feed_quality_by_file

    def row(file, average, reference):
        return (1, "2019-11-03T07:00:00-06:00", 30.0, average, reference, 1.0, 30, 50.0, False, file)

    names = "code long, time string, speed double, average double, reference double, travel_time_minutes double, "
    names += "score int, c_value double, segment_closed boolean, source_file string"
    rows = [
        row("f1", None, 1.0), row("f1", 1.0, None),  # differ only in which value is missing
        row("f1", 5.0, 5.0), row("f1", 5.0, 5.0), row("f1", 5.0, 5.0),
        row("f2", 5.0, 5.0), row("f2", None, None), row("f2", None, None),
    ]
    known = spark.createDataFrame([(1,)], "segment_id long")
    got = {r.source_file: (r.rows, r.repeated_rows) for r in feed_quality_by_file(spark.createDataFrame(rows, names), "current", known).collect()}
    assert got == {"f1": (5, 2), "f2": (3, 1)}


@pytest.mark.parametrize("audit", ["readings_dedup", "feed_quality_by_file"])
def test_whole_rows_are_dealt_before_they_are_combined(spark, audit):
    """Combining whole rows while the files are read would hold nearly all of them in memory."""
    from roadpulse.plans import quality
    from roadpulse.schema import CURRENT_RAW_SCHEMA

    raw = spark.createDataFrame(spark.sparkContext.emptyRDD(), CURRENT_RAW_SCHEMA)
    more = ("current", spark.range(3).withColumnRenamed("id", "segment_id")) if audit == "feed_quality_by_file" else ()
    plan = getattr(quality, audit)(raw, *more)._jdf.queryExecution().executedPlan().toString().splitlines()
    read = next(i for i, line in enumerate(plan) if "ExistingRDD" in line)
    assert "Exchange hashpartitioning" in plan[read - 1]


def test_partitions_of_dealt_rows_grow_with_the_feed(spark, tmp_path, monkeypatch):
    """A task's share of whole rows stays the same however large the feed is."""
    from roadpulse.plans import quality

    monkeypatch.setattr(quality, "DEALT_BYTES", 100, raising=False)
    spark.range(500).selectExpr("id AS code", "'f' AS source_file").coalesce(1).write.parquet(f"{tmp_path}/feed")
    rows = quality.readings_dedup(spark.read.parquet(f"{tmp_path}/feed"))
    assert rows.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rows.count() == 500
