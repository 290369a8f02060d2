import os
import tempfile

import pytest

from roadpulse.plans.report import daily_report, query_report, read_report, write_report
from roadpulse.schema import SPANS_REPORT_COLUMNS
from roadpulse.sources.feeds import canonical_readings
from roadpulse.sources.segments import segment_map_release
from tests.fixtures import LEGACY_HEADER, golden_day_rows, golden_segments

EXPECTED = {
    101: dict(
        total_count=6, count_10=1, count_20=2, speed_20=45, average_speed_20=50, reference_speed_20=60,
        travel_minutes_20=1.5, reference_delay_20=0.016667, average_delay_20=0.013333, count_30=3,
        speed_30=26.666667, average_speed_30=50, reference_speed_30=60, travel_minutes_30=2.333333,
        reference_delay_30=0.066667, average_delay_30=0.056667, confidence_30=90, episode_count=1,
        mean_duration=5, episode_1_start=420, episode_1_end=424, episode_2_start=0, episode_2_end=0,
    ),
    102: dict(
        total_count=6, count_10=None, count_20=None, speed_20=None, count_30=6, speed_30=60, average_speed_30=50,
        reference_speed_30=60, travel_minutes_30=1, reference_delay_30=0, average_delay_30=0, confidence_30=100,
        episode_count=None, mean_duration=None, episode_1_start=None, episode_1_end=None,
    ),
    103: dict(
        total_count=6, count_10=6, count_20=None, count_30=None, confidence_30=None, episode_count=0,
        mean_duration=None, episode_1_start=0, episode_1_end=0, episode_2_start=0, episode_2_end=0,
    ),
}


@pytest.fixture(scope="module")
def golden(spark):
    # CSV-style text columns under the older dialect's header names.
    raw = spark.createDataFrame(
        [[None if v is None else str(v) for v in r] for r in golden_day_rows()],
        ", ".join(f"`{h}` string" for h in LEGACY_HEADER),
    )
    segs = spark.createDataFrame(golden_segments(), "XDSegID bigint, Miles double")
    segments, _ = segment_map_release(segs, release=None)
    return canonical_readings(raw), segments


def _check(rows):
    got = {r.segment_id: r for r in rows}
    assert sorted(got) == [101, 102, 103]
    for seg, exp in EXPECTED.items():
        for col, value in exp.items():
            actual = getattr(got[seg], col)
            if value is None:
                assert actual is None, (seg, col, actual)
            else:
                assert actual == pytest.approx(value, abs=1e-6), (seg, col, actual)


def test_golden_report(golden):
    readings, segments = golden
    report = daily_report(readings, segments, detail="spans")
    assert report.columns == SPANS_REPORT_COLUMNS
    _check(report.collect())


def test_golden_report_csv_round_trip(spark, golden):
    readings, segments = golden
    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "out")
    write_report(daily_report(readings, segments), path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0])) as fh:
        header = fh.readline().strip().split(",")
    assert header[:3] == ["Code", "Date", "TotalCount"] and header[-1] == "Bottleneck2 end"
    _check(read_report(spark, path, SPANS_REPORT_COLUMNS).collect())
    with pytest.raises(Exception):
        write_report(daily_report(readings, segments), path)


def test_report_sql_view(spark, golden):
    readings, segments = golden
    out = query_report(spark, daily_report(readings, segments), "SELECT AverageDuration FROM daily_report")
    assert sorted((r.AverageDuration for r in out.collect()), key=lambda v: (v is None, v)) == [5.0, None, None]


def test_basic_and_starts_are_projections(golden):
    readings, segments = golden
    spans = {r.segment_id: r.asDict() for r in daily_report(readings, segments, "spans").collect()}
    for detail in ("basic", "starts"):
        for r in daily_report(readings, segments, detail).collect():
            d = r.asDict()
            assert {k: spans[r.segment_id][k] for k in d} == d


def test_two_days_equal_two_runs(spark, golden):
    _, segments = golden
    rows = golden_day_rows("2018-10-01") + golden_day_rows("2018-10-02")
    raw = spark.createDataFrame(
        [[None if v is None else str(v) for v in r] for r in rows], ", ".join(f"`{h}` string" for h in LEGACY_HEADER)
    )
    both = daily_report(canonical_readings(raw), segments).collect()
    assert len(both) == 6
    for day in ("2018-10-01", "2018-10-02"):
        _check([r for r in both if str(r.date) == day])


def test_plan_has_no_python_and_no_range_shuffle(golden, capsys):
    readings, segments = golden
    report = daily_report(readings, segments)
    report.collect()  # which join suits a small map is decided while the report runs
    capsys.readouterr()
    report.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan
    assert "rangepartitioning" not in plan.lower()
    assert "BroadcastHashJoin" in plan


def test_report_without_broadcasts(spark, golden, data_root):
    from roadpulse import jobs
    from tests.oracle import assert_same_rows

    readings, segments = golden
    odd = os.path.join(data_root, "odd")
    r, s = jobs.legacy_readings(spark, odd), jobs.release_segments(spark, odd, "18_1")
    rows = daily_report(r, s).collect()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        _check(daily_report(readings, segments).collect())
        assert_same_rows(rows, daily_report(r, s).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
