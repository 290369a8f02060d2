"""Restarts, resumes and reruns: each input row lands exactly once."""

import datetime as dt
import os
import re
import tempfile

import pytest

from pyspark.sql import functions as F

from roadpulse import jobs
from roadpulse.plans import ingest
from roadpulse.plans.report import daily_report
from roadpulse.schema import BASIC_REPORT_COLUMNS, CURRENT_RAW_SCHEMA, READINGS_COLUMNS
from roadpulse.sources.feeds import canonical_readings
from tests.oracle import assert_same_rows


def _raw_rows(day: str, source: str, n: int = 40):
    # Made-up readings of two segments, every minute from 07:00, plus one repeated row.
    rows = []
    for i in range(n):
        m = 420 + i
        speed = 20.0 if 5 <= i < 15 else 55.0
        rows.append((11, f"{day}T{m // 60:02d}:{m % 60:02d}:00-06:00", speed, 50.0, 60.0, 1.5, 30, 90.0, False, source))
        rows.append((12, f"{day}T{m // 60:02d}:{m % 60:02d}:30-06:00", 58.0, 50.0, 60.0, 1.0, 20, None, False, source))
    rows.append(rows[0])
    return rows


def _write_delivery(spark, folder, rows, name):
    spark.createDataFrame(rows, CURRENT_RAW_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _multiset(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("job", ["stream_bottleneck_episodes", "stream_daily_counts", "stream_dedup_readings", "stream_feed_ingest", "stream_five_minute_speed", "stream_onset_alerts"])
def test_streams_read_a_feed_of_one_or_more_files(spark, tmp_path, job):
    """A feed stored as a folder of files gives the same rows as one stored as a single file."""
    segments = spark.createDataFrame([(11, "18_2", 1.0), (12, "18_2", 1.0)], "XDSegID bigint, release string, Miles double")
    feed = spark.createDataFrame(_raw_rows("2019-11-03", "f1") + _raw_rows("2019-11-04", "f2"), CURRENT_RAW_SCHEMA)
    for kind in ("folder", "file"):
        segments.write.parquet(f"{tmp_path}/{kind}/segment_map.parquet")
    feed.repartition(3).write.parquet(f"{tmp_path}/folder/speed_feed.parquet")
    feed.coalesce(1).write.parquet(f"{tmp_path}/one")
    next((tmp_path / "one").glob("part-*")).rename(tmp_path / "file" / "speed_feed.parquet")
    folder, file = (getattr(jobs, job)(spark, f"{tmp_path}/{kind}") for kind in ("folder", "file"))
    assert folder.count() > 0
    assert _multiset(folder, folder.columns) == _multiset(file, folder.columns)


def test_incremental_files_resume_after_a_half_written_file(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    rows = _raw_rows("2019-11-03", "daily/2019-11-03.csv") + _raw_rows("2019-11-04", "daily/2019-11-04.csv")
    readings = canonical_readings(spark.createDataFrame(rows, CURRENT_RAW_SCHEMA), "current")
    table, record = f"{root}/table", f"{root}/record"
    assert ingest.pending_files(spark, readings, record) == ["daily/2019-11-03.csv", "daily/2019-11-04.csv"]
    ingest.ingest_files(spark, readings, ["daily/2019-11-03.csv"], table, record, "r1")
    # A stopped run leaves part of the next file written but not recorded.
    partial = readings.filter(F.col("source_file") == "daily/2019-11-04.csv").limit(3)
    partial.write.mode("append").partitionBy("source_file").parquet(table)
    assert ingest.pending_files(spark, readings, record) == ["daily/2019-11-04.csv"]
    ingest.ingest_files(spark, readings, ["daily/2019-11-04.csv"], table, record, "r2")
    assert ingest.pending_files(spark, readings, record) == []
    got = ingest.read_ingested(spark, table, record)
    assert _multiset(got, READINGS_COLUMNS) == _multiset(readings, READINGS_COLUMNS)


def test_upsert_merges_late_rows_and_ignores_repeats(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    late = [r[:9] + ("daily/2019-11-05.csv",) for r in _raw_rows("2019-11-04", "x", n=8)]
    rows = _raw_rows("2019-11-03", "daily/2019-11-03.csv") + _raw_rows("2019-11-04", "daily/2019-11-04.csv", n=20) + late
    readings = canonical_readings(spark.createDataFrame(rows, CURRENT_RAW_SCHEMA), "current")
    segs = spark.createDataFrame([(11, 1.0), (12, 1.0)], "segment_id bigint, miles double")
    table = f"{root}/report"
    for f in ["daily/2019-11-03.csv", "daily/2019-11-04.csv", "daily/2019-11-05.csv"]:
        assert ingest.merge_file(spark, readings, segs, f, table)
    assert not ingest.merge_file(spark, readings, segs, "daily/2019-11-04.csv", table)
    got = ingest.read_report_table(spark, table, BASIC_REPORT_COLUMNS)
    expected = daily_report(readings, segs, detail="basic")
    one_day = ingest.delivered_readings(spark, table, [dt.date(2019, 11, 4)])
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*date", plan)  # other dates' folders are not read
    assert {r.date for r in one_day.select("date").distinct().collect()} == {dt.date(2019, 11, 4)}
    assert_same_rows(got.select(*BASIC_REPORT_COLUMNS).collect(), expected.select(*BASIC_REPORT_COLUMNS).collect())


def test_merge_stores_readings_without_sorting(spark, tmp_path, monkeypatch):
    """A task keeps the files of several dates open instead of sorting its readings; merged files stay side by side."""
    name, seen, writer = "spark.sql.maxConcurrentOutputFileWriters", {}, type(spark.range(1).write)
    write = writer.parquet
    monkeypatch.setattr(writer, "parquet", lambda self, path: seen.update({path: int(spark.conf.get(name))}) or write(self, path))
    rows = _raw_rows("2019-11-03", "f1") + _raw_rows("2019-11-03", "f2") + _raw_rows("2019-11-04", "f2")
    readings = canonical_readings(spark.createDataFrame(rows, CURRENT_RAW_SCHEMA), "current")
    segments = spark.createDataFrame([(11, 1.0), (12, 1.0)], "segment_id bigint, miles double")
    for file in ("f1", "f2"):
        ingest.merge_file(spark, readings, segments, file, f"{tmp_path}/report")
    assert seen[f"{tmp_path}/report/readings"] == ingest.OPEN_DATES
    stored = ingest.delivered_readings(spark, f"{tmp_path}/report")
    assert _multiset(stored, READINGS_COLUMNS[:5]) == _multiset(readings, READINGS_COLUMNS[:5])


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_report_of_days_never_shuffles_readings(spark, tmp_path, monkeypatch, limit):
    """Readings are reduced to sums or counts before any shuffle, whether the listed days can be broadcast or not."""
    rows = _raw_rows("2019-11-03", "f1") + _raw_rows("2019-11-04", "f2")
    rows += [(None, *rows[0][1:]), (11, "not a time", *rows[0][2:])]  # made up: without a segment, without a time
    canonical_readings(spark.createDataFrame(rows, CURRENT_RAW_SCHEMA), "current").write.parquet(f"{tmp_path}/readings")
    readings = spark.read.parquet(f"{tmp_path}/readings")
    segments = spark.createDataFrame([(11, 1.0), (12, 1.0)], "segment_id bigint, miles double").coalesce(1)
    listed = [(11, dt.date(2019, 11, 3)), (12, dt.date(2019, 11, 4)), (13, dt.date(2019, 11, 4)), (None, dt.date(2019, 11, 4)), (11, None)]
    spark.createDataFrame(listed, "segment_id bigint, date date").write.parquet(f"{tmp_path}/days")
    days = spark.read.parquet(f"{tmp_path}/days")
    monkeypatch.setattr("roadpulse.operators.dimension.fits_broadcast", lambda table: True)  # of the map: not what is tested
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        got = ingest.report_of_days(readings, F.broadcast(segments), days, "basic")
        plan = got._jdf.queryExecution().executedPlan().toString()
        fresh = got.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = re.findall(r"Exchange hashpartitioning.*\n.*?- (.*)", plan)
    assert shuffled and not [x for x in shuffled if "speed#" in x and "partial_" not in x]
    expected = daily_report(readings, segments, "basic").collect()
    assert_same_rows(fresh, [r for r in expected if (r.segment_id, r.date) in listed])
    assert len(fresh) == 2


def test_report_by_date_rerun_replaces_only_its_dates(spark):
    root = tempfile.mkdtemp(prefix="bydate-")
    segs = spark.createDataFrame([(11, 1.0), (12, 1.0)], "segment_id bigint, miles double")
    both = canonical_readings(
        spark.createDataFrame(_raw_rows("2019-11-03", "a") + _raw_rows("2019-11-04", "b"), CURRENT_RAW_SCHEMA), "current"
    )
    ingest.write_report_by_date(daily_report(both, segs, "basic"), root)
    first = _multiset(ingest.read_report_by_date(spark, root, BASIC_REPORT_COLUMNS), BASIC_REPORT_COLUMNS)
    assert sorted(n for n in os.listdir(root) if n.startswith("Date=")) == ["Date=2019-11-03", "Date=2019-11-04"]
    only_4th = both.filter(F.col("date") == "2019-11-04").filter(F.col("segment_id") == 11)
    ingest.write_report_by_date(daily_report(only_4th, segs, "basic"), root)
    again = ingest.read_report_by_date(spark, root, BASIC_REPORT_COLUMNS)
    assert {(r.segment_id, str(r.date)) for r in again.collect()} == {(11, "2019-11-03"), (12, "2019-11-03"), (11, "2019-11-04")}
    ingest.write_report_by_date(daily_report(both, segs, "basic"), root)
    assert _multiset(ingest.read_report_by_date(spark, root, BASIC_REPORT_COLUMNS), BASIC_REPORT_COLUMNS) == first


def test_quarantine_holds_what_the_table_leaves_out(spark):
    rows = _raw_rows("2019-11-03", "f", n=3) + [(11, "soon", 1.0, 1.0, 1.0, 1.0, 30, 1.0, False, "f"), (11, None, 1.0, 1.0, 1.0, 1.0, 30, 1.0, False, "f"),
                                              (11, "2019-11-03T07:00:00-06:00", None, 1.0, 1.0, 1.0, 30, 1.0, False, "f")]
    readings = canonical_readings(spark.createDataFrame(rows, CURRENT_RAW_SCHEMA), "current", keep_clock_text=True)
    accepted, quarantined = ingest.split_quarantine({"current": readings})
    assert accepted.count() == 7
    assert sorted((r.reason, r.clock_text or "") for r in quarantined.collect()) == [
        ("bad_time", ""), ("bad_time", "soon"), ("no_speed", "2019-11-03T07:00:00-06:00"),
    ]


def test_readings_by_date_are_written_without_sorting(spark, tmp_path, monkeypatch):
    """A task keeps the files of several dates open, and the session's setting is put back afterwards."""
    name, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before, writer = spark.conf.get(name), type(spark.range(1).write)
    write = writer.parquet
    monkeypatch.setattr(writer, "parquet", lambda self, path: seen.append(int(spark.conf.get(name))) or write(self, path))
    rows = [row for pair in zip(*(_raw_rows(f"2019-11-{day:02d}", "f", n=3) for day in range(1, 13))) for row in pair]
    readings = canonical_readings(spark.createDataFrame(rows, CURRENT_RAW_SCHEMA).coalesce(1), "current")
    ingest.write_readings_by_date(readings, f"{tmp_path}/readings")
    assert seen == [ingest.OPEN_DATES] and spark.conf.get(name) == before
    assert _multiset(ingest.read_readings_by_date(spark, f"{tmp_path}/readings"), READINGS_COLUMNS) == _multiset(readings, READINGS_COLUMNS)
