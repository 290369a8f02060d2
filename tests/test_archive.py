"""Daily reports made from the quarter-hour archive alone equal those made from the readings."""

import os

import pytest

from roadpulse import jobs
from roadpulse.plans.archive import quarter_hours, report_from_archive, write_archive
from roadpulse.plans.ingest import OPEN_DATES
from roadpulse.plans.report import daily_report
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("feed,release", [("legacy", "18_1"), ("current", "18_2"), ("spring", "20_1")])
def test_report_from_archive(spark, data_root, tmp_path, folder, feed, release):
    data_dir = os.path.join(data_root, folder)
    readings = getattr(jobs, f"{feed}_readings")(spark, data_dir)
    segments = jobs.release_segments(spark, data_dir, release)
    write_archive(quarter_hours(readings, segments), str(tmp_path / "archive"))
    rebuilt = report_from_archive(spark.read.parquet(str(tmp_path / "archive"))).collect()
    assert rebuilt
    assert_same_rows(rebuilt, daily_report(readings, segments).collect())


def test_storing_a_date_again_replaces_it(spark, sf_small, tmp_path):
    readings = jobs.current_readings(spark, sf_small)
    quarters = quarter_hours(readings, jobs.release_segments(spark, sf_small, "18_2"))
    path = str(tmp_path / "archive")
    write_archive(quarters, path)
    before = spark.read.parquet(path).count()
    write_archive(quarters.filter("date = date'2019-11-04'"), path)
    assert spark.read.parquet(path).count() == before > 0


def test_archive_is_written_without_sorting(spark, tmp_path, monkeypatch):
    """A task keeps the files of several dates open instead of sorting its quarter hours."""
    name, seen, writer = "spark.sql.maxConcurrentOutputFileWriters", [], type(spark.range(1).write)
    write = writer.parquet
    monkeypatch.setattr(writer, "parquet", lambda self, path: seen.append(int(spark.conf.get(name))) or write(self, path))
    write_archive(spark.range(9).selectExpr("id", "date_add(date'2019-11-03', int(id % 3)) AS date"), f"{tmp_path}/archive")
    assert seen == [OPEN_DATES]
    assert spark.read.parquet(f"{tmp_path}/archive").count() == 9
