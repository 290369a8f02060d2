import os
import tempfile

from roadpulse.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    names = {line.split(":")[0] for line in out.splitlines()}
    assert {"daily_report_legacy_spans", "bottleneck_episodes", "stream_feed_ingest", "travel_time_index"} <= names
    assert names == set(available_jobs())


def test_runs_a_job_and_writes_it(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "episodes")
    assert main(["bottleneck_episodes", sf_small, out]) == 0
    assert spark.read.parquet(out).count() > 0
