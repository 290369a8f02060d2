"""Runnable jobs over a folder of input tables.

Each job takes a session and the folder holding ``speed_feed``,
``legacy_feed``, ``spring_feed`` and ``segment_map`` (one Parquet table each)
and returns a DataFrame.  Jobs that also write files put them in a fresh folder under the
session's ``spark.checkpoint.dir``.  Where a job's result can be stated in
plain SQL, a ``*_SQL`` constant beside it states it in DuckDB's dialect over
the raw tables; the tests compare the two.

Feed and map pairing: the older feed goes with map release ``18_1``, the
current feed with ``18_2`` and the spring feed with ``20_1``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.delay import reading_delay as _reading_delay
from roadpulse.operators.delay import delay_totals, readings_with_delay
from roadpulse.operators.episodes import (
    DISTINCT_EPISODE_CTES_SQL,
    EPISODE_CTES_SQL,
    detect_episodes,
    overnight_episodes,
    sessions_from_slow,
    summary_from_sessions,
)
from roadpulse.operators.profile import DELAYED_CTES_SQL, tier_from_profile
from roadpulse.operators.profile import daily_counts as _daily_counts
from roadpulse.operators.profile import segment_coverage as _segment_coverage
from roadpulse.operators.profile import tier_profile as _tier_profile
from roadpulse.operators.slow import slow_minute_lists as _slow_minute_lists
from roadpulse.operators.slow import slow_readings as _slow_readings
from roadpulse.plans import approx as _approx
from roadpulse.plans import archive as _archive
from roadpulse.plans import areas as _areas
from roadpulse.plans import network as _net
from roadpulse.plans import quality as _quality
from roadpulse.plans import ingest as _ingest
from roadpulse.streaming import feed as _stream
from roadpulse.plans import jams as _jams
from roadpulse.plans import map_history as _history
from roadpulse.plans import models as _models
from roadpulse.plans import travel_times as _travel
from roadpulse.plans.forecast import travel_time_forecast as _travel_time_forecast
from roadpulse.plans.periods import period_changes
from roadpulse.plans.report import daily_report, query_report, read_report, restatements, write_report
from roadpulse.schema import (
    BASIC_REPORT_COLUMNS,
    CURRENT_RAW_SCHEMA,
    READINGS_COLUMNS,
    SPANS_REPORT_COLUMNS,
    STARTS_REPORT_COLUMNS,
)
from roadpulse.sources.feeds import (
    CLOCK_SQL_TEMPLATE,
    READINGS_CURRENT_SQL,
    READINGS_CURRENT_WITH_TEXT_SQL,
    READINGS_LEGACY_SQL,
    READINGS_SPRING_SQL,
    canonical_readings,
)
from roadpulse.sources.segments import (
    SEGMENTS_18_1_SQL,
    SEGMENTS_18_2_SQL,
    SEGMENTS_20_1_SQL,
    SEGMENT_RELEASE_SQL_TEMPLATE,
)
from roadpulse.sources import segments as _segments
from roadpulse.sources.segments import map_duplicate_ids as _map_duplicate_ids
from roadpulse.sources.segments import map_release_diff as _map_release_diff
from roadpulse.sources.segments import segment_map_release as _segment_map_release
from roadpulse.sources.tables import load_table, table_path
from roadpulse.workspace import materialize, run_dir

LEGACY_RELEASE = "18_1"
CURRENT_RELEASE = "18_2"
SPRING_RELEASE = "20_1"


# ---------------------------------------------------------------- inputs


def current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_readings(load_table(spark, data_dir, "speed_feed"), "current")


def legacy_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_readings(load_table(spark, data_dir, "legacy_feed"), "legacy")


def spring_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_readings(load_table(spark, data_dir, "spring_feed"), "current")


def release_segments(spark: SparkSession, data_dir: str, release: str) -> DataFrame:
    segments, _ = _segment_map_release(load_table(spark, data_dir, "segment_map"), release)
    return segments


def _with(*ctes: tuple[str, str]) -> str:
    return "WITH " + ",\n".join(f"{name} AS (\n{body}\n)" if name else body for name, body in ctes)


_CURRENT = ("readings", READINGS_CURRENT_SQL)
_LEGACY = ("readings", READINGS_LEGACY_SQL)
_SEG_CURRENT = ("segments", SEGMENTS_18_2_SQL)
_SEG_LEGACY = ("segments", SEGMENTS_18_1_SQL)
_SPRING = ("readings", READINGS_SPRING_SQL)
_SEG_SPRING = ("segments", SEGMENTS_20_1_SQL)
_EPISODES = ("", EPISODE_CTES_SQL)
_DELAYED = ("", DELAYED_CTES_SQL)


# ---------------------------------------------------------------- readers


def readings_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older feed dialect as canonical readings."""
    return legacy_readings(spark, data_dir)


READINGS_LEGACY_JOB_SQL = READINGS_LEGACY_SQL


def readings_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current feed dialect as canonical readings."""
    return current_readings(spark, data_dir)


READINGS_CURRENT_JOB_SQL = READINGS_CURRENT_SQL


def segment_map_release(spark: SparkSession, data_dir: str, release: str = LEGACY_RELEASE) -> DataFrame:
    """One clean map release; rejected ids and all their rows are written to a rejects folder."""
    segments, rejects = _segment_map_release(load_table(spark, data_dir, "segment_map"), release)
    rejects.write.mode("errorifexists").parquet(run_dir(spark, "segment_map_rejects"))
    return segments


SEGMENT_MAP_RELEASE_SQL = SEGMENTS_18_1_SQL


def map_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids listed more than once within a release, exact repeats told from conflicts."""
    return _map_duplicate_ids(load_table(spark, data_dir, "segment_map"))


MAP_DUPLICATE_IDS_SQL = _segments.MAP_DUPLICATE_IDS_SQL


def map_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments added, removed or changed in length from release 18_2 to 20_1."""
    return _map_release_diff(load_table(spark, data_dir, "segment_map"), "18_2", "20_1")


MAP_RELEASE_DIFF_SQL = _with(
    ("old_rel", SEGMENT_RELEASE_SQL_TEMPLATE.format(release="18_2")),
    ("new_rel", SEGMENT_RELEASE_SQL_TEMPLATE.format(release="20_1")),
    (
        "",
        """joined AS (
  SELECT coalesce(o.segment_id, n.segment_id) AS segment_id,
         CASE WHEN o.segment_id IS NULL THEN 'added' WHEN n.segment_id IS NULL THEN 'removed'
              WHEN o.miles IS DISTINCT FROM n.miles THEN 'changed' END AS status,
         o.miles AS miles_old, n.miles AS miles_new
  FROM old_rel o FULL OUTER JOIN new_rel n ON o.segment_id = n.segment_id
)""",
    ),
) + "\nSELECT * FROM joined WHERE status IS NOT NULL"


# ---------------------------------------------------------------- slow minutes and episodes


def slow_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings slower than 60% of free-flow speed, from the raw current feed."""
    return _slow_readings(current_readings(spark, data_dir))


SLOW_READINGS_SQL = _with(_CURRENT) + """
SELECT segment_id, observed_at, date, minute, speed, reference_speed FROM readings
WHERE observed_at IS NOT NULL AND speed < 0.6 * reference_speed"""


def slow_minute_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment-day, its slow minutes in order, repeats kept."""
    return _slow_minute_lists(_slow_readings(current_readings(spark, data_dir)))


SLOW_MINUTE_LISTS_SQL = _with(_CURRENT, _EPISODES) + """
SELECT segment_id, date, list(minute ORDER BY minute) AS slow_minutes FROM slow GROUP BY segment_id, date"""


def bottleneck_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bottleneck episode of the current feed."""
    return detect_episodes(_slow_readings(current_readings(spark, data_dir)))


BOTTLENECK_EPISODES_SQL = _with(_CURRENT, _EPISODES) + "\nSELECT * FROM episodes"


def bottleneck_episodes_distinct_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottleneck episodes with each slow minute counted once."""
    return detect_episodes(_slow_readings(current_readings(spark, data_dir)), distinct_minutes=True)


BOTTLENECK_EPISODES_DISTINCT_MINUTES_SQL = _with(_CURRENT, ("", DISTINCT_EPISODE_CTES_SQL)) + "\nSELECT * FROM episodes"


def episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episode count and mean duration per segment-day with slow readings."""
    sessions = sessions_from_slow(_slow_readings(current_readings(spark, data_dir)))
    return summary_from_sessions(sessions)


EPISODE_SUMMARY_SQL = _with(_CURRENT, _EPISODES) + """
SELECT segment_id, date, episode_count, mean_duration FROM episode_summary"""


def episode_first_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episode count, mean duration and the starts of the first two episodes."""
    sessions = sessions_from_slow(_slow_readings(current_readings(spark, data_dir)))
    return summary_from_sessions(sessions, first=2)


EPISODE_FIRST_STARTS_SQL = _with(_CURRENT, _EPISODES) + """
SELECT segment_id, date, episode_count, mean_duration, episode_1_start, episode_2_start FROM episode_summary"""


def episode_first_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episode count, mean duration, and starts and ends of the first two episodes."""
    sessions = sessions_from_slow(_slow_readings(current_readings(spark, data_dir)))
    return summary_from_sessions(sessions, first=2, ends=True)


EPISODE_FIRST_SPANS_SQL = _with(_CURRENT, _EPISODES) + "\nSELECT * FROM episode_summary"


# ---------------------------------------------------------------- delay and tier statistics


def _current_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings_with_delay(current_readings(spark, data_dir), release_segments(spark, data_dir, CURRENT_RELEASE))


def _current_totals(spark: SparkSession, data_dir: str, by: dict | None = None) -> DataFrame:
    return delay_totals(current_readings(spark, data_dir), release_segments(spark, data_dir, CURRENT_RELEASE), by=by)


def reading_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid reading on a mapped segment, its delays in hours against both baselines."""
    return _reading_delay(current_readings(spark, data_dir), release_segments(spark, data_dir, CURRENT_RELEASE))


READING_DELAY_SQL = _with(_CURRENT, _SEG_CURRENT, _DELAYED) + """
SELECT segment_id, observed_at, date, minute, score, speed, travel_minutes, miles, reference_delay, average_delay
FROM delayed"""


def _current_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tier_profile(current_readings(spark, data_dir), release_segments(spark, data_dir, CURRENT_RELEASE))


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings per mapped segment and day, any tier."""
    return _daily_counts(current_readings(spark, data_dir), release_segments(spark, data_dir, CURRENT_RELEASE))


DAILY_COUNTS_SQL = _with(_CURRENT, _SEG_CURRENT, _DELAYED) + """
SELECT segment_id, date, count(*) AS total_count FROM delayed GROUP BY segment_id, date"""


def tier_10_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """History-only (score 10) valid readings per segment-day."""
    return _daily_counts(current_readings(spark, data_dir), release_segments(spark, data_dir, CURRENT_RELEASE), tier=10)


TIER_10_COUNTS_SQL = _with(_CURRENT, _SEG_CURRENT, _DELAYED) + """
SELECT segment_id, date, count_10 FROM profile WHERE count_10 IS NOT NULL"""


def tier_20_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixed-quality (score 20) statistics per segment-day."""
    return tier_from_profile(_current_profile(spark, data_dir), 20)


TIER_20_STATS_SQL = _with(_CURRENT, _SEG_CURRENT, _DELAYED) + """
SELECT segment_id, date, count_20, speed_20, average_speed_20, reference_speed_20, travel_minutes_20,
       reference_delay_20, average_delay_20
FROM profile WHERE count_20 IS NOT NULL"""


def tier_30_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real-time (score 30) statistics per segment-day, with mean confidence."""
    return tier_from_profile(_current_profile(spark, data_dir), 30)


TIER_30_STATS_SQL = _with(_CURRENT, _SEG_CURRENT, _DELAYED) + """
SELECT segment_id, date, count_30, speed_30, average_speed_30, reference_speed_30, travel_minutes_30,
       reference_delay_30, average_delay_30, confidence_30
FROM profile WHERE count_30 IS NOT NULL"""


def tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tier statistics of a segment-day side by side, no coverage filter."""
    return _current_profile(spark, data_dir)


TIER_PROFILE_SQL = _with(_CURRENT, _SEG_CURRENT, _DELAYED) + "\nSELECT * FROM profile"


def segment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mapped segment with its daily counts, silent segments with a NULL date."""
    segments = release_segments(spark, data_dir, CURRENT_RELEASE)
    return _segment_coverage(segments, _daily_counts(current_readings(spark, data_dir), segments))


SEGMENT_COVERAGE_SQL = _with(_CURRENT, _SEG_CURRENT, _DELAYED) + """
SELECT s.segment_id, p.date, p.total_count FROM segments s LEFT JOIN profile p ON p.segment_id = s.segment_id"""


# ---------------------------------------------------------------- daily reports


def _report_job(spark, readings, segments, detail, dialect, columns, job):
    report = daily_report(readings, segments, detail=detail)
    path = run_dir(spark, job)
    write_report(report, path, dialect=dialect)
    return read_report(spark, path, columns, dialect)


def daily_report_legacy_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report from the older feed: tier statistics, delays and the first two episodes.

    Written as one CSV file with the published header; the returned rows are
    read back from that file.
    """
    return _report_job(
        spark,
        legacy_readings(spark, data_dir),
        release_segments(spark, data_dir, LEGACY_RELEASE),
        "spans",
        "legacy",
        SPANS_REPORT_COLUMNS,
        "daily_report_legacy_spans",
    )


_REPORT_BODY = """
SELECT p.*, e.episode_count, e.mean_duration, e.episode_1_start, e.episode_1_end, e.episode_2_start, e.episode_2_end
FROM profile p LEFT JOIN episode_summary e ON e.segment_id = p.segment_id AND e.date = p.date
WHERE p.total_count > 5"""
DAILY_REPORT_LEGACY_SPANS_SQL = _with(_LEGACY, _SEG_LEGACY, _DELAYED, _EPISODES) + _REPORT_BODY


def _report_sql(columns: list[str], body_sql: str) -> str:
    return f"SELECT {', '.join(columns)} FROM ({body_sql}) report_rows"


def daily_report_legacy_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older feed's report with the starts of the first two episodes."""
    return _report_job(
        spark,
        legacy_readings(spark, data_dir),
        release_segments(spark, data_dir, LEGACY_RELEASE),
        "starts",
        "legacy",
        STARTS_REPORT_COLUMNS,
        "daily_report_legacy_starts",
    )


DAILY_REPORT_LEGACY_STARTS_SQL = _report_sql(STARTS_REPORT_COLUMNS, DAILY_REPORT_LEGACY_SPANS_SQL)


def daily_report_legacy_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older feed's 21-column report."""
    return _report_job(
        spark,
        legacy_readings(spark, data_dir),
        release_segments(spark, data_dir, LEGACY_RELEASE),
        "basic",
        "legacy",
        BASIC_REPORT_COLUMNS,
        "daily_report_legacy_basic",
    )


DAILY_REPORT_LEGACY_BASIC_SQL = _report_sql(BASIC_REPORT_COLUMNS, DAILY_REPORT_LEGACY_SPANS_SQL)


def daily_report_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21-column report from the current feed against release 18_2, under current names."""
    return _report_job(
        spark,
        current_readings(spark, data_dir),
        release_segments(spark, data_dir, CURRENT_RELEASE),
        "basic",
        "current",
        BASIC_REPORT_COLUMNS,
        "daily_report_current",
    )


DAILY_REPORT_CURRENT_SQL = _report_sql(
    BASIC_REPORT_COLUMNS, _with(_CURRENT, _SEG_CURRENT, _DELAYED, _EPISODES) + _REPORT_BODY
)


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the published daily reports that late deliveries have changed since, before and after.

    A day's report is published from that day's own file; the final one takes in all later files.
    """
    readings = current_readings(spark, data_dir)
    segments = release_segments(spark, data_dir, CURRENT_RELEASE)
    on_time = readings.filter(F.col("date") == _quality.file_date(F.col("source_file")))
    return restatements(daily_report(on_time, segments, detail="basic"), daily_report(readings, segments, detail="basic"))


_ON_TIME = ("readings", f"SELECT * FROM ({READINGS_CURRENT_SQL}) r WHERE date = "
            "try_cast(nullif(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE)")
REPORT_RESTATEMENTS_SQL = f"""SELECT f.segment_id, f.date, p.total_count AS published_total_count, f.total_count AS final_total_count,
       p.reference_delay_30 AS published_reference_delay_30, f.reference_delay_30 AS final_reference_delay_30,
       p.episode_count AS published_episode_count, f.episode_count AS final_episode_count,
       p.mean_duration AS published_mean_duration, f.mean_duration AS final_mean_duration
FROM ({DAILY_REPORT_CURRENT_SQL}) f
LEFT JOIN ({_with(_ON_TIME, _SEG_CURRENT, _DELAYED, _EPISODES) + _REPORT_BODY}) p ON p.segment_id = f.segment_id AND p.date = f.date
WHERE p.segment_id IS NULL OR (p.total_count, p.episode_count, p.mean_duration) IS DISTINCT FROM (f.total_count, f.episode_count, f.mean_duration)"""


def report_average_duration_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report as a temporary SQL view, selecting its mean episode duration."""
    report = daily_report(
        legacy_readings(spark, data_dir), release_segments(spark, data_dir, LEGACY_RELEASE), detail="spans"
    )
    return query_report(spark, report, "SELECT AverageDuration FROM daily_report", view="daily_report")


REPORT_AVERAGE_DURATION_SQL_SQL = f"SELECT mean_duration AS AverageDuration FROM ({DAILY_REPORT_LEGACY_SPANS_SQL}) r"


def report_both_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """One spans report over both feed dialects, each against its own map release."""
    legacy = daily_report(
        legacy_readings(spark, data_dir), release_segments(spark, data_dir, LEGACY_RELEASE), detail="spans"
    ).withColumn("dialect", F.lit("legacy"))
    current = daily_report(
        current_readings(spark, data_dir), release_segments(spark, data_dir, CURRENT_RELEASE), detail="spans"
    ).withColumn("dialect", F.lit("current"))
    cols = ["segment_id", "date", "dialect"] + SPANS_REPORT_COLUMNS[2:]
    return legacy.select(*cols).unionByName(current.select(*cols))


_BOTH_COLS = ", ".join(["segment_id", "date", "dialect"] + SPANS_REPORT_COLUMNS[2:])
REPORT_BOTH_DIALECTS_SQL = (
    f"SELECT {_BOTH_COLS} FROM (SELECT *, 'legacy' AS dialect FROM ({DAILY_REPORT_LEGACY_SPANS_SQL}) a) l\n"
    f"UNION ALL\nSELECT {_BOTH_COLS} FROM (SELECT *, 'current' AS dialect FROM ("
    + _with(_CURRENT, _SEG_CURRENT, _DELAYED, _EPISODES)
    + _REPORT_BODY
    + ") b) c"
)


# ---------------------------------------------------------------- feed and map audits



def _known_ids(spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE) -> DataFrame:
    """Every id listed in a release at all, rejected ones included."""
    m = load_table(spark, data_dir, "segment_map")
    return m.filter(F.col("release") == release).select(F.col("XDSegID").cast("bigint").alias("segment_id"))


def closure_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment-days flagged closed, with the first and last closed minute."""
    return _quality.closure_minutes(current_readings(spark, data_dir))


CLOSURE_MINUTES_SQL = _with(_CURRENT) + """
SELECT segment_id, date, count(*) AS closed_readings, min(minute) AS first_minute, max(minute) AS last_minute
FROM readings WHERE observed_at IS NOT NULL AND closed GROUP BY segment_id, date"""

_FILE_DATE_SQL = "try_cast(nullif(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE)"


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings delivered in a later daily file than their own date, per file and reading date."""
    return _quality.late_arrivals(current_readings(spark, data_dir))


LATE_ARRIVALS_SQL = _with(_CURRENT) + f"""
SELECT source_file, date, file_date, count(*) AS late_rows, count(DISTINCT segment_id) AS segments
FROM (SELECT *, {_FILE_DATE_SQL} AS file_date FROM readings WHERE observed_at IS NOT NULL) r
WHERE date < file_date GROUP BY source_file, date, file_date"""


def duplicate_minute_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment minutes with more than one reading, with distinct speeds and clock offsets."""
    readings = canonical_readings(load_table(spark, data_dir, "speed_feed"), "current", keep_clock_text=True)
    return _quality.duplicate_minute_audit(readings)


DUPLICATE_MINUTE_AUDIT_SQL = _with(("readings", READINGS_CURRENT_WITH_TEXT_SQL)) + """
SELECT segment_id, date, minute, count(*) AS readings, count(DISTINCT speed) AS distinct_speeds,
       count(DISTINCT regexp_replace(substr(clock_text, 20), '^\\.[0-9]*', '')) AS offsets
FROM readings WHERE observed_at IS NOT NULL GROUP BY segment_id, date, minute HAVING count(*) >= 2"""


def feed_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage gaps of ten or more minutes between two readings of a segment-day."""
    return _quality.feed_gap_runs(current_readings(spark, data_dir))


FEED_GAP_RUNS_SQL = _with(_CURRENT) + """
SELECT segment_id, date, a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS gap_minutes
FROM (SELECT segment_id, date, lag(minute) OVER (PARTITION BY segment_id, date ORDER BY minute) AS a, minute AS b
      FROM (SELECT DISTINCT segment_id, date, minute FROM readings WHERE observed_at IS NOT NULL) m) s
WHERE b - a - 1 >= 10"""


def feed_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: unusable times, missing or zero speeds, repeats, late rows, unmapped segments."""
    return _quality.feed_quality_by_file(load_table(spark, data_dir, "speed_feed"), "current", _known_ids(spark, data_dir))


FEED_QUALITY_BY_FILE_SQL = _with(_CURRENT) + f"""
SELECT r.source_file, count(*) AS rows,
       count(*) FILTER (WHERE observed_at IS NULL) AS bad_time_rows,
       count(*) FILTER (WHERE speed IS NULL) AS null_speed_rows,
       count(*) FILTER (WHERE speed = 0) AS zero_speed_rows,
       count(*) - any_value(d.distinct_rows) AS repeated_rows,
       count(*) FILTER (WHERE date < {_FILE_DATE_SQL.replace('source_file', 'r.source_file')}) AS late_rows,
       count(*) FILTER (WHERE segment_id NOT IN (SELECT XDSegID FROM segment_map WHERE release = '18_2')) AS unmapped_rows
FROM readings r
JOIN (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM speed_feed) u GROUP BY source_file) d
  ON d.source_file = r.source_file
GROUP BY r.source_file"""


def unmapped_segment_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed segments the 18_2 map release does not list, with reading counts and time span."""
    return _quality.unmapped_segment_readings(current_readings(spark, data_dir), _known_ids(spark, data_dir))


UNMAPPED_SEGMENT_READINGS_SQL = _with(_CURRENT) + """
SELECT segment_id, count(*) AS readings, min(observed_at) AS first_observed, max(observed_at) AS last_observed
FROM readings WHERE segment_id NOT IN (SELECT XDSegID FROM segment_map WHERE release = '18_2')
GROUP BY segment_id"""


def readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each raw feed row."""
    return _quality.readings_dedup(load_table(spark, data_dir, "speed_feed"))


READINGS_DEDUP_SQL = "SELECT DISTINCT * FROM speed_feed"


def dialect_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both dialects side by side: rows, bad times, date range, scores and top speed."""
    return _quality.dialect_consistency(
        {"legacy": legacy_readings(spark, data_dir), "current": current_readings(spark, data_dir)}
    )


_DIALECT_ROW_SQL = """SELECT '{d}' AS dialect, count(*) AS rows, count(*) FILTER (WHERE observed_at IS NULL) AS bad_time_rows,
       min(date) AS min_date, max(date) AS max_date,
       list_sort(list_distinct(list(score) FILTER (WHERE score IS NOT NULL))) AS scores, max(speed) AS max_speed
FROM ({body}) r"""
DIALECT_CONSISTENCY_CHECK_SQL = (
    _DIALECT_ROW_SQL.format(d="legacy", body=READINGS_LEGACY_SQL)
    + "\nUNION ALL\n"
    + _DIALECT_ROW_SQL.format(d="current", body=READINGS_CURRENT_SQL)
)


# ---------------------------------------------------------------- network rollups


def hourly_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment, day and hour: readings, mean and lowest speed, slow readings."""
    return _net.hourly_speed_profile(_current_totals(spark, data_dir, _net.by_hour()))


HOURLY_SPEED_PROFILE_SQL = _with(_CURRENT, _SEG_CURRENT, _DELAYED) + """
SELECT segment_id, date, CAST(minute // 60 AS INTEGER) AS hour, count(*) AS readings, avg(speed) AS mean_speed,
       min(speed) AS min_speed, count(*) FILTER (WHERE speed < 0.6 * reference_speed) AS slow_readings
FROM delayed GROUP BY ALL"""


def slow_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of valid readings that are slow, per day and hour."""
    return _net.slow_share_by_hour(_current_totals(spark, data_dir, _net.by_hour()))


SLOW_SHARE_BY_HOUR_SQL = _with(_CURRENT, _SEG_CURRENT, _DELAYED) + """
SELECT date, hour, readings, slow, slow / readings AS slow_share
FROM (SELECT date, CAST(minute // 60 AS INTEGER) AS hour, count(*) AS readings,
             count(*) FILTER (WHERE speed < 0.6 * reference_speed) AS slow
      FROM delayed GROUP BY ALL) h"""


def tier_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each day's valid data comes from each quality tier."""
    return _net.tier_mix_by_day(_current_totals(spark, data_dir, _net.by_score()))


TIER_MIX_BY_DAY_SQL = _with(_CURRENT, _SEG_CURRENT, _DELAYED) + """
SELECT date, score, readings, segments, readings / sum(readings) OVER (PARTITION BY date) AS share
FROM (SELECT date, score, count(*) AS readings, count(DISTINCT segment_id) AS segments FROM delayed GROUP BY ALL) t"""


def segment_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the twenty segments with the most delay against free-flow speed."""
    return _net.segment_delay_ranking(_current_totals(spark, data_dir))


SEGMENT_DELAY_RANKING_SQL = _with(_CURRENT, _SEG_CURRENT, _DELAYED) + """
SELECT date, rank, segment_id, reference_delay, readings FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY reference_delay DESC, segment_id) AS INTEGER) AS rank
  FROM (SELECT segment_id, date, sum(reference_delay) AS reference_delay, count(*) AS readings
        FROM delayed GROUP BY segment_id, date) s
  WHERE reference_delay IS NOT NULL) r
WHERE rank <= 20"""


def _current_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect_episodes(_slow_readings(current_readings(spark, data_dir)))


def longest_episodes_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the ten longest bottleneck episodes across all segments."""
    return _net.longest_episodes_topk(_current_episodes(spark, data_dir))


LONGEST_EPISODES_TOPK_SQL = _with(_CURRENT, _EPISODES) + """
SELECT date, rank, segment_id, start_minute, end_minute, duration_minutes FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY duration_minutes DESC, segment_id, start_minute) AS INTEGER) AS rank
  FROM episodes) r
WHERE rank <= 10"""


def episode_start_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes counted by day and hour of their start, with their mean duration."""
    return _net.episode_start_histogram(_current_episodes(spark, data_dir))


EPISODE_START_HISTOGRAM_SQL = _with(_CURRENT, _EPISODES) + """
SELECT date, CAST(start_minute // 60 AS INTEGER) AS hour, count(*) AS episodes, avg(duration_minutes) AS mean_duration
FROM episodes GROUP BY ALL"""


def recurring_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments with an episode on every day the feed covers."""
    readings = current_readings(spark, data_dir)
    return _net.recurring_bottlenecks(detect_episodes(_slow_readings(readings)), readings)


RECURRING_BOTTLENECKS_SQL = _with(_CURRENT, _EPISODES) + """
SELECT segment_id, count(DISTINCT date) AS days, count(*) AS episodes, CAST(sum(duration_minutes) AS BIGINT) AS episode_minutes
FROM episodes GROUP BY segment_id
HAVING count(DISTINCT date) = (SELECT count(DISTINCT date) FROM readings WHERE date IS NOT NULL)"""


def daily_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per day: readings, segments, covered segments, slow readings, episodes, delay."""
    readings = current_readings(spark, data_dir)
    totals = delay_totals(readings, release_segments(spark, data_dir, CURRENT_RELEASE))
    slow = _slow_readings(readings)
    return _net.daily_network_summary(totals, slow, detect_episodes(slow))


DAILY_NETWORK_SUMMARY_SQL = _with(_CURRENT, _SEG_CURRENT, _DELAYED, _EPISODES) + """
SELECT p.date, CAST(sum(total_count) AS BIGINT) AS valid_readings, count(*) AS segments,
       count(*) FILTER (WHERE total_count > 5) AS covered_segments,
       coalesce(any_value(s.n), 0) AS slow_readings, coalesce(any_value(e.n), 0) AS episodes,
       sum(p.reference_delay) AS reference_delay
FROM (SELECT segment_id, date, count(*) AS total_count, sum(reference_delay) AS reference_delay
      FROM delayed GROUP BY ALL) p
LEFT JOIN (SELECT date, count(*) AS n FROM slow GROUP BY date) s ON s.date = p.date
LEFT JOIN (SELECT date, count(*) AS n FROM episodes GROUP BY date) e ON e.date = p.date
GROUP BY p.date"""


def segment_totals_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per segment over all days: covered days, readings, delays, episodes and minutes."""
    readings = current_readings(spark, data_dir)
    totals = delay_totals(readings, release_segments(spark, data_dir, CURRENT_RELEASE))
    return _net.segment_totals_all_days(totals, detect_episodes(_slow_readings(readings)))


SEGMENT_TOTALS_ALL_DAYS_SQL = _with(_CURRENT, _SEG_CURRENT, _DELAYED, _EPISODES) + """
SELECT d.segment_id, d.days, d.total_count, d.reference_delay, d.average_delay,
       coalesce(e.episodes, 0) AS episodes, CAST(coalesce(e.minutes, 0) AS BIGINT) AS episode_minutes
FROM (SELECT segment_id, count(DISTINCT date) AS days, count(*) AS total_count,
             sum(reference_delay) AS reference_delay, sum(average_delay) AS average_delay
      FROM delayed GROUP BY segment_id) d
LEFT JOIN (SELECT segment_id, count(*) AS episodes, sum(duration_minutes) AS minutes FROM episodes GROUP BY segment_id) e
  ON e.segment_id = d.segment_id"""


def road_delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delay and episode totals per road and direction."""
    readings = current_readings(spark, data_dir)
    segments = release_segments(spark, data_dir, CURRENT_RELEASE)
    totals = delay_totals(readings, segments)
    return _net.road_delay_rollup(totals, detect_episodes(_slow_readings(readings)), segments)


ROAD_DELAY_ROLLUP_SQL = _with(_CURRENT, _SEG_CURRENT, _DELAYED, _EPISODES) + """
SELECT lower(trim(regexp_replace(s.road_name, '\\s+', ' ', 'g'))) AS road, s.bearing, p.date,
       count(*) AS segments, sum(p.reference_delay) AS reference_delay, CAST(coalesce(sum(e.n), 0) AS BIGINT) AS episodes
FROM (SELECT segment_id, date, sum(reference_delay) AS reference_delay FROM delayed GROUP BY ALL) p
JOIN segments s ON s.segment_id = p.segment_id
LEFT JOIN (SELECT segment_id, date, count(*) AS n FROM episodes GROUP BY ALL) e
  ON e.segment_id = p.segment_id AND e.date = p.date
GROUP BY ALL"""


def county_bottleneck_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bottleneck counts per county on mapped segments of release 18_2."""
    segments = release_segments(spark, data_dir, CURRENT_RELEASE)
    return _net.county_bottleneck_summary(_current_episodes(spark, data_dir), segments)


COUNTY_BOTTLENECK_SUMMARY_SQL = _with(_CURRENT, _SEG_CURRENT, _EPISODES) + """
SELECT s.county, e.date, count(DISTINCT e.segment_id) AS segments, count(*) AS episodes,
       CAST(sum(e.duration_minutes) AS BIGINT) AS episode_minutes
FROM episodes e JOIN segments s ON s.segment_id = e.segment_id
GROUP BY s.county, e.date"""


def episode_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay accrued during each bottleneck episode from the valid readings inside it."""
    readings = current_readings(spark, data_dir)
    totals = delay_totals(readings, release_segments(spark, data_dir, CURRENT_RELEASE), by=_net.by_minute())
    return _net.episode_delay(detect_episodes(_slow_readings(readings)), totals)


EPISODE_DELAY_SQL = _with(_CURRENT, _SEG_CURRENT, _DELAYED, _EPISODES) + """
SELECT e.segment_id, e.date, e.episode_no, e.start_minute, e.end_minute, count(d.segment_id) AS readings,
       sum(d.reference_delay) AS reference_delay, sum(d.average_delay) AS average_delay, avg(d.speed) AS mean_speed
FROM episodes e LEFT JOIN delayed d
  ON d.segment_id = e.segment_id AND d.date = e.date AND d.minute BETWEEN e.start_minute AND e.end_minute
GROUP BY e.segment_id, e.date, e.episode_no, e.start_minute, e.end_minute"""


def gap_filled_minute_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute-by-minute speed per segment-day, carrying a reading forward across gaps of up to ten minutes."""
    return _net.gap_filled_minute_speed(current_readings(spark, data_dir))


GAP_FILLED_MINUTE_SPEED_SQL = _with(_CURRENT) + """,
present AS (SELECT segment_id, date, minute, avg(speed) AS minute_speed FROM readings
            WHERE observed_at IS NOT NULL AND speed IS NOT NULL GROUP BY ALL),
grid AS (SELECT segment_id, date, CAST(unnest(range(min(minute), max(minute) + 1)) AS INTEGER) AS minute
         FROM present GROUP BY segment_id, date)
SELECT g.segment_id, g.date, g.minute,
       coalesce(p.minute_speed, (SELECT q.minute_speed FROM present q
                                 WHERE q.segment_id = g.segment_id AND q.date = g.date
                                   AND q.minute BETWEEN g.minute - 10 AND g.minute - 1
                                 ORDER BY q.minute DESC LIMIT 1)) AS speed,
       p.minute_speed IS NULL AS filled
FROM grid g LEFT JOIN present p ON p.segment_id = g.segment_id AND p.date = g.date AND p.minute = g.minute"""


# ---------------------------------------------------------------- approximate statistics


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 15th, 50th and 85th percentile speeds per segment-day."""
    return _approx.approx_speed_percentiles(_current_delayed(spark, data_dir))


def approx_distinct_segments_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct segments reporting per day and hour."""
    return _approx.approx_distinct_segments_hourly(current_readings(spark, data_dir))


def approx_top_slow_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the twenty segments with the most slow readings."""
    return _approx.top_slow_segments(_slow_readings(current_readings(spark, data_dir)))


APPROX_TOP_SLOW_SEGMENTS_SQL = _with(_CURRENT, _EPISODES) + """
SELECT date, segment_id, slow_count FROM (
  SELECT date, segment_id, slow_count, row_number() OVER (PARTITION BY date ORDER BY slow_count DESC, segment_id) AS rk
  FROM (SELECT date, segment_id, count(*) AS slow_count FROM slow GROUP BY ALL) c) r
WHERE rk <= 20"""


# ---------------------------------------------------------------- ingestion and incremental reports



def report_by_date_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-feed report written as one CSV folder per date; returns the rows read back."""
    report = daily_report(
        current_readings(spark, data_dir), release_segments(spark, data_dir, CURRENT_RELEASE), detail="basic"
    )
    path = run_dir(spark, "report_by_date_folders")
    _ingest.write_report_by_date(report, path, "current")
    return _ingest.read_report_by_date(spark, path, BASIC_REPORT_COLUMNS, "current")


REPORT_BY_DATE_FOLDERS_SQL = DAILY_REPORT_CURRENT_SQL


def report_upsert_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the current-feed report current file by file; late rows update earlier days by merge."""
    readings = current_readings(spark, data_dir)
    segments = release_segments(spark, data_dir, CURRENT_RELEASE)
    table = run_dir(spark, "report_upsert_late_rows")
    files = [r.source_file for r in readings.select("source_file").distinct().orderBy("source_file").collect()]
    for f in files:
        _ingest.merge_file(spark, readings, segments, f, table, detail="basic")
    return _ingest.read_report_table(spark, table, BASIC_REPORT_COLUMNS)


REPORT_UPSERT_LATE_ROWS_SQL = DAILY_REPORT_CURRENT_SQL


def feed_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both dialects into one canonical table by date; rows without usable time or speed set aside."""
    legacy = canonical_readings(load_table(spark, data_dir, "legacy_feed"), "legacy", keep_clock_text=True)
    current = canonical_readings(load_table(spark, data_dir, "speed_feed"), "current", keep_clock_text=True)
    accepted, quarantined = _ingest.split_quarantine({"legacy": legacy, "current": current})
    root = run_dir(spark, "feed_ingest_quarantine")
    _ingest.write_readings_by_date(accepted, f"{root}/readings", mode="errorifexists")
    quarantined.write.mode("errorifexists").parquet(f"{root}/quarantine")
    return _ingest.read_readings_by_date(spark, f"{root}/readings", ["dialect"])


FEED_INGEST_QUARANTINE_SQL = (
    f"SELECT *, 'legacy' AS dialect FROM ({READINGS_LEGACY_SQL}) l WHERE observed_at IS NOT NULL AND speed IS NOT NULL\n"
    f"UNION ALL\nSELECT *, 'current' AS dialect FROM ({READINGS_CURRENT_SQL}) c "
    "WHERE observed_at IS NOT NULL AND speed IS NOT NULL"
)


def feed_incremental_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the current feed one delivery file at a time, resuming from a durable record."""
    readings = current_readings(spark, data_dir)
    root = run_dir(spark, "feed_incremental_files")
    table, record = f"{root}/table", f"{root}/committed"
    for file in _ingest.pending_files(spark, readings, record):
        _ingest.ingest_files(spark, readings, [file], table, record, run_id=root)
    return _ingest.read_ingested(spark, table, record)


FEED_INCREMENTAL_FILES_SQL = READINGS_CURRENT_SQL


# ---------------------------------------------------------------- streams over the feed folder



def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A stream takes the path of a folder only; as a glob pattern it may be one file as well.
    return _stream.feed_stream(spark, table_path(data_dir, "{speed_feed}"), "current")


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current feed as a stream into the canonical readings folder, exactly once per row."""
    root = run_dir(spark, "stream_feed_ingest")
    _stream.ingest_stream(_feed_stream(spark, data_dir), "current", f"{root}/readings", f"{root}/checkpoint")
    return _stream.read_file_sink(spark, f"{root}/readings", READINGS_COLUMNS)


STREAM_FEED_INGEST_SQL = READINGS_CURRENT_SQL


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily valid-reading counts per mapped segment maintained over the stream."""
    root = run_dir(spark, "stream_daily_counts")
    segments = release_segments(spark, data_dir, CURRENT_RELEASE)
    _stream.daily_counts_stream(_feed_stream(spark, data_dir), "current", segments, f"{root}/table", f"{root}/checkpoint")
    return _stream.read_upserted(spark, f"{root}/table", ["segment_id", "date"], ["segment_id", "date", "total_count"])


STREAM_DAILY_COUNTS_SQL = DAILY_COUNTS_SQL


def stream_five_minute_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute mean speed per segment from the stream."""
    root = run_dir(spark, "stream_five_minute_speed")
    _stream.five_minute_speed_stream(_feed_stream(spark, data_dir), "current", f"{root}/table", f"{root}/checkpoint")
    cols = ["segment_id", "window_start", "window_end", "readings", "mean_speed"]
    return _stream.read_upserted(spark, f"{root}/table", ["segment_id", "window_start"], cols)


STREAM_FIVE_MINUTE_SPEED_SQL = _with(_CURRENT) + """
SELECT segment_id, time_bucket(INTERVAL 5 MINUTE, observed_at) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, observed_at) + INTERVAL 5 MINUTE AS window_end,
       count(*) AS readings, avg(speed) AS mean_speed
FROM readings WHERE observed_at IS NOT NULL AND speed > 0 GROUP BY ALL"""


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed rows from the stream with copies inside the two-day bound dropped."""
    root = run_dir(spark, "stream_dedup_readings")
    _stream.dedup_stream(_feed_stream(spark, data_dir), "current", f"{root}/rows", f"{root}/checkpoint")
    return _stream.read_file_sink(spark, f"{root}/rows", [f.name for f in CURRENT_RAW_SCHEMA.fields])


STREAM_DEDUP_READINGS_SQL = (
    "SELECT DISTINCT * FROM speed_feed WHERE (" + CLOCK_SQL_TEMPLATE.format(t="time") + ") IS NOT NULL\n"
    "UNION ALL\nSELECT * FROM speed_feed WHERE (" + CLOCK_SQL_TEMPLATE.format(t="time") + ") IS NULL"
)


def stream_bottleneck_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottleneck episodes on the live feed, each segment-day emitted once when final."""
    root = run_dir(spark, "stream_bottleneck_episodes")
    _stream.episodes_stream(_feed_stream(spark, data_dir), "current", f"{root}/out", f"{root}/checkpoint")
    _stream.finalise_at_end(spark, f"{root}/out", f"{root}/checkpoint")
    return _stream.read_stream_episodes(spark, f"{root}/out")


STREAM_BOTTLENECK_EPISODES_SQL = BOTTLENECK_EPISODES_SQL


def stream_onset_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts raised as soon as a segment-day shows five slow minutes in a row."""
    root = run_dir(spark, "stream_onset_alerts")
    _stream.onset_alerts_stream(_feed_stream(spark, data_dir), "current", f"{root}/alerts", f"{root}/checkpoint")
    return _stream.read_file_sink(spark, f"{root}/alerts", [f.name for f in _stream.ALERT_SCHEMA.fields])


# ---------------------------------------------------------------- learned baselines and predictions



def _last_day(readings: DataFrame):
    return readings.filter(F.col("date").isNotNull()).select(F.max("date")).scalar()


def expected_speed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected speed by segment and time of day, learnt from history and checked on the newest day.

    History is every valid mapped reading of the older feed and of the current
    feed before its last day; the last day is held out and predicted.
    """
    current = readings_with_delay(current_readings(spark, data_dir), release_segments(spark, data_dir, CURRENT_RELEASE))
    legacy = readings_with_delay(legacy_readings(spark, data_dir), release_segments(spark, data_dir, LEGACY_RELEASE))
    last = _last_day(current)
    history = current.filter(F.col("date") < last).unionByName(legacy)
    model = _models.fit_expected_speed(history)
    return _models.predict_expected_speed(model, current.filter(F.col("date") == last))


def speed_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current-feed reading scored against its segment's usual speed at that hour."""
    return _models.speed_anomaly_scores(current_readings(spark, data_dir))


def speed_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments grouped by the shape of their hourly speed profile relative to free flow."""
    profiles = _models.hourly_ratio_profiles(_current_delayed(spark, data_dir))
    return _models.cluster_profiles(materialize(spark, profiles, "speed_profiles"))


def bottleneck_onset_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from morning readings whether a segment-day has a later episode; trained on earlier days, scored on the last."""
    readings = current_readings(spark, data_dir)
    segments = release_segments(spark, data_dir, CURRENT_RELEASE)
    mapped = readings.join(segments.select("segment_id"), "segment_id", "left_semi")
    features = materialize(spark, _models.onset_features(mapped, detect_episodes(_slow_readings(readings))), "onset_features")
    last = _last_day(features)
    model = _models.train_onset_classifier(features.filter(F.col("date") < last))
    return _models.predict_onsets(model, features.filter(F.col("date") == last))


def travel_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and day, mean travel time over free-flow travel time (current feed, release 18_2)."""
    return _net.travel_time_index(_current_delayed(spark, data_dir))


TRAVEL_TIME_INDEX_SQL = _with(_CURRENT, _SEG_CURRENT, _DELAYED) + """
SELECT segment_id, date, count(*) AS readings, avg(travel_minutes) AS mean_travel_minutes,
       avg(60.0 * miles / reference_speed) AS free_flow_minutes,
       CASE WHEN avg(60.0 * miles / reference_speed) = 0 THEN NULL
            ELSE avg(travel_minutes) / avg(60.0 * miles / reference_speed) END AS travel_time_index
FROM delayed WHERE travel_minutes IS NOT NULL AND reference_speed > 0 AND miles IS NOT NULL
GROUP BY segment_id, date"""


def planning_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and hour of day, the 95th-percentile travel time over free-flow travel time."""
    return _approx.planning_time_index(_current_delayed(spark, data_dir))


def overnight_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottlenecks of the spring feed that run through midnight, each as one event over all its days."""
    return overnight_episodes(sessions_from_slow(_slow_readings(spring_readings(spark, data_dir))))


# Slow minutes chained on a clock that doesn't stop at midnight, with each day's onsets found within the day.
OVERNIGHT_BOTTLENECKS_SQL = _with(_SPRING, _EPISODES) + """,
clocked AS (
  SELECT segment_id, (date - DATE '1970-01-01') * 1440 + minute AS t, CASE WHEN ahead = minute + 4 THEN 1 END AS onset FROM slow_ordered
), steps AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY segment_id ORDER BY t) <= 10 THEN 0 ELSE 1 END AS apart FROM clocked
), chains AS (
  SELECT *, sum(apart) OVER (PARTITION BY segment_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS chain FROM steps
), events AS (
  SELECT segment_id, min(t) FILTER (WHERE onset = 1) AS a, max(t) AS b FROM chains GROUP BY segment_id, chain
)
SELECT segment_id, DATE '1970-01-01' + CAST(a // 1440 AS INTEGER) AS start_date, CAST(a % 1440 AS INTEGER) AS start_minute,
       DATE '1970-01-01' + CAST(b // 1440 AS INTEGER) AS end_date, CAST(b % 1440 AS INTEGER) AS end_minute,
       CAST(b - a + 1 AS INTEGER) AS duration_minutes
FROM events WHERE a // 1440 < b // 1440"""


def map_release_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed dialect, day and map release: the share of the day's reporting segments the release lists."""
    return _quality.map_release_coverage(
        {"legacy": legacy_readings(spark, data_dir), "current": current_readings(spark, data_dir)},
        load_table(spark, data_dir, "segment_map"),
    )


MAP_RELEASE_COVERAGE_SQL = _with(("legacy_r", READINGS_LEGACY_SQL), ("current_r", READINGS_CURRENT_SQL)) + """,
days AS (
  SELECT DISTINCT 'legacy' AS dialect, date, segment_id FROM legacy_r WHERE date IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'current' AS dialect, date, segment_id FROM current_r WHERE date IS NOT NULL
), listed AS (SELECT DISTINCT release, CAST(XDSegID AS BIGINT) AS segment_id FROM segment_map),
per_day AS (SELECT dialect, date, count(*) AS feed_segments FROM days GROUP BY ALL),
covered AS (SELECT d.dialect, d.date, l.release, count(*) AS covered FROM days d JOIN listed l USING (segment_id) GROUP BY ALL)
SELECT c.dialect, c.date, c.release, p.feed_segments, c.covered, c.covered / p.feed_segments AS share,
       row_number() OVER (PARTITION BY c.dialect, c.date ORDER BY c.covered DESC, c.release) = 1 AS best
FROM covered c JOIN per_day p USING (dialect, date)"""


# ---------------------------------------------------------------- roads, jams and map history

_ROAD_SQL = "lower(trim(regexp_replace({name}, '\\s+', ' ', 'g')))"


def segment_map_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every map segment, from a stored history that releases are added to one at a time."""
    path = run_dir(spark, "segment_map_history")
    releases = [LEGACY_RELEASE, CURRENT_RELEASE, SPRING_RELEASE]
    for release in [*releases, releases[-1]]:
        _history.load_release(spark, path, release_segments(spark, data_dir, release), release)
    return _history.read_history(spark, path)


SEGMENT_MAP_HISTORY_SQL = f"""WITH listed AS (
  SELECT 1 AS n, '18_1' AS release, * FROM ({SEGMENTS_18_1_SQL}) a UNION ALL
  SELECT 2 AS n, '18_2' AS release, * FROM ({SEGMENTS_18_2_SQL}) b UNION ALL
  SELECT 3 AS n, '20_1' AS release, * FROM ({SEGMENTS_20_1_SQL}) c
), named AS (
  SELECT n, release, segment_id, {{'miles': miles, 'road': {_ROAD_SQL.format(name="road_name")}, 'bearing': bearing,
         'frc': frc, 'county': county}} AS v FROM listed
), versions AS (
  SELECT a.*, (SELECT count(*) FROM named s LEFT JOIN named p ON p.segment_id = s.segment_id AND p.n = s.n - 1
               WHERE s.segment_id = a.segment_id AND s.n <= a.n AND (p.n IS NULL OR p.v IS DISTINCT FROM s.v)) AS version
  FROM named a
)
SELECT segment_id, CAST(version AS INTEGER) AS version, min(release) AS first_release, max(release) AS last_release,
       max(release) = '20_1' AS is_current, any_value(v.miles) AS miles, any_value(v.road) AS road,
       any_value(v.bearing) AS bearing, any_value(v.frc) AS frc, any_value(v.county) AS county
FROM versions GROUP BY segment_id, version"""


def _spring_jam_members(spark: SparkSession, data_dir: str) -> DataFrame:
    episodes = detect_episodes(_slow_readings(spring_readings(spark, data_dir)))
    return _jams.jam_members(episodes, release_segments(spark, data_dir, SPRING_RELEASE))


def road_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottlenecks that overlap in time on one road and direction, joined into jams with their span and peak."""
    return _jams.road_jams(_spring_jam_members(spark, data_dir))


# Jams by way of every minute of the day that some episode covers.
_JAM_CTES_SQL = f"""placed AS (
  SELECT e.*, {_ROAD_SQL.format(name="s.road_name")} AS road, s.bearing, s.miles
  FROM episodes e JOIN segments s ON s.segment_id = e.segment_id
  WHERE {_ROAD_SQL.format(name="s.road_name")} <> '' AND s.bearing IS NOT NULL
), covered AS (
  SELECT road, bearing, date, minute, count(DISTINCT segment_id) AS active, bool_or(minute > start_minute) AS continues
  FROM (SELECT *, unnest(range(start_minute, end_minute + 1)) AS minute FROM placed) u GROUP BY ALL
), jam_minutes AS (
  SELECT *, CAST(sum((NOT continues)::INT) OVER (PARTITION BY road, bearing, date ORDER BY minute) AS INTEGER) AS jam_no
  FROM covered
)"""
ROAD_JAMS_SQL = _with(_SPRING, _SEG_SPRING, _EPISODES, ("", _JAM_CTES_SQL)) + """
SELECT j.road, j.bearing, j.date, j.jam_no, CAST(j.start_minute AS INTEGER) AS start_minute,
       CAST(j.end_minute AS INTEGER) AS end_minute,
       count(*) AS episodes, count(DISTINCT p.segment_id) AS segments, j.peak_segments, CAST(j.peak_minute AS INTEGER) AS peak_minute
FROM (SELECT road, bearing, date, jam_no, min(minute) AS start_minute, max(minute) AS end_minute,
             max(active) AS peak_segments, arg_max(minute, active * 2000 - minute) AS peak_minute
      FROM jam_minutes GROUP BY ALL) j
JOIN placed p ON p.road = j.road AND p.bearing = j.bearing AND p.date = j.date
             AND p.start_minute BETWEEN j.start_minute AND j.end_minute
GROUP BY j.road, j.bearing, j.date, j.jam_no, j.start_minute, j.end_minute, j.peak_segments, j.peak_minute"""


def bottleneck_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segments where traffic jams begin, ranked by the queues that these jams cause."""
    return _jams.bottleneck_ranking(_spring_jam_members(spark, data_dir))


BOTTLENECK_RANKING_SQL = _with(_SPRING, _SEG_SPRING, _EPISODES, ("", _JAM_CTES_SQL)) + """,
members AS (
  SELECT p.*, m.jam_no FROM placed p JOIN jam_minutes m
    ON m.road = p.road AND m.bearing = p.bearing AND m.date = p.date AND m.minute = p.start_minute
), jams AS (
  SELECT road, bearing, date, jam_no, arg_min(segment_id, (start_minute, segment_id)) AS head, count(DISTINCT segment_id) AS segments,
         max(end_minute) - min(start_minute) + 1 AS minutes, sum(duration_minutes * coalesce(miles, 0)) AS impact
  FROM members GROUP BY ALL
), heads AS (
  SELECT head AS segment_id, any_value(road) AS road, any_value(bearing) AS bearing, count(*) AS jams, count(DISTINCT date) AS days,
         avg(minutes) AS mean_minutes, max(segments) AS max_segments, round(sum(impact), 4) AS impact
  FROM jams GROUP BY head
)
SELECT CAST(row_number() OVER (ORDER BY impact DESC, segment_id) AS INTEGER) AS rank, * FROM heads"""


def road_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each road takes from end to end, per direction and quarter hour."""
    return _travel.road_travel_times(current_readings(spark, data_dir), release_segments(spark, data_dir, CURRENT_RELEASE))


ROAD_TRAVEL_TIMES_SQL = _with(_CURRENT, _SEG_CURRENT, _DELAYED) + f""",
roads AS (
  SELECT segment_id, miles, {_ROAD_SQL.format(name="road_name")} AS road, bearing FROM segments
  WHERE miles > 0 AND {_ROAD_SQL.format(name="road_name")} <> '' AND bearing IS NOT NULL
), times AS (
  SELECT segment_id, date, CAST(minute // 15 AS INTEGER) AS quarter, avg(travel_minutes) AS travel_minutes
  FROM delayed WHERE travel_minutes IS NOT NULL GROUP BY ALL
)
SELECT r.road, r.bearing, t.date, t.quarter, sum(r.miles) AS measured_miles, any_value(w.road_miles) AS road_miles,
       sum(t.travel_minutes) * any_value(w.road_miles) / sum(r.miles) AS travel_minutes
FROM times t JOIN roads r ON r.segment_id = t.segment_id
JOIN (SELECT road, bearing, sum(miles) AS road_miles FROM roads GROUP BY ALL) w ON w.road = r.road AND w.bearing = r.bearing
GROUP BY r.road, r.bearing, t.date, t.quarter"""


def travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each segment's slow trips stay below one and a half times its normal ones, by period of the week.

    The reliable share of miles per road class is written beside the returned rows.
    """
    path = run_dir(spark, "travel_time_reliability")
    rated = _travel.travel_time_reliability(
        current_readings(spark, data_dir), release_segments(spark, data_dir, CURRENT_RELEASE)
    )
    rated.write.mode("errorifexists").parquet(f"{path}/segments")
    rated = spark.read.parquet(f"{path}/segments")
    _travel.reliable_share(rated).coalesce(1).write.mode("errorifexists").parquet(f"{path}/road_classes")
    return rated


TRAVEL_TIME_RELIABILITY_SQL = _with(_CURRENT, _SEG_CURRENT, _DELAYED) + """,
times AS (
  SELECT segment_id, avg(travel_minutes) AS t,
         CASE WHEN isodow(date) >= 6 THEN CASE WHEN minute // 60 BETWEEN 6 AND 19 THEN 'weekend' END
              WHEN minute // 60 BETWEEN 6 AND 9 THEN 'morning'
              WHEN minute // 60 BETWEEN 10 AND 15 THEN 'midday'
              WHEN minute // 60 BETWEEN 16 AND 19 THEN 'evening' END AS period
  FROM delayed WHERE travel_minutes > 0 GROUP BY segment_id, date, minute // 15, period
), ranked AS (
  SELECT segment_id, period, t, row_number() OVER (PARTITION BY segment_id, period ORDER BY t) AS r,
         count(*) OVER (PARTITION BY segment_id, period) AS n
  FROM times WHERE period IS NOT NULL
), ratios AS (
  SELECT segment_id, period, max(t) FILTER (WHERE r = (80 * n + 99) // 100) / max(t) FILTER (WHERE r = (50 * n + 99) // 100) AS ratio
  FROM ranked GROUP BY ALL
)
SELECT s.segment_id, any_value(s.miles) AS miles, any_value(s.frc) AS frc, max(ratio) FILTER (WHERE period = 'morning') AS morning_ratio,
       max(ratio) FILTER (WHERE period = 'midday') AS midday_ratio, max(ratio) FILTER (WHERE period = 'evening') AS evening_ratio,
       max(ratio) FILTER (WHERE period = 'weekend') AS weekend_ratio, max(ratio) < 1.5 AS reliable
FROM ratios r JOIN segments s ON s.segment_id = r.segment_id GROUP BY s.segment_id"""


def _periods(spark: SparkSession, data_dir: str) -> dict[int, tuple[DataFrame, DataFrame]]:
    return {
        2018: (legacy_readings(spark, data_dir), release_segments(spark, data_dir, LEGACY_RELEASE)),
        2019: (current_readings(spark, data_dir), release_segments(spark, data_dir, CURRENT_RELEASE)),
        2020: (spring_readings(spark, data_dir), release_segments(spark, data_dir, SPRING_RELEASE)),
    }


def period_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each segment's speed, delay and bottleneck time changed between the 2018, 2019 and 2020 deliveries."""
    return period_changes(_periods(spark, data_dir))


_PERIOD_SQL = """SELECT p.segment_id, {period} AS period, count(*) AS days, sum(speed) / sum(n) AS mean_speed,
       sum(delay) / nullif(sum(delay_n), 0) AS mean_delay, coalesce(sum(e.minutes), 0) / count(*) AS daily_episode_minutes
FROM (SELECT segment_id, date, count(*) AS n, sum(speed) AS speed, sum(reference_delay) AS delay, count(reference_delay) AS delay_n
      FROM delayed GROUP BY ALL HAVING count(*) > 5) p
LEFT JOIN (SELECT segment_id, date, sum(duration_minutes) AS minutes FROM episodes GROUP BY ALL) e
  ON e.segment_id = p.segment_id AND e.date = p.date
GROUP BY p.segment_id"""
PERIOD_CHANGE_REPORT_SQL = "WITH measured AS (\n" + "\nUNION ALL\n".join(
    f"SELECT * FROM ({_with(feed, segments, _DELAYED, _EPISODES)} {_PERIOD_SQL.format(period=period)}) p{period}"
    for period, feed, segments in [(2018, _LEGACY, _SEG_LEGACY), (2019, _CURRENT, _SEG_CURRENT), (2020, _SPRING, _SEG_SPRING)]
) + """
)
SELECT a.segment_id, a.period, a.days, a.mean_speed, a.mean_delay, a.daily_episode_minutes, b.period AS previous_period,
       a.mean_speed / nullif(b.mean_speed, 0) AS speed_ratio, a.mean_delay / nullif(b.mean_delay, 0) AS delay_ratio,
       a.daily_episode_minutes / nullif(b.daily_episode_minutes, 0) AS episode_ratio
FROM measured a LEFT JOIN measured b ON b.segment_id = a.segment_id
  AND b.period = (SELECT max(c.period) FROM measured c WHERE c.segment_id = a.segment_id AND c.period < a.period)"""


def quarter_hour_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All feeds condensed to quarter hours and stored by date, so that daily reports no longer need the readings.

    Each period's report is made from the stored archive and written beside it.
    """
    path = run_dir(spark, "quarter_hour_archive")
    quarters = [
        _archive.quarter_hours(readings, segments).withColumn("period", F.lit(period))
        for period, (readings, segments) in _periods(spark, data_dir).items()
    ]
    _archive.write_archive(reduce(DataFrame.unionByName, quarters), f"{path}/quarter_hours")
    archive = spark.read.parquet(f"{path}/quarter_hours")
    for period in _periods(spark, data_dir):
        report = _archive.report_from_archive(archive.filter(F.col("period") == period))
        report.write.mode("errorifexists").parquet(f"{path}/reports/period={period}")
    sums = [f"{name}_{part}" for name in _archive.AVERAGED for part in ("sum", "count")]
    return archive.select(
        "segment_id", "period", "date", "quarter", "score", "readings", "speed_sum", *sums,
        "reference_delay", "average_delay", "slow_minutes",
    )


_QUARTER_SQL = """SELECT segment_id, {period} AS period, date, CAST(minute // 15 AS INTEGER) AS quarter, score,
       count(*) FILTER (WHERE speed > 0) AS readings, sum(speed) FILTER (WHERE speed > 0) AS speed_sum,
       sum(average_speed) FILTER (WHERE speed > 0) AS average_speed_sum, count(average_speed) FILTER (WHERE speed > 0) AS average_speed_count,
       sum(reference_speed) FILTER (WHERE speed > 0) AS reference_speed_sum, count(reference_speed) FILTER (WHERE speed > 0) AS reference_speed_count,
       sum(travel_minutes) FILTER (WHERE speed > 0) AS travel_minutes_sum, count(travel_minutes) FILTER (WHERE speed > 0) AS travel_minutes_count,
       sum(confidence) FILTER (WHERE speed > 0) AS confidence_sum, count(confidence) FILTER (WHERE speed > 0) AS confidence_count,
       sum(greatest(travel_minutes / 60 - miles / nullif(reference_speed, 0), 0))
         FILTER (WHERE speed > 0 AND travel_minutes + miles + nullif(reference_speed, 0) IS NOT NULL) AS reference_delay,
       sum(greatest(travel_minutes / 60 - miles / nullif(average_speed, 0), 0))
         FILTER (WHERE speed > 0 AND travel_minutes + miles + nullif(average_speed, 0) IS NOT NULL) AS average_delay,
       coalesce(list(minute ORDER BY minute) FILTER (WHERE speed < 0.6 * reference_speed), []) AS slow_minutes
FROM readings JOIN segments USING (segment_id) WHERE observed_at IS NOT NULL GROUP BY ALL"""
QUARTER_HOUR_ARCHIVE_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_with(feed, segments)} {_QUARTER_SQL.format(period=period)}) p{period}"
    for period, feed, segments in [(2018, _LEGACY, _SEG_LEGACY), (2019, _CURRENT, _SEG_CURRENT), (2020, _SPRING, _SEG_SPRING)]
)


def congestion_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas where bottlenecks on neighbouring roads hang together at one time, as after a crash or a big event."""
    return _areas.congestion_areas(
        spark,
        detect_episodes(_slow_readings(current_readings(spark, data_dir))),
        release_segments(spark, data_dir, CURRENT_RELEASE),
        _segments.segment_ends(load_table(spark, data_dir, "segment_map"), CURRENT_RELEASE),
    )


# Areas by comparing every two episodes of a day, then following their links from each episode.
CONGESTION_AREAS_SQL = _with(_CURRENT, _SEG_CURRENT, _EPISODES).replace("WITH ", "WITH RECURSIVE ", 1) + f""",
placed AS (
  SELECT row_number() OVER () AS id, e.date, e.segment_id, e.start_minute, e.end_minute, m.*,
         nullif({_ROAD_SQL.format(name="s.road_name")}, '') AS road
  FROM episodes e JOIN segments s ON s.segment_id = e.segment_id
  JOIN (SELECT DISTINCT XDSegID, StartLat, StartLong, EndLat, EndLong FROM segment_map WHERE release = '18_2') m ON m.XDSegID = s.segment_id
  WHERE StartLat + StartLong + EndLat + EndLong IS NOT NULL
), ends AS (
  SELECT DISTINCT segment_id, unnest([StartLat, EndLat]) AS lat, unnest([StartLong, EndLong]) AS long FROM placed
), near AS (
  SELECT DISTINCT a.segment_id AS a, b.segment_id AS b FROM ends a JOIN ends b ON a.segment_id <> b.segment_id
    AND 2 * 3959 * asin(sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.long - b.long) / 2), 2))) <= 3
), links AS MATERIALIZED (
  SELECT p.id AS a, q.id AS b FROM near JOIN placed p ON p.segment_id = near.a JOIN placed q ON q.segment_id = near.b
  WHERE p.date = q.date AND p.start_minute <= q.end_minute AND q.start_minute <= p.end_minute
), reached AS (
  SELECT id, id AS area FROM placed UNION SELECT links.b, area FROM reached JOIN links ON links.a = reached.id
), areas AS (
  SELECT id, min(area) AS area FROM reached GROUP BY id
)
SELECT date, arg_min(segment_id, (start_minute, segment_id)) AS first_segment_id, min(start_minute) AS start_minute,
       max(end_minute) AS end_minute, count(*) AS episodes, count(DISTINCT segment_id) AS segments, count(DISTINCT road) AS roads
FROM placed JOIN areas USING (id) GROUP BY date, area"""


def travel_time_forecast(spark: SparkSession, data_dir: str, date: dt.date = dt.date(2019, 11, 4)) -> DataFrame:
    """Each segment's travel time half an hour ahead, forecast through a whole day."""
    segments = release_segments(spark, data_dir, CURRENT_RELEASE)
    return _travel_time_forecast(current_readings(spark, data_dir), segments, date)
