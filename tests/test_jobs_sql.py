"""Every job that has reference SQL equals it, on the smallest tables and on the odd copy."""

import os

import pytest

from roadpulse import jobs
from tests.oracle import assert_matches_sql

# (job, reference SQL) pairs; each SQL runs in DuckDB over the raw tables.
CHECKED = [
    ("readings_legacy", jobs.READINGS_LEGACY_JOB_SQL),
    ("readings_current", jobs.READINGS_CURRENT_JOB_SQL),
    ("segment_map_release", jobs.SEGMENT_MAP_RELEASE_SQL),
    ("map_duplicate_ids", jobs.MAP_DUPLICATE_IDS_SQL),
    ("map_release_diff", jobs.MAP_RELEASE_DIFF_SQL),
    ("slow_readings", jobs.SLOW_READINGS_SQL),
    ("slow_minute_lists", jobs.SLOW_MINUTE_LISTS_SQL),
    ("bottleneck_episodes", jobs.BOTTLENECK_EPISODES_SQL),
    ("bottleneck_episodes_distinct_minutes", jobs.BOTTLENECK_EPISODES_DISTINCT_MINUTES_SQL),
    ("episode_summary", jobs.EPISODE_SUMMARY_SQL),
    ("episode_first_starts", jobs.EPISODE_FIRST_STARTS_SQL),
    ("episode_first_spans", jobs.EPISODE_FIRST_SPANS_SQL),
    ("reading_delay", jobs.READING_DELAY_SQL),
    ("daily_counts", jobs.DAILY_COUNTS_SQL),
    ("tier_10_counts", jobs.TIER_10_COUNTS_SQL),
    ("tier_20_stats", jobs.TIER_20_STATS_SQL),
    ("tier_30_stats", jobs.TIER_30_STATS_SQL),
    ("tier_profile", jobs.TIER_PROFILE_SQL),
    ("segment_coverage", jobs.SEGMENT_COVERAGE_SQL),
    ("daily_report_legacy_spans", jobs.DAILY_REPORT_LEGACY_SPANS_SQL),
    ("daily_report_legacy_starts", jobs.DAILY_REPORT_LEGACY_STARTS_SQL),
    ("daily_report_legacy_basic", jobs.DAILY_REPORT_LEGACY_BASIC_SQL),
    ("daily_report_current", jobs.DAILY_REPORT_CURRENT_SQL),
    ("report_average_duration_sql", jobs.REPORT_AVERAGE_DURATION_SQL_SQL),
    ("report_both_dialects", jobs.REPORT_BOTH_DIALECTS_SQL),
    ("closure_minutes", jobs.CLOSURE_MINUTES_SQL),
    ("late_arrivals", jobs.LATE_ARRIVALS_SQL),
    ("duplicate_minute_audit", jobs.DUPLICATE_MINUTE_AUDIT_SQL),
    ("feed_gap_runs", jobs.FEED_GAP_RUNS_SQL),
    ("feed_quality_by_file", jobs.FEED_QUALITY_BY_FILE_SQL),
    ("unmapped_segment_readings", jobs.UNMAPPED_SEGMENT_READINGS_SQL),
    ("readings_dedup", jobs.READINGS_DEDUP_SQL),
    ("dialect_consistency_check", jobs.DIALECT_CONSISTENCY_CHECK_SQL),
    ("hourly_speed_profile", jobs.HOURLY_SPEED_PROFILE_SQL),
    ("slow_share_by_hour", jobs.SLOW_SHARE_BY_HOUR_SQL),
    ("tier_mix_by_day", jobs.TIER_MIX_BY_DAY_SQL),
    ("segment_delay_ranking", jobs.SEGMENT_DELAY_RANKING_SQL),
    ("longest_episodes_topk", jobs.LONGEST_EPISODES_TOPK_SQL),
    ("episode_start_histogram", jobs.EPISODE_START_HISTOGRAM_SQL),
    ("recurring_bottlenecks", jobs.RECURRING_BOTTLENECKS_SQL),
    ("daily_network_summary", jobs.DAILY_NETWORK_SUMMARY_SQL),
    ("segment_totals_all_days", jobs.SEGMENT_TOTALS_ALL_DAYS_SQL),
    ("road_delay_rollup", jobs.ROAD_DELAY_ROLLUP_SQL),
    ("county_bottleneck_summary", jobs.COUNTY_BOTTLENECK_SUMMARY_SQL),
    ("episode_delay", jobs.EPISODE_DELAY_SQL),
    ("gap_filled_minute_speed", jobs.GAP_FILLED_MINUTE_SPEED_SQL),
    ("approx_top_slow_segments", jobs.APPROX_TOP_SLOW_SEGMENTS_SQL),
    ("report_by_date_folders", jobs.REPORT_BY_DATE_FOLDERS_SQL),
    ("report_upsert_late_rows", jobs.REPORT_UPSERT_LATE_ROWS_SQL),
    ("feed_ingest_quarantine", jobs.FEED_INGEST_QUARANTINE_SQL),
    ("feed_incremental_files", jobs.FEED_INCREMENTAL_FILES_SQL),
    ("stream_feed_ingest", jobs.STREAM_FEED_INGEST_SQL),
    ("stream_daily_counts", jobs.STREAM_DAILY_COUNTS_SQL),
    ("stream_five_minute_speed", jobs.STREAM_FIVE_MINUTE_SPEED_SQL),
    ("stream_dedup_readings", jobs.STREAM_DEDUP_READINGS_SQL),
    ("stream_bottleneck_episodes", jobs.STREAM_BOTTLENECK_EPISODES_SQL),
    ("travel_time_index", jobs.TRAVEL_TIME_INDEX_SQL),
    ("overnight_bottlenecks", jobs.OVERNIGHT_BOTTLENECKS_SQL),
    ("map_release_coverage", jobs.MAP_RELEASE_COVERAGE_SQL),
    ("segment_map_history", jobs.SEGMENT_MAP_HISTORY_SQL),
    ("road_jams", jobs.ROAD_JAMS_SQL),
    ("bottleneck_ranking", jobs.BOTTLENECK_RANKING_SQL),
    ("report_restatements", jobs.REPORT_RESTATEMENTS_SQL),
    ("road_travel_times", jobs.ROAD_TRAVEL_TIMES_SQL),
    ("travel_time_reliability", jobs.TRAVEL_TIME_RELIABILITY_SQL),
    ("period_change_report", jobs.PERIOD_CHANGE_REPORT_SQL),
    ("quarter_hour_archive", jobs.QUARTER_HOUR_ARCHIVE_SQL),
    ("congestion_areas", jobs.CONGESTION_AREAS_SQL),
]

# Jobs that must find something at every scale, so a check cannot pass on nothing.
NON_EMPTY = {
    "bottleneck_episodes", "episode_summary", "daily_report_legacy_spans", "daily_report_current",
    "tier_profile", "reading_delay", "duplicate_minute_audit", "feed_gap_runs", "episode_delay",
    "segment_map_history", "road_jams", "road_travel_times", "travel_time_reliability", "period_change_report",
    "overnight_bottlenecks", "bottleneck_ranking", "report_restatements", "quarter_hour_archive", "congestion_areas",
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_job_equals_reference_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    rows = assert_matches_sql(getattr(jobs, name)(spark, data_dir), data_dir, sql)
    if name in NON_EMPTY:
        assert rows > 0
