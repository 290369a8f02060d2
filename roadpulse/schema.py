"""Canonical column names and types shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["segment_id", "date"]

# Canonical readings, whatever feed dialect they came from.
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("segment_id", T.LongType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("average_speed", T.DoubleType()),
        T.StructField("reference_speed", T.DoubleType()),
        T.StructField("travel_minutes", T.DoubleType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("closed", T.BooleanType()),
        T.StructField("source_file", T.StringType()),
    ]
)
READINGS_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

# Raw delivery layouts as stored in Parquet, one per feed dialect.
CURRENT_RAW_SCHEMA = T.StructType(
    [
        T.StructField("code", T.LongType()),
        T.StructField("time", T.StringType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("average", T.DoubleType()),
        T.StructField("reference", T.DoubleType()),
        T.StructField("travel_time_minutes", T.DoubleType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("c_value", T.DoubleType()),
        T.StructField("segment_closed", T.BooleanType()),
        T.StructField("source_file", T.StringType()),
    ]
)
LEGACY_RAW_SCHEMA = T.StructType(
    [
        T.StructField("code", T.LongType()),
        T.StructField("central_time", T.StringType()),
        T.StructField("utc_time", T.StringType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("average", T.DoubleType()),
        T.StructField("reference", T.DoubleType()),
        T.StructField("travel", T.DoubleType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("c_value", T.DoubleType()),
        T.StructField("segment_closed", T.BooleanType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Clean segment table of one map release.
SEGMENTS_SCHEMA = T.StructType(
    [
        T.StructField("segment_id", T.LongType()),
        T.StructField("miles", T.DoubleType()),
        T.StructField("road_name", T.StringType()),
        T.StructField("bearing", T.StringType()),
        T.StructField("frc", T.IntegerType()),
        T.StructField("county", T.StringType()),
    ]
)

EPISODE_COLUMNS = ["segment_id", "date", "episode_no", "start_minute", "end_minute", "duration_minutes"]

TIER_STAT_FIELDS = ["speed", "average_speed", "reference_speed", "travel_minutes"]
DELAY_FIELDS = ["reference_delay", "average_delay"]

# Report columns, in published order.
PROFILE_COLUMNS = (
    KEY
    + ["total_count", "count_10", "count_20"]
    + [f"{f}_20" for f in TIER_STAT_FIELDS + DELAY_FIELDS]
    + ["count_30"]
    + [f"{f}_30" for f in TIER_STAT_FIELDS + DELAY_FIELDS]
    + ["confidence_30"]
)
BASIC_REPORT_COLUMNS = PROFILE_COLUMNS + ["episode_count", "mean_duration"]
STARTS_REPORT_COLUMNS = BASIC_REPORT_COLUMNS + ["episode_1_start", "episode_2_start"]
SPANS_REPORT_COLUMNS = BASIC_REPORT_COLUMNS + [
    "episode_1_start",
    "episode_1_end",
    "episode_2_start",
    "episode_2_end",
]

# Published CSV header names of the report, per feed dialect, in the order of
# SPANS_REPORT_COLUMNS.  The older dialect's report carries all 25 columns; the
# current dialect's report publishes the first 21.
LEGACY_PUBLISHED_NAMES = [
    "Code", "Date", "TotalCount", "Count10", "Count20",
    "Speed20", "AvgSpeed20", "RefSpeed20", "Traveltime20", "RefDelay20", "AvgDelay20",
    "Count30", "Speed30", "AvgSpeed30", "RefSpeed30", "Traveltime30", "RefDelay30", "AvgDelay30",
    "Cvalue", "BottleneckCount", "AverageDuration",
    "Bottleneck1 start", "Bottleneck1 end", "Bottleneck2 start", "Bottleneck2 end",
]
CURRENT_PUBLISHED_NAMES = [
    "code", "Date", "TotalCount", "Count10", "Count20",
    "speed20", "Avgspeed20", "Refspeed20", "travelTimeMinutestime20", "RefDelay20", "AvgDelay20",
    "Count30", "speed30", "Avgspeed30", "Refspeed30", "travelTimeMinutestime30", "RefDelay30", "AvgDelay30",
    "Cvalue", "BottleneckCount", "averageDuration",
    "Bottleneck1 start", "Bottleneck1 end", "Bottleneck2 start", "Bottleneck2 end",
]


def published_names(columns: list[str], dialect: str) -> dict[str, str]:
    """Map canonical report columns to the published CSV names of a dialect."""
    names = LEGACY_PUBLISHED_NAMES if dialect == "legacy" else CURRENT_PUBLISHED_NAMES
    lookup = dict(zip(SPANS_REPORT_COLUMNS, names))
    return {c: lookup[c] for c in columns if c in lookup}
