"""The daily segment report.

One row per well-covered segment and day (more than ``min_readings`` valid
readings): tier statistics, summed delays, and the bottleneck episodes of
that segment-day.  Episodes come from the raw feed -- a speed of 0 is slow but
never counted -- and are keyed by segment *and* date, so a run over many
days gives each day its own episodes.

Plan shape: two scans of the feed.  The valid branch joins the segment lengths
and aggregates per segment-day; the slow branch collapses to per-minute counts, then runs
windows over at most 1,440 rows per segment-day.  The two meet in one join of
aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.delay import SLOW_RATIO
from roadpulse.operators.episodes import MAX_GAP, MIN_RUN, sessions_from_slow, summary_from_sessions
from roadpulse.operators.profile import tier_profile
from roadpulse.operators.slow import slow_readings
from roadpulse.schema import (
    BASIC_REPORT_COLUMNS,
    KEY,
    SPANS_REPORT_COLUMNS,
    STARTS_REPORT_COLUMNS,
    published_names,
)

DETAIL_COLUMNS = {
    "basic": BASIC_REPORT_COLUMNS,
    "starts": STARTS_REPORT_COLUMNS,
    "spans": SPANS_REPORT_COLUMNS,
}

MIN_READINGS = 5


def well_covered(profile: DataFrame, min_readings: int = MIN_READINGS) -> DataFrame:
    """Segment-days with more than ``min_readings`` valid readings."""
    return profile.filter(F.col("total_count") > min_readings)


def attach_episodes(profile: DataFrame, summary: DataFrame) -> DataFrame:
    """Left-join the episode summary to the profile on segment and date.

    Segment-days without slow readings keep NULL episode columns.  Both sides
    are already partitioned by segment-day, so the join reuses that layout.
    """
    return profile.join(summary, KEY, "left")


def daily_report(
    readings: DataFrame,
    segments: DataFrame,
    detail: str = "spans",
    min_readings: int = MIN_READINGS,
    ratio: float = SLOW_RATIO,
    min_run: int = MIN_RUN,
    max_gap: int = MAX_GAP,
    distinct_minutes: bool = False,
) -> DataFrame:
    """The report over canonical ``readings`` and a clean ``segments`` table.

    ``detail`` is ``basic`` (21 columns), ``starts`` (plus the first two
    episode starts) or ``spans`` (plus their ends).  A segment-day without
    slow readings has NULL episode columns; one with slow readings but no
    episode has count 0 and a NULL mean; a missing episode start or end is 0.
    """
    if detail not in DETAIL_COLUMNS:
        raise ValueError(f"detail must be one of {sorted(DETAIL_COLUMNS)}")
    profile = well_covered(tier_profile(readings, segments), min_readings)
    sessions = sessions_from_slow(slow_readings(readings, ratio), min_run, max_gap, distinct_minutes)
    first = 0 if detail == "basic" else 2
    summary = summary_from_sessions(sessions, first=first, ends=detail == "spans")
    return attach_episodes(profile, summary).select(*DETAIL_COLUMNS[detail])


RESTATED = ["total_count", "reference_delay_30", "episode_count", "mean_duration"]


def restatements(published: DataFrame, final: DataFrame) -> DataFrame:
    """Rows of the ``final`` report that the ``published`` one lacks or states otherwise, both versions side by side.

    Rows count as changed by their readings and episodes (NULL equal to NULL), not by sums that rounding alone can move.
    """
    before = published.select(*KEY, F.struct(*RESTATED).alias("before"))
    both = final.select(*KEY, F.struct(*RESTATED).alias("after")).join(before, KEY, "left")
    same = F.lit(True)
    for name in RESTATED:
        if name != "reference_delay_30":
            same = same & F.col("before")[name].eqNullSafe(F.col("after")[name])
    versions = {"published": F.col("before"), "final": F.col("after")}
    return both.filter(F.col("before").isNull() | ~same).select(
        *KEY, *[row[name].alias(f"{version}_{name}") for name in RESTATED for version, row in versions.items()]
    )


def export_names(report: DataFrame, dialect: str = "legacy") -> DataFrame:
    """The report under the published CSV names of a feed dialect."""
    return report.withColumnsRenamed(published_names(report.columns, dialect))


def canonical_names(published: DataFrame, dialect: str = "legacy") -> DataFrame:
    """Inverse of ``export_names``."""
    inverse = {v: k for k, v in published_names(SPANS_REPORT_COLUMNS, dialect).items()}
    return published.withColumnsRenamed({c: inverse[c] for c in published.columns if c in inverse})


def write_report(
    report: DataFrame, path: str, dialect: str = "legacy", single_file: bool = True, mode: str = "errorifexists"
) -> None:
    """Write the report as CSV with a header row and published names.

    ``single_file`` gathers the finished report -- one row per segment-day,
    already aggregated -- into one part file.  The default mode refuses to
    write over an existing path.
    """
    out = export_names(report, dialect)
    if single_file:
        out = out.repartition(1)
    out.write.mode(mode).option("header", True).csv(path)


def report_schema(columns: list[str]):
    """Declared types of report columns under their canonical names."""
    from pyspark.sql import types as T

    ints = {"episode_count", "episode_1_start", "episode_1_end", "episode_2_start", "episode_2_end"}
    longs = {"segment_id", "total_count", "count_10", "count_20", "count_30"}
    fields = []
    for c in columns:
        if c == "date":
            t = T.DateType()
        elif c in ints:
            t = T.IntegerType()
        elif c in longs:
            t = T.LongType()
        else:
            t = T.DoubleType()
        fields.append(T.StructField(c, t))
    return T.StructType(fields)


def report_csv_schema(columns: list[str], dialect: str = "legacy"):
    """Declared schema for reading a written report back, under published names."""
    from pyspark.sql import types as T

    names = published_names(columns, dialect)
    return T.StructType([T.StructField(names[f.name], f.dataType) for f in report_schema(columns).fields])


def read_report(spark: SparkSession, path: str, columns: list[str], dialect: str = "legacy") -> DataFrame:
    """Read a written report back into canonical names and types."""
    schema = report_csv_schema(columns, dialect)
    df = spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)
    return canonical_names(df, dialect)


def query_report(spark: SparkSession, report: DataFrame, sql: str, view: str = "daily_report", dialect: str = "legacy") -> DataFrame:
    """Expose the report to SQL as a temporary view under its published names and run ``sql``."""
    export_names(report, dialect).createOrReplaceTempView(view)
    return spark.sql(sql)
