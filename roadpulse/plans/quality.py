"""Feed and map audits: what a delivery holds that the reports must not trust blindly.

Every audit is a grouped aggregate that combines map-side, but for the count
of whole rows; rows are never gathered per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.clock import clock_offset
from roadpulse.schema import KEY

# Gaps of at least this many minutes without a reading count as coverage gaps.
MIN_GAP_MINUTES = 10

#: Bytes of stored feed whose rows are dealt to one task when whole rows are combined.
DEALT_BYTES = 2 * 1024 * 1024


def file_date(source_file: Column) -> Column:
    """The yyyy-MM-dd date written in a delivery file name, NULL when there is none."""
    text = F.regexp_extract(source_file, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(text != "", text.try_cast("date"))


def closure_minutes(readings: DataFrame) -> DataFrame:
    """Segment-days flagged closed: closed readings and the first and last closed minute."""
    return (
        readings.filter(F.col("observed_at").isNotNull() & (F.col("closed") == F.lit(True)))
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("closed_readings"),
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
        )
    )


def late_arrivals(readings: DataFrame) -> DataFrame:
    """Readings delivered in a file dated after their own date, per file and reading date."""
    dated = readings.filter(F.col("observed_at").isNotNull()).withColumn("file_date", file_date(F.col("source_file")))
    return (
        dated.filter(F.col("date") < F.col("file_date"))
        .groupBy("source_file", "date", "file_date")
        .agg(F.count(F.lit(1)).alias("late_rows"), F.count_distinct("segment_id").alias("segments"))
    )


def duplicate_minute_audit(readings_with_text: DataFrame) -> DataFrame:
    """Segment minutes holding two or more readings, with distinct speeds and clock offsets.

    Needs the canonical readings with ``clock_text`` kept.  Readings first
    collapse to one row per (segment-day, minute, speed, offset) with a copy
    count, combined map-side, so a high-rate segment's repeated values never
    reach the distinct counts one by one.
    """
    per_value = (
        readings_with_text.filter(F.col("observed_at").isNotNull())
        .withColumn("offset", clock_offset(F.col("clock_text")))
        .groupBy(*KEY, "minute", "speed", "offset")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_value.groupBy(*KEY, "minute")
        .agg(
            F.sum("n").cast("bigint").alias("readings"),
            F.size(F.collect_set("speed")).cast("bigint").alias("distinct_speeds"),
            F.size(F.collect_set("offset")).cast("bigint").alias("offsets"),
        )
        .filter(F.col("readings") >= 2)
    )


def feed_gap_runs(readings: DataFrame, min_gap: int = MIN_GAP_MINUTES) -> DataFrame:
    """Runs of ``min_gap`` or more minutes without any reading between two readings of a segment-day.

    Readings collapse to distinct minutes first (at most 1,440 per segment-day),
    then one window compares each present minute with the one before.
    """
    present = readings.filter(F.col("observed_at").isNotNull()).select(*KEY, "minute").distinct()
    w = Window.partitionBy(*KEY).orderBy("minute")
    prev = F.lag("minute").over(w)
    stepped = present.select(*KEY, prev.alias("a"), F.col("minute").alias("b"))
    return stepped.filter(F.col("b") - F.col("a") - 1 >= min_gap).select(
        *KEY,
        (F.col("a") + 1).alias("gap_start"),
        (F.col("b") - 1).alias("gap_end"),
        (F.col("b") - F.col("a") - 1).alias("gap_minutes"),
    )


def _copies_together(raw: DataFrame) -> DataFrame:
    """The rows of ``raw``, dealt so that equal rows lie in one partition.

    Nearly all rows of a feed differ.  Combining them before the shuffle would hold every row of a scan task in memory and
    save next to nothing, so they are dealt first.  Floating-point columns take no part: equal ones can differ in their bits.

    The number of partitions grows with the feed and is set here, since Spark would join partitions by their compressed size,
    which says little about the memory that the rows of a well-compressed feed take.
    """
    stored = raw._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    # Without files to go by, Spark's estimate can be as large as it gets.
    needed = stored // DEALT_BYTES + 1 if raw.inputFiles() else 1
    parts = max(int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")), needed)
    return raw.repartition(parts, *[F.col(f"`{name}`") for name, kind in raw.dtypes if kind not in ("float", "double")])


def feed_quality_by_file(raw: DataFrame, dialect: str, known_ids: DataFrame) -> DataFrame:
    """A data-quality summary per delivery file.

    ``raw`` is the feed as delivered and ``known_ids`` the segment ids of the
    matching map release (any row at all, rejected ids included).  Whole rows
    are counted first, so copies are told apart exactly and each distinct row
    is parsed once.  Only sums per file and segment meet the map.
    """
    from roadpulse.sources.feeds import canonical_readings

    counted = _copies_together(raw).groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(F.count(F.lit(1)).alias("__n"))
    canon = canonical_readings(counted, dialect, keep=["__n"])
    n = F.col("__n")
    rows_if = lambda condition: F.sum(F.when(condition, n).otherwise(0)).cast("bigint")
    per_segment = canon.groupBy("source_file", "segment_id").agg(
        F.sum(n).alias("rows"),
        rows_if(F.col("observed_at").isNull()).alias("bad_time_rows"),
        rows_if(F.col("speed").isNull()).alias("null_speed_rows"),
        rows_if(F.col("speed") == 0).alias("zero_speed_rows"),
        F.sum(n - 1).alias("repeated_rows"),
        rows_if(F.col("date") < file_date(F.col("source_file"))).alias("late_rows"),
    )
    ids = known_ids.select("segment_id").distinct().withColumn("__mapped", F.lit(True))
    sums = [c for c in per_segment.columns if c.endswith("rows")]
    return per_segment.join(ids, "segment_id", "left").groupBy("source_file").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in sums],
        F.sum(F.when(F.col("__mapped").isNull(), F.col("rows")).otherwise(0)).cast("bigint").alias("unmapped_rows"),
    )


def unmapped_segment_readings(readings: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Feed segments unknown to the map release, with their reading count and time span.

    Readings are aggregated per segment first (combined map-side), so only one
    row per segment meets the anti-join.
    """
    per_segment = readings.groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
    )
    ids = known_ids.select("segment_id").distinct()
    return per_segment.join(ids, "segment_id", "left_anti")


def readings_dedup(raw: DataFrame) -> DataFrame:
    """One copy of each raw feed row; rows differing in any column (offset text included) stay apart."""
    return _copies_together(raw).dropDuplicates()


def dialect_consistency(readings_by_dialect: dict[str, DataFrame]) -> DataFrame:
    """Per dialect: rows, unusable times, date range, distinct scores and greatest speed.

    Measures are first aggregated per score (combined map-side), then rolled
    up; the score list holds one entry per distinct score.
    """
    out = None
    for dialect, readings in readings_by_dialect.items():
        per_score = readings.groupBy("score").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("observed_at").isNull()).alias("bad_time_rows"),
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
            F.max("speed").alias("max_speed"),
        )
        row = per_score.agg(
            F.lit(dialect).alias("dialect"),
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("bad_time_rows").cast("bigint").alias("bad_time_rows"),
            F.min("min_date").alias("min_date"),
            F.max("max_date").alias("max_date"),
            F.sort_array(F.collect_list("score")).alias("scores"),
            F.max("max_speed").alias("max_speed"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def map_release_coverage(readings_by_dialect: dict[str, DataFrame], segment_map: DataFrame) -> DataFrame:
    """Per feed dialect, day and map release: how many of the day's reporting segments the release lists.

    One row per release listing at least one of the day's segments:
    ``feed_segments`` counts distinct segments with a usable reading that day,
    ``covered`` those the release lists at all, ``share`` their ratio, and
    ``best`` marks the release covering most (ties to the lower release
    name).  Both sides are reduced to distinct (day, segment) and (release,
    segment) pairs before they meet, so the join carries no readings.
    """
    days = None
    for dialect, readings in readings_by_dialect.items():
        d = (
            readings.filter(F.col("date").isNotNull())
            .select(F.lit(dialect).alias("dialect"), "date", "segment_id")
            .distinct()
        )
        days = d if days is None else days.unionByName(d)
    id_col = next(c for c in segment_map.columns if c.lower() == "xdsegid")
    listed = segment_map.select("release", F.col(f"`{id_col}`").cast("bigint").alias("segment_id")).distinct()
    per_day = days.groupBy("dialect", "date").agg(F.count(F.lit(1)).alias("feed_segments"))
    covered = days.join(listed, "segment_id").groupBy("dialect", "date", "release").agg(
        F.count(F.lit(1)).alias("covered")
    )
    full = covered.join(per_day, ["dialect", "date"]).withColumn("share", F.col("covered") / F.col("feed_segments"))
    order = Window.partitionBy("dialect", "date").orderBy(F.col("covered").desc(), F.col("release").asc())
    return full.select(
        "dialect",
        "date",
        "release",
        "feed_segments",
        "covered",
        "share",
        (F.row_number().over(order) == 1).alias("best"),
    )
