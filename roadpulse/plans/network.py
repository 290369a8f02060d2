"""Network-level rollups of delay, slowness and bottlenecks.

Inputs are the building blocks of the daily report: delayed valid readings
(``readings_with_delay``), raw slow readings and the episode table.  Each
rollup aggregates before it joins, so joins meet one row per segment-day (or
less), never raw readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.schema import KEY


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def by_hour() -> dict:
    """Grouping column for hourly rollups: hour of day, 0 to 23."""
    return {"hour": F.floor(F.col("minute") / 60).cast("int")}


def hourly_speed_profile(totals: DataFrame) -> DataFrame:
    """Per segment, day and hour: readings, mean and lowest speed, slow readings.

    ``totals`` is ``delay_totals(..., by=by_hour())``.
    """
    return totals.select(
        *KEY,
        "hour",
        F.col("n").alias("readings"),
        (F.col("speed_sum") / F.col("n")).alias("mean_speed"),
        F.col("speed_min").alias("min_speed"),
        F.col("slow_n").alias("slow_readings"),
    )


def slow_share_by_hour(totals: DataFrame) -> DataFrame:
    """Share of valid readings that are slow, per day and hour across the network (``by=by_hour()``)."""
    return (
        totals.groupBy("date", "hour")
        .agg(F.sum("n").alias("readings"), F.sum("slow_n").alias("slow"))
        .withColumn("slow_share", F.col("slow") / F.col("readings"))
    )


def by_score() -> dict:
    """Grouping column for per-tier rollups."""
    return {"score": F.col("score")}


def tier_mix_by_day(totals: DataFrame) -> DataFrame:
    """Per day and score (NULL its own group): readings, segments and share of the day's readings (``by=by_score()``)."""
    per_score = totals.groupBy("date", "score").agg(
        F.sum("n").alias("readings"), F.count_distinct("segment_id").alias("segments")
    )
    day_total = F.sum("readings").over(Window.partitionBy("date"))
    return per_score.withColumn("share", F.col("readings") / day_total)


def segment_delay_ranking(totals: DataFrame, k: int = 20) -> DataFrame:
    """Per day, the ``k`` segments with the most delay against free-flow speed."""
    with_delay = totals.filter(F.col("reference_delay").isNotNull()).withColumn("readings", F.col("n"))
    ranked = top_k(with_delay, ["date"], [F.col("reference_delay").desc(), F.col("segment_id").asc()], k)
    return ranked.select("date", F.col("rank").cast("int"), "segment_id", "reference_delay", "readings")


def longest_episodes_topk(episodes: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` longest episodes across all segments."""
    order = [F.col("duration_minutes").desc(), F.col("segment_id").asc(), F.col("start_minute").asc()]
    ranked = top_k(episodes, ["date"], order, k)
    return ranked.select(
        "date", F.col("rank").cast("int"), "segment_id", "start_minute", "end_minute", "duration_minutes"
    )


def episode_start_histogram(episodes: DataFrame) -> DataFrame:
    """Episodes by day and hour of their start, with their mean duration."""
    return episodes.groupBy("date", F.floor(F.col("start_minute") / 60).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("episodes"), F.avg("duration_minutes").alias("mean_duration")
    )


def recurring_bottlenecks(episodes: DataFrame, readings: DataFrame) -> DataFrame:
    """Segments with an episode on every day the feed covers, with their totals.

    The number of feed days is a scalar subquery, planned by Catalyst with the
    rest of the query.
    """
    feed_days = readings.filter(F.col("date").isNotNull()).select(F.count_distinct("date")).scalar()
    per_seg = episodes.groupBy("segment_id").agg(
        F.count_distinct("date").alias("days"),
        F.count(F.lit(1)).alias("episodes"),
        F.sum("duration_minutes").cast("bigint").alias("episode_minutes"),
    )
    return per_seg.filter(F.col("days") == feed_days)


def daily_network_summary(
    totals: DataFrame, slow: DataFrame, episodes: DataFrame, min_readings: int = 5
) -> DataFrame:
    """One line per day: readings, segments, well-covered segments, slow readings, episodes, delay."""
    per_day = totals.groupBy("date").agg(
        F.sum("n").cast("bigint").alias("valid_readings"),
        F.count(F.lit(1)).alias("segments"),
        F.count_if(F.col("n") > min_readings).alias("covered_segments"),
        F.sum("reference_delay").alias("reference_delay"),
    )
    slow_day = slow.groupBy("date").agg(F.count(F.lit(1)).alias("slow_readings"))
    episode_day = episodes.groupBy("date").agg(F.count(F.lit(1)).alias("episodes"))
    return (
        per_day.join(slow_day, "date", "left")
        .join(episode_day, "date", "left")
        .select(
            "date",
            "valid_readings",
            "segments",
            "covered_segments",
            F.coalesce("slow_readings", F.lit(0)).cast("bigint").alias("slow_readings"),
            F.coalesce("episodes", F.lit(0)).cast("bigint").alias("episodes"),
            "reference_delay",
        )
    )


def segment_totals_all_days(totals: DataFrame, episodes: DataFrame) -> DataFrame:
    """Totals per segment over every day of the input."""
    per_seg = totals.groupBy("segment_id").agg(
        F.count_distinct("date").alias("days"),
        F.sum("n").alias("total_count"),
        F.sum("reference_delay").alias("reference_delay"),
        F.sum("average_delay").alias("average_delay"),
    )
    eps = episodes.groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("episodes"), F.sum("duration_minutes").cast("bigint").alias("episode_minutes")
    )
    return per_seg.join(eps, "segment_id", "left").select(
        "segment_id",
        "days",
        "total_count",
        "reference_delay",
        "average_delay",
        F.coalesce("episodes", F.lit(0)).cast("bigint").alias("episodes"),
        F.coalesce("episode_minutes", F.lit(0)).cast("bigint").alias("episode_minutes"),
    )


def road_key(name: Column) -> Column:
    """Road name compared regardless of case and spacing: trimmed, runs of white space made one, lower case."""
    return F.lower(F.trim(F.regexp_replace(name, r"\s+", " ")))


def road_delay_rollup(totals: DataFrame, episodes: DataFrame, segments: DataFrame) -> DataFrame:
    """Per road, direction and day: segments with delay rows, summed delay and episodes on them."""
    eps = episodes.groupBy(*KEY).agg(F.count(F.lit(1)).alias("episodes"))
    roads = (
        segments.select("segment_id", road_key(F.col("road_name")).alias("road"), "bearing")
    )
    return (
        totals.join(eps, KEY, "left")
        .join(roads, "segment_id")
        .groupBy("road", "bearing", "date")
        .agg(
            F.count(F.lit(1)).alias("segments"),
            F.sum("reference_delay").alias("reference_delay"),
            F.coalesce(F.sum("episodes"), F.lit(0)).cast("bigint").alias("episodes"),
        )
    )


def county_bottleneck_summary(episodes: DataFrame, segments: DataFrame) -> DataFrame:
    """Per county and day with episodes: congested segments, episodes and episode minutes."""
    per_seg = episodes.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("episodes"), F.sum("duration_minutes").alias("minutes")
    )
    counties = segments.select("segment_id", "county")
    return (
        per_seg.join(counties, "segment_id")
        .groupBy("county", "date")
        .agg(
            F.count(F.lit(1)).alias("segments"),
            F.sum("episodes").cast("bigint").alias("episodes"),
            F.sum("minutes").cast("bigint").alias("episode_minutes"),
        )
    )


def by_minute() -> dict:
    """Grouping column for per-minute rollups."""
    return {"minute": F.col("minute")}


def episode_delay(episodes: DataFrame, totals: DataFrame) -> DataFrame:
    """Delay accrued inside each episode's time span, from the valid readings within it.

    Episodes of one segment-day never overlap, so each minute belongs to at
    most one episode: episodes are unrolled into their minutes (at most 1,440
    rows per segment-day) and meet per-minute reading aggregates in an
    equi-join on (segment, day, minute) -- no range join and no pairing of
    readings with every episode of their day.  ``totals`` is
    ``delay_totals(..., by=by_minute())``.
    """
    minutes = episodes.select(
        *KEY,
        "episode_no",
        "start_minute",
        "end_minute",
        F.explode(F.sequence("start_minute", "end_minute")).alias("minute"),
    )
    return (
        minutes.join(totals, [*KEY, "minute"], "left")
        .groupBy(*KEY, "episode_no", "start_minute", "end_minute")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("readings"),
            F.sum("reference_delay").alias("reference_delay"),
            F.sum("average_delay").alias("average_delay"),
            (F.sum("speed_sum") / F.sum("n")).alias("mean_speed"),
        )
    )


# A gap in the minute series is filled from the latest earlier reading at most this many minutes back.
FILL_LIMIT_MINUTES = 10


def gap_filled_minute_speed(readings: DataFrame, fill_limit: int = FILL_LIMIT_MINUTES) -> DataFrame:
    """A complete minute-by-minute speed series per segment-day.

    Each present minute carries the mean speed of its readings; a missing
    minute takes the latest earlier present minute's speed when that is at
    most ``fill_limit`` minutes back, else NULL.  The series runs from the
    segment-day's first to its last present minute.

    Readings collapse to present minutes first (at most 1,440 per
    segment-day); each present minute then unrolls itself over the minutes up
    to the next present one, so the series needs one window and no join.
    """
    present = (
        readings.filter(F.col("observed_at").isNotNull() & F.col("speed").isNotNull())
        .groupBy(*KEY, "minute")
        .agg(F.avg("speed").alias("minute_speed"))
    )
    nxt = F.lead("minute").over(Window.partitionBy(*KEY).orderBy("minute"))
    spans = present.withColumn("last", F.coalesce(nxt - 1, F.col("minute"))).select(
        *KEY,
        F.col("minute").alias("origin"),
        "minute_speed",
        F.explode(F.sequence(F.col("minute"), F.col("last"))).alias("minute"),
    )
    since = F.col("minute") - F.col("origin")
    return spans.select(
        *KEY,
        "minute",
        F.when(since <= fill_limit, F.col("minute_speed")).alias("speed"),
        (since > 0).alias("filled"),
    )


def travel_time_index(delayed: DataFrame) -> DataFrame:
    """Per segment and day: mean travel time over the free-flow travel time.

    Over valid readings with a travel time and a positive free-flow speed:
    ``mean_travel_minutes``, ``free_flow_minutes`` (mean of ``60 * miles /
    reference_speed``) and their ratio, the travel-time index (1 means free
    flow, 1.5 means trips take half as long again).
    """
    free_flow = F.lit(60.0) * F.try_divide(F.col("miles"), F.col("reference_speed"))
    usable = delayed.filter(
        F.col("travel_minutes").isNotNull() & (F.col("reference_speed") > 0) & F.col("miles").isNotNull()
    )
    per_day = usable.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("travel_minutes").alias("mean_travel_minutes"),
        F.avg(free_flow).alias("free_flow_minutes"),
    )
    return per_day.withColumn(
        "travel_time_index", F.try_divide(F.col("mean_travel_minutes"), F.col("free_flow_minutes"))
    )
