"""Traffic jams: bottlenecks of one road and direction that overlap in time.

Two episodes that share a minute belong to one jam, directly or through a chain of others.  A day has 1,440 minutes, so
each road's episodes are first reduced to what happens at each minute; jams and their peaks follow from running totals
over those few rows, whatever the number of segments on the road.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.plans.network import road_key

ROAD_DAY = ["road", "bearing", "date"]


def named_roads(segments: DataFrame) -> DataFrame:
    """Segments with a road name and a direction; ``road`` is the name regardless of case and spacing."""
    roads = segments.withColumn("road", road_key(F.col("road_name")))
    return roads.filter((F.col("road") != "") & F.col("bearing").isNotNull())


def jam_members(episodes: DataFrame, segments: DataFrame) -> DataFrame:
    """Every episode on a named road with its ``jam_no`` and the ``active`` episodes at its start.

    Jams are numbered from 1 by their start within road, direction and date.
    """
    placed = episodes.join(named_roads(segments).select("segment_id", "road", "bearing", "miles"), "segment_id")
    count, none = lambda n: F.lit(n).cast("bigint"), F.lit(None).cast("int")
    starts = F.struct(F.col("start_minute").alias("minute"), count(1).alias("change"), count(1).alias("starts"), F.col("end_minute").alias("reach"))
    ends = F.struct((F.col("end_minute") + 1).alias("minute"), count(-1).alias("change"), count(0).alias("starts"), none.alias("reach"))
    by_minute = (
        placed.select(*ROAD_DAY, F.inline(F.array(starts, ends)))
        .groupBy(*ROAD_DAY, "minute")
        .agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"), F.max("reach").alias("reach"))
    )
    so_far = Window.partitionBy(*ROAD_DAY).orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.max("reach").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    opens = (F.col("starts") > 0) & F.coalesce(F.col("minute") > reached, F.lit(True))
    timeline = (
        by_minute.withColumns({"active": F.sum("change").over(so_far), "opens": opens.cast("int")})
        .withColumn("jam_no", F.sum("opens").over(so_far).cast("int"))
        .filter("starts > 0")
        .select(*ROAD_DAY, F.col("minute").alias("start_minute"), "jam_no", "active")
    )
    return placed.join(timeline, [*ROAD_DAY, "start_minute"])


def road_jams(members: DataFrame) -> DataFrame:
    """One row per jam: its span, episodes and segments, and the minute that held the most of them.

    A segment has one episode at a time, so the active episodes of a minute are its slow segments.  They only grow where
    an episode starts.
    """
    peak = F.max(F.struct("active", (-F.col("start_minute")).alias("earliest")))
    return (
        members.groupBy(*ROAD_DAY, "jam_no")
        .agg(
            F.min("start_minute").alias("start_minute"),
            F.max("end_minute").alias("end_minute"),
            F.count(F.lit(1)).alias("episodes"),
            F.count_distinct("segment_id").alias("segments"),
            peak.alias("peak"),
        )
        .select(
            *ROAD_DAY, "jam_no", "start_minute", "end_minute", "episodes", "segments",
            F.col("peak.active").alias("peak_segments"), (-F.col("peak.earliest")).alias("peak_minute"),
        )
    )


def bottleneck_ranking(members: DataFrame) -> DataFrame:
    """The segments where jams begin, ranked by the queues that these jams cause.

    A jam begins at its earliest episode, ties at the smaller id.  Its impact adds up the episodes' minutes times their
    segments' miles.  Ranks are given over one row per segment, a table no longer than the map.
    """
    jams = members.groupBy(*ROAD_DAY, "jam_no").agg(
        F.min(F.struct("start_minute", "segment_id")).alias("head"),
        (F.max("end_minute") - F.min("start_minute") + 1).alias("minutes"),
        F.count_distinct("segment_id").alias("segments"),
        F.sum(F.col("duration_minutes") * F.coalesce("miles", F.lit(0.0))).alias("impact"),
    )
    heads = jams.groupBy(F.col("head.segment_id").alias("segment_id")).agg(
        F.first("road").alias("road"),
        F.first("bearing").alias("bearing"),
        F.count(F.lit(1)).alias("jams"),
        F.count_distinct("date").alias("days"),
        F.avg("minutes").alias("mean_minutes"),
        F.max("segments").alias("max_segments"),
        F.round(F.sum("impact"), 4).alias("impact"),
    )
    rank = F.row_number().over(Window.orderBy(F.col("impact").desc(), "segment_id"))
    return heads.select(rank.alias("rank"), *heads.columns)
