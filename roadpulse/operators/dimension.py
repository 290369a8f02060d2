"""Joining the feed to a segment table.

A segment table that Spark would broadcast is joined as it is: no reading moves.  A larger one meets the readings in a
shuffle, where all readings of one segment would land in one task; there the join is dealt by segment *and* a share of
the clock times, so that a hot segment is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shares that each segment's readings are dealt into when the segment table is too large to broadcast.
SEGMENT_SHARES = 16


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's own size estimate puts ``table`` under ``spark.sql.autoBroadcastJoinThreshold``.

    The estimate comes from the query plan and the sizes of its input files; no job runs.
    """
    limit = table.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= limit


def join_spread(readings: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of readings with a ``table`` that holds each combination of ``keys`` at most once."""
    if fits_broadcast(table):
        return readings.join(table, keys)
    shares = F.sequence(F.lit(0), F.lit(SEGMENT_SHARES - 1))
    dealt = readings.withColumn("_share", F.pmod(F.hash("observed_at"), F.lit(SEGMENT_SHARES)))
    return dealt.join(table.withColumn("_share", F.explode(shares)), [*keys, "_share"]).drop("_share")


def join_segments(readings: DataFrame, segments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Readings of listed segments with the segments' ``columns``.

    ``segments`` must hold each id at most once (see ``segment_map_release``),
    so the join never multiplies readings.
    """
    return join_spread(readings, segments.select("segment_id", *(["miles"] if columns is None else columns)), ["segment_id"])
