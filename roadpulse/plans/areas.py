"""Congestion areas: bottlenecks on neighbouring segments that hang together in time, whatever their road or direction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.components import connected_components
from roadpulse.plans.network import road_key
from roadpulse.workspace import materialize

EARTH_MILES = 3959.0
NEAR_MILES = 3.0


def _sphere_point(lat: Column, long: Column) -> dict[str, Column]:
    """A place as x, y and z in miles from the centre of the earth."""
    lat, long = F.radians(lat), F.radians(long)
    flat = EARTH_MILES * F.cos(lat)
    return {"x": flat * F.cos(long), "y": flat * F.sin(long), "z": EARTH_MILES * F.sin(lat)}


def near_segments(ends: DataFrame, miles: float = NEAR_MILES) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of segments with an end of one within ``miles`` of an end of the other.

    ``ends`` has one row per segment with ``start_lat``, ``start_long``, ``end_lat`` and ``end_long``.  Ends are put into
    cubes with sides of ``miles`` and only meet those of the same and adjoining cubes, which needs no care at the poles
    or the date line.
    """
    places = F.array(
        F.struct(F.col("start_lat").alias("lat"), F.col("start_long").alias("long")),
        F.struct(F.col("end_lat").alias("lat"), F.col("end_long").alias("long")),
    )
    points = ends.select("segment_id", F.inline(places)).withColumns(_sphere_point(F.col("lat"), F.col("long")))
    cube = {f"cube_{c}": F.floor(F.col(c) / miles) for c in "xyz"}
    posted = points.withColumns(cube)
    around = posted
    for c in cube:
        around = around.withColumn(c, F.explode(F.array(*[F.col(c) + step for step in (-1, 0, 1)])))
    a, b = (df.select(F.col("segment_id").alias(n), F.struct("x", "y", "z").alias(f"at_{n}"), *cube) for df, n in ((posted, "a"), (around, "b")))
    straight = F.sqrt(sum(F.pow(F.col(f"at_a.{c}") - F.col(f"at_b.{c}"), 2) for c in "xyz"))
    along = 2 * EARTH_MILES * F.asin(F.least(F.lit(1.0), straight / (2 * EARTH_MILES)))
    return a.join(b, list(cube)).filter((F.col("a") < F.col("b")) & (along <= miles)).select("a", "b").distinct()


def congestion_areas(spark: SparkSession, episodes: DataFrame, segments: DataFrame, ends: DataFrame) -> DataFrame:
    """Episodes of one day that share a minute on near segments, directly or through a chain of others, as one area each.

    Returns per area its date, the segment and start of its earliest episode (ties at the smaller id), its latest end, and
    its episodes, segments and named roads.  Segments missing from ``ends`` take no part.  Pairs are formed only between
    segments that had episodes, so their number follows the density of the road network and not the readings.
    """
    placed = materialize(
        spark,
        episodes.join(ends, "segment_id")
        .join(segments.select("segment_id", F.nullif(road_key(F.col("road_name")), F.lit("")).alias("road")), "segment_id")
        .withColumn("id", F.monotonically_increasing_id()),
        "congestion_areas",
    )
    congested = placed.select("segment_id", "start_lat", "start_long", "end_lat", "end_long").distinct()
    side = lambda n: placed.select(
        "date", F.col("segment_id").alias(n), *[F.col(c).alias(f"{c}_{n}") for c in ("id", "start_minute", "end_minute")]
    )
    together = (F.col("start_minute_a") <= F.col("end_minute_b")) & (F.col("start_minute_b") <= F.col("end_minute_a"))
    links = near_segments(congested).join(side("a"), "a").join(side("b"), ["b", "date"]).filter(together)
    links = materialize(spark, links.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")), "congestion_areas")
    areas = connected_components(spark, links).withColumnRenamed("node", "id")
    return (
        placed.join(areas, "id", "left")
        .groupBy("date", F.coalesce("component", "id").alias("area"))
        .agg(
            F.min(F.struct("start_minute", "segment_id")).alias("first"),
            F.max("end_minute").alias("end_minute"),
            F.count("*").alias("episodes"),
            F.count_distinct("segment_id").alias("segments"),
            F.count_distinct("road").alias("roads"),
        )
        .select(
            "date", F.col("first.segment_id").alias("first_segment_id"), "first.start_minute", "end_minute", "episodes",
            "segments", "roads",
        )
    )
