"""One history of the segment map over all its releases.

Each segment has a numbered version for every longest run of successive releases that list it with the same length,
road, direction, class and county.  A segment missing from a release starts a new version when it returns.  The history
is kept in a folder and grows one release at a time: ``history/<load>`` holds it as of one load, and ``loads`` names the
loads in order.  That record is written last, so a stopped load leaves the history as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.plans.ingest import read_or_empty
from roadpulse.plans.network import road_key

VALUES = ["miles", "road", "bearing", "frc", "county"]
HISTORY_COLUMNS = ["segment_id", "version", "first_release", "last_release", "is_current", *VALUES]
_LOADS = "number int, release string, folder string"


def _listed(segments: DataFrame) -> DataFrame:
    return segments.withColumn("road", road_key(F.col("road_name"))).select("segment_id", *VALUES)


def _same_values(a: Column, b: Column) -> Column:
    same = F.lit(True)
    for name in VALUES:
        same = same & a[name].eqNullSafe(b[name])
    return same


def history_at_once(releases: list[tuple[str, DataFrame]]) -> DataFrame:
    """The history of clean ``releases`` (name, segments), oldest first."""
    rows = None
    for number, (name, segments) in enumerate(releases):
        listed = _listed(segments).select("segment_id", F.lit(number).alias("number"), F.lit(name).alias("release"),
                                          F.struct(*VALUES).alias("now"))
        rows = listed if rows is None else rows.unionByName(listed)
    in_order = Window.partitionBy("segment_id").orderBy("number")
    before = F.lag(F.struct("number", "now")).over(in_order)
    follows = (before["number"] == F.col("number") - 1) & _same_values(before["now"], F.col("now"))
    runs = rows.withColumn("starts", (~F.coalesce(follows, F.lit(False))).cast("int"))
    runs = runs.withColumn("version", F.sum("starts").over(in_order).cast("int"))
    return (
        runs.groupBy("segment_id", "version")
        .agg(
            F.min_by("release", "number").alias("first_release"),
            F.max_by("release", "number").alias("last_release"),
            F.first("now").alias("now"),
        )
        .withColumn("is_current", F.col("last_release") == releases[-1][0])
        .select(*HISTORY_COLUMNS[:5], "now.*")
    )


def extend_history(history: DataFrame, previous: str | None, segments: DataFrame, release: str) -> DataFrame:
    """``history``, whose latest release is ``previous``, with the clean ``segments`` of the next release.

    A segment's versions travel as one array, at most one entry per release, so the two meet in a single join.
    """
    known = history.groupBy("segment_id").agg(
        F.array_sort(F.collect_list(F.struct("version", "first_release", "last_release", *VALUES))).alias("versions")
    )
    both = known.join(_listed(segments).select("segment_id", F.struct(*VALUES).alias("now")), "segment_id", "full_outer")
    versions, now = F.coalesce("versions", F.array()), F.col("now")
    last = F.element_at("versions", -1)
    follows = F.coalesce((last["last_release"] == F.lit(previous)) & _same_values(last, now), F.lit(False))

    def entry(version: Column, first: Column) -> Column:
        fields = [version.cast("int").alias("version"), first.alias("first_release"), F.lit(release).alias("last_release")]
        return F.array(F.struct(*fields, *[now[name].alias(name) for name in VALUES]))

    extended = F.concat(F.slice("versions", F.lit(1), F.size("versions") - 1), entry(last["version"], last["first_release"]))
    added = F.concat(versions, entry(F.size(versions) + 1, F.lit(release)))
    result = F.when(now.isNull(), F.col("versions")).when(follows, extended).otherwise(added)
    return (
        both.select("segment_id", F.inline(result))
        .withColumn("is_current", F.col("last_release") == release)
        .select(*HISTORY_COLUMNS)
    )


def _loads(spark: SparkSession, path: str) -> list:
    """The latest load of each release in the stored history, oldest release first: a few rows."""
    latest = {}
    for load in sorted(read_or_empty(spark, f"{path}/loads", _LOADS).collect(), key=lambda r: r.number):
        latest[load.release] = load
    return list(latest.values())


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history as of its last load."""
    return spark.read.parquet(f"{path}/history/{_loads(spark, path)[-1].folder}")


def load_release(spark: SparkSession, path: str, segments: DataFrame, release: str) -> None:
    """Add the next release to the history in folder ``path``.

    Loading the latest release again starts from the history before it: the same rows change nothing, corrected rows
    take the place of the earlier ones.  An older release can't be loaded again.
    """
    loads = _loads(spark, path)
    number = max([load.number for load in loads], default=0) + 1
    if release in [load.release for load in loads[:-1]]:
        raise ValueError(f"release {release} is older than the latest in the history, {loads[-1].release}")
    before = loads[:-1] if loads and loads[-1].release == release else loads
    if before:
        history = spark.read.parquet(f"{path}/history/{before[-1].folder}")
        merged = extend_history(history, before[-1].release, segments, release)
    else:
        merged = history_at_once([(release, segments)])
    folder = uuid.uuid4().hex
    merged.write.mode("errorifexists").parquet(f"{path}/history/{folder}")
    spark.createDataFrame([(number, release, folder)], _LOADS).coalesce(1).write.mode("append").parquet(f"{path}/loads")
