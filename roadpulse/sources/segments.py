"""Segment-map releases.

The map lists each road segment once per release with its length, name,
direction, road class and county.  Deliveries repeat rows, and an id can be
listed twice with different values.  A clean release keeps exact repeats once
and rejects ids whose rows conflict, so that a join on ``segment_id`` never
multiplies readings.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.schema import SEGMENTS_SCHEMA

# Map header names (compared in lower case without punctuation) to canonical names.
MAP_HEADERS = {
    "xdsegid": "segment_id",
    "miles": "miles",
    "roadname": "road_name",
    "bearing": "bearing",
    "frc": "frc",
    "county": "county",
}


def _norm(name: str) -> str:
    return re.sub(r"[^a-z0-9]", "", name.lower())


def _id_column(segment_map: DataFrame) -> str:
    for c in segment_map.columns:
        if _norm(c) == "xdsegid":
            return c
    raise ValueError(f"segment map without an XDSegID column: {segment_map.columns}")


def read_segment_map(spark, paths, fmt: str = "parquet") -> DataFrame:
    """Read segment-map files as delivered.

    CSV is read with its header and every column as text (no inference);
    ``segment_map_release`` then binds columns by name and casts them with
    ``try_cast``.  A map file of a single release may lack a release column;
    pass ``release=None`` to ``segment_map_release`` for it.
    """
    if fmt == "parquet":
        return spark.read.parquet(*([paths] if isinstance(paths, str) else paths))
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", False).option("enforceSchema", False).csv(paths)
    raise ValueError(f"unsupported map format {fmt!r}")


def _release_rows(segment_map: DataFrame, release: str | None) -> DataFrame:
    if release is None:
        return segment_map
    rel = [c for c in segment_map.columns if _norm(c) == "release"]
    if not rel:
        raise ValueError("segment map has no release column")
    return segment_map.filter(F.col(f"`{rel[0]}`") == F.lit(release))


def segment_map_release(segment_map: DataFrame, release: str | None = "18_1") -> tuple[DataFrame, DataFrame]:
    """Clean one release: ``(segments, rejects)``.

    ``segments`` has one row per accepted id with the columns of
    ``SEGMENTS_SCHEMA``.  Rows equal in every column count once; an id still
    listed with differing rows (NULL equal to NULL) is rejected, and all of
    its raw rows go to ``rejects``.  One aggregate decides both: per id the
    least and greatest whole row are equal exactly when every row is equal.
    ``release=None`` takes every row (a map file of a single release).
    """
    rows = _release_rows(segment_map, release)
    id_col = _id_column(rows)
    whole = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    per_id = rows.groupBy(F.col(f"`{id_col}`").alias("__id")).agg(
        F.min(whole).alias("__lo"), F.max(whole).alias("__hi")
    )
    same = F.col("__lo").eqNullSafe(F.col("__hi"))
    by_norm = {_norm(c): c for c in rows.columns}
    cols = []
    for field in SEGMENTS_SCHEMA.fields:
        src = next((by_norm[n] for n, t in MAP_HEADERS.items() if t == field.name and n in by_norm), None)
        c = F.col("__lo").getField(src) if src is not None else F.lit(None)
        cols.append(c.try_cast(field.dataType).alias(field.name))
    segments = per_id.filter(same).select(*cols)
    rejected_ids = per_id.filter(~same).select(F.col("__id").alias(id_col))
    rejects = rows.join(rejected_ids, on=id_col, how="left_semi")
    return segments, rejects


def segment_ends(segment_map: DataFrame, release: str | None = "18_1") -> DataFrame:
    """Start and end coordinates in degrees of a release's accepted segments that have all four."""
    names = {"StartLat": "start_lat", "StartLong": "start_long", "EndLat": "end_lat", "EndLong": "end_long"}
    segments, _ = segment_map_release(segment_map, release)
    rows = _release_rows(segment_map, release)
    located = rows.select(
        F.col(f"`{_id_column(rows)}`").cast("bigint").alias("segment_id"), *[F.col(c).alias(name) for c, name in names.items()]
    )
    return located.dropna().distinct().join(segments, "segment_id", "left_semi")


def map_duplicate_ids(segment_map: DataFrame) -> DataFrame:
    """Ids listed more than once within one release, exact repeats told from conflicts.

    One row per (release, segment_id) with two or more rows: ``rows``,
    ``distinct_rows`` (whole rows, NULL equal to NULL), ``conflicting`` and the
    range of non-NULL miles.  Exact repeats are first collapsed map-side, so
    the shuffle carries distinct rows only.
    """
    id_col = _id_column(segment_map)
    rel = next(c for c in segment_map.columns if _norm(c) == "release")
    miles = next(c for c in segment_map.columns if _norm(c) == "miles")
    distinct_rows = segment_map.groupBy(*[F.col(f"`{c}`") for c in segment_map.columns]).agg(
        F.count(F.lit(1)).alias("__copies")
    )
    return (
        distinct_rows.groupBy(F.col(f"`{rel}`").alias("release"), F.col(f"`{id_col}`").cast("bigint").alias("segment_id"))
        .agg(
            F.sum("__copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min(F.col(f"`{miles}`")).alias("min_miles"),
            F.max(F.col(f"`{miles}`")).alias("max_miles"),
        )
        .filter(F.col("rows") >= 2)
        .select(
            "release",
            "segment_id",
            F.col("rows").cast("bigint").alias("rows"),
            "distinct_rows",
            (F.col("distinct_rows") > 1).alias("conflicting"),
            "min_miles",
            "max_miles",
        )
    )


def map_release_diff(segment_map: DataFrame, old: str = "18_2", new: str = "20_1") -> DataFrame:
    """Segments added, removed or changed in length between two cleaned releases.

    One row per segment in exactly one release, or whose miles differ (NULL
    differs from a number, NULL equals NULL); unchanged segments are not listed.
    """
    old_seg, _ = segment_map_release(segment_map, old)
    new_seg, _ = segment_map_release(segment_map, new)
    o = old_seg.select("segment_id", F.col("miles").alias("miles_old"), F.lit(True).alias("__in_old"))
    n = new_seg.select("segment_id", F.col("miles").alias("miles_new"), F.lit(True).alias("__in_new"))
    both = o.join(n, "segment_id", "full_outer")
    status = (
        F.when(F.col("__in_old").isNull(), F.lit("added"))
        .when(F.col("__in_new").isNull(), F.lit("removed"))
        .when(~F.col("miles_old").eqNullSafe(F.col("miles_new")), F.lit("changed"))
    )
    return (
        both.select("segment_id", status.alias("status"), "miles_old", "miles_new")
        .filter(F.col("status").isNotNull())
    )


# Reference SQL (DuckDB dialect) of one clean map release over ``segment_map``.
SEGMENT_RELEASE_SQL_TEMPLATE = """SELECT CAST(XDSegID AS BIGINT) AS segment_id, any_value(Miles) AS miles,
       any_value(RoadName) AS road_name, any_value(Bearing) AS bearing,
       CAST(any_value(FRC) AS INTEGER) AS frc, any_value(County) AS county
FROM (SELECT DISTINCT * FROM segment_map WHERE release = '{release}') d
GROUP BY XDSegID
HAVING count(*) = 1"""
SEGMENTS_18_1_SQL = SEGMENT_RELEASE_SQL_TEMPLATE.format(release="18_1")
SEGMENTS_18_2_SQL = SEGMENT_RELEASE_SQL_TEMPLATE.format(release="18_2")
SEGMENTS_20_1_SQL = SEGMENT_RELEASE_SQL_TEMPLATE.format(release="20_1")

MAP_DUPLICATE_IDS_SQL = """SELECT release, CAST(XDSegID AS BIGINT) AS segment_id, sum(copies) AS rows,
       count(*) AS distinct_rows, count(*) > 1 AS conflicting, min(Miles) AS min_miles, max(Miles) AS max_miles
FROM (SELECT segment_map.*, count(*) AS copies FROM segment_map GROUP BY ALL) d
GROUP BY release, XDSegID
HAVING sum(copies) >= 2"""
