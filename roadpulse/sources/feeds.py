"""Speed-feed readers.

The feed comes in two header dialects.  The older one names the clock column
``central_time`` (``CentralTime`` in CSV deliveries) and also carries a UTC time
that is not the clock to use; the current one names it ``time``.  Both are
mapped by header name -- never by position -- onto one canonical readings
schema (``roadpulse.schema.READINGS_SCHEMA``).  Values are cast with
``try_cast``, so a bad number becomes NULL and the job goes on.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.clock import clock_time, minute_of_day, reading_date
from roadpulse.schema import CURRENT_RAW_SCHEMA, LEGACY_RAW_SCHEMA, READINGS_SCHEMA

RAW_SCHEMAS = {"legacy": LEGACY_RAW_SCHEMA, "current": CURRENT_RAW_SCHEMA}

# Header names of each dialect, compared in lower case with anything but
# letters and digits removed, mapped to canonical names.  "clock_text" is the
# time text the clock is parsed from.
_COMMON_HEADERS = {
    "code": "segment_id",
    "speed": "speed",
    "average": "average_speed",
    "reference": "reference_speed",
    "score": "score",
    "cvalue": "confidence",
    "segmentclosed": "closed",
    "sourcefile": "source_file",
}
DIALECT_HEADERS = {
    "legacy": {**_COMMON_HEADERS, "centraltime": "clock_text", "travel": "travel_minutes"},
    "current": {**_COMMON_HEADERS, "time": "clock_text", "traveltimeminutes": "travel_minutes"},
}


def normalize_header(name: str) -> str:
    return re.sub(r"[^a-z0-9]", "", name.lower())


def detect_dialect(columns: list[str]) -> str:
    """``legacy`` when a central-time column is present, else ``current``.

    The older dialect may also carry a column named ``Time`` that is not the
    clock, so the test looks for the central-time column, never for ``time``.
    """
    names = {normalize_header(c) for c in columns}
    if "centraltime" in names:
        return "legacy"
    if "time" in names:
        return "current"
    raise ValueError(f"not a speed feed: no clock column among {columns}")


def _source(raw: DataFrame, canonical: str, headers: dict[str, str]) -> Column | None:
    by_norm = {normalize_header(c): c for c in raw.columns}
    for norm, target in headers.items():
        if target == canonical and norm in by_norm:
            return F.col(f"`{by_norm[norm]}`")
    return None


def canonical_readings(
    raw: DataFrame, dialect: str | None = None, keep_clock_text: bool = False, keep: list[str] | None = None
) -> DataFrame:
    """Canonical readings from a raw feed DataFrame of either dialect.

    One row per input row.  ``observed_at`` is the clock time as written
    (``clock_time``); ``date`` and ``minute`` derive from it and are NULL with
    it.  Columns missing from the input are NULL, except ``source_file``,
    which falls back to the name of the file the row was read from.
    ``keep_clock_text`` adds the original time text as ``clock_text``;
    ``keep`` passes further input columns through unchanged.
    """
    dialect = dialect or detect_dialect(raw.columns)
    headers = DIALECT_HEADERS[dialect]
    clock_src = _source(raw, "clock_text", headers)
    if clock_src is None:
        raise ValueError(f"{dialect} feed without a clock column: {raw.columns}")
    clock = clock_src.cast("string")
    # Parse each clock text once.  A generator's output is a plan attribute,
    # so the optimizer cannot inline the parse back into every filter and
    # projection that uses the time, its date or its minute.
    raw = raw.select("*", F.inline(F.array(F.struct(clock_time(clock).alias("__observed_at")))))
    observed = F.col("__observed_at")
    cols: list[Column] = []
    for field in READINGS_SCHEMA.fields:
        name = field.name
        if name == "observed_at":
            c = observed
        elif name == "date":
            c = reading_date(observed)
        elif name == "minute":
            c = minute_of_day(observed)
        else:
            src = _source(raw, name, headers)
            if src is None:
                c = F.input_file_name() if name == "source_file" else F.lit(None)
            else:
                c = src
            c = c.try_cast(field.dataType)
        cols.append(c.alias(name))
    if keep_clock_text:
        cols.append(clock.alias("clock_text"))
    cols += [F.col(f"`{c}`") for c in keep or []]
    return raw.select(*cols)


def read_raw_feed(spark: SparkSession, paths: str | list[str], fmt: str = "parquet", dialect: str | None = None) -> DataFrame:
    """Read feed files as delivered.

    Parquet is read with the declared layout of ``dialect`` when one is given
    (binding by name), else with the files' own schema.  CSV is read with its
    header and every column as text -- no schema inference -- and all files
    of one call must share one header layout; a file whose header differs
    fails the read instead of being bound by position.
    """
    if fmt == "parquet":
        reader = spark.read.schema(RAW_SCHEMAS[dialect]) if dialect else spark.read
        return reader.parquet(*([paths] if isinstance(paths, str) else paths))
    if fmt == "csv":
        return (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("enforceSchema", False)
            .csv(paths)
        )
    raise ValueError(f"unsupported feed format {fmt!r}")


def read_feed(spark: SparkSession, paths: str | list[str], fmt: str = "parquet", dialect: str | None = None) -> DataFrame:
    """Read feed files of either dialect into canonical readings."""
    raw = read_raw_feed(spark, paths, fmt, dialect)
    return canonical_readings(raw, dialect)


# Reference SQL (DuckDB dialect) of the canonical readings over the raw
# tables ``speed_feed`` and ``legacy_feed``; used to test the readers.
CLOCK_SQL_TEMPLATE = (
    "CASE WHEN regexp_full_match(substr({t}, 1, 19), "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime(replace(substr({t}, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END"
)
_READINGS_SQL = """SELECT segment_id, observed_at, CAST(observed_at AS DATE) AS date,
       CAST(hour(observed_at) * 60 + minute(observed_at) AS INTEGER) AS minute,
       speed, average_speed, reference_speed, travel_minutes, score, confidence, closed, source_file{extra_out}
FROM (SELECT CAST(code AS BIGINT) AS segment_id, CAST({clock} AS TIMESTAMP) AS observed_at,
             CAST(speed AS DOUBLE) AS speed, CAST(average AS DOUBLE) AS average_speed,
             CAST(reference AS DOUBLE) AS reference_speed, CAST({travel} AS DOUBLE) AS travel_minutes,
             CAST(score AS INTEGER) AS score, CAST(c_value AS DOUBLE) AS confidence,
             CAST(segment_closed AS BOOLEAN) AS closed, source_file{extra_in}
      FROM {table}) raw_rows"""
READINGS_CURRENT_SQL = _READINGS_SQL.format(
    clock=CLOCK_SQL_TEMPLATE.format(t="time"), travel="travel_time_minutes", table="speed_feed", extra_in="", extra_out=""
)
# The same, keeping the original time text as clock_text.
READINGS_CURRENT_WITH_TEXT_SQL = _READINGS_SQL.format(
    clock=CLOCK_SQL_TEMPLATE.format(t="time"),
    travel="travel_time_minutes",
    table="speed_feed",
    extra_in=", time AS clock_text",
    extra_out=", clock_text",
)
READINGS_LEGACY_SQL = _READINGS_SQL.format(
    clock=CLOCK_SQL_TEMPLATE.format(t="central_time"), travel="travel", table="legacy_feed", extra_in="", extra_out=""
)
READINGS_SPRING_SQL = READINGS_CURRENT_SQL.replace("FROM speed_feed", "FROM spring_feed")
