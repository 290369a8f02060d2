"""Ingestion and incremental report maintenance on plain Parquet and CSV folders.

Each writer is idempotent: reruns replace what they cover and leave the rest,
and a durable record written *after* the data decides what counts as done,
so a job stopped at any point can be rerun from its record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.operators.dimension import fits_broadcast
from roadpulse.plans.report import canonical_names, daily_report, export_names, report_csv_schema, report_schema
from roadpulse.schema import KEY, READINGS_COLUMNS, READINGS_SCHEMA

# ---------------------------------------------------------------- quarantine

QUARANTINE_COLUMNS = ["dialect", "source_file", "clock_text", "reason"]


def quarantine_reason():
    """Why a canonical reading cannot be used: no usable time, else no speed."""
    return F.when(F.col("observed_at").isNull(), F.lit("bad_time")).when(
        F.col("speed").isNull(), F.lit("no_speed")
    )


def split_quarantine(readings_by_dialect: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """``(accepted, quarantined)`` over canonical readings of several dialects.

    Each input must keep its clock text (``canonical_readings(...,
    keep_clock_text=True)``).  Accepted rows carry every canonical column and
    their dialect; quarantined rows keep the dialect, delivery file, original
    clock text and the reason.
    """
    tagged = None
    for dialect, readings in readings_by_dialect.items():
        t = readings.withColumn("dialect", F.lit(dialect)).withColumn("reason", quarantine_reason())
        tagged = t if tagged is None else tagged.unionByName(t)
    accepted = tagged.filter(F.col("reason").isNull()).select(*READINGS_COLUMNS, "dialect")
    quarantined = tagged.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return accepted, quarantined


#: Date folders that one task writes side by side; the rows of any further dates are sorted by date first.
OPEN_DATES = 8


def write_by_date(rows: DataFrame, path: str, mode: str = "overwrite", within: list[str] | None = None) -> None:
    """Write rows as Parquet, one folder per date; a rerun replaces only its dates.

    ``within`` names further columns that divide a date's folder; a rerun then replaces only the divisions it holds.

    A task keeps the files of several dates open at once, since sorting its
    rows by date would hold them all in memory.
    """
    conf, name = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, OPEN_DATES)
    try:
        (
            rows.write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date", *(within or []))
            .parquet(path)
        )
    finally:
        conf.set(name, before)


def write_readings_by_date(accepted: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write canonical readings as Parquet, one folder per date; a rerun replaces only its dates.

    Each task writes its own rows into the date folders -- no shuffle, so a
    day holding most of the readings is still written by every task.
    """
    write_by_date(accepted, path, mode)


def read_readings_by_date(spark: SparkSession, path: str, extra: list[str] | None = None) -> DataFrame:
    cols = READINGS_COLUMNS + (extra or [])
    return spark.read.parquet(path).select(*cols)


# ---------------------------------------------------------------- report by date folders


def write_report_by_date(report: DataFrame, path: str, dialect: str = "current") -> None:
    """Write a report as CSV with a header row, one folder per date.

    Dynamic partition overwrite: a rerun replaces the folders of the dates in
    its input and leaves every other date untouched.
    """
    (
        export_names(report, dialect)
        .hint("rebalance", F.col("Date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy("Date")
        .csv(path)
    )


def read_report_by_date(spark: SparkSession, path: str, columns: list[str], dialect: str = "current") -> DataFrame:
    schema = report_csv_schema(columns, dialect)
    df = spark.read.schema(schema).option("header", True).csv(path)
    return canonical_names(df, dialect).select(*columns)


# ---------------------------------------------------------------- incremental per-file ingestion

_RECORD_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("run", T.StringType())])


def committed_files(spark: SparkSession, record_path: str) -> DataFrame:
    """Delivery files already committed, from the durable record (empty when there is none yet)."""
    try:
        return spark.read.schema(_RECORD_SCHEMA).parquet(record_path).select("source_file").distinct()
    except Exception as err:  # the record folder does not exist before the first commit
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], _RECORD_SCHEMA).select("source_file")
        raise


def pending_files(spark: SparkSession, readings: DataFrame, record_path: str) -> list[str]:
    """Delivery files not yet committed, in name order."""
    files = readings.select("source_file").distinct()
    return sorted(r.source_file for r in files.join(committed_files(spark, record_path), "source_file", "left_anti").collect())


def ingest_files(
    spark: SparkSession, readings: DataFrame, files: list[str], table_path: str, record_path: str, run_id: str
) -> None:
    """Ingest the rows of ``files`` and commit these together.

    The rows are written as one folder per file with dynamic partition
    overwrite -- so a file left half-written by a stopped run is replaced
    whole -- and only then are the files appended to the record.
    """
    (
        readings.filter(F.col("source_file").isin(files))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(table_path)
    )
    record = spark.createDataFrame([(f, run_id) for f in files], _RECORD_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(record_path)


def read_ingested(spark: SparkSession, table_path: str, record_path: str) -> DataFrame:
    """The ingested table, limited to committed files."""
    table = spark.read.parquet(table_path)
    done = committed_files(spark, record_path)
    return table.join(done, "source_file", "left_semi").select(*READINGS_COLUMNS)


# ---------------------------------------------------------------- report upsert by delivery file

_MERGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("date", T.DateType()),
    ]
)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows written under ``path``, or none where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # nothing written there yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def merge_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The durable record of merges: one row per merged file and date it touched."""
    return read_or_empty(spark, f"{table_path}/_merged", _MERGE_LOG_SCHEMA)


def current_versions(spark: SparkSession, table_path: str) -> DataFrame:
    """The current version of each date of the report table."""
    log = merge_log(spark, table_path).filter(F.col("date").isNotNull())
    return log.groupBy("date").agg(F.max("version").alias("version"))


def read_report_table(spark: SparkSession, table_path: str, columns: list[str]) -> DataFrame:
    """The report table as of the last committed merge.

    Data lives in ``data/version=N/date=D`` folders; each date is read at the
    version its latest merge wrote, a semi-join on (version, date) that
    prunes the other folders.
    """
    schema = report_schema(columns)
    current = current_versions(spark, table_path)
    rows = read_or_empty(
        spark, f"{table_path}/data", T.StructType([f for f in schema.fields if f.name != "date"]
                                                   + [T.StructField("version", T.IntegerType()), T.StructField("date", T.DateType())])
    )
    return rows.join(current, ["version", "date"], "left_semi").select(*columns)


def delivered_readings(spark: SparkSession, table_path: str, dates: list | None = None) -> DataFrame:
    """The readings stored beside the report table; with ``dates`` only their folders are read."""
    stored = spark.read.schema(READINGS_SCHEMA).parquet(f"{table_path}/readings").select(*READINGS_COLUMNS)
    return stored if dates is None else stored.filter(F.col("date").isin(dates))


def report_of_days(readings: DataFrame, segments: DataFrame, days: DataFrame, detail: str) -> DataFrame:
    """The daily report's rows of the segment-days listed in ``days``, each at most once.

    A few days are broadcast and pick their readings.  A longer list picks report rows instead: joined to the readings, it
    would have all of these shuffled and sorted by segment-day.
    """
    if fits_broadcast(days):
        return daily_report(readings.join(days, KEY, "left_semi"), segments, detail=detail)
    return daily_report(readings, segments, detail=detail).join(days, KEY, "left_semi")


def merge_file(
    spark: SparkSession,
    readings: DataFrame,
    segments: DataFrame,
    source_file: str,
    table_path: str,
    detail: str = "basic",
) -> bool:
    """Merge one delivery file into the report table; ``False`` when it was merged before.

    The file's rows are first stored with the earlier ones, by date.  The
    segment-days that they touch are recomputed from every row delivered up to
    and including that file (files in name order) and replace their old rows;
    all other rows are kept.  Only the dates the file touches are read and
    rewritten, as a new version of those dates; the merge log -- the durable
    record -- is appended last, so a stopped merge leaves the previous
    versions current and a rerun writes the same rows and version again.
    """
    log = merge_log(spark, table_path)
    if log.filter(F.col("source_file") == source_file).limit(1).count() > 0:
        return False
    last = log.agg(F.max("version").alias("v")).collect()[0].v
    version = (last or 0) + 1
    rows = readings.filter((F.col("source_file") == source_file) & F.col("date").isNotNull())
    write_by_date(rows, f"{table_path}/readings", within=["source_file"])
    stored = delivered_readings(spark, table_path)
    touched = stored.filter(F.col("source_file") == source_file).select(*KEY).distinct()
    dates = [r.date for r in touched.select("date").distinct().collect()]
    if dates:
        delivered = delivered_readings(spark, table_path, dates).filter(F.col("source_file") <= source_file)
        fresh = report_of_days(delivered, segments, touched, detail)
        touched_dates = spark.createDataFrame([(d,) for d in dates], "date date")
        old = (
            read_report_table(spark, table_path, fresh.columns)
            .join(F.broadcast(touched_dates), "date", "left_semi")
            .join(touched, KEY, "left_anti")
        )
        merged = old.unionByName(fresh)
        merged.hint("rebalance", F.col("date")).write.mode("overwrite").partitionBy("date").parquet(
            f"{table_path}/data/version={version}"
        )
    entries = [(source_file, version, d) for d in dates] or [(source_file, version, None)]
    spark.createDataFrame(entries, _MERGE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table_path}/_merged")
    return True
