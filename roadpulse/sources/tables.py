"""Locating the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadpulse.schema import CURRENT_RAW_SCHEMA, LEGACY_RAW_SCHEMA

# Declared layouts of the stored tables; a declared schema binds columns by
# name and skips any schema discovery on read.
_DECLARED = {
    "speed_feed": CURRENT_RAW_SCHEMA,
    "legacy_feed": LEGACY_RAW_SCHEMA,
    "spring_feed": CURRENT_RAW_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir``, with its declared schema when it has one."""
    reader = spark.read
    if name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    return reader.parquet(table_path(data_dir, name))
