"""Output folders for jobs that write files.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``; every run takes a fresh sub-folder, so a run never
overwrites another run's output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is configured."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext
            base = None
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for jobs that write files")
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/roadpulse/{job}/{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df, job: str):
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    Cuts the lineage before iterative work (model fitting reads its input
    many times) and survives lost executors, unlike an in-memory copy.
    """
    path = run_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
