"""Session settings the jobs rely on, and the shared folder for cut lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder for staged tables and lineage cuts.

    ``spark.checkpoint.dir`` when the session names one, else a folder below the
    session's warehouse (``spark.sql.warehouse.dir``).  On a cluster the warehouse must then
    lie on shared storage: a machine-local folder would be missing on other machines."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        wh = spark.conf.get("spark.sql.warehouse.dir")
        if wh.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set spark.checkpoint.dir to shared storage; {wh} is local to one machine")
        root = f"{wh.rstrip('/')}/daytally-staging"
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the staging root for one job's table or models."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def stage(df, label: str):
    """Write ``df`` to a fresh shared folder and read it back: the result no longer
    depends on the plan that produced it, so lost executors recompute nothing upstream
    and repeated use (many model fits) reads the staged files."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
