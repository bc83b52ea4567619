"""Versioned outputs: each write goes to a fresh folder, then a pointer names it.

A table ``name`` under ``base`` is published as ``base/name/v-<id>``; the text table
``base/name/current`` lists the committed versions with rising numbers, and the last one
counts.  Readers follow it, so they see the previous version until the new one is complete,
a rerun after a stop simply publishes again, and nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on whatever storage the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(target)


def _pointer(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}/current"


def _commits(spark: SparkSession, base: str, name: str) -> list[tuple[int, str]]:
    """Numbers and folders of all committed versions; none before the first commit.  Any
    other read error is raised: it must not pass for an empty table."""
    try:
        lines = [r[0] for r in spark.read.text(_pointer(base, name)).collect()]
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return sorted((int(number), path) for number, _, path in (line.partition(" ") for line in lines))


def commit(spark: SparkSession, base: str, name: str, path: str) -> None:
    """Make a complete folder the current version of ``name``."""
    number = max((n for n, _ in _commits(spark, base, name)), default=0) + 1
    spark.createDataFrame([(f"{number} {path}",)], "line string").coalesce(1) \
        .write.mode("append").text(_pointer(base, name))


def versions(spark: SparkSession, base: str, name: str) -> list[str]:
    """Folders of all committed versions, the current one last."""
    return [path for _, path in _commits(spark, base, name)]


def current_path(spark: SparkSession, base: str, name: str) -> str | None:
    """The committed version's folder, or None before the first commit."""
    committed = versions(spark, base, name)
    return committed[-1] if committed else None


def publish(df: DataFrame, base: str, name: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of ``name`` and commit it; returns its folder."""
    spark = df.sparkSession
    path = f"{base.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
    df.write.format(fmt).option("header", True).save(path)
    commit(spark, base, name, path)
    return path


def read_current(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame | None:
    path = current_path(spark, base, name)
    if path is None:
        return None
    return spark.read.format(fmt).option("header", True).load(path)
