"""Headed daily CSV datasets: reading them as raw text and writing them back."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daytally.operators.facts import MEASURES

DAILY_TEXT_COLUMNS = ["date", *MEASURES]
# Marks no value: every field, empty ones included, is kept as the text that was read.
_NO_NULL_TEXT = "\u0000\u0000"


class DatasetError(ValueError):
    """A daily dataset that cannot be used at all."""


def read_daily_csv(spark: SparkSession, path: str, user_id: int | None = None) -> DataFrame:
    """Read headed daily CSV files as text, selecting the required columns by name.

    Values are not trimmed, cast or dropped; extra columns are ignored.  Every file is read
    by its own header: files with equal headers are read together.  An empty file set, an
    empty file, or one lacking a required column, raises ``DatasetError``."""
    try:
        with ThreadPoolExecutor(16) as pool:
            headers = dict(pool.map(partial(_first_line, spark), spark.read.text(path).inputFiles()))
    except Exception as exc:
        raise DatasetError(f"cannot read daily dataset {path}: {exc}") from exc
    if not headers or None in headers.values():
        raise DatasetError(f"daily dataset {path} has no files, or empty ones")
    alike: dict[str, list[str]] = {}
    for file, header in headers.items():
        alike.setdefault(header, []).append(re.sub(r"([\\*?{}\[\]])", r"\\\1", file))  # names, not patterns
    return reduce(DataFrame.unionByName, [_read_alike(spark, group, user_id) for group in alike.values()])


def _first_line(spark: SparkSession, file: str) -> tuple[str, str | None]:
    """A file's plain path and header, given its encoded path; the header of an empty file is
    None.  Nothing beyond the first block of text is read."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        return path.toString(), jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()


def _read_alike(spark: SparkSession, files: list[str], user_id: int | None) -> DataFrame:
    """Files that share one header."""
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("nullValue", _NO_NULL_TEXT).option("mode", "FAILFAST").csv(files))
    missing = [c for c in DAILY_TEXT_COLUMNS if c not in raw.columns]
    if missing:
        raise DatasetError(f"{files[0]} lacks columns: {missing}")
    cols = [F.col(c).cast("string").alias(c) for c in DAILY_TEXT_COLUMNS]
    uid = F.col("user_id").cast("long") if "user_id" in raw.columns else F.lit(user_id).cast("long")
    return raw.select(F.input_file_name().alias("source_file"), uid.alias("user_id"), *cols)


def daily_csv_scan(rows: DataFrame) -> DataFrame:
    """Distinct raw daily rows with source_file, user_id, date and the 14 measures as text."""
    missing = [c for c in ["source_file", "user_id", *DAILY_TEXT_COLUMNS] if c not in rows.columns]
    if missing:
        raise DatasetError(f"daily rows lack columns: {missing}")
    return rows.select(
        F.col("source_file").cast("string"), F.col("user_id").cast("long"),
        *[F.col(c).cast("string") for c in DAILY_TEXT_COLUMNS],
    ).distinct()


DAILY_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES]
)
