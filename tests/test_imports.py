"""Imported daily files: CSV reading by column name, quarantine and the report."""

import os

import pytest
from pyspark.sql import functions as F

from daytally.operators.facts import MEASURES
from daytally.plans import jobs
from daytally.session import scratch_path
from daytally.sources import snapshots as SN
from daytally.sources.csv import DatasetError, read_daily_csv


def test_csv_round_trip_and_quarantine(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = spark.read.parquet(f"{root}/daily_import.parquet")
    folder = scratch_path(spark, "csv-in")
    # Columns written in another order, with an extra column, as a foreign export might.
    rows.withColumn("extra", F.lit("x")).select("extra", "user_id", *reversed(["date", *MEASURES])) \
        .write.option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(folder)
    back = read_daily_csv(spark, folder)
    assert back.columns[2:] == ["date", *MEASURES]
    a = rows.select("user_id", "date", *MEASURES).fillna("")
    b = back.select("user_id", "date", *MEASURES).fillna("")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    out = scratch_path(spark, "import-out")
    report = jobs.import_validate(spark, root, out_dir=out)
    fatal = {r.user_id for r in report.where(F.col("fatal").isNotNull()).collect()}
    rejects = SN.read_current(spark, out, "import_rejects")
    assert {r.user_id for r in rejects.select("user_id").distinct().collect()} == fatal


def test_missing_column_fails(spark):
    folder = scratch_path(spark, "csv-bad")
    spark.createDataFrame([("2026-01-01", "7")], "date string, sleep_hours string") \
        .write.option("header", True).csv(folder)
    with pytest.raises(DatasetError):
        read_daily_csv(spark, folder, user_id=1)
