"""The nightly refresh resumes after a stop without applying any feed twice."""

import os

from pyspark.sql import functions as F

from daytally.plans import maintenance
from daytally.session import scratch_path
from daytally.sources import snapshots as SN


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_resume_equals_single_run(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    once = scratch_path(spark, "refresh-once")
    full = maintenance.log_snapshot_refresh(spark, root, out_dir=once)
    resumed = scratch_path(spark, "refresh-resumed")
    first = maintenance.log_snapshot_refresh(spark, root, out_dir=resumed,
                                             feeds_to_run=("habit_changes",))
    assert [r.feed for r in first.collect()] == ["habit_changes"]
    again = maintenance.log_snapshot_refresh(spark, root, out_dir=resumed)
    assert rows(again) == rows(full)
    rerun = maintenance.log_snapshot_refresh(spark, root, out_dir=resumed)
    assert rows(rerun) == rows(full)
    for feed, table in [("mark_changes", "habit_records"), ("block_changes", "time_blocks"),
                        ("day_changes", "daily_records")]:
        a = SN.read_current(spark, once, f"{feed}__{table}")
        b = SN.read_current(spark, resumed, f"{feed}__{table}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    report = {r.feed: r for r in full.collect()}
    assert all(r.applied + r.rejected == r.changes for r in report.values())
    assert full.where(F.col("changes") == 0).count() == 0
