"""Change feeds, streams, incremental tables and files on small hand-built inputs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from daytally.operators import blocks as B
from daytally.operators import changes as C
from daytally.operators import facts as R
from daytally.operators import habits as H
from daytally.operators import models as MD
from daytally.operators import quality as Q
from daytally.plans import jobs, maintenance
from daytally.sources import csv as CSV
from daytally.sources import snapshots as SN
from daytally.streaming.conflicts import block_conflicts_stream
from daytally.streaming.days import day_changes_stream

D, T = dt.date, dt.datetime
DAY = D(2025, 4, 7)
BLOCKS = ("block_id long, user_id long, date date, start_min int, end_min int, task_name string, category string, "
          "priority int, completed boolean, created_at timestamp_ntz")
BLOCK_CHANGES = ("seq long, changed_at timestamp_ntz, op string, block_id long, user_id long, date string, start_time string, "
                 "end_time string, task_name string, category string, priority string")
RECORDS = ("user_id long, date date, sleep_hours double, energy_level int, mood_score int, exercise_minutes double, "
           "interruptions int, journal string, productivity_score double, updated_at timestamp_ntz")
DAY_CHANGES = ("seq long, changed_at timestamp_ntz, op string, user_id long, date string, sleep_hours string, energy_level string, "
               "mood_score string, exercise_minutes string, interruptions string, journal string, productivity_score string, "
               "clear array<string>")


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def blocks(spark, n=40):
    return spark.createDataFrame(
        [(i, i % 3, DAY + dt.timedelta(i % 2), 17 * i % 200, 17 * i % 200 + 30, "t", "work", 2, i % 5 > 0, T(2025, 1, 1 + i % 28))
         for i in range(n)], BLOCKS)


def test_block_ids_stay_unique_and_new_blocks_are_stamped(spark):
    stored = blocks(spark, 2)
    at = [T(2025, 5, d) for d in range(1, 6)]
    feed = spark.createDataFrame([
        (1, at[0], "add", 1, 9, "2025-4-7", "20:00", "21:00", "taken id", None, None),
        (2, at[1], "add", 70, 5, "2025-4-7", "10:00", "11:00", "new", None, None),
        (3, at[2], "add", 70, 6, "2025-4-7", "10:00", "11:00", "same new id", None, None)], BLOCK_CHANGES)
    applied = C.apply_block_changes(stored, feed)
    assert {r.seq: r.accepted for r in applied.results.collect()} == {1: False, 2: True, 3: False}
    assert {r.block_id: (r.user_id, r.created_at) for r in applied.snapshot.collect()} == {
        0: (0, T(2025, 1, 1)), 1: (1, T(2025, 1, 2)), 70: (5, at[1])}


def day_feed(spark):
    rows = [(1, "record", 1, "7", []), (2, "delete", 1, None, []), (3, "record", 2, "25", []), (4, "record", 3, "6", []),
            (5, "delete", 3, None, []), (6, "record", 3, "5", []), (7, "dance", 3, None, [])]
    return spark.createDataFrame([(s, T(2025, 5, 1), op, u, "2025-4-7", v, *[None] * 6, c) for s, op, u, v, c in rows], DAY_CHANGES)


def test_only_deleted_days_lose_their_photos(spark):
    """User 1's day is created and deleted by the feed, user 2's change is invalid, and user
    3's day is created again after its deletion."""
    applied = C.apply_day_changes(spark.createDataFrame([], RECORDS), day_feed(spark), D(2025, 6, 1))
    assert [(r.user_id, r.date) for r in applied.extra["deleted_days"].collect()] == [(1, DAY)]


def test_block_stream_equals_batch_however_files_arrive(spark, tmp_path):
    table, source, work = blocks(spark), str(tmp_path / "source"), str(tmp_path / "work")
    for i in range(3):
        table.where(F.col("block_id") % 3 == i).repartition(4).write.parquet(f"{source}/slice-{i}")
        seen = table.where(F.col("block_id") % 3 <= i)
        assert same(block_conflicts_stream(spark, source, work, table.schema), B.block_conflicts(seen))


def test_day_stream_equals_batch_with_its_rejections(spark, tmp_path):
    feed, source, work = day_feed(spark), str(tmp_path / "source"), str(tmp_path / "work")
    records = spark.createDataFrame([(2, DAY, 8.0, *[None] * 6, T(2025, 4, 8))], RECORDS)
    for i, part in enumerate((F.col("seq") > 4, F.col("seq") <= 4, F.col("seq") == 2)):
        feed.where(part).write.parquet(f"{source}/slice-{i}")
        applied = day_changes_stream(spark, records, source, work, feed.schema, D(2025, 6, 1))
    batch = C.apply_day_changes(records, feed, D(2025, 6, 1))
    assert same(applied.snapshot, batch.snapshot) and same(applied.results, batch.results)
    assert {r.seq for r in applied.results.where("not accepted").collect()} == {3, 7}


def test_incremental_facts_follow_removed_rows(spark, tmp_path):
    habits = spark.createDataFrame([(1, 0, "h", None, "daily", DAY, False, T(2025, 1, 1))],
                                   "habit_id long, user_id long, name string, description string, schedule string, "
                                   "start_date date, archived boolean, created_at timestamp_ntz")
    marks = spark.createDataFrame([(1, 0, DAY, True, None, T(2025, 4, 7))],
                                  "habit_id long, user_id long, date date, completed boolean, note string, updated_at timestamp_ntz")
    records = spark.createDataFrame([(7, DAY, 8.0, *[None] * 6, T(2025, 4, 8))], RECORDS)
    table = blocks(spark)
    steps = [(marks, table, records), (marks.limit(0), table.where("user_id != 1"), records),
             (marks, table.where("user_id != 1 and block_id != 3").withColumn("end_min", F.col("end_min") + 5), records.limit(0))]
    for m, b, r in steps:
        found = maintenance.facts_refresh(spark, habits, m, b, r, str(tmp_path))
        assert same(found, R.daily_facts(habits, m, b, r))


def test_versions_switch_whole_and_errors_are_not_emptiness(spark, tmp_path):
    base = str(tmp_path)
    assert SN.read_current(spark, base, "t") is None
    for n in (1, 2):
        SN.publish(spark.range(n), base, "t")
    assert SN.read_current(spark, base, "t").count() == 2
    (tmp_path / "t" / "current" / "part-broken.txt").write_text("not a version\n")
    with pytest.raises(ValueError):
        SN.read_current(spark, base, "t")


def test_csv_files_are_read_by_their_own_headers(spark, tmp_path):
    columns = CSV.DAILY_TEXT_COLUMNS
    (tmp_path / "a.csv").write_text(",".join(columns) + "\n" + ",".join(columns) + "\n")
    (tmp_path / "b.csv").write_text(",".join(["extra", *columns[::-1]]) + "\n" + ",".join(["-", *columns[::-1]]) + "\n")
    rows = CSV.read_daily_csv(spark, str(tmp_path), 4).collect()
    assert len(rows) == 2 and all(r[c] == c for r in rows for c in columns)
    (tmp_path / "c.csv").write_text(",".join(columns[1:]) + "\n" + ",".join(columns[1:]) + "\n")
    with pytest.raises(CSV.DatasetError):
        CSV.read_daily_csv(spark, str(tmp_path), 4)


def test_export_refuses_an_existing_target(spark, data_dir, tmp_path):
    (tmp_path / "mine.txt").write_text("something else")
    with pytest.raises(FileExistsError):
        maintenance.daily_dataset_export(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path))


def test_permuted_targets_are_the_same_values(spark):
    rows = spark.range(500).select(F.col("id").alias("user_id"), F.lit(DAY).alias("date"), F.col("id").cast("double").alias("productivity_score"))
    mixed = MD.permute_target(rows, 1, bucket_rows=50).toPandas()
    assert sorted(mixed["productivity_score"]) == list(range(500)) and mixed["user_id"].is_unique
    assert abs(mixed.corr(numeric_only=True).iloc[0, 1]) < 0.2


def test_habit_days_are_compared_by_score(spark):
    habits = spark.createDataFrame([(1, 3, "run", "weekdays", DAY, False), (2, 3, "rest", "daily", D(2026, 1, 1), False),
                                    (3, 3, "old", "daily", DAY, True)],
                                   "habit_id long, user_id long, name string, schedule string, start_date date, archived boolean")
    marks = spark.createDataFrame([(1, DAY, True), (1, D(2025, 4, 8), False), (1, D(2025, 4, 12), True)],
                                  "habit_id long, date date, completed boolean")
    scores = [(-1, 1.0), (0, 90.0), (1, 40.0), (2, 60.0), (3, None), (5, 70.0), (6, 5.0)]
    records = spark.createDataFrame([(3, DAY + dt.timedelta(i), s) for i, s in scores], "user_id long, date date, productivity_score double")
    found = {r.habit_id: tuple(r)[3:] for r in H.habit_correlation(habits, marks, records).collect()}
    assert found == {1: (2, 2, 80.0, 50.0, 30.0), 2: (0, 0, None, None, None)}


def test_category_hours_by_week(spark):
    table = spark.createDataFrame([(1, 3, D(2025, 4, 13), 0, 20, "t", "work", 1, True, None), (2, 3, D(2025, 4, 14), 0, 90, "t", "study", 1, False, None),
                                   (3, 3, D(2025, 4, 14), 0, 30, "t", "study", 1, True, None)], BLOCKS)
    found = {(r.week_start.day, r.category): (r.planned_hours, r.completed_hours) for r in B.category_trend(table).collect()}
    assert found == {(7, "work"): (0.3333, 0.3333), (7, "study"): (0, 0), (7, "deep_work"): (0, 0),
                     (14, "study"): (2.0, 0.5), (14, "deep_work"): (0, 0)}


def test_every_unusable_value_is_listed(spark):
    columns = ["user_id", "date", *R.MEASURES]
    rows = [(1, "2025-4-7", "x"), (1, "2025-04-07", "1"), (1, "soon", "x"), (1, None, " nan "), (2, "2025-04-07", "1")]
    table = spark.createDataFrame([(u, d, *[v if m == "mood_score" else "1" for m in R.MEASURES]) for u, d, v in [*rows, rows[0]]],
                                  ", ".join(f"{c} {'long' if c == 'user_id' else 'string'}" for c in columns))
    assert {tuple(r) for r in Q.import_findings(table).collect()} == {
        (1, "bad_date", "date", "soon", 1), (1, "bad_date", "date", None, 1), (1, "duplicate_date", "date", "2025-04-07", 2),
        (1, "non_numeric", "mood_score", "x", 2)}


def test_changed_unscored_rows_change_the_fingerprint(spark):
    rows = spark.createDataFrame([(1, DAY, *[1.0] * len(R.MEASURES)), (1, D(2025, 4, 8), *[None] * len(R.MEASURES))],
                                 "user_id long, date date, " + ", ".join(f"{m} double" for m in R.MEASURES))
    changed = rows.withColumn("sleep_hours", F.when(F.col("date") == DAY, 1.0).otherwise(4.0))
    assert jobs._frame_fingerprint(rows) != jobs._frame_fingerprint(changed)
