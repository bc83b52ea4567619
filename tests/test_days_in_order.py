"""Uploads and requests that are settled one after the other within a day, files with unusual
names, and the tables that reports leave behind.  All rows are made up for these tests."""

import datetime as dt
import glob
import os
import random

import pytest

from daytally.operators import validate as V
from daytally.plans import jobs
from daytally.session import checkpoint_root
from daytally.sources import csv as CSV
from daytally.sources import snapshots as SN
from tests.test_changes_and_storage import BLOCKS, RECORDS
from tests.test_shared_ids import AT, PHOTOS

DAY = dt.date(2025, 4, 7)


def test_stored_names_are_the_first_free_ones(spark):
    made = random.Random(1)
    names = ["a.png"] * 10_000 + [made.choice(["a.png", "a_1.png", "a_1_1.png", "b.c.jpg", ".png"]) for _ in range(300)]
    made.shuffle(names)
    uploads = spark.createDataFrame([(i, 7, DAY, f"x/{n}", 9, None, AT) for i, n in enumerate(names)], PHOTOS)
    records = spark.createDataFrame([(7, DAY, *[None] * 7, AT)], RECORDS)
    found = {r.upload_id: r.stored_path for r in V.photo_manifest(uploads, records).collect()}
    taken, tried = set(), {}
    for i, name in enumerate(names):
        stem, suffix = name[:name.rindex(".")], name[name.rindex("."):]
        path, n = name, tried.get(name, 0)
        while path in taken:
            n += 1
            path = f"{stem}_{n}{suffix}"
        tried[name] = n
        taken.add(path)
        assert found[i] == f"2025-04-07/{path}"


def test_requests_take_free_minutes_in_order(spark):
    made = random.Random(2)

    def span():
        start = made.randrange(1430)
        return start, min(1439, start + made.randrange(1, 60))

    stored = [(i, i % 2, DAY, *span(), "t", "work", 2, False, AT) for i in range(10)]
    asked = [(100 + i, 1000 + i, i % 3, DAY, *span(), i % 7 > 0) for i in range(300)] + [(99, 3, 0, DAY, 0, 1, True)]
    requests = spark.createDataFrame(asked, "seq long, block_id long, user_id long, date date, start_min int, end_min int, valid boolean")
    found = {r.seq: r.admitted for r in V.block_admission(spark.createDataFrame(stored, BLOCKS), requests).collect()}
    taken, wanted = {(u, m) for _, u, _, s, e, *_ in stored for m in range(s, e)}, {}
    for seq, block, user, _, start, end, valid in asked:
        if valid and block >= 1000:
            minutes = {(user, m) for m in range(start, end)}
            wanted[seq] = not minutes & taken
            taken |= minutes if wanted[seq] else set()
    assert found == wanted


def test_csv_names_are_taken_literally(spark, tmp_path):
    folder = tmp_path / "my files"
    folder.mkdir()
    header = ",".join(CSV.DAILY_TEXT_COLUMNS)
    for name in ("day 1.csv", "50% [a-b]{c}.csv", "é+*.csv"):
        (folder / name).write_text(f"{header}\n{header}\n")
    (folder / "other order.csv").write_text(f"more,{header}\n-,{header}\n")
    assert CSV.read_daily_csv(spark, str(folder), 4).select("date").collect() == [("date",)] * 4
    (folder / "empty.csv").write_text("")
    with pytest.raises(CSV.DatasetError):
        CSV.read_daily_csv(spark, str(folder), 4)


@pytest.mark.parametrize(("job", "folder", "tables"), [
    (jobs.weekly_report, "weekly-report", ["weekly_report"]), (jobs.habit_stats, "habit-stats", ["habit_stats"]),
    (jobs.task_report, "task-report", ["task_report", "category_hours"]), (jobs.user_register, "users", ["users"]),
    (jobs.photo_manifest, "photos", ["photo_manifest"]),
    (jobs.import_validate, "import-validation", ["import_report", "import_rejects"])])
def test_reports_leave_their_tables(spark, data_dir, job, folder, tables):
    def folders():
        return set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/{folder}-*"))

    before = folders()
    result = job(spark, os.path.join(data_dir, "sf0.001"))
    new = folders() - before
    assert len(new) == 1
    written = [SN.read_current(spark, *new, table).count() for table in tables]
    assert written[0] == result.count() and all(written)
