"""Change feeds in which users share new ids, blocks move between days, and habits are deleted at
different times.  All rows are made up for these tests."""

import datetime as dt

import pytest

from daytally.operators import changes as C
from daytally.operators.components import connected
from daytally.plans import feeds
from tests.test_changes_and_storage import BLOCK_CHANGES, BLOCKS, DAY_CHANGES, RECORDS

D, T = dt.date, dt.datetime
AT = T(2025, 3, 1)
HABITS = ("habit_id long, user_id long, name string, description string, schedule string, start_date date, "
          "archived boolean, created_at timestamp_ntz")
MARKS = "habit_id long, user_id long, date date, completed boolean, note string, updated_at timestamp_ntz"
HABIT_CHANGES = ("seq long, changed_at timestamp_ntz, op string, user_id long, new_habit_id long, habit_ref string, "
                 "name string, description string, schedule string, start_date string")
MARK_CHANGES = "seq long, changed_at timestamp_ntz, op string, user_id long, habit_ref string, date string, note string"
PHOTOS = ("upload_id long, user_id long, date date, source_path string, size_bytes long, caption string, "
          "uploaded_at timestamp_ntz")


def test_groups_are_found_along_chains(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (41, 50), (60, 60)]
    made = spark.createDataFrame(links, "a long, b long")
    assert {r.node: r.root for r in connected(made).collect()} == {
        **dict.fromkeys(range(1, 31), 1), 40: 40, 41: 40, 50: 40, 60: 60}
    assert connected(made.where("a < 0")).count() == 0


def change(seq, op, block, user, date=None, start=None, end=None):
    return seq, AT, op, block, user, date, start, end, "task" if op == "add" else None, None, None


def test_block_ids_pass_between_users_in_feed_order(spark):
    stored = spark.createDataFrame([(1, 7, D(2025, 4, 1), 600, 660, "t", "work", 2, False, AT)], BLOCKS)
    feed = [
        change(1, "add", 20, 7, "2025-4-1", "10:30", "11:30"),  # overlaps, so the id stays free
        change(2, "add", 20, 8, "2025-4-1", "10:30", "11:30"),
        change(3, "add", 20, 9, "2025-4-1", "10:30", "11:30"),  # taken by now
        change(4, "delete", 20, 8),
        change(5, "add", 20, 9, "2025-4-1", "10:30", "11:30"),
        change(6, "delete", 1, 7),
        change(7, "add", 1, 9, "2025-4-1", "11:00", "12:00"),  # overlaps the user's own block 20
        change(8, "add", 1, 9, "2025-4-1", "12:00", "13:00")]
    applied = C.apply_block_changes(stored, spark.createDataFrame(feed, BLOCK_CHANGES))
    assert {r.seq: r.accepted for r in applied.results.collect()} == {
        1: False, 2: True, 3: False, 4: True, 5: True, 6: True, 7: False, 8: True}
    assert sorted((r.block_id, r.user_id) for r in applied.snapshot.collect()) == [(1, 9), (20, 9)]


def test_moved_blocks_meet_the_blocks_of_their_new_day(spark):
    days = [D(2025, 4, d) for d in range(1, 5)]
    stored = spark.createDataFrame([(i, 7, day, 600, 660, "t", "work", 2, False, AT) for i, day in enumerate(days)], BLOCKS)
    feed = [
        change(1, "edit", 0, 7, "2025-04-02"),  # block 1 is there
        change(2, "delete", 1, 7),
        change(3, "edit", 0, 7, "2025-04-02"),
        change(4, "add", 30, 7, "2025-04-01", "10:00", "11:00"),  # the place that block 0 left
        change(5, "edit", 2, 7, "2025-04-02", "10:59", "11:30"),
        change(6, "done", 3, 7)]
    applied = C.apply_block_changes(stored, spark.createDataFrame(feed, BLOCK_CHANGES))
    results = {r.seq: (r.accepted, r.overlap_block_id) for r in applied.results.collect()}
    assert results == {1: (False, 1), 2: (True, None), 3: (True, None), 4: (True, None), 5: (False, 0), 6: (True, None)}
    assert {r.block_id: (r.date.day, r.completed) for r in applied.snapshot.collect()} == {
        0: (2, False), 2: (3, False), 3: (4, True), 30: (1, False)}


def habit_change(seq, op, user, new=None, ref=None, name=None, at=AT):
    return seq, at, op, user, new, ref, name, None, "daily" if op == "add" else None, "2025-01-01" if op == "add" else None


def test_habit_ids_stay_unique_across_users(spark):
    stored = spark.createDataFrame([(1, 7, "read", None, "daily", D(2025, 1, 1), False, AT)], HABITS)
    feed = [
        habit_change(1, "add", 7, 50, name="read"),  # the name is taken, so the id stays free
        habit_change(2, "add", 8, 50, name="run"), habit_change(3, "add", 9, 50, name="swim"),
        habit_change(4, "add", 9, 1, name="swim"), habit_change(5, "delete", 7, ref="read"),
        habit_change(6, "add", 9, 1, name="swim"), habit_change(7, "add", 10, 60, name="walk")]
    applied = C.apply_habit_changes(stored, spark.createDataFrame([], MARKS), spark.createDataFrame(feed, HABIT_CHANGES), D(2025, 5, 1))
    assert {r.seq: r.accepted for r in applied.results.collect()} == {
        1: False, 2: True, 3: False, 4: False, 5: True, 6: True, 7: True}
    assert sorted((r.habit_id, r.user_id) for r in applied.snapshot.collect()) == [(1, 9), (50, 8), (60, 10)]


@pytest.fixture
def log_folder(spark, tmp_path):
    def habit(i, user):
        return i, user, f"habit {i}", None, "daily", D(2025, 1, 1), False, AT

    tables = {
        "habits": ([habit(1, 7), habit(2, 7), habit(3, 7)], HABITS),
        "habit_records": ([(1, 7, D(2025, 2, 1), True, None, AT), (3, 7, D(2025, 2, 1), True, None, AT)], MARKS),
        "habit_changes": ([habit_change(1, "delete", 7, ref="1", at=T(2025, 3, 1)),
                           habit_change(2, "delete", 7, ref="2", at=T(2025, 5, 1))], HABIT_CHANGES),
        "mark_changes": ([(1, T(2025, 2, 20), "done", 7, "1", "2025-02-20", None), (2, T(2025, 4, 1), "done", 7, "1", "2025-04-01", None),
                          (3, T(2025, 4, 1), "missed", 7, "2", "2025-04-01", None), (4, T(2025, 4, 1), "undo", 7, "2", "2025-04-02", None)],
                         MARK_CHANGES),
        "daily_records": ([(7, D(2025, 2, d), 7.0, 5, 5, 0.0, 0, None, 50.0, AT) for d in (1, 2)], RECORDS),
        "day_changes": ([(1, AT, "delete", 7, "2025-02-02", *[None] * 7, [])], DAY_CHANGES),
        "photo_uploads": ([(i, 7, D(2025, 2, i), "a.png", 9, None, AT) for i in (1, 2)], PHOTOS)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_each_habit_cascades_at_its_own_deletion(spark, log_folder):
    removed = feeds.cascade_delete(spark, log_folder, as_of="2025-06-01").collect()
    assert sorted((r.habit_id, r.date) for r in removed if r.child == "mark") == [
        (1, D(2025, 2, 1)), (1, D(2025, 2, 20)), (2, D(2025, 4, 1))]
    assert [r.upload_id for r in removed if r.child == "photo"] == [2]
