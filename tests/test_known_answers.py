"""Small hand-worked inputs for habits, blocks, imports, features, reports and requests.

Habit histories are drawn as strings, one character a day: ``x`` done, ``-`` missed, ``.``
not marked."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from daytally.operators import blocks as B
from daytally.operators import evaluate as E
from daytally.operators import facts as R
from daytally.operators import features as FT
from daytally.operators import habits as H
from daytally.operators import quality as Q
from daytally.operators import validate as V

D = dt.date
HABITS = "habit_id long, user_id long, name string, description string, schedule string, start_date date, archived boolean"
MARKS = "habit_id long, user_id long, date date, completed boolean, note string"
BLOCKS = ("block_id long, user_id long, date date, start_min int, end_min int, task_name string, "
          "category string, priority int, completed boolean")
FACTS = "user_id long, date date, " + ", ".join(f"{m} double" for m in R.MEASURES)


def drawn(spark, first, histories):
    """Habits starting on ``first`` from ``{(habit_id, schedule): history}``, and their marks."""
    habits = [(h, 1, f"habit {h}", None, schedule, first, False) for h, schedule in histories]
    marks = [(h, 1, first + dt.timedelta(i), sign == "x", None)
             for (h, _), history in histories.items() for i, sign in enumerate(history) if sign != "."]
    return spark.createDataFrame(habits, HABITS), spark.createDataFrame(marks, MARKS)


def blocks(spark, *rows):
    return spark.createDataFrame([(*r[:5], f"task {r[0]}", *r[5:]) for r in rows], BLOCKS)


# 1 May 2025 is a Thursday.
HISTORIES = {
    (1, "daily"): "xxx-.xxxx-x",
    (2, "weekdays"): "xx..xxx.x--",
    (3, "weekends"): "xxxx.....x.",
    (4, "daily"): "...........",
}


def test_streaks_by_schedule(spark):
    habits, marks = drawn(spark, D(2025, 5, 1), HISTORIES)
    sunday = D(2025, 5, 11)
    runs = sorted((r.habit_id, r.run_start.day, r.run_end.day, r.length) for r in H.streak_runs(habits, marks, sunday).collect())
    assert runs == [(1, 1, 3, 3), (1, 6, 9, 4), (1, 11, 11, 1), (2, 1, 7, 5), (2, 9, 9, 1), (3, 3, 10, 3)]
    assert {r.habit_id: r.longest for r in H.longest_streak(habits, marks, sunday).collect()} == {1: 4, 2: 5, 3: 3, 4: 0}
    now = {day: {r.habit_id: r.current for r in H.current_streak(habits, marks, D(2025, 5, day)).collect()}
           for day in (4, 8, 10, 11)}
    assert now == {4: {1: 3, 2: 2, 3: 2, 4: 0},   # missed on the day itself: still time
                   8: {1: 3, 2: 5, 3: 2, 4: 0},
                   10: {1: 4, 2: 1, 3: 3, 4: 0},
                   11: {1: 1, 2: 1, 3: 3, 4: 0}}


def test_completion_rate_counts_scheduled_days_of_the_window(spark):
    habits, marks = drawn(spark, D(2025, 5, 1), HISTORIES)
    stats = {r.habit_id: (r.scheduled_days, r.completed_days, r.longest_streak)
             for r in H.habit_stats(habits, marks, D(2025, 5, 5), D(2025, 5, 11)).collect()}
    assert stats == {1: (7, 5, 4), 2: (5, 4, 5), 3: (2, 1, 3), 4: (7, 0, 0)}


def test_day_summary_tells_unmarked_days_from_zero(spark):
    habits, marks = drawn(spark, D(2025, 8, 4), {(1, "daily"): "x.-", (2, "weekends"): "x..", (3, "weekdays"): "x.."})
    found = {r.date.day: (r.habits_planned, r.habits_completed)
             for r in H.habit_day_summary(habits, marks, D(2025, 8, 3), D(2025, 8, 6)).collect()}
    assert found == {3: (0, None), 4: (2, 2), 5: (2, None), 6: (2, 0)}


def test_habits_resolve_by_id_and_by_name_without_ascii_case(spark):
    habits = spark.createDataFrame([(31, 4, "Öl wechseln", None, "daily", D(2025, 1, 1), False),
                                    (32, 4, "Stretch", None, "daily", D(2025, 1, 1), False)], HABITS)
    refs = spark.createDataFrame([(4, r) for r in ("STRETCH", "Öl WECHSELN", "öl wechseln", "31 ", "33")] + [(5, "31")],
                                 "user_id long, habit_ref string")
    found = {(r.user_id, r.habit_ref): r.habit_id for r in H.habit_resolve(habits, refs).collect()}
    assert found == {(4, "STRETCH"): 32, (4, "Öl WECHSELN"): 31, (4, "öl wechseln"): None, (4, "31 "): 31,
                     (4, "33"): None, (5, "31"): None}


def test_a_refused_block_keeps_no_time(spark):
    requests = [(1, 11, 8, 480, 500), (2, 12, 8, 490, 700), (3, 13, 8, 500, 510), (4, 14, 8, 505, 506), (5, 15, 8, 0, 480)]
    table = spark.createDataFrame([(s, b, u, D(2025, 2, 3), a, e) for s, b, u, a, e in requests],
                                  "seq long, block_id long, user_id long, date date, start_min int, end_min int")
    stored = blocks(spark, (9, 8, D(2025, 2, 3), 470, 475, "work", 2, False))
    found = V.block_admission(stored, table.withColumn("valid", F.lit(True))).collect()
    assert {r.seq for r in found if r.admitted} == {1, 3}


def test_hours_of_a_day(spark):
    day = blocks(spark, (1, 6, D(2025, 2, 3), 0, 15, "admin", 1, True), (2, 6, D(2025, 2, 3), 600, 720, "deep_work", 1, False),
                 (3, 6, D(2025, 2, 3), 690, 735, "admin", 3, True))
    report = B.task_report(day).first()
    assert (report.block_count, report.completed_count, report.planned_hours, report.completed_hours) == (3, 2, 3.0, 1.0)
    assert {r.category: (r.planned_hours, r.completed_hours) for r in B.category_hours(day).collect()} == {
        "admin": (1.0, 1.0), "deep_work": (2.0, 0.0), "study": (0.0, 0.0)}


def test_conflicts_equal_pairwise_comparison(spark):
    rng = random.Random(11)
    rows = []
    for i in range(60):
        start = rng.randrange(0, 600, 15)
        rows.append((i, i % 2, D(2025, 2, 3 + i % 3), start, start + rng.choice([15, 30, 120]), "work", 2, False))
    expected = {}
    for a in rows:
        others = [o for o in rows if o[0] != a[0] and o[1:3] == a[1:3] and a[3] < o[4] and o[3] < a[4]]
        if others:
            expected[a[0]] = (len(others), min(others, key=lambda o: (o[3], o[0]))[0])
    found = B.block_conflicts(blocks(spark, *rows)).collect()
    assert {r.block_id: (r.conflicts, r.first_conflict_id) for r in found} == expected


def test_conflicts_take_more_tasks_for_more_blocks(spark, monkeypatch):
    """A task's share, and so its memory, stays the same however long the table is."""
    monkeypatch.setattr(B, "TASK_BLOCKS", 10)
    rows = [(i, i // 2, D(2025, 2, 3), 60, 90 + i % 2, "work", 2, False) for i in range(400)]
    found = B.block_conflicts(blocks(spark, *rows))
    assert found.rdd.getNumPartitions() == 48
    assert {r.block_id: r.first_conflict_id for r in found.collect()} == {i: i ^ 1 for i in range(400)}


IMPORT = ["source_file", "user_id", "date", *R.MEASURES]
PLAIN = dict.fromkeys(R.MEASURES, "3") | {"source_file": "made-up.csv", "user_id": 70}


def imported(spark, *changes):
    """One row a day from 28 February 2024, each with its own changes to a plain row."""
    rows = [PLAIN | {"date": str(D(2024, 2, 28) + dt.timedelta(i))} | change for i, change in enumerate(changes)]
    schema = ", ".join(f"{c} {'long' if c == 'user_id' else 'string'}" for c in IMPORT)
    return spark.createDataFrame([tuple(r[c] for c in IMPORT) for r in rows], schema)


def test_cleaning_nulls_then_caps_then_drops(spark):
    table = imported(spark, {"study_hours": "4.5", "exercise_minutes": "1441"},
                     {"habits_planned": "101", "habits_completed": "99"},
                     {"productivity_score": "-0.1", "deep_work_hours": " 24 "}, {"energy_level": "0", "mood_score": " nan"}, {})
    summary = Q.cleaning_summary(table).first()
    assert (summary.rows_in, summary.rows_out, summary.dropped_missing_target, summary.values_nulled,
            summary.values_capped) == (5, 4, 1, 4, 2)
    clean = {r.date.isoformat(): r for r in Q.dataset_clean(table).collect()}
    assert clean["2024-02-28"].study_hours == 3 and clean["2024-02-28"].exercise_minutes is None
    assert clean["2024-02-29"].habits_completed == 99 and "2024-03-01" not in clean


@pytest.mark.parametrize("changes, fatal, failed", [
    ([{"date": "2024-2-30"}, {"mood_score": "good"}], "bad_date", 1),
    ([{"date": " 2024-2-29"}, {"sleep_hours": "4"}, {}], "duplicate_date", 2),
    ([{"interruptions": "1,5"}, {"study_hours": "2h"}, {}], "non_numeric", 2),
    ([{"productivity_score": "100.5"}, {"productivity_score": ""}], "too_few_targets", 0),
    ([{"productivity_score": "1e2"}, {"date": "2024-2-9"}], None, None),
])
def test_first_fatal_finding(spark, changes, fatal, failed):
    found = Q.dataset_checks(imported(spark, *changes)).first()
    assert (found.fatal, found.failed_rows) == (fatal, failed)


def daily(spark, scores, **columns):
    """Facts from Friday, 29 November 2024, one score a day; ``absent`` leaves the day out."""
    rows = [{"user_id": 5, "date": D(2024, 11, 29) + dt.timedelta(i), "productivity_score": score}
            | {name: values[i] for name, values in columns.items()}
            for i, score in enumerate(scores) if score != "absent"]
    return spark.createDataFrame([tuple(r.get(f.split()[0]) for f in FACTS.split(", ")) for r in rows], FACTS)


def test_features_look_back_without_bridging_gaps(spark):
    scores = [60.0, None, 90.0, 30.0, "absent", 45.0, 5.0, 80.0, 80.0, 1.0]
    found = FT.add_features(daily(spark, scores)).orderBy("date").collect()
    assert [r.prev_productivity_score for r in found] == [None, 60, None, 90, None, 45, 5, 80, 80]
    assert [r.rolling_7d_productivity for r in found] == [None, None, None, None, 60, 56.25, 46, 50, 55]


def test_weekdays_and_ratios(spark):
    ratio = {"completed_task_hours": [1.0, 5.0, None, 0.0], "planned_task_hours": [4.0, 2.0, 2.0, 0.0],
             "habits_completed": [0.0, 3.0, 1.0, 1.0], "habits_planned": [3.0, 3.0, None, -1.0]}
    found = FT.calendar_ratio_features(daily(spark, [1.0] * 4, **ratio)).orderBy("date").collect()
    assert [(r.day_of_week, r.is_weekend) for r in found] == [(4, 0), (5, 1), (6, 1), (0, 0)]
    assert [r.task_completion_ratio for r in found] == [0.25, 1.0, None, None]
    assert [r.habit_completion_rate for r in found] == [0.0, 1.0, None, None]


def test_split_refuses_too_short_a_history(spark):
    with pytest.raises(ValueError):
        FT.chronological_split(daily(spark, [10.0, 20.0, 30.0]), 0.5)


def test_focus_report_totals_and_correlation(spark):
    day = [D(2025, 2, 3) + dt.timedelta(i) for i in range(5)]
    work = blocks(spark, *[(i, 5, d, 600, 600 + 60 * (i % 3), "deep_work", 1, i != 4) for i, d in enumerate(day) if i % 3],
                  (9, 5, day[0], 0, 30, "study", 1, False))
    done = [0.0, 1.0, 2.0, 0.0, 0.0]
    facts = spark.createDataFrame([(5, d, *[None] * len(R.MEASURES)) for d in day], FACTS).drop("deep_work_hours", "productivity_score")
    by_day = spark.createDataFrame([(d, h, 50 - 10 * h) for d, h in zip(day, done)], "date date, deep_work_hours double, productivity_score double")
    report = R.focus_report(facts.join(by_day, "date"), work).first()
    assert (report.deep_work_hours, report.planned_deep_work_hours, report.planned_study_hours) == (3.0, 4.0, 0.5)
    assert (report.top_deep_work_day, report.top_deep_work_hours) == (day[2], 2.0)
    assert report.deep_work_score_corr == pytest.approx(-1)


def test_photo_paths_and_refusals(spark):
    uploads = [(5, "/a/Sun.JPG", 10, None), (3, "Sun.JPG", 10, " by the lake "), (8, "b/Sun_1.JPG", 10, " "), (9, "x/notes.txt", 10, None),
               (10, "big.png", 26_214_401, None), (11, "ok.png", 26_214_400, "c" * 301), (12, "Sun.JPG", 10, None)]
    table = spark.createDataFrame([(u, 2, D(2025, 7, 1), p, s, c) for u, p, s, c in [*uploads, uploads[0]]],
                                  "upload_id long, user_id long, date date, source_path string, size_bytes long, caption string")
    records = spark.createDataFrame([(2, D(2025, 7, 1))], "user_id long, date date")
    found = {r.upload_id: r for r in V.photo_manifest(table, records).collect()}
    assert {u: r.stored_path for u, r in found.items() if r.stored_path} == {
        3: "2025-07-01/Sun.JPG", 5: "2025-07-01/Sun_1.JPG", 8: "2025-07-01/Sun_1_1.JPG", 12: "2025-07-01/Sun_2.JPG"}
    assert found[3].caption == "by the lake" and found[8].caption is None
    assert all(found[u].reject_reason for u in (9, 10, 11))


def test_metrics_and_constant_target(spark):
    rows = [("slope", 1.0, 2.0), ("slope", 3.0, 3.0), ("slope", 8.0, 5.0), ("flat", 7.0, 6.0), ("flat", 7.0, 9.0)]
    table = spark.createDataFrame([(m, i, D(2025, 1, 1), a, p) for i, (m, a, p) in enumerate(rows)],
                                  "model string, user_id long, date date, actual double, predicted double")
    found = {r.model: r for r in E.regression_metrics(table).collect()}
    assert found["slope"].mae == pytest.approx(4 / 3) and found["slope"].rmse == pytest.approx((10 / 3) ** 0.5)
    assert found["slope"].r2 == pytest.approx(1 - 10 / 26) and found["flat"].r2 is None


def test_simpler_models_win_within_tolerance(spark):
    folds = spark.createDataFrame([("linear", 5.2), ("tree", 5.05), ("forest", 5.0)], "model string, rmse_mean double")
    assert [E.select_model(folds, t).first().selected for t in (0.0, 0.015, 0.1)] == ["forest", "tree", "linear"]


def requests(spark, columns, plain, changes):
    """One request per change to a plain one; ``seq`` counts them."""
    rows = [plain | change | {"seq": i} for i, change in enumerate(changes)]
    kinds = {"seq": "long", "user_id": "long", "block_id": "long", "new_habit_id": "long", "clear": "array<string>"}
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows],
                                 ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns))


def test_habit_requests(spark):
    columns = ["seq", "op", "user_id", "new_habit_id", "habit_ref", "name", "description", "schedule", "start_date"]
    bad = [{"name": " 　"}, {"name": None}, {"name": "n" * 40 + " " + "n" * 40}, {"description": "d" * 501},
           {"schedule": "week-days"}, {"start_date": "2025-06-31"}, {"start_date": "2025-7-2"}]
    good = [{"name": " n　", "schedule": " WeekDays", "start_date": "2025-7-1", "description": " "},
            {"op": "edit", "name": None, "schedule": None}]
    table = requests(spark, columns, {"op": "add", "user_id": 2, "new_habit_id": 1, "name": "Tidy"}, bad + good)
    found = sorted(V.validate_habits(table, D(2025, 7, 1)).collect(), key=lambda r: r.seq)
    assert [r.valid for r in found] == [False] * len(bad) + [True, True]
    assert (found[-2].name, found[-2].schedule, found[-2].start_date, found[-2].description) == ("n", "weekdays", D(2025, 7, 1), None)


def test_block_requests(spark):
    columns = ["seq", "op", "block_id", "user_id", "date", "start_time", "end_time", "task_name", "category", "priority"]
    bad = [{"start_time": "14:31"}, {"end_time": "24:00"}, {"start_time": "noon"}, {"end_time": "14:60"}, {"task_name": " "},
           {"category": "deepwork"}, {"priority": "0"}, {"priority": "1.5"}, {"date": "2025-13-01"}]
    good = [{"start_time": " 7:5 ", "category": "DEEP work", "priority": " 3"}, {"date": "2031-1-1"}]
    plain = {"op": "add", "block_id": 1, "user_id": 2, "date": "2025-02-03", "start_time": "14:00", "end_time": "14:30", "task_name": "t"}
    found = sorted(V.validate_blocks(requests(spark, columns, plain, bad + good)).collect(), key=lambda r: r.seq)
    assert [r.valid for r in found] == [False] * len(bad) + [True, True]
    assert (found[-2].start_min, found[-2].category, found[-2].priority) == (425, "deep_work", 3)


def test_daily_record_requests(spark):
    columns = ["seq", "op", "user_id", "date", "sleep_hours", "energy_level", "mood_score", "exercise_minutes", "interruptions",
               "journal", "productivity_score", "clear"]
    bad = [{"sleep_hours": "24.01"}, {"energy_level": "6.5"}, {"mood_score": "NaN"}, {"exercise_minutes": "1,000"},
           {"interruptions": "501"}, {"productivity_score": "-1"}, {"journal": "j" * 20_001}, {"clear": ["journals"]},
           {"mood_score": "4", "clear": ["mood_score"]}, {"journal": " ", "clear": ["journal"]}, {}, {"sleep_hours": "8", "date": "2025-02-04"}]
    good = [{"sleep_hours": "24"}, {"journal": "\n"}, {"clear": ["mood_score", "mood_score"]}, {"interruptions": "5e2"}]
    plain = {"op": "record", "user_id": 2, "date": "2025-2-3", "clear": []}
    found = sorted(V.validate_daily_records(requests(spark, columns, plain, bad + good), D(2025, 2, 3)).collect(), key=lambda r: r.seq)
    assert [r.valid for r in found] == [False] * len(bad) + [True] * len(good)
