"""Habits: calendars, day-by-day history, streaks, statistics and day summaries.

Streaks never expand a calendar.  The number of scheduled days of a habit in any date
range has a closed form (whole weeks plus a remainder), so each completed mark gets
its index among the habit's scheduled days, and runs of consecutive indices are the
streaks (gaps and islands over the marks alone).  Work grows with the marks, not with
habits times days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.dates import is_scheduled
from daytally.functions.text import ascii_lower, strip_ws
from daytally.operators.common import DateLike, check_period, in_period, to_date

# unix_date of Monday 1970-01-05, the origin of whole-week counting.
_MONDAY_ORIGIN = 4


def _days_before(schedule: Column, d: Column) -> Column:
    """Number of days of this schedule's kind before day d, counted from a fixed Monday
    (negative before it); differences give counts over any range."""
    n = F.unix_date(d) - F.lit(_MONDAY_ORIGIN)
    weeks = F.floor(n / 7)
    rem = F.pmod(n, F.lit(7))
    weekdays = weeks * 5 + F.least(rem, F.lit(5))
    weekends = weeks * 2 + F.greatest(rem - 5, F.lit(0))
    return (F.when(schedule == "weekdays", weekdays)
            .when(schedule == "weekends", weekends)
            .otherwise(n))


def scheduled_count(schedule: Column, start: Column, end: Column) -> Column:
    """Scheduled days in [start, end] for a habit whose first day is ``start``; 0 when empty."""
    c = _days_before(schedule, F.date_add(end, 1)) - _days_before(schedule, start)
    return F.when(start <= end, c).otherwise(F.lit(0)).cast("long")


def owned_marks(habits: DataFrame, marks: DataFrame) -> DataFrame:
    """Marks of known habits, carrying the owner's user_id from the habit."""
    return marks.drop("user_id").join(
        habits.select("habit_id", "user_id", "schedule", "start_date", "archived"), "habit_id")


def habit_list(habits: DataFrame, include_archived: bool = False) -> DataFrame:
    """Habits as stored, archived ones only when asked; names are not folded."""
    cols = ["habit_id", "user_id", "name", "description", "schedule", "start_date", "archived"]
    h = habits.select(*cols)
    return h if include_archived else h.where(~F.col("archived"))


def user_habit_records(habits: DataFrame, marks: DataFrame, start: DateLike = None,
                       end: DateLike = None) -> DataFrame:
    """Marks in range joined to their habit's owner and name; marks of unknown habits drop."""
    m = in_period(marks, start, end).select("habit_id", "date", "completed", "note")
    return m.join(habits.select("habit_id", "user_id", "name"), "habit_id").select(
        "habit_id", "user_id", "name", "date", "completed", "note")


def habit_calendar(habits: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """One row per habit (archived included) and day from the later of start and the
    habit's start_date through end, flagged when scheduled.  The range is guarded, so a
    habit starting after end has no rows (``sequence`` would otherwise count down)."""
    s, e = check_period(start, end)
    lo = F.greatest(F.lit(s), F.col("start_date")) if s is not None else F.col("start_date")
    hi = F.lit(e)
    days = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))
    return habits.select(
        "habit_id", "user_id", "schedule", "start_date",
        F.explode(days).alias("date"),
    ).select(
        "habit_id", "user_id", "date",
        is_scheduled("schedule", "start_date", "date").alias("scheduled"),
    )


def habit_history(habits: DataFrame, marks: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """The calendar with each day's mark and status: done, missed (unrecorded), missed or '-'."""
    cal = habit_calendar(habits, start, end)
    m = in_period(marks, start, end).select(
        "habit_id", "date", F.col("completed").alias("mark"), "note", F.lit(True).alias("rec"))
    j = cal.join(m, ["habit_id", "date"], "left")
    recorded = F.coalesce(F.col("rec"), F.lit(False))
    completed = F.coalesce(F.col("mark"), F.lit(False))
    status = (F.when(completed, "done")
              .when(F.col("scheduled") & ~recorded, "missed (unrecorded)")
              .when(F.col("scheduled"), "missed")
              .otherwise("-"))
    return j.select("habit_id", "user_id", "date", "scheduled", recorded.alias("recorded"),
                    completed.alias("completed"), "note", status.alias("status"))


def _completed_scheduled(habits: DataFrame, marks: DataFrame, as_of: dt.date) -> DataFrame:
    """Completed marks on scheduled days from start_date through as_of, with the day's
    index among the habit's scheduled days (1 for the first)."""
    m = owned_marks(habits, marks.where(F.col("completed") & (F.col("date") <= F.lit(as_of))))
    m = m.where(is_scheduled("schedule", "start_date", "date"))
    return m.select(
        "habit_id", "date",
        scheduled_count(F.col("schedule"), F.col("start_date"), F.col("date")).alias("idx"),
    )


def streak_runs(habits: DataFrame, marks: DataFrame, as_of: DateLike) -> DataFrame:
    """Maximal runs of consecutive completed scheduled days per habit up to as_of.
    Unscheduled days neither extend nor break a run; a scheduled day without a
    completed mark breaks it."""
    a = to_date(as_of)
    done = _completed_scheduled(habits, marks, a)
    w = Window.partitionBy("habit_id").orderBy("idx")
    islands = done.withColumn("island", F.col("idx") - F.row_number().over(w))
    return islands.groupBy("habit_id", "island").agg(
        F.min("date").alias("run_start"),
        F.max("date").alias("run_end"),
        F.count(F.lit(1)).cast("int").alias("length"),
        F.max("idx").alias("end_idx"),
    ).drop("island")


def streak_summary(habits: DataFrame, marks: DataFrame, as_of: DateLike,
                   runs: DataFrame | None = None) -> DataFrame:
    """Current and longest streak of every habit (archived included) in one aggregate
    over its runs.  The current streak is the run ending at the last scheduled day up
    to as_of, where an unfinished as_of (scheduled, not completed) is skipped rather
    than breaking the run."""
    a = to_date(as_of)
    runs = runs if runs is not None else streak_runs(habits, marks, a)
    done_today = marks.where((F.col("date") == F.lit(a)) & F.col("completed")) \
        .select("habit_id", F.lit(True).alias("done_today"))
    h = habits.select("habit_id", "schedule", "start_date").join(done_today, "habit_id", "left")
    through_as_of = scheduled_count(F.col("schedule"), F.col("start_date"), F.lit(a))
    grace = is_scheduled("schedule", "start_date", F.lit(a)) & F.col("done_today").isNull()
    anchors = h.select("habit_id", (through_as_of - F.when(grace, 1).otherwise(0)).alias("anchor"))
    j = anchors.join(runs.select("habit_id", "end_idx", "length"), "habit_id", "left")
    return j.groupBy("habit_id").agg(
        F.coalesce(F.max(F.when(F.col("end_idx") == F.col("anchor"), F.col("length"))), F.lit(0))
        .cast("int").alias("current"),
        F.coalesce(F.max("length"), F.lit(0)).cast("int").alias("longest"),
    )


def longest_streak(habits: DataFrame, marks: DataFrame, as_of: DateLike,
                   runs: DataFrame | None = None) -> DataFrame:
    """Longest run per habit (archived included), 0 when there is none."""
    return streak_summary(habits, marks, as_of, runs).select("habit_id", "longest")


def current_streak(habits: DataFrame, marks: DataFrame, as_of: DateLike,
                   runs: DataFrame | None = None) -> DataFrame:
    """The run ending at the last scheduled day up to as_of, with grace for an
    unfinished as_of."""
    return streak_summary(habits, marks, as_of, runs).select("habit_id", "current")


def habit_stats(habits: DataFrame, marks: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Per habit not archived: scheduled and completed days and the rate in the window
    [max(start, start_date), end], and current and longest streaks over all history
    up to end."""
    s, e = check_period(start, end)
    h = habits.where(~F.col("archived"))
    lo = F.greatest(F.lit(s), F.col("start_date")) if s is not None else F.col("start_date")
    windowed = h.select("habit_id", "user_id", "name", "schedule", "start_date",
                        lo.alias("lo"))
    sched = windowed.select(
        "habit_id", "user_id", "name", "lo",
        scheduled_count(F.col("schedule"), F.col("lo"), F.lit(e)).alias("scheduled_days"))
    done = _completed_scheduled(h, marks, e)
    runs = done.withColumn(
        "island", F.col("idx") - F.row_number().over(Window.partitionBy("habit_id").orderBy("idx"))
    )
    in_window = done.join(windowed.select("habit_id", "lo"), "habit_id") \
        .where(F.col("date") >= F.col("lo")).groupBy("habit_id") \
        .agg(F.count(F.lit(1)).alias("completed_days"))
    run_rows = runs.groupBy("habit_id", "island").agg(
        F.min("date").alias("run_start"), F.max("date").alias("run_end"),
        F.count(F.lit(1)).cast("int").alias("length"), F.max("idx").alias("end_idx"),
    ).drop("island")
    streaks = streak_summary(h, marks, e, run_rows)
    completed = F.coalesce(F.col("completed_days"), F.lit(0))
    return (
        sched.join(in_window, "habit_id", "left").join(streaks, "habit_id")
        .select(
            "habit_id", "user_id", "name",
            F.col("scheduled_days").cast("int").alias("scheduled_days"),
            completed.cast("int").alias("completed_days"),
            F.when(F.col("scheduled_days") > 0, completed / F.col("scheduled_days"))
            .alias("completion_rate"),
            F.col("current").alias("current_streak"),
            F.col("longest").alias("longest_streak"),
        )
    )


def habit_ranking(stats: DataFrame) -> DataFrame:
    """Habits with a defined completion rate ranked within their user, 1 for the lowest
    rate, ties to the smaller habit_id."""
    w = Window.partitionBy("user_id").orderBy("completion_rate", "habit_id")
    return stats.where(F.col("completion_rate").isNotNull()).select(
        "user_id", "habit_id", "name", "completion_rate",
        F.row_number().over(w).alias("rank"))


def habit_counts(keys: DataFrame, habits: DataFrame, marks: DataFrame) -> DataFrame:
    """Habits planned and completed for each (user_id, date) of ``keys``.

    A habit counts as planned when scheduled that day and either not archived or
    completed that day; completed counts planned habits with a completed mark.
    habits_completed is NULL when the user has no mark of any kind that day, and both
    counts are 0 / NULL for a user without habits.

    Keys are often expanded from few rows, which hides their number from the planner, so the
    joins are merged: broadcasting them would take all user-days through the driver."""
    k = keys.select("user_id", "date").hint("merge")
    hk = k.join(habits.select("habit_id", "user_id", "schedule", "start_date", "archived"),
                "user_id")
    hk = hk.where(is_scheduled("schedule", "start_date", "date"))
    done = marks.where(F.col("completed")).select("habit_id", "date", F.lit(True).alias("done"))
    hk = hk.join(done.hint("merge"), ["habit_id", "date"], "left")
    planned = ~F.col("archived") | F.col("done").isNotNull()
    agg = hk.groupBy("user_id", "date").agg(
        F.count_if(planned).alias("p"),
        F.count_if(planned & F.col("done").isNotNull()).alias("c"),
    )
    any_mark = owned_marks(habits, marks).select("user_id", "date").distinct() \
        .withColumn("has_mark", F.lit(True))
    return (
        k.join(agg, ["user_id", "date"], "left").join(any_mark.hint("merge"), ["user_id", "date"], "left")
        .select(
            "user_id", "date",
            F.coalesce(F.col("p"), F.lit(0)).cast("int").alias("habits_planned"),
            F.when(F.col("has_mark"), F.coalesce(F.col("c"), F.lit(0))).cast("int")
            .alias("habits_completed"),
        )
    )


def habit_day_summary(habits: DataFrame, marks: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Habits planned and completed per user owning a habit and per date in [start, end]."""
    s, e = check_period(start, end)
    users = habits.select("user_id").distinct()
    keys = users.select("user_id", F.explode(F.sequence(F.lit(s), F.lit(e))).alias("date"))
    m = in_period(marks, s, e)
    return habit_counts(keys, habits, m)


_DIGITS = r"^[0-9]+$"


def habit_resolve(habits: DataFrame, refs: DataFrame) -> DataFrame:
    """Resolve (user_id, habit_ref) text to a habit of that user.

    The trimmed ref names a habit id when it is all ASCII digits and the user owns that
    id; otherwise the user's habit whose name matches it under ASCII-only case folding,
    lowest id first.  Two equi-joins, no per-row lookups."""
    r = refs.select("user_id", "habit_ref").distinct() \
        .withColumn("_ref", strip_ws("habit_ref"))
    by_id = habits.select(F.col("habit_id").alias("_id"), F.col("user_id").alias("_uid"))
    by_name = habits.groupBy(F.col("user_id").alias("_nuid"),
                             ascii_lower("name").alias("_fold")) \
        .agg(F.min("habit_id").alias("_nid"))
    ref_id = F.when(F.col("_ref").rlike(_DIGITS), F.col("_ref").try_cast("long"))
    j = r.join(by_id, (F.col("_uid") == F.col("user_id")) & (F.col("_id") == ref_id), "left") \
        .join(by_name, (F.col("_nuid") == F.col("user_id"))
              & (F.col("_fold") == ascii_lower(F.col("_ref"))), "left")
    return j.select(
        "user_id", "habit_ref",
        F.coalesce(F.col("_id"), F.col("_nid")).alias("habit_id"),
        F.when(F.col("_id").isNotNull(), "id").when(F.col("_nid").isNotNull(), "name")
        .alias("matched_by"),
    )


def habit_correlation(habits: DataFrame, marks: DataFrame, records: DataFrame,
                      start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Mean scores of days on which a habit was done and was missed, and their difference.

    A scored day from the habit's start on is done with a completed mark, and missed when
    scheduled without one.  Habits without such days keep their row; archived ones have none."""
    active = habits.where(~F.col("archived")).select("habit_id", "user_id", "name", "schedule", "start_date")
    scored = in_period(records, start, end).where("productivity_score is not null") \
        .select("user_id", "date", "productivity_score")
    done = in_period(marks, start, end).where("completed").select("habit_id", "date", F.lit(True).alias("done"))
    days = active.join(scored, "user_id").where(F.col("date") >= F.col("start_date")) \
        .join(done, ["habit_id", "date"], "left")
    is_done = F.coalesce("done", F.lit(False))
    missed = ~is_done & is_scheduled("schedule", "start_date", "date")
    means = days.groupBy("habit_id").agg(
        F.count_if(is_done).alias("done_days"), F.count_if(missed).alias("missed_days"),
        F.avg(F.when(is_done, F.col("productivity_score"))).alias("avg_score_done"),
        F.avg(F.when(missed, F.col("productivity_score"))).alias("avg_score_missed"))
    return active.join(means, "habit_id", "left").select(
        "user_id", "habit_id", "name", F.coalesce("done_days", F.lit(0)).alias("done_days"),
        F.coalesce("missed_days", F.lit(0)).alias("missed_days"), "avg_score_done", "avg_score_missed",
        (F.col("avg_score_done") - F.col("avg_score_missed")).alias("score_difference"))
