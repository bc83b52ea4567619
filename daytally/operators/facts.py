"""The per-user daily fact table and the reports built on it.

A fact row exists for every (user_id, date) with a daily record or at least one time
block.  It joins the record's measures, the day's block hours and its habit counts on
(user_id, date); every rollup below is one more aggregation over those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.dates import week_start
from daytally.operators.blocks import block_stats
from daytally.operators.common import DateLike, in_period, ratio, round4
from daytally.operators.habits import habit_counts

RECORD_MEASURES = ["sleep_hours", "energy_level", "mood_score", "exercise_minutes", "interruptions"]
HOUR_COLUMNS = [
    "planned_task_hours", "completed_task_hours", "planned_study_hours", "study_hours",
    "planned_deep_work_hours", "deep_work_hours",
]
MEASURES = [
    "sleep_hours", "energy_level", "mood_score", "exercise_minutes", "interruptions",
    "habits_planned", "habits_completed", *HOUR_COLUMNS, "productivity_score",
]
FACT_COLUMNS = ["user_id", "date", *MEASURES]
_BLOCK_TO_FACT = {
    "planned_hours": "planned_task_hours",
    "completed_hours": "completed_task_hours",
    "planned_study_hours": "planned_study_hours",
    "study_hours": "study_hours",
    "planned_deep_work_hours": "planned_deep_work_hours",
    "deep_work_hours": "deep_work_hours",
}


def day_hours(blocks: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Per user-day with blocks: the six hour columns of the fact table."""
    st = block_stats(blocks, start, end)
    return st.select("user_id", "date", *[F.col(k).alias(v) for k, v in _BLOCK_TO_FACT.items()])


def active_days(records: DataFrame, blocks: DataFrame, start: DateLike = None,
                end: DateLike = None) -> DataFrame:
    """One row per (user_id, date) with a daily record or a block: the record's measures
    and the day's six hour columns (NULL without blocks)."""
    rec = in_period(records, start, end).select(
        "user_id", "date", *RECORD_MEASURES, "productivity_score")
    hours = day_hours(blocks, start, end)
    return rec.join(hours, ["user_id", "date"], "full_outer")


def daily_facts(habits: DataFrame, marks: DataFrame, blocks: DataFrame, records: DataFrame,
                start: DateLike = None, end: DateLike = None,
                zero_hours_without_blocks: bool = True, days: DataFrame | None = None) -> DataFrame:
    """The daily fact table: user_id, date and 14 double measures.

    Hours are 0 on a day without blocks (NULL when ``zero_hours_without_blocks`` is
    false); a user without habits gets 0 planned and NULL completed habits.  ``days``
    may pass ``active_days`` already materialised, since the day rows are read twice
    (as the keys of the habit counts and as the rows they join)."""
    days = days if days is not None else active_days(records, blocks, start, end)
    counts = habit_counts(days.select("user_id", "date"), habits, in_period(marks, start, end))
    j = days.join(counts, ["user_id", "date"], "left")

    def hour(c):
        return F.coalesce(F.col(c), F.lit(0.0)) if zero_hours_without_blocks else F.col(c)

    return j.select(
        "user_id", "date",
        *[F.col(c).cast("double").alias(c) for c in RECORD_MEASURES],
        F.col("habits_planned").cast("double").alias("habits_planned"),
        F.col("habits_completed").cast("double").alias("habits_completed"),
        *[hour(c).cast("double").alias(c) for c in HOUR_COLUMNS],
        F.col("productivity_score").cast("double").alias("productivity_score"),
    )


def daily_report(facts: DataFrame) -> DataFrame:
    """Fact rows plus habit_rate and task_completion, unclipped, NULL on a zero plan."""
    return facts.select(
        *FACT_COLUMNS,
        ratio(F.col("habits_completed"), F.col("habits_planned")).alias("habit_rate"),
        ratio(F.col("completed_task_hours"), F.col("planned_task_hours")).alias("task_completion"),
    )


def _zero_sum(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def weekly_report(facts: DataFrame) -> DataFrame:
    """Per user and Monday-start week with fact rows: days logged, mean score and sleep,
    hour and habit sums (NULL as 0) and two ratios of sums."""
    g = facts.groupBy("user_id", week_start("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("days_logged"),
        F.avg("productivity_score").alias("avg_score"),
        F.avg("sleep_hours").alias("avg_sleep"),
        _zero_sum("planned_task_hours").alias("planned_hours"),
        _zero_sum("completed_task_hours").alias("completed_hours"),
        _zero_sum("study_hours").alias("study_hours"),
        _zero_sum("deep_work_hours").alias("deep_work_hours"),
        _zero_sum("habits_completed").alias("habits_completed"),
        _zero_sum("habits_planned").alias("habits_planned"),
    )
    return g.select(
        "*",
        ratio(F.col("completed_hours"), F.col("planned_hours")).alias("completion_ratio"),
        ratio(F.col("habits_completed"), F.col("habits_planned")).alias("habit_rate"),
    )


def weekday_profile(facts: DataFrame) -> DataFrame:
    """Per user and weekday (Monday 0 to Sunday 6) with fact rows: days logged, mean
    score and sleep, and the completion ratio and habit rate from summed hours and
    habits (NULL on a zero plan), to show which days of the week go best."""
    g = facts.groupBy("user_id", F.weekday("date").cast("int").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("days_logged"),
        F.avg("productivity_score").alias("avg_score"),
        F.avg("sleep_hours").alias("avg_sleep"),
        _zero_sum("planned_task_hours").alias("_p"),
        _zero_sum("completed_task_hours").alias("_c"),
        _zero_sum("habits_planned").alias("_hp"),
        _zero_sum("habits_completed").alias("_hc"),
    )
    return g.select("user_id", "day_of_week", "days_logged", "avg_score", "avg_sleep",
                    ratio(F.col("_c"), F.col("_p")).alias("completion_ratio"),
                    ratio(F.col("_hc"), F.col("_hp")).alias("habit_rate"))


def period_overview(facts: DataFrame) -> DataFrame:
    """Headline figures per user with fact rows: days logged and scored, best day (ties
    to the earliest date), means, hour totals, ratios and total interruptions."""
    scored = F.col("productivity_score").isNotNull()
    best = F.max_by(F.struct(F.col("date"), F.col("productivity_score")),
                    F.when(scored, F.struct(F.col("productivity_score"),
                                            -F.unix_date(F.col("date")))))
    g = facts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("days_logged"),
        F.count_if(scored).alias("days_scored"),
        F.avg("productivity_score").alias("avg_productivity_score"),
        best.alias("_best"),
        F.avg("sleep_hours").alias("avg_sleep_hours"),
        F.avg("energy_level").alias("avg_energy_level"),
        F.avg("mood_score").alias("avg_mood_score"),
        _zero_sum("planned_task_hours").alias("planned_hours"),
        _zero_sum("completed_task_hours").alias("completed_hours"),
        _zero_sum("study_hours").alias("study_hours"),
        _zero_sum("deep_work_hours").alias("deep_work_hours"),
        F.avg("deep_work_hours").alias("avg_daily_deep_work_hours"),
        _zero_sum("habits_completed").alias("_hc"),
        _zero_sum("habits_planned").alias("_hp"),
        F.sum("interruptions").cast("long").alias("total_interruptions"),
    )
    return g.select(
        "user_id", "days_logged", "days_scored", "avg_productivity_score",
        F.col("_best.date").alias("best_day"),
        F.col("_best.productivity_score").alias("best_score"),
        "avg_sleep_hours", "avg_energy_level", "avg_mood_score",
        "planned_hours", "completed_hours",
        ratio(F.col("completed_hours"), F.col("planned_hours")).alias("task_completion_ratio"),
        "study_hours", "deep_work_hours", "avg_daily_deep_work_hours",
        ratio(F.col("_hc"), F.col("_hp")).alias("habit_completion_rate"),
        "total_interruptions",
    )


def focus_report(facts: DataFrame, blocks: DataFrame, start: DateLike = None,
                 end: DateLike = None) -> DataFrame:
    """Per user with fact rows: study and deep-work totals over the period's blocks,
    daily means, the top deep-work day (ties to the earliest) and the Pearson
    correlation of deep work with score over at least 5 scored days where deep work
    varies."""
    b = in_period(blocks, start, end)
    mins = (F.col("end_min") - F.col("start_min")).cast("long")
    done = F.col("completed")

    def msum(cond):
        return F.coalesce(F.sum(F.when(cond, mins)), F.lit(0))

    totals = b.groupBy("user_id").agg(
        round4(msum((F.col("category") == "study") & done) / 60.0).alias("study_hours"),
        round4(msum(F.col("category") == "study") / 60.0).alias("planned_study_hours"),
        round4(msum((F.col("category") == "deep_work") & done) / 60.0).alias("deep_work_hours"),
        round4(msum(F.col("category") == "deep_work") / 60.0).alias("planned_deep_work_hours"),
    )
    scored = F.col("productivity_score").isNotNull() & F.col("deep_work_hours").isNotNull()
    dw = F.when(scored, F.col("deep_work_hours"))
    sc = F.when(scored, F.col("productivity_score"))
    per_user = facts.groupBy("user_id").agg(
        F.avg("deep_work_hours").alias("avg_deep_work"),
        F.avg("study_hours").alias("avg_study"),
        F.max_by(F.struct("date", "deep_work_hours"),
                 F.when(F.col("deep_work_hours").isNotNull(),
                        F.struct(F.col("deep_work_hours"), -F.unix_date(F.col("date")))))
        .alias("_top"),
        F.count_if(scored).alias("_n"),
        F.stddev_samp(dw).alias("_sdx"),
        F.stddev_samp(sc).alias("_sdy"),
        F.covar_samp(dw, sc).alias("_cov"),
    )
    corr = F.when((F.col("_n") >= 5) & (F.col("_sdx") > 0) & (F.col("_sdy") > 0),
                  F.col("_cov") / (F.col("_sdx") * F.col("_sdy")))
    j = per_user.join(totals, "user_id", "left")
    zero = F.lit(0.0)
    return j.select(
        "user_id",
        F.coalesce(F.col("study_hours"), zero).alias("study_hours"),
        F.coalesce(F.col("planned_study_hours"), zero).alias("planned_study_hours"),
        F.coalesce(F.col("deep_work_hours"), zero).alias("deep_work_hours"),
        F.coalesce(F.col("planned_deep_work_hours"), zero).alias("planned_deep_work_hours"),
        "avg_deep_work", "avg_study",
        F.col("_top.date").alias("top_deep_work_day"),
        F.col("_top.deep_work_hours").alias("top_deep_work_hours"),
        corr.alias("deep_work_score_corr"),
    )


def score_trend(records: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Scored records in range with the mean score of the user's scored rows in the
    seven days ending on (and including) each day."""
    r = in_period(records, start, end).where(F.col("productivity_score").isNotNull())
    w = Window.partitionBy("user_id").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return r.select("user_id", "date", F.col("productivity_score").alias("score"),
                    F.avg("productivity_score").over(w).alias("mean_7d"))


def period_scan(records: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Daily records in an inclusive date range, all stored columns but the audit stamp."""
    return in_period(records, start, end).select(
        "user_id", "date", "sleep_hours", "energy_level", "mood_score", "exercise_minutes",
        "interruptions", "journal", "productivity_score")
