"""Time blocks: per-day and per-period hour totals, category shares, agenda and overlaps.

Durations are summed as integer minutes and divided once, so totals are exact before
the final 4-decimal rounding and independent of summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.dates import week_start
from daytally.operators.common import DateLike, in_period, ratio, round4

CATEGORIES = ["study", "deep_work", "work", "exercise", "admin", "personal", "other"]
#: Blocks that one task compares.
TASK_BLOCKS = 100_000
PRIORITY_LABELS = {1: "high", 2: "medium", 3: "low"}

BLOCK_TOTAL_COLUMNS = [
    "block_count", "completed_count", "planned_hours", "completed_hours", "completion_ratio",
    "planned_study_hours", "study_hours", "planned_deep_work_hours", "deep_work_hours",
]


def _minutes() -> F.Column:
    return (F.col("end_min") - F.col("start_min")).cast("long")


def _block_totals() -> list[F.Column]:
    mins = _minutes()
    done = F.col("completed")
    study = F.col("category") == "study"
    deep = F.col("category") == "deep_work"

    def msum(cond):
        return F.coalesce(F.sum(F.when(cond, mins)), F.lit(0)) if cond is not None else F.sum(mins)

    planned, completed = F.sum(mins), msum(done)
    return [
        F.count(F.lit(1)).alias("block_count"),
        F.count_if(done).alias("completed_count"),
        round4(planned / 60.0).alias("planned_hours"),
        round4(completed / 60.0).alias("completed_hours"),
        ratio(completed.cast("double"), planned.cast("double")).alias("completion_ratio"),
        round4(msum(study) / 60.0).alias("planned_study_hours"),
        round4(msum(study & done) / 60.0).alias("study_hours"),
        round4(msum(deep) / 60.0).alias("planned_deep_work_hours"),
        round4(msum(deep & done) / 60.0).alias("deep_work_hours"),
    ]


def block_stats(blocks: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Per (user_id, date) with a block in range: counts, planned and completed hours,
    their unrounded ratio, and study and deep-work hours.  Partial aggregation runs
    map-side, so the shuffle carries one row per user-day and partition."""
    return (
        in_period(blocks, start, end)
        .groupBy("user_id", "date")
        .agg(*_block_totals())
    )


def task_report(blocks: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Per user with a block in range: the same totals as ``block_stats`` over the period."""
    return in_period(blocks, start, end).groupBy("user_id").agg(*_block_totals())


def category_hours(blocks: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Per user and category used in the period, plus study and deep_work always (0 hours
    when unused): planned and completed hours and the done share."""
    b = in_period(blocks, start, end)
    mins = _minutes()
    used = b.groupBy("user_id", "category").agg(
        F.sum(mins).alias("planned_min"),
        F.coalesce(F.sum(F.when(F.col("completed"), mins)), F.lit(0)).alias("completed_min"),
    )
    # Every user seen in the period also gets study and deep_work rows.
    always = used.select("user_id").distinct().select(
        "user_id", F.explode(F.array(F.lit("study"), F.lit("deep_work"))).alias("category"))
    return (
        always.join(used, ["user_id", "category"], "full_outer")
        .select(
            "user_id", "category",
            round4(F.coalesce(F.col("planned_min"), F.lit(0)) / 60.0).alias("planned_hours"),
            round4(F.coalesce(F.col("completed_min"), F.lit(0)) / 60.0).alias("completed_hours"),
            ratio(F.col("completed_min").cast("double"), F.col("planned_min").cast("double"))
            .alias("done_share"),
        )
    )


def clock_text(minutes: F.Column) -> F.Column:
    """Zero-padded 'HH:MM' of a minute of day."""
    return F.format_string("%02d:%02d", F.floor(minutes / 60).cast("int"), (minutes % 60).cast("int"))


def block_agenda(blocks: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Blocks in range with clock times, duration in hours and a priority label."""
    label = F.when(F.col("priority") == 1, "high").when(F.col("priority") == 2, "medium") \
        .when(F.col("priority") == 3, "low")
    return in_period(blocks, start, end).select(
        "block_id", "user_id", "date",
        clock_text(F.col("start_min")).alias("start_time"),
        clock_text(F.col("end_min")).alias("end_time"),
        ((F.col("end_min") - F.col("start_min")) / 60.0).alias("hours"),
        "task_name", "category",
        label.alias("priority_label"),
        "completed",
    )


def block_conflicts(blocks: DataFrame) -> DataFrame:
    """Blocks overlapping another block of the same user and day ([start, end) intervals;
    touching ends do not overlap), with the number of blocks each conflicts with and the
    conflicting block that starts first (ties to the smaller id).

    A sort-based sweep per (user_id, date) instead of a self-join, so a user-day with n
    blocks costs O(n log n) even for a shared account with hundreds of overlapping blocks:

    * conflicts(a) = #{starts < a.end} - #{ends <= a.start} - 1, both read as running
      counts over one sorted stream of start, end and query events;
    * the first block in (start, block_id) order that ends after a.start is the earliest
      conflict unless it is a itself, in which case the next block in order is the only
      candidate.

    All steps share one shuffle into parts of about ``TASK_BLOCKS`` blocks, so a task's
    memory doesn't depend on the size of the table.
    """
    key = ["user_id", "date"]
    b = blocks.select("block_id", *key, "start_min", "end_min").dropna(subset=["block_id", *key])
    b = b.repartition(b.count() // TASK_BLOCKS + 8, *key)
    in_order = Window.partitionBy(*key).orderBy("start_min", "block_id")
    follows = F.when(F.lead("start_min").over(in_order) < F.col("end_min"), F.lead("block_id").over(in_order))

    # Running counts: at equal positions ends sort before "ends up to here" queries,
    # which sort before "starts before here" queries, which sort before starts.
    events = b.withColumn("follows", follows).select(
        *key, "block_id", "start_min", "follows",
        F.explode(F.array(
            F.struct(F.col("end_min").alias("pos"), F.lit(0).alias("kind")),
            F.struct(F.col("start_min").alias("pos"), F.lit(1).alias("kind")),
            F.struct(F.col("end_min").alias("pos"), F.lit(2).alias("kind")),
            F.struct(F.col("start_min").alias("pos"), F.lit(3).alias("kind")),
        )).alias("e"),
    ).select("*", "e.pos", "e.kind").drop("e")
    upward = Window.partitionBy(*key).orderBy("pos", "kind") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    downward = Window.partitionBy(*key).orderBy(F.desc("pos"), F.desc("kind")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = events.select(
        *key, "block_id", "kind", "follows",
        F.sum((F.col("kind") == 3).cast("long")).over(upward).alias("starts"),
        F.sum((F.col("kind") == 0).cast("long")).over(upward).alias("ends"),
        F.min(F.when(F.col("kind") == 0, F.struct("start_min", "block_id"))).over(downward).alias("first"),
    )
    first = F.max(F.when(F.col("kind") == 1, F.col("first.block_id")))
    return counted.groupBy(*key, "block_id").agg(
        (F.max(F.when(F.col("kind") == 2, F.col("starts")))
         - F.max(F.when(F.col("kind") == 1, F.col("ends"))) - 1).alias("conflicts"),
        F.when(first != F.col("block_id"), first).otherwise(F.max("follows")).alias("first_conflict_id"),
    ).where(F.col("conflicts") > 0).select("block_id", "user_id", "date", "conflicts", "first_conflict_id")


def category_trend(blocks: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Planned and completed hours per user, Monday week and category used in it, plus study
    and deep_work in every week with blocks.  One aggregation: each block adds two rows of
    0 minutes for these categories, which disappear in the partial sums."""
    b = in_period(blocks, start, end)
    parts = F.array(
        F.struct("category", _minutes().alias("planned"), F.when(F.col("completed"), _minutes()).otherwise(0).alias("done")),
        *(F.struct(F.lit(c).alias("category"), F.lit(0).alias("planned"), F.lit(0).alias("done")) for c in ("study", "deep_work")))
    return b.select("user_id", week_start("date").alias("week_start"), F.inline(parts)) \
        .groupBy("user_id", "week_start", "category").agg(
            round4(F.sum("planned") / 60.0).alias("planned_hours"), round4(F.sum("done") / 60.0).alias("completed_hours"))
