"""Jobs that apply the change feeds and publish the next log snapshots.

Each apply job writes its next snapshot and its rejected changes as new versions under
an output folder (``daytally.sources.snapshots``): a rerun after a stop publishes the
same snapshot again and readers never see a partial one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators import changes as C
from daytally.operators.common import DateLike
from daytally.plans.log import Log
from daytally.session import scratch_path
from daytally.sources import snapshots as SN


def _out(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or scratch_path(spark, "snapshots")


def _publish(applied: C.Applied, out: str, table: str, feed: str) -> None:
    SN.publish(applied.snapshot, out, table)
    SN.publish(applied.results.where(~F.col("accepted")).select("seq", "reason"), out,
               f"{feed}_rejected")


def mark_apply(log: Log, as_of) -> C.Applied:
    return C.apply_mark_changes(log.habits, log.marks, log.table("mark_changes"), as_of)


def day_apply(log: Log, as_of) -> C.Applied:
    return C.apply_day_changes(log.records, log.table("day_changes"), as_of)


def habit_apply(log: Log, as_of) -> C.Applied:
    return C.apply_habit_changes(log.habits, log.marks, log.table("habit_changes"), as_of)


def block_apply(log: Log) -> C.Applied:
    return C.apply_block_changes(log.blocks, log.table("block_changes"))


def mark_change_apply(spark: SparkSession, root: str, as_of: DateLike = None,
                      out_dir: str | None = None) -> DataFrame:
    """Next marks snapshot after the done, missed and undo feed."""
    log = Log(spark, root)
    a = mark_apply(log, log.as_of(as_of))
    out = _out(spark, out_dir)
    _publish(a, out, "habit_records", "mark_changes")
    return SN.read_current(spark, out, "habit_records").select(
        "habit_id", "user_id", "date", "completed", "note")


def day_change_apply(spark: SparkSession, root: str, as_of: DateLike = None,
                     out_dir: str | None = None) -> DataFrame:
    """Next daily records snapshot after the patch and delete feed; photo rows of
    deleted days leave the photo table."""
    log = Log(spark, root)
    a = day_apply(log, log.as_of(as_of))
    out = _out(spark, out_dir)
    _publish(a, out, "daily_records", "day_changes")
    SN.publish(log.table("photo_uploads").join(a.extra["deleted_days"], ["user_id", "date"], "left_anti"),
               out, "photo_uploads")
    return SN.read_current(spark, out, "daily_records").select(
        "user_id", "date", "sleep_hours", "energy_level", "mood_score", "exercise_minutes",
        "interruptions", "journal", "productivity_score")


def habit_change_apply(spark: SparkSession, root: str, as_of: DateLike = None,
                       out_dir: str | None = None) -> DataFrame:
    """Next habits snapshot after the habit feed; marks of deleted habits are dropped
    from the next marks snapshot."""
    log = Log(spark, root)
    a = habit_apply(log, log.as_of(as_of))
    out = _out(spark, out_dir)
    _publish(a, out, "habits", "habit_changes")
    SN.publish(a.extra["marks"], out, "habit_records")
    return SN.read_current(spark, out, "habits").select(
        "habit_id", "user_id", "name", "description", "schedule", "start_date", "archived")


def block_change_apply(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Next blocks snapshot after the block feed."""
    log = Log(spark, root)
    a = block_apply(log)
    out = _out(spark, out_dir)
    _publish(a, out, "time_blocks", "block_changes")
    return SN.read_current(spark, out, "time_blocks").select(
        "block_id", "user_id", "date", "start_min", "end_min", "task_name", "category",
        "priority", "completed")


def habit_merge(spark: SparkSession, root: str, as_of: DateLike = None) -> DataFrame:
    """Per habit change: applied or rejected, with the reason."""
    log = Log(spark, root)
    return habit_apply(log, log.as_of(as_of)).results.select(
        "seq", "op", "user_id", "accepted", "reason")


def habit_mark_upsert(spark: SparkSession, root: str, as_of: DateLike = None) -> DataFrame:
    """Final state of every mark touched by an accepted request."""
    log = Log(spark, root)
    return mark_apply(log, log.as_of(as_of)).touched.select(
        "habit_id", "date", "present", "completed", "note")


def block_merge(spark: SparkSession, root: str) -> DataFrame:
    """Per block change: accepted or rejected, with the overlapping block."""
    r = block_apply(Log(spark, root)).results
    return r.select("seq", "op", "block_id", "accepted", "reason",
                    F.when(~F.col("accepted"), F.col("overlap_block_id")).alias("overlap_block_id"))


def daily_record_patch(spark: SparkSession, root: str, as_of: DateLike = None) -> DataFrame:
    """Final state of every daily record touched by an accepted patch or delete."""
    log = Log(spark, root)
    a = day_apply(log, log.as_of(as_of))
    touched = a.results.where(F.col("accepted")).select("user_id", "date").distinct()
    final = a.touched.join(touched, ["user_id", "date"], "left_semi")
    vals = ["sleep_hours", "energy_level", "mood_score", "exercise_minutes", "interruptions",
            "journal", "productivity_score"]
    return final.select("user_id", "date", "present",
                        *[F.when(F.col("present"), F.col(c)).alias(c) for c in vals])


def cascade_delete(spark: SparkSession, root: str, as_of: DateLike = None) -> DataFrame:
    """Child rows removed by accepted deletions: marks of deleted habits (stored, or
    written by the mark feed before the deletion) and uploads of deleted days."""
    log = Log(spark, root)
    a_of = log.as_of(as_of)
    h = habit_apply(log, a_of)
    deleted = h.touched
    stored = log.marks.join(deleted.select("habit_id"), "habit_id").select("habit_id", "user_id", "date")
    fed = C.mark_requests(log.habits, log.table("mark_changes"), a_of) \
        .where(F.col("valid") & F.col("op").isin("done", "missed")) \
        .join(deleted.select("habit_id", "deleted_at", F.col("user_id").alias("owner")), "habit_id") \
        .where(F.col("changed_at") <= F.col("deleted_at")).select("habit_id", F.col("owner").alias("user_id"), "date")
    marks = stored.unionByName(fed).distinct().select(
        F.lit("mark").alias("child"), "habit_id", F.lit(None).cast("long").alias("upload_id"),
        "user_id", "date")
    d = day_apply(log, a_of)
    photos = log.table("photo_uploads").distinct() \
        .join(d.extra["deleted_days"], ["user_id", "date"], "left_semi").select(
            F.lit("photo").alias("child"), F.lit(None).cast("long").alias("habit_id"),
            "upload_id", "user_id", "date")
    return marks.unionByName(photos)
