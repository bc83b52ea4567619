"""Streaming jobs over the log, replayed from the stored tables.

Each job backfills a stream folder from its table in stamp order (rows unchanged),
runs the streaming query to the end with a checkpoint in the shared folder, and
returns the final state, which equals the batch job over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators.common import DateLike
from daytally.plans.log import Log
from daytally.session import scratch_path
from daytally.sources import snapshots as SN
from daytally.streaming.common import deliver_in_order
from daytally.streaming.conflicts import block_conflicts_stream
from daytally.streaming.days import day_changes_stream
from daytally.streaming.streaks import mark_streaks_stream


def _work(spark: SparkSession, work: str | None, label: str) -> str:
    return work or scratch_path(spark, label)


def mark_stream_streaks(spark: SparkSession, root: str, as_of: DateLike = None,
                        work: str | None = None, slices: int = 4) -> DataFrame:
    """Current and longest streak of every habit, maintained over a stream of marks
    arriving in updated_at order."""
    log = Log(spark, root)
    w = _work(spark, work, "mark-stream")
    marks = log.marks
    deliver_in_order(marks, "updated_at", f"{w}/source", slices)
    return mark_streaks_stream(spark, log.habits, f"{w}/source", w, log.as_of(as_of), marks.schema)


def block_stream_conflicts(spark: SparkSession, root: str, work: str | None = None,
                           slices: int = 4) -> DataFrame:
    """Conflicting blocks, maintained over a stream of blocks in created_at order."""
    log = Log(spark, root)
    w = _work(spark, work, "block-stream")
    blocks = log.blocks
    deliver_in_order(blocks, "created_at", f"{w}/source", slices)
    return block_conflicts_stream(spark, f"{w}/source", w, blocks.schema)


def day_change_stream(spark: SparkSession, root: str, as_of: DateLike = None,
                      work: str | None = None, slices: int = 4) -> DataFrame:
    """Daily records kept current while patches arrive as a stream in changed_at order
    (out of seq order, with repeats); rejected changes are written beside them."""
    log = Log(spark, root)
    w = _work(spark, work, "day-stream")
    changes = log.table("day_changes")
    deliver_in_order(changes, "changed_at", f"{w}/source", slices)
    applied = day_changes_stream(spark, log.records, f"{w}/source", w, changes.schema, log.as_of(as_of))
    SN.publish(applied.results.where(~F.col("accepted")).select("seq", "reason"), w, "rejected")
    SN.publish(applied.snapshot, w, "daily_records")
    return SN.read_current(spark, w, "daily_records").select(
        "user_id", "date", "sleep_hours", "energy_level", "mood_score", "exercise_minutes",
        "interruptions", "journal", "productivity_score")
