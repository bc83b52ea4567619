"""Habit streaks maintained while marks arrive as a stream.

Each completed scheduled mark becomes its index among the habit's scheduled days; the
state of a habit is its list of runs of consecutive indices, merged as marks arrive
in any order (marks written weeks after their date included).  After every batch the
habit's current and longest streak are emitted with a new version.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from daytally.functions.dates import is_scheduled
from daytally.operators.habits import scheduled_count
from daytally.streaming.common import latest, read_stream, run_to_end

_OUT = "habit_id long, current int, longest int, version long"
_STATE = "runs string, done_as_of boolean, version long"


def joined_runs(runs: list[list[int]], days: np.ndarray) -> list[list[int]]:
    """Sorted, disjoint [start, end] runs with any number of single days added at once."""
    starts = np.concatenate([np.array([s for s, _ in runs], np.int64), days])
    ends = np.concatenate([np.array([e for _, e in runs], np.int64), days])
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1] + 1]))
    last = np.append(first[1:], len(starts)) - 1
    return np.stack([starts[first], reach[last]], 1).tolist()


def _update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    runs, done, version = [], False, 0
    if state.exists:
        s = state.get
        runs, done, version = json.loads(s[0]), bool(s[1]), int(s[2])
    days = []
    for pdf in batches:
        days.append(pdf["idx"].to_numpy(np.int64))
        done = done or bool(pdf["on_as_of"].any())
        anchor_base, sched_as_of = int(pdf["through_as_of"].iloc[-1]), bool(pdf["sched_as_of"].iloc[-1])
    runs = joined_runs(runs, np.concatenate(days))
    anchor = anchor_base - (1 if sched_as_of and not done else 0)
    current = next((e - s + 1 for s, e in runs if e == anchor), 0)
    longest = max((e - s + 1 for s, e in runs), default=0)
    version += 1
    state.update((json.dumps(runs), done, version))
    yield pd.DataFrame({"habit_id": [key[0]], "current": [current], "longest": [longest],
                        "version": [version]})


def mark_streaks_stream(spark: SparkSession, habits: DataFrame, source: str, work: str,
                        as_of, mark_schema) -> DataFrame:
    """Run the streak stream over the mark files under ``source`` to the end and return
    one row per habit (0 for habits without a streak)."""
    marks = read_stream(spark, source, mark_schema)
    h = habits.select("habit_id", "schedule", "start_date")
    a = F.lit(as_of)
    j = marks.select("habit_id", "date", "completed").join(h, "habit_id")
    keep = j.where(F.col("completed") & (F.col("date") <= a)
                   & is_scheduled("schedule", "start_date", "date"))
    rows = keep.select(
        "habit_id",
        scheduled_count(F.col("schedule"), F.col("start_date"), F.col("date")).alias("idx"),
        (F.col("date") == a).alias("on_as_of"),
        scheduled_count(F.col("schedule"), F.col("start_date"), a).alias("through_as_of"),
        is_scheduled("schedule", "start_date", a).alias("sched_as_of"),
    )
    out = rows.groupBy("habit_id").applyInPandasWithState(
        _update, _OUT, _STATE, "append", GroupStateTimeout.NoTimeout)
    run_to_end(out, f"{work}/sink", f"{work}/checkpoint")
    best = latest(spark, f"{work}/sink", ["habit_id"])
    return habits.select("habit_id").join(best, "habit_id", "left").select(
        "habit_id", F.coalesce(F.col("current"), F.lit(0)).cast("int").alias("current"),
        F.coalesce(F.col("longest"), F.lit(0)).cast("int").alias("longest"))
