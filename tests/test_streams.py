"""Streaming and incremental jobs end in the batch answer."""

import os

import numpy as np

from daytally.plans import feeds, jobs, maintenance, streams
from daytally.streaming.streaks import joined_runs


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_equal_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    streaks = jobs.current_streak(spark, root).join(jobs.longest_streak(spark, root), "habit_id")
    assert same(streams.mark_stream_streaks(spark, root), streaks)
    assert same(streams.block_stream_conflicts(spark, root), jobs.block_conflicts(spark, root))
    assert same(streams.day_change_stream(spark, root), feeds.day_change_apply(spark, root))


def test_incremental_facts_equal_full_build(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    assert same(maintenance.daily_facts_incremental(spark, root, runs=3), jobs.daily_facts(spark, root))


def test_late_days_join_runs_at_once():
    assert joined_runs([], np.array([3, 1, 2, 2, 9])) == [[1, 3], [9, 9]]
    assert joined_runs([[1, 3], [5, 6], [9, 9]], np.array([4, 11, 2])) == [[1, 6], [9, 9], [11, 11]]
