"""All reports of a period are published together and equal those of their own jobs."""

import os

import pytest

from daytally.plans import jobs
from daytally.sources import snapshots as SN
from tests.oracle import assert_same

PERIOD = ("2025-03-03", "2025-04-01")


def test_reports_of_a_period_are_published_as_one(spark, data_dir, tmp_path):
    root, out = os.path.join(data_dir, "sf0.01"), str(tmp_path / "out")
    counts = {r.report: (r.rows, r.users) for r in jobs.analytics_publish(spark, root, *PERIOD, out_dir=out).collect()}
    assert len(counts) == 9 and counts["period_overview"][0] == counts["period_overview"][1]
    assert len({counts[n][1] for n in ("period_overview", "daily_report", "weekly_report", "focus_report")}) == 1
    folder = SN.current_path(spark, out, "analytics-{}-{}".format(*PERIOD))
    for name in ("weekly_report", "habit_ranking", "category_hours", "score_trend"):
        published = spark.read.parquet(f"{folder}/{name}")
        assert counts[name][0] == published.count() > 0
        assert_same(getattr(jobs, name)(spark, root, *PERIOD), published.toPandas())
    with pytest.raises(ValueError):
        jobs.analytics_publish(spark, root, *reversed(PERIOD))


def test_an_empty_period_has_all_nine_reports(spark, data_dir):
    counts = jobs.analytics_publish(spark, os.path.join(data_dir, "odd"), "1990-01-01", "1990-01-30").collect()
    assert len(counts) == 9 and {(r.rows, r.users) for r in counts if r.report not in ("habit_stats", "habit_ranking")} == {(0, 0)}
