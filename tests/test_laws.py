"""Operators checked by law or against DuckDB on predictions SQL can state."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from daytally.operators import evaluate as E
from daytally.operators import features as FT
from daytally.operators import quality as Q
from daytally.plans import feeds, jobs, maintenance
from daytally.plans.log import Log
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def preds(spark, data_dir):
    rows = jobs._training(Log(spark, os.path.join(data_dir, "sf0.01")))
    lag = rows.where(F.col("prev_productivity_score").isNotNull()).select(
        F.lit("lag").alias("model"), "user_id", "date", F.col("productivity_score").alias("actual"),
        F.col("prev_productivity_score").alias("predicted"))
    roll = rows.where(F.col("rolling_7d_productivity").isNotNull()).select(
        F.lit("rolling").alias("model"), "user_id", "date", F.col("productivity_score").alias("actual"),
        F.col("rolling_7d_productivity").alias("predicted"))
    p = lag.unionByName(roll)
    return p, p.toPandas()


def sql(pdf, text):
    con = duckdb.connect()
    con.register("p", pdf)
    return con.execute(text).df()


def test_metrics_on_stated_predictions(preds):
    p, pdf = preds
    assert_same(E.regression_metrics(p), sql(pdf, """
        SELECT model, count(*)::BIGINT AS n, avg(abs(actual - predicted)) AS mae,
          sqrt(avg((actual - predicted) ^ 2)) AS rmse,
          CASE WHEN count(*) >= 2 AND max(actual) > min(actual)
               THEN 1 - sum((actual - predicted) ^ 2) / (count(*) * var_pop(actual)) END AS r2
        FROM p GROUP BY model"""), tol=1e-7)
    assert_same(E.residual_summary(p), sql(pdf, """
        SELECT model, count(*)::BIGINT AS n, avg(actual - predicted) AS mean_residual,
          stddev_pop(actual - predicted) AS std_residual,
          avg((abs(actual - predicted) <= 5)::INT) AS within_5, avg((abs(actual - predicted) <= 10)::INT) AS within_10
        FROM p GROUP BY model"""), tol=1e-7)
    assert_same(E.largest_errors(p), sql(pdf, """
        SELECT model, rank::INT AS rank, user_id, date, actual, predicted, abs_error FROM (
          SELECT *, abs(actual - predicted) AS abs_error,
            row_number() OVER (PARTITION BY model ORDER BY abs(actual - predicted) DESC, date DESC, user_id) AS rank
          FROM p) WHERE rank <= 5"""))
    hist = E.residual_histogram(p).toPandas()
    assert (hist.groupby("model")["count"].sum() == pdf.groupby("model").size()).all()
    assert (hist.groupby("model").size() == 25).all()
    exp = sql(pdf, """
        WITH r AS (SELECT model, actual - predicted AS r FROM p),
        g AS (SELECT model, min(r) AS lo, max(r) AS hi FROM r GROUP BY model)
        SELECT r.model, least(greatest(floor((r.r - g.lo) / ((g.hi - g.lo) / 25))::INT + 1, 1), 25) AS bin, count(*) AS c
        FROM r JOIN g USING (model) GROUP BY ALL""")
    got = {(r.model, r.bin): r["count"] for _, r in hist.iterrows() if r["count"] > 0}
    assert got == {(r.model, r.bin): r.c for r in exp.itertuples()}


def test_fingerprint_laws(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "odd", "daily_import.parquet"))
    base = {r.user_id: r.fingerprint for r in Q.dataset_fingerprint(raw).collect()}
    shuffled = {r.user_id: r.fingerprint for r in Q.dataset_fingerprint(
        raw.unionByName(raw).repartition(7).orderBy(F.rand(3))).collect()}
    assert base == shuffled
    uid = sorted(base)[0]
    changed = raw.withColumn("sleep_hours", F.when(
        (F.col("user_id") == uid) & (F.col("date") == raw.where(F.col("user_id") == uid).first()["date"]),
        F.lit(None)).otherwise(F.col("sleep_hours")))
    after = {r.user_id: r.fingerprint for r in Q.dataset_fingerprint(changed).collect()}
    assert after[uid] != base[uid]
    assert all(after[u] == base[u] for u in base if u != uid)


def test_approximate_medians_within_rank_bounds(spark, data_dir):
    rows = jobs._training(Log(spark, os.path.join(data_dir, "sf0.01")))
    cut = FT.split_cut(rows)
    train = rows.where(F.col("date") < F.lit(cut))
    approx = {(r.fit, r.feature): r.median for r in FT.median_impute(train, approximate=True).collect()}
    exact = {(r.fit, r.feature): r.median for r in FT.median_impute(train).collect()}
    assert set(approx) == set(exact)
    folds = {str(f["fold"]): f["train_end"] for f in FT.fold_bounds(train)}
    pdf = train.toPandas()
    for (fit, feat), m in approx.items():
        part = pdf if fit == "final" else pdf[pdf["date"] <= folds[fit]]
        vals = sorted(part[feat].dropna().astype(float))
        n = len(vals)
        lo_rank = sum(v < m for v in vals) + 1
        hi_rank = sum(v <= m for v in vals)
        assert m in vals or m == exact[(fit, feat)]
        assert lo_rank <= n / 2 + 0.01 * n + 1 and hi_rank >= n / 2 - 0.01 * n - 1


def test_late_changes_touch_only_their_weeks(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    log = Log(spark, root)
    a = log.as_of()
    recomputed = maintenance.late_change_recompute(spark, root)
    touched = recomputed.select("user_id", "week_start")
    before = jobs.weekly_report(spark, root)
    mk = feeds.mark_apply(log, a)
    bl = feeds.block_apply(log)
    dy = feeds.day_apply(log, a)
    from daytally.operators import facts as R
    after = R.weekly_report(R.daily_facts(log.habits, mk.snapshot, bl.snapshot, dy.snapshot))
    keep_b = before.join(touched, ["user_id", "week_start"], "left_anti")
    keep_a = after.join(touched, ["user_id", "week_start"], "left_anti")
    assert keep_b.exceptAll(keep_a).count() == 0 and keep_a.exceptAll(keep_b).count() == 0
    present = recomputed.where(F.col("days_logged") > 0)
    exp = after.join(touched, ["user_id", "week_start"], "left_semi")
    assert present.exceptAll(exp.select(*present.columns)).count() == 0
    assert exp.select(*present.columns).exceptAll(present).count() == 0


def test_cascades_follow_accepted_deletions(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    log = Log(spark, root)
    a = log.as_of()
    out = feeds.cascade_delete(spark, root)
    gone_habits = {r.habit_id for r in feeds.habit_apply(log, a).touched.collect()}
    marks = out.where(F.col("child") == "mark")
    assert {r.habit_id for r in marks.select("habit_id").distinct().collect()} <= gone_habits
    stored = log.marks.where(F.col("habit_id").isin(list(gone_habits))).count() if gone_habits else 0
    assert marks.count() >= stored
    days = feeds.day_apply(log, a).results.where(F.col("accepted") & (F.col("op") == "delete"))
    photos = out.where(F.col("child") == "photo")
    assert photos.join(days, ["user_id", "date"], "left_anti").count() == 0
    assert photos.select("upload_id").distinct().count() == photos.count()


def test_batch_statuses_cover_every_request(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    res = jobs.batch_predict(spark, root).toPandas()
    req = spark.read.parquet(f"{root}/score_requests.parquet").count()
    assert len(res) == req and res["request_id"].is_unique
    assert set(res["status"]) <= {"scored", "invalid_override", "missing_input", "future_date"}
    scored = res[res["status"] == "scored"]
    assert scored["score"].between(0, 100).all() and scored["model"].notna().all()
    assert res[res["status"] != "scored"]["score"].isna().all()
