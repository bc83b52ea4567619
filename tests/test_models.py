"""Models on the small table set: exactness of the linear fit, tree laws, selection,
bundle round trips and the shuffled-target leakage check."""

import datetime as dt
import json
import os
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from daytally.operators import evaluate as E
from daytally.operators import models as MD
from daytally.plans import jobs
from daytally.plans import training as TR
from daytally.plans.log import Log
from daytally.session import scratch_path


@pytest.fixture(scope="module")
def data(spark, data_dir):
    rows = jobs._model_rows(Log(spark, os.path.join(data_dir, "sf0.01")))
    cut, train, test = TR.split_rows(rows)
    return rows, train, test


def test_linear_is_minimum_norm_least_squares(data):
    _, train, test = data
    model, prep = MD.fit_model(train, "linear", "planning")
    pdf = model.stages[0].transform(train).toPandas()
    x = np.column_stack([pdf[f"_x_{c}"] for c in prep.inputs()])
    y = pdf["productivity_score"].to_numpy()
    beta = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=None)[0]
    assert np.allclose(np.array(model.stages[-1].coefficients), beta, atol=1e-4)
    resid = y - model.transform(train).toPandas()["prediction"].to_numpy()
    assert abs(resid.sum()) < 1e-6 * len(y) * 100
    assert np.allclose(x.T @ resid, 0, atol=1e-3)


def test_tree_laws(spark, data_dir):
    out = jobs.decision_tree(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    assert out["predicted"].nunique() <= 64
    assert (out["leaf_rows"] >= 10).all()


def test_winner_beats_baseline_and_bundle_round_trip(spark, data):
    rows, train, test = data
    res = TR.train_mode(rows, "planning")
    base = E.mean_baseline(train, test).first()
    sel = [m for m in res.test_metrics if m["model"] == res.selected][0]
    assert sel["rmse"] < base["rmse"]
    d = scratch_path(spark, "models-test")
    TR.save_bundle(spark, res, d)
    meta, loaded = TR.load_bundle(spark, d, "planning")
    assert meta["selected"] == res.selected and meta["features"] == res.features
    for name, m in res.models.items():
        a = MD.predict(m, test, name).toPandas().sort_values(["user_id", "date"])
        b = MD.predict(loaded[name], test, name).toPandas().sort_values(["user_id", "date"])
        assert np.array_equal(a["predicted"].to_numpy(), b["predicted"].to_numpy())
    imp = MD.importances(res.models["forest"], res.prep, "forest")
    assert abs(sum(v for _, v in imp) - 1) < 1e-9 and min(v for _, v in imp) >= 0
    with pytest.raises(TR.BundleError):
        TR.load_bundle(spark, d, "retrospective")
    with pytest.raises(TR.BundleError):
        TR.load_bundle(spark, scratch_path(spark, "absent"), "planning")
    bad = scratch_path(spark, "models-bad")
    spark.createDataFrame([("{not json",)], "m string").write.text(f"{bad}/planning/metadata")
    with pytest.raises(TR.BundleError):
        TR.load_bundle(spark, bad, "planning")
    other = scratch_path(spark, "models-other")
    meta2 = dict(res.metadata(), format="something-else")
    spark.createDataFrame([(json.dumps(meta2, default=str),)], "m string") \
        .write.text(f"{other}/planning/metadata")
    with pytest.raises(TR.BundleError):
        TR.load_bundle(spark, other, "planning")
    incomplete = scratch_path(spark, "models-incomplete")
    spark.createDataFrame([(json.dumps(res.metadata(), default=str),)], "m string") \
        .write.text(f"{incomplete}/planning/metadata")
    with pytest.raises(TR.BundleError):
        TR.load_bundle(spark, incomplete, "planning")


def test_shuffled_targets_lose_the_signal(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    out = {r.model: r for r in jobs.shuffled_target_check(spark, root).collect()}
    base = jobs.mean_baseline(spark, root).first()
    for r in out.values():
        assert r.test_r2 <= 0.05
        assert r.test_rmse >= 0.95 * base.rmse


def test_permutation_keeps_every_target(data):
    _, train, _ = data
    shuffled = MD.permute_target(train, 3)
    a = sorted(train.select("productivity_score").toPandas()["productivity_score"])
    b = sorted(shuffled.select("productivity_score").toPandas()["productivity_score"])
    assert a == b
    moved = train.join(shuffled.select("user_id", "date", F.col("productivity_score").alias("s")),
                       ["user_id", "date"]).where(F.col("s") != F.col("productivity_score")).count()
    assert moved > train.count() // 2


@pytest.fixture
def few_days(spark):
    """Made-up scores of twenty days."""
    days = [(1, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(20)]
    return spark.createDataFrame(days, "user_id long, date date, productivity_score double")


def test_models_are_refitted_while_validation_runs(few_days, monkeypatch):
    both = threading.Barrier(2)

    def step(*_):
        both.wait(timeout=30)
        raise InterruptedError

    monkeypatch.setattr(MD, "cross_validate", step)
    monkeypatch.setattr(MD, "fit_all", step)
    with pytest.raises(InterruptedError):
        TR.train_mode(few_days, "planning")


def test_modes_are_trained_at_the_same_time(few_days, monkeypatch):
    both = threading.Barrier(2)

    def step(*_, **__):
        both.wait(timeout=30)
        raise InterruptedError

    monkeypatch.setattr(TR, "train_mode", step)
    monkeypatch.setattr(jobs.FT, "training_set", lambda frame: frame)
    monkeypatch.setattr(jobs, "_frame_fingerprint", lambda frame: "made up")
    with pytest.raises(InterruptedError):
        jobs.train_models(few_days.sparkSession, "", "unused", frame=few_days)


def test_report_uses_the_predictions_made_in_training(spark, few_days, monkeypatch, tmp_path):
    """Without any models, nothing can be predicted anew."""
    predictions = few_days.where("date > '2024-01-16'").selectExpr(
        "'linear' AS model", "user_id", "date", "productivity_score AS actual", "productivity_score + 1 AS predicted")
    cv = [{"model": "linear", "mae_mean": 1.0, "rmse_mean": 1.0, "rmse_std": 0.0, "r2_mean": 0.5, "folds": 5}]
    trained = TR.TrainResult("planning", [], dt.date(2024, 1, 17), 16, 4, cv, "linear", {}, MD.Preprocessing({}), [], {}, predictions)
    monkeypatch.setattr(TR, "train_mode", lambda *_: trained)
    monkeypatch.setattr(jobs, "_model_rows", lambda *_: few_days)
    found = {r.table_name: r.rows for r in jobs.evaluation_report(spark, "", out_dir=str(tmp_path)).collect()}
    assert found == {"cv_results": 1, "test_metrics": 1, "baseline": 1, "residuals": 1, "largest_errors": 4,
                     "residual_histogram": 25, "feature_importance": 0}
