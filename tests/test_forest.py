"""Forests against what their definition demands."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from daytally.operators import forest
from daytally.plans import training


@pytest.fixture(scope="module")
def rows(spark):
    made = np.random.default_rng(3)
    x = made.uniform(0, 1, (600, 3))
    y = 10 * x[:, 0] + 5 * x[:, 1]
    data = [(i, Vectors.dense(a), float(b)) for i, (a, b) in enumerate(zip(x, y, strict=True))]
    return spark.createDataFrame(data, ["id", "features", "y"])


@pytest.mark.parametrize("share", [10_000, 150])
def test_forest_predicts_and_reloads(spark, rows, tmp_path, share):
    """The same holds whether the first cuts are made by all tasks together or not."""
    model = forest.BaggedForest("y", 20, 30, 5, 42, share).fit(rows)
    found = {r.id: r.prediction for r in model.transform(rows).collect()}
    actual = {r.id: r.y for r in rows.collect()}
    assert len(found) == 600
    assert np.mean([(found[i] - actual[i]) ** 2 for i in actual]) < 0.5
    assert list(np.argsort(model.featureImportances.toArray())[::-1]) == [0, 1, 2]
    assert (model.table.count() == 20) == (share == 10_000)
    model.write().save(f"{tmp_path}/forest")
    again = forest.ForestModel.load(f"{tmp_path}/forest").transform(rows.repartition(3))
    assert {r.id: r.prediction for r in again.collect()} == pytest.approx(found, abs=1e-9)


def test_small_forests_are_grown_in_several_tasks(rows):
    model = forest.BaggedForest("y", 40, 30, 5, 42).fit(rows)
    assert len(model.table.inputFiles()) >= 6


def test_leaves_hold_the_least_number_of_rows():
    made = np.random.default_rng(1)
    bins, target = made.integers(0, 32, (500, 2)).astype(np.uint8), made.normal(size=500)
    nodes, _ = forest.grow(bins, target, np.ones(500), 30, 5)
    at = np.zeros(500, int)
    while (inner := nodes["input"][at] >= 0).any():
        node = nodes[at]
        at = np.where(inner, node["left"] + (bins[np.arange(500), node["input"]] > node["bin"]), at)
    leaves, count = np.unique(at, return_counts=True)
    assert count.min() >= 5
    assert len(leaves) == (nodes["input"] < 0).sum() > 40
    assert np.allclose([target[at == leaf].mean() for leaf in leaves], nodes["mean"][leaves])


def test_wide_histograms_are_added_up_in_order():
    """Row by row or at once, running totals are the same to the last bit."""
    table = np.random.default_rng(2).normal(size=(9, 500))
    assert (forest.running_totals(table.copy()) == table.cumsum(0)).all()


def test_predictions_are_written_once(spark, rows):
    """Metrics read a forest's predictions several times, and must not make them again."""
    model = PipelineModel([forest.BaggedForest("productivity_score", 3, 5, 5, 42).fit(rows.withColumnRenamed("y", "productivity_score"))])
    days = rows.select(F.col("id").alias("user_id"), F.lit("2024-01-01").cast("date").alias("date"), "features", F.col("y").alias("productivity_score"))
    found = training.holdout({"forest": model}, days)
    assert found.count() == 600
    assert "MapInPandas" not in found._jdf.queryExecution().toString()
