"""Exact medians against the statistics module, and one-pass linear fits against MLlib's."""

import os
import random
import statistics

import numpy as np
import pytest

from daytally.operators import models as MD
from daytally.operators.features import fold_bounds, median_impute
from daytally.operators.selection import exact_medians
from daytally.plans import jobs
from daytally.plans import training as TR
from daytally.plans.log import Log


@pytest.mark.parametrize("at_once", [1, 30, 1_000_000])
def test_medians_are_exact_however_far_they_are_narrowed(spark, at_once):
    made = random.Random(3)
    groups = {
        "even": [made.gauss(0, 1) for _ in range(4000)], "odd": [made.random() for _ in range(3001)],
        "ties": [1.0] * 500 + [2.0] * 500, "mostly one": [5.0] * 900 + [made.random() for _ in range(99)],
        "two": [1.0, 4.0], "one": [7.0], "skewed": [10.0 ** made.randrange(-9, 9) for _ in range(2000)]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("even", None), ("none", None)]
    made.shuffle(rows)
    found = exact_medians(spark.createDataFrame(rows, "name string, value double"), ["name"], at_once)
    assert {r["name"]: r["median"] for r in found.collect()} == {g: statistics.median(v) for g, v in groups.items()}


def test_forests_repeat_exactly(spark, data_dir):
    _, train, test = TR.split_rows(jobs._model_rows(Log(spark, os.path.join(data_dir, "sf0.001"))))
    settings = MD.ModelSettings(forest_trees=5)
    first, second = (
        MD.predict(MD.fit_model(MD.fixed_layout(rows), "forest", "planning", settings)[0], test, "forest")
        .orderBy("user_id", "date").toPandas() for rows in (train, train.repartition(5).orderBy("date")))
    assert first.equals(second)
