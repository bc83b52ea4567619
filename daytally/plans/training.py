"""Training, saving, reloading and re-evaluating the score models of one mode.

``train_mode`` splits at one cut date shared by all users, cross-validates the three
models on the training period, selects one, refits all three on the whole training
period and scores the test period.  Only cut dates, fitted constants, models and metric
rows reach the driver.

A bundle is a folder per mode: versions of the three ``PipelineModel``s in MLlib's own
format (no pickles), and a table of JSON metadata with one line per version.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
import warnings
from dataclasses import dataclass

import pyspark
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators import evaluate as E
from daytally.operators import models as MD
from daytally.operators.features import TARGET, feature_list, split_cut
from daytally.session import stage

BUNDLE_FORMAT = "daytally-bundle/1"


class BundleError(RuntimeError):
    """A model bundle that is absent, unreadable, of another format or mode, or incomplete."""


@dataclass
class TrainResult:
    mode: str
    features: list[str]
    split_date: dt.date
    train_rows: int
    test_rows: int
    cv: list[dict]
    selected: str
    models: dict[str, PipelineModel]
    prep: MD.Preprocessing
    test_metrics: list[dict]
    baseline: dict
    predictions: DataFrame
    fingerprint: str | None = None
    periods: dict | None = None

    def metadata(self) -> dict:
        return {
            "format": BUNDLE_FORMAT,
            "mode": self.mode,
            "features": self.features,
            "split_date": self.split_date.isoformat(),
            "train_rows": self.train_rows,
            "test_rows": self.test_rows,
            "periods": self.periods,
            "selected": self.selected,
            "cv": self.cv,
            "test_metrics": self.test_metrics,
            "baseline": self.baseline,
            "medians": self.prep.medians,
            "fingerprint": self.fingerprint,
            "spark_version": pyspark.__version__,
            "models": list(self.models),
        }


def split_rows(rows: DataFrame, test_fraction: float = 0.2, split_date=None):
    cut = split_cut(rows, test_fraction, split_date)
    train = rows.where(F.col("date") < F.lit(cut))
    test = rows.where(F.col("date") >= F.lit(cut))
    return cut, train, test


def holdout(models: dict[str, PipelineModel], test: DataFrame) -> DataFrame:
    """Each model's predictions for the test rows, clipped to [0, 100]; written once, as
    metrics and reports read them several times."""
    out = None
    for name, m in models.items():
        p = MD.predict(m, test, name, clip=True)
        out = p if out is None else out.unionByName(p)
    return stage(out, "predictions")


def _rows(df: DataFrame) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def train_mode(rows: DataFrame, mode: str, settings: MD.ModelSettings | None = None,
               test_fraction: float = 0.2, split_date=None, tolerance: float = 0.0,
               fingerprint: str | None = None) -> TrainResult:
    """Split, cross-validate, select, refit all three models and test them.

    All three are refitted whichever is selected, so this runs beside the validation: either
    has steps that leave most of a cluster idle."""
    cut, train, test = split_rows(rows, test_fraction, split_date)
    spans = [side.agg(F.count("*").alias("n"), F.min("date").alias("first"), F.max("date").alias("last")).first()
             for side in (train, test)]
    n_train, n_test = spans[0]["n"], spans[1]["n"]
    if n_train == 0 or n_test == 0:
        raise ValueError(f"split at {cut} leaves an empty side")

    def validated() -> tuple[list[dict], str]:
        cv = stage(MD.cross_validate(train, mode, settings), "validation")
        return _rows(cv), E.select_model(cv, tolerance, mode).first()["selected"]

    def refitted() -> tuple:
        fitted, prep = MD.fit_all(train, mode, settings)
        predictions = holdout(fitted, test)
        return fitted, prep, predictions, _rows(E.regression_metrics(predictions)), _rows(E.mean_baseline(train, test))[0]

    (cv_rows, sel), (fitted, prep, predictions, metrics, base) = MD.in_parallel([validated, refitted], 2)
    return TrainResult(mode, feature_list(mode), cut, n_train, n_test, cv_rows, sel, fitted,
                       prep, metrics, base, predictions, fingerprint,
                       {side: [str(s["first"]), str(s["last"])] for side, s in zip(("train", "test"), spans)})


def save_bundle(spark: SparkSession, result: TrainResult, models_dir: str) -> str:
    """Write the three models to a new folder under ``models_dir/<mode>``, then a line of
    metadata that names it.  The last line counts, so a stop leaves the previous bundle."""
    base = f"{models_dir.rstrip('/')}/{result.mode}"
    folder = f"{base}/v-{uuid.uuid4().hex}"
    for name, m in result.models.items():
        m.write().save(f"{folder}/{name}")
    meta = json.dumps(result.metadata() | {"folder": folder, "saved_at": time.time_ns()}, default=str)
    spark.createDataFrame([(meta,)], "metadata string").coalesce(1) \
        .write.mode("append").text(f"{base}/metadata")
    return base


def read_metadata(spark: SparkSession, models_dir: str, mode: str) -> dict:
    path = f"{models_dir.rstrip('/')}/{mode}/metadata"
    try:
        lines = [r[0] for r in spark.read.text(path).collect()]
    except Exception as exc:
        raise BundleError(f"no model bundle for mode {mode!r} at {path}") from exc
    try:
        meta = max(map(json.loads, lines), key=lambda m: m.get("saved_at", 0))
    except (ValueError, AttributeError) as exc:
        raise BundleError(f"model bundle metadata at {path} is corrupt") from exc
    if not isinstance(meta, dict) or meta.get("format") != BUNDLE_FORMAT:
        raise BundleError(f"{path} is not a {BUNDLE_FORMAT} bundle")
    if meta.get("mode") != mode:
        raise BundleError(f"bundle at {path} is for mode {meta.get('mode')!r}, not {mode!r}")
    missing = [k for k in ("features", "split_date", "selected", "medians", "models")
               if k not in meta]
    if missing:
        raise BundleError(f"bundle metadata at {path} lacks {missing}")
    if meta.get("spark_version") != pyspark.__version__:
        warnings.warn(f"bundle was saved with Spark {meta.get('spark_version')}, "
                      f"running {pyspark.__version__}", stacklevel=2)
    return meta


def load_bundle(spark: SparkSession, models_dir: str, mode: str) -> tuple[dict, dict]:
    """(metadata, models) of one mode; fails clearly on any unusable bundle."""
    meta = read_metadata(spark, models_dir, mode)
    models = {}
    for name in MD.MODEL_NAMES:
        path = f"{meta.get('folder')}/{name}"
        try:
            models[name] = PipelineModel.load(path)
        except Exception as exc:
            raise BundleError(f"bundle for mode {mode!r} is incomplete: model {name!r} "
                              f"cannot be loaded from {path}") from exc
    return meta, models


def model_summary(spark: SparkSession, models_dir: str,
                  modes: tuple[str, ...] = ("planning", "retrospective")) -> DataFrame:
    """Per trained mode and model, from metadata alone: split, row counts, CV RMSE,
    test metrics and whether it was selected.  Untrained modes give no rows."""
    rows = []
    for mode in modes:
        try:
            meta = read_metadata(spark, models_dir, mode)
        except BundleError:
            continue
        cv = {r["model"]: r for r in meta.get("cv", [])}
        test = {r["model"]: r for r in meta.get("test_metrics", [])}
        for name in MD.MODEL_NAMES:
            rows.append((mode, name, dt.date.fromisoformat(meta["split_date"]),
                         int(meta["train_rows"]), int(meta["test_rows"]),
                         cv.get(name, {}).get("rmse_mean"), test.get(name, {}).get("mae"),
                         test.get(name, {}).get("rmse"), test.get(name, {}).get("r2"),
                         meta["selected"] == name))
    schema = ("mode string, model string, split_date date, train_rows bigint, test_rows bigint, "
              "cv_rmse_mean double, test_mae double, test_rmse double, test_r2 double, "
              "selected boolean")
    return spark.createDataFrame(rows, schema)
