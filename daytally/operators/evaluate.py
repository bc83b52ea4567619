"""Scoring prediction tables: error metrics, residual summaries, worst days, histograms.

Every function takes a prediction table (model, user_id, date, actual, predicted) and
aggregates per model in SQL, so an undefined R-squared is NULL rather than NaN or
-infinity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIMPLICITY = ["linear", "tree", "forest"]


def regression_metrics(pred: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per model (and any extra keys): n, MAE, RMSE and R-squared; NULL R-squared when
    fewer than two rows or the actuals are constant.  R-squared is computed from the
    centred sum of squares in a second pass over the per-model mean, which keeps it
    exact for large targets."""
    keys = ["model", *(by or [])]
    p = pred.where(F.col("actual").isNotNull() & F.col("predicted").isNotNull())
    err = F.col("actual") - F.col("predicted")
    # One row per model (and key): small enough to broadcast whatever the row count.
    mean = p.groupBy(*keys).agg(F.avg("actual").alias("_ybar"))
    j = p.join(F.broadcast(mean), keys)
    g = j.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"),
        F.sum((F.col("actual") - F.col("_ybar")) ** 2).alias("_sst"),
        F.max("actual").alias("_ymax"), F.min("actual").alias("_ymin"),
    )
    r2 = F.when((F.col("n") >= 2) & (F.col("_ymax") > F.col("_ymin")),
                1 - F.col("_sse") / F.col("_sst"))
    return g.select(*keys, "n", "mae", "rmse", r2.alias("r2"))


def mean_baseline(train: DataFrame, test: DataFrame, target: str = "productivity_score") -> DataFrame:
    """Metrics of always predicting the training mean on the test rows (one row)."""
    m = train.agg(F.avg(target).alias("m")).first()["m"]
    pred = test.select(F.lit("baseline").alias("model"), "user_id", "date",
                       F.col(target).alias("actual"), F.lit(m).cast("double").alias("predicted"))
    return regression_metrics(pred).select(
        F.lit(m).cast("double").alias("train_mean"), "n", "mae", "rmse", "r2")


def clip_score(c) -> F.Column:
    return F.when(c < 0, 0.0).when(c > 100, 100.0).otherwise(c)


def residual_summary(pred: DataFrame) -> DataFrame:
    """Per model: n, mean residual (actual - predicted), population deviation, and the
    shares within 5 and 10 points inclusive."""
    r = F.col("actual") - F.col("predicted")
    return pred.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(r).alias("mean_residual"),
        F.stddev_pop(r).alias("std_residual"),
        (F.count_if(F.abs(r) <= 5) / F.count(F.lit(1))).alias("within_5"),
        (F.count_if(F.abs(r) <= 10) / F.count(F.lit(1))).alias("within_10"),
    )


def largest_errors(pred: DataFrame, k: int = 5) -> DataFrame:
    """Per model the k rows with the largest absolute residual, later dates first on ties,
    then smaller user_id.  A top-k per model: the window keeps k rows per model."""
    abs_err = F.abs(F.col("actual") - F.col("predicted"))
    w = Window.partitionBy("model").orderBy(F.desc("abs_error"), F.desc("date"), "user_id")
    return pred.withColumn("abs_error", abs_err).withColumn("rank", F.row_number().over(w)) \
        .where(F.col("rank") <= k).select(
            "model", F.col("rank").cast("int"), "user_id", "date", "actual", "predicted",
            "abs_error")


def residual_histogram(pred: DataFrame, bins: int = 25) -> DataFrame:
    """Per model, counts of residuals in ``bins`` equal-width bins from the smallest to
    the largest residual (widened by 0.5 each way when they are equal); the last bin
    includes the maximum and empty bins are listed with 0."""
    r = pred.select("model", (F.col("actual") - F.col("predicted")).alias("r"))
    rng = r.groupBy("model").agg(F.min("r").alias("lo0"), F.max("r").alias("hi0")).select(
        "model",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    b = F.floor((F.col("r") - F.col("lo")) / F.col("w")).cast("int") + 1
    counted = r.join(F.broadcast(rng), "model").select(
        "model", F.when(b > bins, bins).when(b < 1, 1).otherwise(b).alias("bin")
    ).groupBy("model", "bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = rng.select("model", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return all_bins.join(counted, ["model", "bin"], "left").select(
        "model", F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def select_model(cv: DataFrame, tolerance: float = 0.0, mode: str = "planning") -> DataFrame:
    """The simplest model (linear, tree, forest) whose mean CV RMSE is within
    best * (1 + tolerance); one row with the mode, best RMSE and the choice."""
    simple = F.when(F.col("model") == "linear", 0).when(F.col("model") == "tree", 1).otherwise(2)
    j = cv.withColumn("best_rmse", F.min("rmse_mean").over(Window.partitionBy()))
    ok = j.where(F.col("rmse_mean") <= F.col("best_rmse") * (1 + tolerance))
    return ok.groupBy().agg(
        F.first("best_rmse").alias("best_rmse"),
        F.min_by("model", simple).alias("selected"),
    ).select(F.lit(mode).alias("mode"), "best_rmse", "selected")
