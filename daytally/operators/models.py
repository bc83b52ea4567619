"""Regression models of the daily productivity score with MLlib.

Each fit is a ``PipelineModel``: stock ``SQLTransformer`` stages hold the fitted
preprocessing constants (training medians, centring and scaling for the linear model,
seven weekday indicators), a ``VectorAssembler`` builds the input vector, and an estimator
does the fit: MLlib's own for the linear model and the tree, ``BaggedForest`` for the forest.
A saved pipeline applies exactly the preprocessing it was trained with.

Preprocessing constants are refitted on every training set (each fold and the final
fit), so validation rows never inform their own imputation or scaling.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import accumulate

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.operators.evaluate import clip_score, regression_metrics
from daytally.operators.features import TARGET, fold_bounds, long_values, median_impute, numeric_features
from daytally.operators.forest import BaggedForest
from daytally.operators.moments import expanding_fits
from daytally.operators.selection import exact_medians
from daytally.session import stage

MODEL_NAMES = ["linear", "tree", "forest"]


@dataclass
class ModelSettings:
    """Hyper-parameters of the three models."""

    tree_max_depth: int = 6
    tree_min_leaf: int = 10
    forest_trees: int = 300
    forest_min_leaf: int = 5
    forest_max_depth: int = 30
    max_bins: int = 32
    seed: int = 42
    linear_reg: float = 1e-8
    parallelism: int = 4


@dataclass
class Preprocessing:
    """Fitted constants of one training set."""

    medians: dict[str, float]
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        return list(self.medians)

    def inputs(self) -> list[str]:
        """Model input names in order: kept numeric features, then the weekday indicators."""
        return self.features + [f"day_of_week_{j}" for j in range(7)]


def fit_preprocessing(train: DataFrame, mode: str,
                      settings: ModelSettings | None = None) -> Preprocessing:
    """Medians of the non-NULL values of each numeric feature (features with no value
    are dropped), then mean and population deviation of the imputed values."""
    feats = numeric_features(mode)
    found = {r["feature"]: r["median"] for r in exact_medians(long_values(train, feats), ["feature"]).collect()}
    medians = {f: found[f] for f in feats if f in found}
    imputed = {f: F.coalesce(F.col(f).cast("double"), F.lit(m)) for f, m in medians.items()}
    aggs = []
    for f, c in imputed.items():
        aggs += [F.avg(c).alias(f"{f}__mean"), F.stddev_pop(c).alias(f"{f}__sd")]
    srow = train.agg(*aggs).first()
    means = {f: float(srow[f"{f}__mean"]) for f in medians}
    scales = {f: (float(srow[f"{f}__sd"]) if srow[f"{f}__sd"] else 1.0) for f in medians}
    return Preprocessing(medians, means, scales)


def _lit(v: float) -> str:
    return repr(float(v))


def preprocessing_stages(prep: Preprocessing, scaled: bool) -> list:
    """SQL stages computing the model inputs as columns ``_x_<input>``."""
    exprs = []
    for f, m in prep.medians.items():
        e = f"coalesce(CAST(`{f}` AS DOUBLE), {_lit(m)})"
        if scaled:
            e = f"(({e}) - {_lit(prep.means[f])}) / {_lit(prep.scales[f])}"
        exprs.append(f"{e} AS `_x_{f}`")
    exprs += [f"CAST(`day_of_week` = {j} AS DOUBLE) AS `_x_day_of_week_{j}`" for j in range(7)]
    sql = SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
    assembler = VectorAssembler(inputCols=[f"_x_{c}" for c in prep.inputs()],
                                outputCol="features")
    return [sql, assembler]


def estimator(name: str, settings: ModelSettings):
    if name == "linear":
        return LinearRegression(labelCol=TARGET, solver="normal", regParam=settings.linear_reg,
                                elasticNetParam=0.0, standardization=False, fitIntercept=True)
    if name == "tree":
        return DecisionTreeRegressor(labelCol=TARGET, maxDepth=settings.tree_max_depth,
                                     minInstancesPerNode=settings.tree_min_leaf,
                                     maxBins=settings.max_bins, seed=settings.seed,
                                     leafCol="leaf")
    if name == "forest":
        return BaggedForest(TARGET, settings.forest_trees, settings.forest_max_depth, settings.forest_min_leaf, settings.seed)
    raise ValueError(f"unknown model {name!r}")


def fixed_layout(train: DataFrame, rows_per_file: int = 500_000) -> DataFrame:
    """The rows written once in a fixed arrangement, for any number of fits.

    Tree sampling depends on the order and partitions in which rows are read.  Here the same
    rows always fall into the same number of hashed files, each sorted, so fits repeat exactly
    without a global sort."""
    files = train.count() // rows_per_file + 8
    return stage(train.repartition(files, "user_id", "date").sortWithinPartitions("user_id", "date"), "training-rows")


def fit_model(train: DataFrame, name: str, mode: str, settings: ModelSettings | None = None,
              prep: Preprocessing | None = None) -> tuple[PipelineModel, Preprocessing]:
    """One model on the rows as they are arranged; see ``fixed_layout``."""
    settings = settings or ModelSettings()
    prep = prep or fit_preprocessing(train, mode, settings)
    stages = preprocessing_stages(prep, scaled=(name == "linear")) + [estimator(name, settings)]
    return Pipeline(stages=stages).fit(train), prep


def in_parallel(tasks, parallelism: int) -> list:
    """Run independent fits as concurrent Spark jobs from driver threads, as MLlib's
    tuning classes do with their ``parallelism`` parameter."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda t: t(), tasks))


def fit_all(train: DataFrame, mode: str, settings: ModelSettings | None = None,
            models: list[str] | None = None) -> tuple[dict[str, PipelineModel], Preprocessing]:
    """The three models on one training set, sharing one preprocessing fit."""
    settings = settings or ModelSettings()
    train = fixed_layout(train)
    prep = fit_preprocessing(train, mode, settings)
    names = models or MODEL_NAMES
    fits = in_parallel([lambda n=n: fit_model(train, n, mode, settings, prep)[0] for n in names],
                        settings.parallelism)
    return dict(zip(names, fits)), prep


def predict(model: PipelineModel, rows: DataFrame, name: str, clip: bool = False) -> DataFrame:
    """(model, user_id, date, actual, predicted) for the rows."""
    out = model.transform(rows)
    p = clip_score(F.col("prediction")) if clip else F.col("prediction")
    return out.select(F.lit(name).alias("model"), "user_id", "date",
                      F.col(TARGET).cast("double").alias("actual"), p.alias("predicted"))


def cross_validate(train: DataFrame, mode: str, settings: ModelSettings | None = None,
                   models: list[str] | None = None, max_splits: int = 5) -> DataFrame:
    """Expanding-window CV: each fold refits preprocessing and every model on its
    training dates and predicts its validation dates (unclipped).  All linear fits, and the
    preprocessing of all folds, come from one pass over the rows.  Per model: fold
    means of MAE, RMSE and R-squared (NULL if any fold's is), the population deviation
    of fold RMSEs and the fold count."""
    settings = settings or ModelSettings()
    names = models or MODEL_NAMES
    train = fixed_layout(train)
    folds, features = fold_bounds(train, max_splits), numeric_features(mode)
    medians: list[dict[str, float]] = [{} for _ in folds]
    for row in median_impute(train, mode, max_splits=max_splits).where("fit != 'final'").collect():
        medians[int(row["fit"])][row["feature"]] = row["median"]
    linear = expanding_fits(train, features, TARGET, [f["train_end"] for f in folds], medians, settings.linear_reg)

    def validated(number: int, name: str) -> DataFrame:
        fold, fit = folds[number], linear[number]
        valid = train.where(F.col("date").between(F.lit(fold["valid_start"]), F.lit(fold["valid_end"])))
        if name == "linear":
            found = valid.select(F.lit(name).alias("model"), "user_id", "date", F.col(TARGET).cast("double").alias("actual"),
                                 fit.prediction().alias("predicted"))
        else:
            rows = train.where(F.col("date") <= F.lit(fold["train_end"]))
            found = predict(fit_model(rows, name, mode, settings, Preprocessing(fit.medians, fit.means, fit.scales))[0], valid, name)
        # Written, as the metrics read them more than once.
        return stage(found.withColumn("fold", F.lit(fold["fold"])), "fold-predictions")

    # The longest fits, those of the last fold, start first.
    parts = in_parallel([partial(validated, i, name) for i in reversed(range(len(folds))) for name in names], settings.parallelism)
    preds = reduce(DataFrame.unionByName, parts)
    per_fold = regression_metrics(preds, by=["fold"])
    return per_fold.groupBy("model").agg(
        F.avg("mae").alias("mae_mean"),
        F.avg("rmse").alias("rmse_mean"),
        F.stddev_pop("rmse").alias("rmse_std"),
        F.when(F.count_if(F.col("r2").isNull()) == 0, F.avg("r2")).alias("r2_mean"),
        F.count(F.lit(1)).cast("int").alias("folds"),
    ).select("model", "mae_mean", "rmse_mean", "rmse_std", "r2_mean", "folds")


def linear_coefficients(model: PipelineModel, prep: Preprocessing) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    return list(zip(prep.inputs(), [float(c) for c in lr.coefficients]))


def importances(model: PipelineModel, prep: Preprocessing, name: str) -> list[tuple[str, float]]:
    """Absolute coefficients for linear, normalised impurity decrease for trees."""
    last = model.stages[-1]
    if name == "linear":
        vals = [abs(float(c)) for c in last.coefficients]
    else:
        vals = [float(v) for v in last.featureImportances.toArray()]
    return list(zip(prep.inputs(), vals))


def permute_target(train: DataFrame, seed: int, bucket_rows: int = 100_000) -> DataFrame:
    """The rows with their targets randomly permuted among all of them.

    Rows and targets are ranked in two independent random orders and paired by rank.  A
    rank is the position within a random bucket of about ``bucket_rows`` plus the sizes of
    the buckets before it, so no task sorts more than a bucket.  Every target is kept
    exactly once, and the shuffle is reproducible for a seed."""
    buckets = max(1, -(-train.count() // bucket_rows))
    keyed = stage(train.withColumns({"_r1": F.rand(seed + 1), "_r2": F.rand(seed + 2)}), "random-orders")

    def ranked(df: DataFrame, order: str) -> DataFrame:
        df = df.withColumn("_b", F.floor(F.col(order) * buckets).cast("int"))
        sizes = sorted((r["_b"], r["count"]) for r in df.groupBy("_b").count().collect())
        before = [(b, upto - n) for (b, n), upto in zip(sizes, accumulate(n for _, n in sizes), strict=True)]
        starts = train.sparkSession.createDataFrame(before, "_b int, _start long")
        within = F.row_number().over(Window.partitionBy("_b").orderBy(order, "user_id", "date"))
        return df.withColumn("_pos", within).join(F.broadcast(starts), "_b") \
            .withColumn("_pos", F.col("_pos") + F.col("_start")).drop("_b", "_start")

    targets = ranked(keyed, "_r2").select("_pos", F.col(TARGET).alias("_t"))
    return ranked(keyed, "_r1").join(targets, "_pos").withColumn(TARGET, F.col("_t")) \
        .drop("_r1", "_r2", "_pos", "_t")
