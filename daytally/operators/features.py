"""Leakage-safe model inputs over the daily frame, and the time-ordered splits.

Lags and rolling means are RANGE windows over ``unix_date`` partitioned by user, so a
missing day is never bridged by an older row and a day's own values never feed its
features.  Splits cut on dates shared by all users, so a pooled model never trains on
one user's future while testing on another's past.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.operators.facts import MEASURES
from daytally.operators.selection import exact_medians
from daytally.session import stage

PLANNING_FEATURES = [
    "sleep_hours", "energy_level", "habits_planned", "planned_task_hours",
    "planned_study_hours", "planned_deep_work_hours", "day_of_week", "is_weekend",
    "prev_productivity_score", "prev_habit_completion_rate", "rolling_7d_productivity",
]
POST_DAY_FEATURES = [
    "habits_completed", "habit_completion_rate", "completed_task_hours",
    "task_completion_ratio", "study_hours", "deep_work_hours", "exercise_minutes",
    "mood_score", "interruptions",
]
FEATURES = {
    "planning": PLANNING_FEATURES,
    "retrospective": PLANNING_FEATURES + POST_DAY_FEATURES,
}
TARGET = "productivity_score"
DERIVED = [
    "day_of_week", "is_weekend", "habit_completion_rate", "task_completion_ratio",
    "prev_productivity_score", "prev_habit_completion_rate", "rolling_7d_productivity",
]
REQUIRED_INPUTS = {
    "planning": ["sleep_hours", "energy_level", "habits_planned", "planned_task_hours"],
    "retrospective": ["sleep_hours", "energy_level", "habits_planned", "planned_task_hours",
                      "habits_completed", "completed_task_hours", "mood_score", "interruptions"],
}
LAG_FEATURES = ["prev_productivity_score", "prev_habit_completion_rate", "rolling_7d_productivity"]


class LeakageError(ValueError):
    """A feature list that would let the target or post-day information in."""


def feature_list(mode: str) -> list[str]:
    if mode not in FEATURES:
        raise ValueError(f"mode must be planning or retrospective, not {mode!r}")
    return list(FEATURES[mode])


def leakage_check(mode: str, features: list[str]) -> None:
    """Refuse the target in any mode and post-day inputs in planning mode."""
    if TARGET in features:
        raise LeakageError(f"{TARGET} must not be a model input")
    if mode == "planning":
        leaked = [f for f in features if f in POST_DAY_FEATURES]
        if leaked:
            raise LeakageError(f"post-day inputs in planning mode: {leaked}")


def clipped_ratio(num: Column, den: Column) -> Column:
    """num / den clipped to [0, 1]; NULL when num is NULL or den is NULL or not above 0.
    Written with ``when`` because least/greatest skip NULLs."""
    r = F.when(num.isNotNull() & (den > 0), num / den)
    return F.when(r < 0, 0.0).when(r > 1, 1.0).otherwise(r)


def calendar_ratio_features(frame: DataFrame) -> DataFrame:
    """Adds day_of_week (Monday 0), is_weekend and the two clipped completion ratios."""
    return frame.withColumns({
        "day_of_week": F.weekday("date").cast("int"),
        "is_weekend": (F.weekday("date") >= 5).cast("int"),
        "habit_completion_rate": clipped_ratio(F.col("habits_completed"), F.col("habits_planned")),
        "task_completion_ratio": clipped_ratio(F.col("completed_task_hours"),
                                               F.col("planned_task_hours")),
    })


def _by_day(lo: int, hi: int) -> Window:
    return Window.partitionBy("user_id").orderBy(F.unix_date("date")).rangeBetween(lo, hi)


def lag_features(frame: DataFrame) -> DataFrame:
    """Adds yesterday's score and habit completion rate, NULL when yesterday has no row.
    Expects calendar_ratio_features' columns."""
    y = _by_day(-1, -1)
    return frame.withColumns({
        "prev_productivity_score": F.max("productivity_score").over(y),
        "prev_habit_completion_rate": F.max("habit_completion_rate").over(y),
    })


def rolling_features(frame: DataFrame, min_values: int = 3) -> DataFrame:
    """Adds the mean score of the previous seven calendar days (the day excluded),
    given at least ``min_values`` scores."""
    w = _by_day(-7, -1)
    return frame.withColumn(
        "rolling_7d_productivity",
        F.when(F.count("productivity_score").over(w) >= min_values,
               F.avg("productivity_score").over(w)))


def add_features(frame: DataFrame) -> DataFrame:
    """All derived features over every row of the frame, unscored rows included."""
    return rolling_features(lag_features(calendar_ratio_features(frame)))


def training_set(frame: DataFrame, min_rows: int = 30) -> DataFrame:
    """Features over the whole frame, then only scored rows; fewer than ``min_rows`` fails."""
    f = stage(add_features(frame).where(F.col(TARGET).isNotNull())
              .select("user_id", "date", *MEASURES, *DERIVED), "training-set")
    n = f.count()
    if n < min_rows:
        raise ValueError(f"{n} scored rows; at least {min_rows} are needed to train")
    return f


def feature_matrix(rows: DataFrame, mode: str = "planning",
                   features: list[str] | None = None) -> DataFrame:
    """user_id, date and the mode's inputs in order; checks leakage before reading."""
    feats = list(features) if features is not None else feature_list(mode)
    leakage_check(mode, feats)
    missing = [f for f in feats if f not in rows.columns]
    if missing:
        raise ValueError(f"feature columns missing from the input: {missing}")
    return rows.select("user_id", "date", *[
        F.col(f).cast("int" if f == "day_of_week" else "double").alias(f) for f in feats])


def _round_half_even(x: float) -> int:
    return int(round(x))


def split_cut(rows: DataFrame, test_fraction: float = 0.2, split_date=None):
    """The first test date: the (n - n_test + 1)-th smallest distinct date, where
    n_test = max(1, round(n * test_fraction)) rounding halves to even.  The distinct
    dates are bounded by the calendar, not by the number of users."""
    if split_date is not None:
        from daytally.operators.common import to_date
        return to_date(split_date)
    if not 0 < test_fraction < 1:
        raise ValueError("test_fraction must lie strictly between 0 and 1")
    dates = rows.select("date").distinct()
    n = dates.count()
    n_test = max(1, _round_half_even(n * test_fraction))
    if n - n_test < 6:
        raise ValueError(f"too few distinct dates to split: {n} dates, {n_test} for testing")
    pos = dates.select("date", F.row_number().over(Window.orderBy("date")).alias("pos"))
    return pos.where(F.col("pos") == n - n_test + 1).first()["date"]


def chronological_split(rows: DataFrame, test_fraction: float = 0.2, split_date=None) -> DataFrame:
    """Every row labelled 'train' (before the cut) or 'test', with the cut date."""
    cut = split_cut(rows, test_fraction, split_date)
    out = rows.select("user_id", "date",
                      F.when(F.col("date") < F.lit(cut), "train").otherwise("test").alias("split"),
                      F.lit(cut).alias("cut"))
    sides = {r["split"] for r in out.select("split").distinct().collect()}
    if sides != {"train", "test"}:
        raise ValueError(f"split at {cut} leaves an empty side")
    return out


def fold_bounds(train: DataFrame, max_splits: int = 5) -> list[dict]:
    """Expanding-window folds over the n distinct training dates: k = min(5, n - 1)
    folds of size n // (k + 1); fold i validates the positions from n - (k - i) * size
    up to n - (k - i - 1) * size and trains on all earlier ones."""
    dates = train.select("date").distinct()
    n = dates.count()
    k = min(max_splits, n - 1)
    if k < 2:
        raise ValueError(f"{n} training dates cannot make at least 2 folds")
    size = n // (k + 1)
    wanted = set()
    for i in range(k):
        v0 = n - (k - i) * size
        wanted.update({v0 - 1, v0, v0 + size - 1})
    pos = dates.select("date", (F.row_number().over(Window.orderBy("date")) - 1).alias("pos"))
    at = {r["pos"]: r["date"] for r in pos.where(F.col("pos").isin(sorted(wanted))).collect()}
    folds = []
    for i in range(k):
        v0 = n - (k - i) * size
        folds.append({"fold": i, "train_end": at[v0 - 1], "valid_start": at[v0],
                      "valid_end": at[v0 + size - 1]})
    return folds


def time_series_folds(train: DataFrame, max_splits: int = 5) -> DataFrame:
    """One row per fold with its date bounds and the rows of all users in them, counted
    in a single pass with one conditional count per fold."""
    folds = fold_bounds(train, max_splits)
    aggs = []
    for f in folds:
        i = f["fold"]
        aggs += [F.count_if(F.col("date") <= F.lit(f["train_end"])).alias(f"t{i}"),
                 F.count_if(F.col("date").between(F.lit(f["valid_start"]), F.lit(f["valid_end"])))
                 .alias(f"v{i}")]
    counts = train.agg(*aggs)
    rows = ", ".join(
        f"{f['fold']}, DATE'{f['train_end']}', DATE'{f['valid_start']}', DATE'{f['valid_end']}', "
        f"t{f['fold']}, v{f['fold']}" for f in folds)
    return counts.selectExpr(
        f"stack({len(folds)}, {rows}) AS (fold, train_end, valid_start, valid_end, train_rows, valid_rows)"
    ).select(F.col("fold").cast("int"), "train_end", "valid_start", "valid_end",
             "train_rows", "valid_rows")


def numeric_features(mode: str) -> list[str]:
    return [f for f in feature_list(mode) if f != "day_of_week"]


def fit_frames(train: DataFrame, mode: str, max_splits: int = 5) -> list[tuple[str, object]]:
    """The fits of one mode: each fold's training rows ('0', '1', ...) and 'final'."""
    return [(str(f["fold"]), F.col("date") <= F.lit(f["train_end"]))
            for f in fold_bounds(train, max_splits)] + [("final", F.lit(True))]


def long_values(rows: DataFrame, features: list[str]) -> DataFrame:
    """``date, feature, value``: one row per feature of every row."""
    stack = ", ".join(f"'{f}', CAST(`{f}` AS DOUBLE)" for f in features)
    return rows.selectExpr("date", f"stack({len(features)}, {stack}) AS (feature, value)")


def _fit_long(train: DataFrame, mode: str, fits) -> DataFrame:
    long = long_values(train, numeric_features(mode))
    parts = None
    for name, cond in fits:
        p = long.where(cond).withColumn("fit", F.lit(name))
        parts = p if parts is None else parts.unionByName(p)
    return parts


def median_impute(train: DataFrame, mode: str = "planning", approximate: bool = False,
                  accuracy: int = 10000, max_splits: int = 5) -> DataFrame:
    """Per fit and numeric feature: the median of the non-NULL training values (exact,
    or ``percentile_approx`` with rank error about 1/accuracy).  A feature without any
    value in a fit has no row there and is dropped from that fit's inputs."""
    long = _fit_long(train, mode, fit_frames(train, mode, max_splits)).where(F.col("value").isNotNull())
    if not approximate:
        return exact_medians(long, ["fit", "feature"])
    return long.groupBy("fit", "feature").agg(F.percentile_approx("value", 0.5, accuracy).cast("double").alias("median"))


def standardize(train: DataFrame, mode: str = "planning",
                medians: DataFrame | None = None) -> DataFrame:
    """Per fit and feature: mean and population deviation (1 when 0) of the training
    values with NULLs replaced by that fit's median."""
    meds = medians if medians is not None else median_impute(train, mode)
    long = _fit_long(train, mode, fit_frames(train, mode))
    j = long.join(F.broadcast(meds), ["fit", "feature"])
    v = F.coalesce(F.col("value"), F.col("median"))
    g = j.groupBy("fit", "feature").agg(F.avg(v).alias("mean"), F.stddev_pop(v).alias("sd"))
    return g.select("fit", "feature", "mean",
                    F.when(F.col("sd") == 0, 1.0).otherwise(F.col("sd")).alias("scale"))


def one_hot_weekday(rows: DataFrame) -> DataFrame:
    """Seven unscaled indicators of day_of_week; a value outside 0-6 gives all zeros."""
    return rows.select("user_id", "date", *[
        (F.col("day_of_week") == j).cast("double").alias(f"day_of_week_{j}") for j in range(7)])
