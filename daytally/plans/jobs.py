"""Every query of the library as ``job(spark, root, **parameters) -> DataFrame``.

``root`` is a folder holding the log snapshots and feeds as Parquet tables.  Dates
default from the log itself (see ``daytally.plans.log``): ``as_of`` is the last logged
date and open periods cover the whole log, so a job with no parameters runs over
whole tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators import blocks as B
from daytally.operators import evaluate as EV
from daytally.operators import facts as R
from daytally.operators import features as FT
from daytally.operators import quality as Q
from daytally.operators import scoring as SC
from daytally.operators import validate as V
from daytally.sources import csv as CSV
from daytally.sources import snapshots as SN
from daytally.operators import habits as H
from daytally.operators import models as MD
from daytally.operators.common import DateLike, check_period
from daytally.plans import training as TR
from daytally.plans.log import Log
from daytally.session import scratch_path, stage


def _published(table: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Publish a table as the current version of ``name`` and read it back."""
    SN.publish(table, out_dir, name)
    return SN.read_current(table.sparkSession, out_dir, name)


# --- time blocks -----------------------------------------------------------------

def block_stats(spark: SparkSession, root: str, start: DateLike = None,
                end: DateLike = None) -> DataFrame:
    """Per user-day block counts and planned versus completed hours."""
    return B.block_stats(Log(spark, root).blocks, start, end)


def category_trend(spark: SparkSession, root: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """How each user's hours shift between categories from week to week."""
    return B.category_trend(Log(spark, root).blocks, start, end)


def habit_correlation(spark: SparkSession, root: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Whether days on which a habit was done score better than days it was missed."""
    log = Log(spark, root)
    return H.habit_correlation(log.habits, log.marks, log.records, start, end)


def task_report(spark: SparkSession, root: str, start: DateLike = None,
                end: DateLike = None, out_dir: str | None = None) -> DataFrame:
    """Per user block totals for a period, published with the table of hours by category."""
    blocks = Log(spark, root).blocks
    out = out_dir or scratch_path(spark, "task-report")
    SN.publish(B.category_hours(blocks, start, end), out, "category_hours")
    return _published(B.task_report(blocks, start, end), out, "task_report")


def category_hours(spark: SparkSession, root: str, start: DateLike = None,
                   end: DateLike = None) -> DataFrame:
    """Per user and category planned and completed hours and done share."""
    return B.category_hours(Log(spark, root).blocks, start, end)


def block_agenda(spark: SparkSession, root: str, start: DateLike = None,
                 end: DateLike = None) -> DataFrame:
    """Blocks with clock times, hours and priority labels."""
    return B.block_agenda(Log(spark, root).blocks, start, end)


def block_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Stored blocks overlapping another block of the same user and day."""
    return B.block_conflicts(Log(spark, root).blocks)


# --- habits ----------------------------------------------------------------------

def habit_list(spark: SparkSession, root: str, include_archived: bool = False) -> DataFrame:
    """Each user's habits, archived ones only when asked."""
    return H.habit_list(Log(spark, root).habits, include_archived)


def user_habit_records(spark: SparkSession, root: str, start: DateLike = None,
                       end: DateLike = None) -> DataFrame:
    """Marks in range with their habit's owner and name."""
    log = Log(spark, root)
    return H.user_habit_records(log.habits, log.marks, start, end)


def habit_calendar(spark: SparkSession, root: str, start: DateLike = None,
                   end: DateLike = None) -> DataFrame:
    """One row per habit and day of the window, flagged when scheduled."""
    log = Log(spark, root)
    s, e = log.window(start, end)
    return H.habit_calendar(log.habits, s, e)


def habit_history(spark: SparkSession, root: str, start: DateLike = None,
                  end: DateLike = None) -> DataFrame:
    """Day-by-day status of every habit over the window."""
    log = Log(spark, root)
    s, e = log.window(start, end)
    return H.habit_history(log.habits, log.marks, s, e)


def streak_runs(spark: SparkSession, root: str, as_of: DateLike = None) -> DataFrame:
    """Maximal runs of completed scheduled days per habit up to as_of."""
    log = Log(spark, root)
    return H.streak_runs(log.habits, log.marks, log.as_of(as_of)).select(
        "habit_id", "run_start", "run_end", "length")


def longest_streak(spark: SparkSession, root: str, as_of: DateLike = None) -> DataFrame:
    """Longest streak of every habit up to as_of."""
    log = Log(spark, root)
    return H.longest_streak(log.habits, log.marks, log.as_of(as_of))


def current_streak(spark: SparkSession, root: str, as_of: DateLike = None) -> DataFrame:
    """Streak ending at as_of, with grace for an unfinished as_of."""
    log = Log(spark, root)
    return H.current_streak(log.habits, log.marks, log.as_of(as_of))


def habit_stats(spark: SparkSession, root: str, start: DateLike = None,
                end: DateLike = None, out_dir: str | None = None) -> DataFrame:
    """Per active habit window statistics and all-history streaks, as a published table."""
    log = Log(spark, root)
    e = log.as_of(end)
    check_period(start, e)
    return _published(H.habit_stats(log.habits, log.marks, start, e), out_dir or scratch_path(spark, "habit-stats"), "habit_stats")


def habit_ranking(spark: SparkSession, root: str, start: DateLike = None,
                  end: DateLike = None) -> DataFrame:
    """Each user's active habits ranked by completion rate, lowest first."""
    return H.habit_ranking(habit_stats(spark, root, start, end))


def habit_day_summary(spark: SparkSession, root: str, start: DateLike = None,
                      end: DateLike = None) -> DataFrame:
    """Habits planned and completed per user and day of the window."""
    log = Log(spark, root)
    s, e = log.window(start, end)
    return H.habit_day_summary(log.habits, log.marks, s, e)


def habit_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Free-text habit references of the mark feed resolved to habit ids."""
    log = Log(spark, root)
    return H.habit_resolve(log.habits, log.table("mark_changes"))


# --- daily facts and reports -----------------------------------------------------

def _facts(log: Log, start: DateLike, end: DateLike) -> DataFrame:
    """Daily facts, with the active-day rows staged once in the shared folder: they
    feed both the habit counts and the final join, and re-deriving them would
    aggregate the block table again for each use."""
    days = stage(R.active_days(log.records, log.blocks, start, end), "active-days")
    return R.daily_facts(log.habits, log.marks, log.blocks, log.records, start, end, days=days)


def daily_facts(spark: SparkSession, root: str, start: DateLike = None,
                end: DateLike = None) -> DataFrame:
    """The per-user daily fact table."""
    return _facts(Log(spark, root), start, end)


def daily_report(spark: SparkSession, root: str, start: DateLike = None,
                 end: DateLike = None) -> DataFrame:
    """Daily facts with habit rate and task completion."""
    return R.daily_report(_facts(Log(spark, root), start, end))


def weekly_report(spark: SparkSession, root: str, start: DateLike = None,
                  end: DateLike = None, out_dir: str | None = None) -> DataFrame:
    """For every user and Monday-start week, how much of what was planned got done, as a
    published table."""
    report = R.weekly_report(_facts(Log(spark, root), start, end))
    return _published(report, out_dir or scratch_path(spark, "weekly-report"), "weekly_report")


def weekday_profile(spark: SparkSession, root: str, start: DateLike = None,
                    end: DateLike = None) -> DataFrame:
    """Per user and weekday: days logged, mean score and sleep, completion ratios."""
    return R.weekday_profile(_facts(Log(spark, root), start, end))


def period_overview(spark: SparkSession, root: str, start: DateLike = None,
                    end: DateLike = None) -> DataFrame:
    """Headline figures per user for a period."""
    return R.period_overview(_facts(Log(spark, root), start, end))


def focus_report(spark: SparkSession, root: str, start: DateLike = None,
                 end: DateLike = None) -> DataFrame:
    """Study and deep-work totals, means, top day and correlation with score."""
    log = Log(spark, root)
    return R.focus_report(_facts(log, start, end), log.blocks, start, end)


def score_trend(spark: SparkSession, root: str, start: DateLike = None,
                end: DateLike = None) -> DataFrame:
    """Daily scores with a trailing seven-day mean including the day."""
    return R.score_trend(Log(spark, root).records, start, end)


def period_scan(spark: SparkSession, root: str, start: DateLike = None,
                end: DateLike = None) -> DataFrame:
    """Daily records in an inclusive date range."""
    return R.period_scan(Log(spark, root).records, start, end)


def analytics_publish(spark: SparkSession, root: str, start: DateLike = None, end: DateLike = None,
                      out_dir: str | None = None) -> DataFrame:
    """Publish every report of a period (by default the log's last 30 days) for all users, and
    count each one's rows and users.

    The daily facts are computed once and serve four of the reports.  All tables of a
    publication lie in one folder; the commit at the end replaces an earlier publication of
    the same period as a whole."""
    log = Log(spark, root)
    last = log.as_of(end)
    first, last = check_period(start if start is not None else last - dt.timedelta(days=29), last)
    facts = stage(_facts(log, first, last), "period-facts")
    stats = stage(H.habit_stats(log.habits, log.marks, first, last), "period-habit-stats")
    reports = {
        "period_overview": R.period_overview(facts),
        "daily_report": R.daily_report(facts),
        "score_trend": R.score_trend(log.records, first, last),
        "weekly_report": R.weekly_report(facts),
        "habit_stats": stats,
        "habit_ranking": H.habit_ranking(stats),
        "task_report": B.task_report(log.blocks, first, last),
        "category_hours": B.category_hours(log.blocks, first, last),
        "focus_report": R.focus_report(facts, log.blocks, first, last),
    }
    out = out_dir or scratch_path(spark, "analytics")
    folder = f"{out.rstrip('/')}/reports-{uuid.uuid4().hex}"
    counts = []
    for name, report in reports.items():
        report.write.parquet(f"{folder}/{name}")
        counts.append(spark.read.parquet(f"{folder}/{name}").agg(
            F.lit(name).alias("report"), F.count("*").alias("rows"), F.count_distinct("user_id").alias("users")))
    SN.commit(spark, out, f"analytics-{first}-{last}", folder)
    return reduce(DataFrame.unionByName, counts)


# --- imported daily datasets -----------------------------------------------------



def _imports(log: Log) -> DataFrame:
    return log.table("daily_import")


def daily_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Imported daily rows as raw text, selected by name, repeats once."""
    return CSV.daily_csv_scan(_imports(Log(spark, root)))


def dataset_checks(spark: SparkSession, root: str, min_rows: int = 1) -> DataFrame:
    """Fatal findings per imported dataset."""
    return Q.dataset_checks(_imports(Log(spark, root)), min_rows)


def quality_report(spark: SparkSession, root: str, min_rows: int = 1) -> DataFrame:
    """Missing, out-of-range and above-planned counts per dataset and column."""
    return Q.quality_report(_imports(Log(spark, root)), min_rows)


def dataset_clean(spark: SparkSession, root: str, require_target: bool = True,
                  min_rows: int = 1) -> DataFrame:
    """Cleaned imported datasets."""
    return Q.dataset_clean(_imports(Log(spark, root)), require_target, min_rows)


def cleaning_summary(spark: SparkSession, root: str, min_rows: int = 1) -> DataFrame:
    """What cleaning did to each dataset."""
    return Q.cleaning_summary(_imports(Log(spark, root)), min_rows)


def dataset_profile(spark: SparkSession, root: str, min_rows: int = 1) -> DataFrame:
    """Per dataset and column profile after cleaning."""
    return Q.dataset_profile(_imports(Log(spark, root)), min_rows)


def import_findings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every value that makes an imported dataset unusable, published for its owner to mend."""
    out = out_dir or scratch_path(spark, "import-findings")
    SN.publish(Q.import_findings(_imports(Log(spark, root))), out, "import_findings")
    return SN.read_current(spark, out, "import_findings")


def dataset_fingerprint(spark: SparkSession, root: str, min_rows: int = 1) -> DataFrame:
    """Content fingerprint of each cleaned dataset."""
    return Q.dataset_fingerprint(_imports(Log(spark, root)), min_rows)


def import_validate(spark: SparkSession, root: str, min_rows: int = 1,
                    out_dir: str | None = None, csv_path: str | None = None) -> DataFrame:
    """Validation report of every imported dataset.  Rows come from the daily_import
    table, or from headed daily CSV files at ``csv_path`` read with an all-text schema.
    The report is published, and the rows of datasets with a fatal finding are quarantined to
    a reject table beside it."""
    raw = CSV.read_daily_csv(spark, csv_path) if csv_path else _imports(Log(spark, root))
    out = out_dir or scratch_path(spark, "import-validation")
    report = stage(Q.import_validate(raw, min_rows), "import-report")
    fatal = report.where(F.col("fatal").isNotNull()).select("user_id", "fatal")
    SN.publish(raw.distinct().join(fatal, "user_id"), out, "import_rejects")
    return _published(report, out, "import_report")


def _frame(log: Log, source: str, min_log_days: int = 60) -> DataFrame:
    file_rows = Q.dataset_clean(_imports(log), require_target=False) if source != "log" else None
    log_rows = _facts(log, None, None) if source != "file" else None
    return Q.source_combine(file_rows, log_rows, source, min_log_days)


def source_combine(spark: SparkSession, root: str, source: str = "both",
                   min_log_days: int = 60) -> DataFrame:
    """Imported file rows combined with log facts, the log winning per user-day."""
    return _frame(Log(spark, root), source, min_log_days)


# --- features and splits ---------------------------------------------------------

def calendar_ratio_features(spark: SparkSession, root: str, source: str = "file") -> DataFrame:
    """Weekday, weekend flag and clipped completion ratios per daily row."""
    f = FT.calendar_ratio_features(_frame(Log(spark, root), source))
    return f.select("user_id", "date", "day_of_week", "is_weekend", "habit_completion_rate",
                    "task_completion_ratio")


def lag_features(spark: SparkSession, root: str, source: str = "file") -> DataFrame:
    """Yesterday's score and habit rate per daily row, never bridging a gap."""
    f = FT.lag_features(FT.calendar_ratio_features(_frame(Log(spark, root), source)))
    return f.select("user_id", "date", "prev_productivity_score", "prev_habit_completion_rate")


def rolling_features(spark: SparkSession, root: str, source: str = "file") -> DataFrame:
    """Mean score of the previous seven days per daily row."""
    f = FT.rolling_features(_frame(Log(spark, root), source))
    return f.select("user_id", "date", "rolling_7d_productivity")


def _training(log: Log, source: str = "file", min_rows: int = 30) -> DataFrame:
    return FT.training_set(_frame(log, source), min_rows)


def training_set(spark: SparkSession, root: str, source: str = "file",
                 min_rows: int = 30) -> DataFrame:
    """Model-ready scored rows with all derived features."""
    return _training(Log(spark, root), source, min_rows)


def feature_matrix(spark: SparkSession, root: str, mode: str = "planning",
                   source: str = "file") -> DataFrame:
    """A mode's model inputs in order."""
    FT.leakage_check(mode, FT.feature_list(mode))
    return FT.feature_matrix(_training(Log(spark, root), source), mode)


def chronological_split(spark: SparkSession, root: str, test_fraction: float = 0.2,
                        split_date: DateLike = None, source: str = "file") -> DataFrame:
    """Train/test labels at one cut date shared by all users."""
    return FT.chronological_split(_training(Log(spark, root), source), test_fraction, split_date)


def _train_rows(log: Log, source: str = "file", test_fraction: float = 0.2) -> DataFrame:
    rows = _training(log, source)
    cut = FT.split_cut(rows, test_fraction)
    return rows.where(F.col("date") < F.lit(cut))


def time_series_folds(spark: SparkSession, root: str, source: str = "file") -> DataFrame:
    """Expanding-window folds over the training period."""
    return FT.time_series_folds(_train_rows(Log(spark, root), source))


def median_impute(spark: SparkSession, root: str, mode: str = "planning",
                  source: str = "file") -> DataFrame:
    """Exact training medians per fit and feature."""
    return FT.median_impute(_train_rows(Log(spark, root), source), mode)


def approx_median_impute(spark: SparkSession, root: str, mode: str = "planning",
                         source: str = "file") -> DataFrame:
    """Approximate training medians per fit and feature, for very large inputs."""
    return FT.median_impute(_train_rows(Log(spark, root), source), mode, approximate=True)


def standardize(spark: SparkSession, root: str, mode: str = "planning",
                source: str = "file") -> DataFrame:
    """Centring and scaling constants per fit and feature."""
    return FT.standardize(_train_rows(Log(spark, root), source), mode)


def one_hot_weekday(spark: SparkSession, root: str, source: str = "file") -> DataFrame:
    """Seven weekday indicator columns per training row."""
    return FT.one_hot_weekday(_training(Log(spark, root), source))


# --- models ----------------------------------------------------------------------



def _model_rows(log: Log, source: str = "file") -> DataFrame:
    """Training-set rows, which are staged once, so every fit reads the same prepared files."""
    return _training(log, source)


def _written_frame(log: Log, source: str) -> DataFrame:
    """The daily frame, written once for jobs that train on it and also take its fingerprint."""
    return stage(_frame(log, source), "daily-frame")


def _split(spark: SparkSession, root: str, source: str = "file", test_fraction: float = 0.2):
    return TR.split_rows(_model_rows(Log(spark, root), source), test_fraction)


def linear_regression(spark: SparkSession, root: str, mode: str = "planning",
                      source: str = "file") -> DataFrame:
    """Least-squares predictions (unclipped) for the test rows."""
    _, train, test = _split(spark, root, source)
    m, _ = MD.fit_model(train, "linear", mode)
    return m.transform(test).select("user_id", "date", F.col("prediction").alias("predicted"))


def decision_tree(spark: SparkSession, root: str, mode: str = "planning",
                  source: str = "file") -> DataFrame:
    """Regression-tree predictions for the test rows with the training rows per leaf."""
    _, train, test = _split(spark, root, source)
    train = MD.fixed_layout(train)
    m, _ = MD.fit_model(train, "tree", mode)
    leaves = m.transform(train).groupBy("leaf").agg(F.count(F.lit(1)).alias("leaf_rows"))
    return m.transform(test).join(leaves, "leaf", "left").select(
        "user_id", "date", F.col("prediction").alias("predicted"), "leaf_rows")


def random_forest(spark: SparkSession, root: str, mode: str = "planning",
                  source: str = "file") -> DataFrame:
    """Random-forest predictions (unclipped) for the test rows."""
    _, train, test = _split(spark, root, source)
    m, _ = MD.fit_model(MD.fixed_layout(train), "forest", mode)
    return m.transform(test).select("user_id", "date", F.col("prediction").alias("predicted"))


def cross_validate(spark: SparkSession, root: str, mode: str = "planning",
                   source: str = "file") -> DataFrame:
    """Fold-mean CV metrics of the three models on the training period."""
    _, train, _ = _split(spark, root, source)
    return MD.cross_validate(train, mode)


def select_model(spark: SparkSession, root: str, mode: str = "planning",
                 tolerance: float = 0.0, source: str = "file") -> DataFrame:
    """The model with the lowest CV RMSE, the simpler one within the tolerance."""
    return EV.select_model(cross_validate(spark, root, mode, source), tolerance, mode)


def _holdout(spark: SparkSession, root: str, mode: str, source: str) -> DataFrame:
    _, train, test = _split(spark, root, source)
    fitted, _ = MD.fit_all(train, mode)
    return TR.holdout(fitted, test)


def holdout_predictions(spark: SparkSession, root: str, mode: str = "planning",
                        source: str = "file") -> DataFrame:
    """Clipped test predictions of the three refitted models."""
    return _holdout(spark, root, mode, source)


def regression_metrics(spark: SparkSession, root: str, mode: str = "planning",
                       source: str = "file") -> DataFrame:
    """MAE, RMSE and R-squared per model on the test rows."""
    return EV.regression_metrics(_holdout(spark, root, mode, source))


def mean_baseline(spark: SparkSession, root: str, source: str = "file") -> DataFrame:
    """Metrics of predicting the training mean on the test rows."""
    _, train, test = _split(spark, root, source)
    return EV.mean_baseline(train, test)


def feature_importance(spark: SparkSession, root: str, mode: str = "planning",
                       source: str = "file") -> DataFrame:
    """Each model's inputs ranked by importance."""
    _, train, _ = _split(spark, root, source)
    fitted, prep = MD.fit_all(train, mode)
    rows = []
    for name, m in fitted.items():
        imp = MD.importances(m, prep, name)
        order = sorted(range(len(imp)), key=lambda i: (-imp[i][1], i))
        for rank, i in enumerate(order, start=1):
            rows.append((name, imp[i][0], imp[i][1], rank))
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def _selected_predictions(spark: SparkSession, root: str, mode: str, source: str) -> DataFrame:
    """Test-row predictions of the mode's selected model (refitted on all training rows),
    clipped; from the session's bundle when one was trained on the same data."""
    frame = _written_frame(Log(spark, root), source)
    _, meta, models = _bundle(spark, root, mode, None, source, frame)
    rows = FT.training_set(frame)
    _, _, test = TR.split_rows(rows, split_date=meta["split_date"])
    sel = meta["selected"]
    return TR.holdout({sel: models[sel]}, test)


def residual_summary(spark: SparkSession, root: str, mode: str = "planning",
                     source: str = "file") -> DataFrame:
    """Residual mean, spread and near-miss shares of the selected model."""
    return EV.residual_summary(_selected_predictions(spark, root, mode, source))


def largest_errors(spark: SparkSession, root: str, mode: str = "planning",
                   source: str = "file") -> DataFrame:
    """The five worst test days of the selected model."""
    return EV.largest_errors(_selected_predictions(spark, root, mode, source))


def residual_histogram(spark: SparkSession, root: str, mode: str = "planning",
                       source: str = "file") -> DataFrame:
    """Residual counts of the selected model in 25 equal bins."""
    return EV.residual_histogram(_selected_predictions(spark, root, mode, source))


def _models_dir(spark: SparkSession, models_dir: str | None) -> str:
    return models_dir or scratch_path(spark, "models")


def _bundle_conf_key(root: str, source: str, mode: str) -> str:
    import hashlib
    return "daytally.bundles." + hashlib.sha1(f"{root}|{source}|{mode}".encode()).hexdigest()


def train_models(spark: SparkSession, root: str, models_dir: str | None = None,
                 modes: tuple[str, ...] = ("planning", "retrospective"),
                 source: str = "file", test_fraction: float = 0.2,
                 frame: DataFrame | None = None) -> dict[str, TR.TrainResult]:
    """Train and save one bundle per mode; returns the results by mode.  The folder of
    bundles trained into a fresh location is remembered in the session, so later jobs
    of the session can reuse them while the training data is unchanged.  ``frame`` is the
    source's daily frame, if the caller has written it already."""
    frame = frame or _written_frame(Log(spark, root), source)
    rows = FT.training_set(frame)
    d = _models_dir(spark, models_dir)
    fp = _frame_fingerprint(frame)

    def trained(mode: str) -> TR.TrainResult:
        res = TR.train_mode(rows, mode, test_fraction=test_fraction, fingerprint=fp)
        TR.save_bundle(spark, res, d)
        return res

    out = dict(zip(modes, MD.in_parallel([partial(trained, mode) for mode in modes], len(modes)), strict=True))
    if models_dir is None:
        for mode in modes:
            spark.conf.set(_bundle_conf_key(root, source, mode), d)
    out["_dir"] = d
    return out


def _reusable_bundle(spark: SparkSession, root: str, source: str, mode: str, frame: DataFrame | None = None) -> str | None:
    """The session's bundle folder of a mode for these tables, when it was trained on
    data with the current fingerprint."""
    d = spark.conf.get(_bundle_conf_key(root, source, mode), None)
    if not d:
        return None
    try:
        meta = TR.read_metadata(spark, d, mode)
    except TR.BundleError:
        return None
    fp = _frame_fingerprint(frame or _frame(Log(spark, root), source))
    return d if meta.get("fingerprint") == fp else None


def _bundle_dir(spark: SparkSession, root: str, mode: str, source: str, frame: DataFrame | None = None) -> str:
    return _reusable_bundle(spark, root, source, mode, frame) or \
        train_models(spark, root, None, modes=(mode,), source=source, frame=frame)["_dir"]


def _frame_fingerprint(rows: DataFrame) -> str:
    """Fingerprint of a whole frame: rows without a score count, as their neighbours' lags
    depend on them."""
    from daytally.operators.facts import MEASURES
    from daytally.operators.quality import content_fingerprint
    fp = content_fingerprint(rows.withColumn("_all", F.lit(1)), ["_all"],
                             ["user_id", "date", *MEASURES]).first()
    return fp["fingerprint"]


def training_report(spark: SparkSession, root: str, models_dir: str | None = None,
                    modes: tuple[str, ...] = ("planning", "retrospective"), source: str = "file",
                    test_fraction: float = 0.2) -> DataFrame:
    """Train, compare, select, test and save the models of each mode, and report one row
    per mode and model: periods, validation and test errors, and which one was selected."""
    trained = train_models(spark, root, models_dir, modes, source, test_fraction)
    rows = []
    for mode in modes:
        res = trained[mode]
        folds, tests = ({r["model"]: r for r in found} for found in (res.cv, res.test_metrics))
        days = [dt.date.fromisoformat(d) for side in ("train", "test") for d in res.periods[side]]
        rows += [(mode, name, res.split_date, *days, res.train_rows, res.test_rows, folds[name]["rmse_mean"],
                  *(tests[name][m] for m in ("mae", "rmse", "r2")), res.baseline["rmse"], name == res.selected)
                 for name in res.models]
    return spark.createDataFrame(rows, (
        "mode string, model string, split_date date, train_start date, train_end date, test_start date, test_end date, "
        "train_rows bigint, test_rows bigint, cv_rmse_mean double, test_mae double, test_rmse double, test_r2 double, "
        "baseline_rmse double, selected boolean"))


def model_bundle_io(spark: SparkSession, root: str, models_dir: str | None = None,
                    source: str = "file") -> DataFrame:
    """Train, save and reload each mode's bundle; report what came back and whether
    every reloaded model predicts exactly as before on the test rows."""
    frame = _written_frame(Log(spark, root), source)
    trained = train_models(spark, root, models_dir, source=source, frame=frame)
    d = trained.pop("_dir")
    rows = FT.training_set(frame)
    out = []
    for mode, res in trained.items():
        meta, loaded = TR.load_bundle(spark, d, mode)
        _, _, test = TR.split_rows(rows, split_date=res.split_date)
        same = True
        for name, m in res.models.items():
            a = MD.predict(m, test, name).withColumnRenamed("predicted", "a")
            b = MD.predict(loaded[name], test, name).withColumnRenamed("predicted", "b")
            diff = a.join(b, ["model", "user_id", "date"], "full_outer") \
                .where(~F.col("a").eqNullSafe(F.col("b"))).limit(1).count()
            same = same and diff == 0
        out.append((mode, meta["selected"], meta["features"],
                    dt.date.fromisoformat(meta["split_date"]), int(meta["train_rows"]),
                    int(meta["test_rows"]), same))
    return spark.createDataFrame(out, "mode string, selected string, features array<string>, "
                                      "split_date date, train_rows bigint, test_rows bigint, "
                                      "same_predictions boolean")


def model_summary(spark: SparkSession, root: str, models_dir: str | None = None,
                  source: str = "file") -> DataFrame:
    """Per trained mode and model, from bundle metadata alone.  Without a models
    folder, bundles are first trained from the tables into a fresh one."""
    if models_dir is None:
        frame = _written_frame(Log(spark, root), source)
        dirs = {m: _reusable_bundle(spark, root, source, m, frame) for m in ("planning", "retrospective")}
        if missing := tuple(m for m, found in dirs.items() if not found):
            dirs |= dict.fromkeys(missing, train_models(spark, root, modes=missing, source=source, frame=frame)["_dir"])
        return TR.model_summary(spark, dirs["planning"], ("planning",)).unionByName(
            TR.model_summary(spark, dirs["retrospective"], ("retrospective",)))
    return TR.model_summary(spark, models_dir)


# --- scoring, re-evaluation and reports -----------------------------------------



def _requests(log: Log) -> DataFrame:
    return log.table("score_requests")


def _scoring_inputs(log: Log) -> DataFrame:
    return SC.scoring_inputs(_requests(log), log.habits, log.marks, log.blocks, log.records)


def scoring_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Each scoring request's raw inputs under range-checked overrides."""
    return _scoring_inputs(Log(spark, root))


def _recent_facts(log: Log) -> DataFrame:
    """Daily facts of the seven days before each scoring request, and no others."""
    days = _requests(log).select("user_id", F.explode(F.sequence(F.date_sub("date", 7), F.date_sub("date", 1))).alias("date"))
    days = stage(days.distinct(), "requested-days")
    marks, blocks, records = (t.join(days, ["user_id", "date"], "left_semi") for t in (log.marks, log.blocks, log.records))
    return R.daily_facts(log.habits, marks, blocks, records)


def _scoring_features(log: Log, mode: str) -> DataFrame:
    return SC.scoring_features(_scoring_inputs(log), _recent_facts(log), mode)


def scoring_features(spark: SparkSession, root: str, mode: str = "planning") -> DataFrame:
    """Each valid request's model inputs with lags from the previous week."""
    return _scoring_features(Log(spark, root), mode)


def _bundle(spark: SparkSession, root: str, mode: str, models_dir: str | None, source: str, frame: DataFrame | None = None):
    if models_dir is None:
        models_dir = _bundle_dir(spark, root, mode, source, frame)
    meta, models = TR.load_bundle(spark, models_dir, mode)
    return models_dir, meta, models


def _test_mae(meta: dict) -> float | None:
    for r in meta.get("test_metrics", []):
        if r["model"] == meta["selected"]:
            return r["mae"]
    return None


def predict_scores(spark: SparkSession, root: str, mode: str = "planning",
                   as_of: DateLike = None, models_dir: str | None = None,
                   source: str = "file") -> DataFrame:
    """Scores of every valid request from the mode's selected saved model.  Without a
    models folder, a bundle is first trained from the tables into a fresh one."""
    log = Log(spark, root)
    _, meta, models = _bundle(spark, root, mode, models_dir, source)
    sel = meta["selected"]
    return SC.predict_scores(_scoring_features(log, mode), models[sel], sel, _test_mae(meta),
                             _requests(log), mode, log.as_of(as_of))


def batch_predict(spark: SparkSession, root: str, mode: str = "planning",
                  as_of: DateLike = None, models_dir: str | None = None,
                  out_dir: str | None = None, source: str = "file") -> DataFrame:
    """Score every request of the request table with the mode's saved model (loaded
    once), writing scored requests with their inputs and rejected requests with their
    reason; returns one status row per request."""
    log = Log(spark, root)
    a = log.as_of(as_of)
    _, meta, models = _bundle(spark, root, mode, models_dir, source)
    sel = meta["selected"]
    req = _requests(log)
    # Written, as the scores, the statuses and both published tables read them.
    inputs = stage(_scoring_inputs(log), "scoring-inputs")
    feats = stage(SC.scoring_features(inputs, _recent_facts(log), mode), "scoring-features")
    scores = SC.predict_scores(feats, models[sel], sel, _test_mae(meta), req, mode, a)
    j = req.select("request_id", "date").join(inputs.select("request_id", "valid", "reason"),
                                              "request_id", "left") \
        .join(feats.select("request_id", "ok", "imputed"), "request_id", "left") \
        .join(scores.select("request_id", "model", "score"), "request_id", "left")
    future = F.lit(mode == "retrospective") & (F.col("date") > F.lit(a))
    status = (F.when(~F.col("valid"), "invalid_override")
              .when(~F.col("ok"), "missing_input")
              .when(future, "future_date")
              .otherwise("scored"))
    result = j.select("request_id", status.alias("status"), "model", "score", "imputed",
                      "reason")
    result = stage(result, "batch-predict")
    out = out_dir or scratch_path(spark, "predictions")
    scored = result.where(F.col("status") == "scored").join(
        feats.drop("ok", "imputed"), "request_id")
    SN.publish(scored.drop("reason"), out, f"{mode}_scores")
    SN.publish(result.where(F.col("status") != "scored").select(
        "request_id", "status", F.coalesce("reason", "status").alias("reason")),
        out, f"{mode}_rejected")
    return result.select("request_id", "status", "model", "score", "imputed")


def evaluate_saved(spark: SparkSession, root: str, mode: str = "planning",
                   source: str = "file", models_dir: str | None = None,
                   report_dir: str | None = None) -> DataFrame:
    """Re-score a mode's saved models at their stored split date on current data, with
    the training-mean baseline, flagging a changed data fingerprint."""
    import warnings
    log = Log(spark, root)
    frame = _written_frame(log, source)
    d, meta, models = _bundle(spark, root, mode, models_dir, source, frame)
    if meta["features"] != FT.feature_list(mode):
        raise TR.BundleError(f"saved features {meta['features']} differ from the mode's "
                             f"current {FT.feature_list(mode)}")
    _, train, test = TR.split_rows(FT.training_set(frame), split_date=meta["split_date"])
    changed = _frame_fingerprint(frame) != meta.get("fingerprint")
    if changed:
        warnings.warn(f"data changed since the {mode} models were trained", stacklevel=2)
    preds = TR.holdout(models, test)
    base = test.select(F.lit("baseline").alias("model"), "user_id", "date",
                       F.col("productivity_score").alias("actual"),
                       F.lit(train.agg(F.avg("productivity_score")).first()[0]).cast("double")
                       .alias("predicted"))
    met = EV.regression_metrics(preds.unionByName(base))
    out = met.select("model", F.col("n").alias("test_rows"), "mae", "rmse", "r2",
                     F.lit(changed).alias("fingerprint_changed"))
    return _published(out, report_dir or scratch_path(spark, "evaluate-saved"), f"{mode}_evaluation")


def evaluation_report(spark: SparkSession, root: str, mode: str = "planning",
                      out_dir: str | None = None, source: str = "file") -> DataFrame:
    """Write a mode's evaluation as seven tables under one report folder (a new version
    replaces the previous report whole) and list their row counts."""
    rows = _model_rows(Log(spark, root), source)
    res = TR.train_mode(rows, mode)
    _, train, test = TR.split_rows(rows, split_date=res.split_date)
    preds = res.predictions
    sel = preds.where(F.col("model") == res.selected)
    imp = []
    for name, m in res.models.items():
        vals = MD.importances(m, res.prep, name)
        order = sorted(range(len(vals)), key=lambda i: (-vals[i][1], i))
        imp += [(name, vals[i][0], vals[i][1], r) for r, i in enumerate(order, start=1)]
    tables = {
        "cv_results": spark.createDataFrame(
            res.cv, "model string, mae_mean double, rmse_mean double, rmse_std double, "
                    "r2_mean double, folds int"),
        "test_metrics": EV.regression_metrics(preds),
        "baseline": EV.mean_baseline(train, test),
        "residuals": EV.residual_summary(sel),
        "largest_errors": EV.largest_errors(sel),
        "residual_histogram": EV.residual_histogram(sel),
        "feature_importance": spark.createDataFrame(
            imp, "model string, feature string, importance double, rank int"),
    }
    out = out_dir or scratch_path(spark, "reports")
    written = []
    run = f"{out.rstrip('/')}/{mode}_report/v-{uuid.uuid4().hex}"
    for name, df in tables.items():
        path = f"{run}/{name}"
        df.write.parquet(path)
        written.append((name, spark.read.parquet(path).count()))
    SN.commit(spark, out, f"{mode}_report", run)
    return spark.createDataFrame(written, "table_name string, rows bigint")


def shuffled_target_check(spark: SparkSession, root: str, mode: str = "planning",
                          seed: int = 7, source: str = "file") -> DataFrame:
    """Retrain the three models on randomly permuted training targets and score the
    real test rows; accuracy should collapse to about the training-mean baseline."""
    _, train, test = _split(spark, root, source)
    shuffled = stage(MD.permute_target(train, seed), "shuffled-train")
    fitted, _ = MD.fit_all(shuffled, mode)
    met = EV.regression_metrics(TR.holdout(fitted, test))
    return met.select("model", F.col("r2").alias("test_r2"), F.col("rmse").alias("test_rmse"))


# --- validation, registration, uploads -----------------------------------------

def validate_habits(spark: SparkSession, root: str, as_of: DateLike = None) -> DataFrame:
    """Habit add and edit requests validated and normalised."""
    log = Log(spark, root)
    return V.validate_habits(log.table("habit_changes"), log.as_of(as_of))


def validate_habit_marks(spark: SparkSession, root: str, as_of: DateLike = None) -> DataFrame:
    """Done and missed requests validated against the habits snapshot."""
    log = Log(spark, root)
    return V.validate_habit_marks(log.habits, log.table("mark_changes"), log.as_of(as_of))


def validate_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Block add requests validated field by field."""
    return V.validate_blocks(Log(spark, root).table("block_changes"))


def validate_daily_records(spark: SparkSession, root: str, as_of: DateLike = None) -> DataFrame:
    """Daily-record patch values validated."""
    log = Log(spark, root)
    return V.validate_daily_records(log.table("day_changes"), log.as_of(as_of))


def user_register(spark: SparkSession, root: str, users_dir: str | None = None) -> DataFrame:
    """User names of the login feed resolved to ids; new users are appended to the users table
    under ``users_dir``, which is started afresh when no folder is given."""
    reg = V.user_register(Log(spark, root).table("user_logins"))
    folder = users_dir or scratch_path(spark, "users")
    known = SN.read_current(spark, folder, "users")
    new = reg.select("user_id", F.col("user_name").alias("name"))
    if known is not None:
        new = new.join(known.select("name"), "name", "left_anti")
        new = known.unionByName(new.select("user_id", "name"))
    SN.publish(new.select("user_id", "name"), folder, "users")
    return reg


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the log's uniqueness, reference and check rules."""
    log = Log(spark, root)
    users = V.user_register(log.table("user_logins"))
    return V.constraint_audit(users, log.habits, log.marks, log.blocks, log.records)


def photo_manifest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Admitted day photos with unique stored paths, published as the manifest table.  No file
    bytes are copied."""
    log = Log(spark, root)
    manifest = V.photo_manifest(log.table("photo_uploads"), log.records)
    return _published(manifest, out_dir or scratch_path(spark, "photos"), "photo_manifest")


def block_admission(spark: SparkSession, root: str) -> DataFrame:
    """Valid block add requests admitted in arrival order per user-day."""
    log = Log(spark, root)
    return V.block_admission(log.blocks, V.validate_blocks(log.table("block_changes")))


def day_detail(spark: SparkSession, root: str, start: DateLike = None,
               end: DateLike = None) -> DataFrame:
    """Everything logged for each requested day."""
    log = Log(spark, root)
    manifest = V.photo_manifest(log.table("photo_uploads"), log.records)
    return V.day_detail(log.records, log.blocks, log.habits, log.marks, manifest, start, end)
