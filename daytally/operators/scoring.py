"""Batch scoring of (user_id, date) requests with a saved model.

Inputs come from the log under range-checked overrides, keeping unknown apart from
zero; lags are looked up from the week before each request as seven equi-join probes
per request, so no request reads another's inputs and the work grows with requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.operators.blocks import block_stats
from daytally.operators.facts import HOUR_COLUMNS, MEASURES, RECORD_MEASURES
from daytally.operators.features import (LAG_FEATURES, POST_DAY_FEATURES, REQUIRED_INPUTS,
                                         clipped_ratio, feature_list)
from daytally.operators.habits import habit_counts
from daytally.operators.quality import RANGES

INPUTS = [m for m in MEASURES if m != "productivity_score"]
OVERRIDE_RANGES = {**{k: v for k, v in RANGES.items() if k != "productivity_score"},
                   "prev_productivity_score": (0, 100)}


def scoring_inputs(requests: DataFrame, habits: DataFrame, marks: DataFrame,
                   blocks: DataFrame, records: DataFrame) -> DataFrame:
    """Per request: the logged inputs of its user-day (NULL hours without blocks, NULL
    habit counts for a user without habits, NULL measures without a record), replaced
    by the request's overrides; a request with an out-of-range override is invalid and
    carries no inputs."""
    keys = requests.select("user_id", "date").distinct()
    rec = records.join(keys, ["user_id", "date"], "left_semi") \
        .select("user_id", "date", *RECORD_MEASURES)
    hours = block_stats(blocks.join(keys, ["user_id", "date"], "left_semi")).select(
        "user_id", "date",
        F.col("planned_hours").alias("planned_task_hours"),
        F.col("completed_hours").alias("completed_task_hours"),
        "planned_study_hours", "study_hours", "planned_deep_work_hours", "deep_work_hours")
    owners = habits.select("user_id").distinct().withColumn("_owns", F.lit(True))
    counts = habit_counts(keys, habits, marks.join(keys.select("date").distinct(), "date",
                                                   "left_semi"))
    logged = keys.join(rec, ["user_id", "date"], "left").join(hours, ["user_id", "date"], "left") \
        .join(counts, ["user_id", "date"], "left").join(owners, "user_id", "left")
    logged = logged.select(
        "user_id", "date",
        *[F.col(c).cast("double").alias(c) for c in RECORD_MEASURES],
        *[F.when(F.col("_owns"), F.col(c)).cast("double").alias(c)
          for c in ("habits_planned", "habits_completed")],
        *[F.col(c).cast("double").alias(c) for c in HOUR_COLUMNS],
    )
    bad = [F.when(F.col(f"o.{c}").isNotNull() & ~F.col(f"o.{c}").between(lo, hi), F.lit(c))
           for c, (lo, hi) in OVERRIDE_RANGES.items()]
    o = requests.alias("o")
    j = o.join(logged.alias("l"), ["user_id", "date"], "left")
    reasons = F.filter(F.array(*bad), lambda x: x.isNotNull())
    valid = F.size(reasons) == 0
    cols = [F.when(valid, F.coalesce(F.col(f"o.{c}"), F.col(f"l.{c}"))).alias(c) for c in INPUTS]
    return j.select(
        "request_id", "user_id", "date", *cols,
        F.when(valid, F.col("o.prev_productivity_score")).alias("prev_override"),
        valid.alias("valid"),
        F.when(~valid, F.concat(F.lit("override out of range: "),
                                F.array_join(reasons, ", "))).alias("reason"),
    )


def scoring_features(inputs: DataFrame, facts: DataFrame, mode: str = "planning") -> DataFrame:
    """Per valid request: ok (required inputs present) and the mode's features.

    Planning hides the nine post-day inputs; the target is never an input.  Lags come
    from the user's fact rows of the seven days before the request, never from other
    requests; a previous-score override replaces only that lag."""
    feats = feature_list(mode)
    v = inputs.where(F.col("valid"))
    if mode == "planning":
        v = v.withColumns({c: F.lit(None).cast("double") for c in POST_DAY_FEATURES
                           if c in v.columns})
    required = REQUIRED_INPUTS[mode]
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    v = v.withColumn("ok", ok).withColumns({
        "planned_study_hours": F.coalesce(F.col("planned_study_hours"), F.lit(0.0)),
        "planned_deep_work_hours": F.coalesce(F.col("planned_deep_work_hours"), F.lit(0.0)),
    })
    v = v.withColumns({
        "day_of_week": F.weekday("date").cast("int"),
        "is_weekend": (F.weekday("date") >= 5).cast("int"),
        "habit_completion_rate": clipped_ratio(F.col("habits_completed"), F.col("habits_planned")),
        "task_completion_ratio": clipped_ratio(F.col("completed_task_hours"),
                                               F.col("planned_task_hours")),
    })
    probes = v.select("request_id", "user_id",
                      F.explode(F.sequence(F.lit(1), F.lit(7))).alias("back"), "date") \
        .select("request_id", "user_id", "back", F.date_sub("date", F.col("back")).alias("date"))
    hist = facts.select(
        "user_id", "date", F.col("productivity_score").alias("_s"),
        clipped_ratio(F.col("habits_completed"), F.col("habits_planned")).alias("_hr"))
    lag = probes.join(hist, ["user_id", "date"], "left").groupBy("request_id").agg(
        F.max(F.when(F.col("back") == 1, F.col("_s"))).alias("_prev_s"),
        F.max(F.when(F.col("back") == 1, F.col("_hr"))).alias("_prev_hr"),
        F.count("_s").alias("_n"), F.avg("_s").alias("_avg"),
    )
    j = v.join(lag, "request_id", "left").withColumns({
        "prev_productivity_score": F.coalesce(F.col("prev_override"), F.col("_prev_s")),
        "prev_habit_completion_rate": F.col("_prev_hr"),
        "rolling_7d_productivity": F.when(F.col("_n") >= 3, F.col("_avg")),
    })
    imputed = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in LAG_FEATURES]),
                       lambda x: x.isNotNull())
    out = [F.col(c).cast("int" if c in ("day_of_week", "is_weekend") else "double").alias(c)
           for c in feats]
    return j.select("request_id", "ok", *out, imputed.alias("imputed"))


def predict_scores(features: DataFrame, model, model_name: str, test_mae: float,
                   requests: DataFrame | None = None, mode: str = "planning",
                   as_of=None) -> DataFrame:
    """Scores of the ok requests (retrospective mode also refuses dates after as_of):
    the model's prediction clipped to [0, 100] and rounded to one decimal."""
    ok = features.where(F.col("ok"))
    if mode == "retrospective" and as_of is not None and requests is not None:
        ok = ok.join(requests.where(F.col("date") <= F.lit(as_of)).select("request_id"),
                     "request_id", "left_semi")
    pred = model.transform(ok)
    p = F.col("prediction")
    clipped = F.when(p < 0, 0.0).when(p > 100, 100.0).otherwise(p)
    return pred.select("request_id", F.lit(model_name).alias("model"),
                       F.round(clipped, 1).alias("score"),
                       F.lit(test_mae).cast("double").alias("test_mae"))
