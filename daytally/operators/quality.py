"""Imported daily datasets: fatal checks, quality counts, cleaning and profiles.

Each user's rows form one dataset.  Every cell is read as a number once; all checks and
counts then work on these typed columns and are aggregated per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.dates import parse_date_text
from daytally.functions.numbers import NUMBER_RE
from daytally.functions.text import strip_ws
from daytally.operators.facts import MEASURES
from daytally.session import stage

# Inclusive valid range of every measure of a daily dataset.
RANGES: dict[str, tuple[float, float]] = {
    "sleep_hours": (0, 24),
    "energy_level": (1, 10),
    "mood_score": (1, 10),
    "exercise_minutes": (0, 1440),
    "interruptions": (0, 500),
    "habits_planned": (0, 100),
    "habits_completed": (0, 100),
    "planned_task_hours": (0, 24),
    "completed_task_hours": (0, 24),
    "planned_study_hours": (0, 24),
    "study_hours": (0, 24),
    "planned_deep_work_hours": (0, 24),
    "deep_work_hours": (0, 24),
    "productivity_score": (0, 100),
}
# Done column -> its planned column.
DONE_PLANNED: dict[str, str] = {
    "habits_completed": "habits_planned",
    "completed_task_hours": "planned_task_hours",
    "study_hours": "planned_study_hours",
    "deep_work_hours": "planned_deep_work_hours",
}
CHECK_ORDER = ["bad_date", "duplicate_date", "non_numeric", "too_few_targets"]


def cells_of(columns: list[str]) -> Column:
    """``missing`` (null, blank or NaN) and ``number`` (null for other text) of each column."""
    def read(text: Column) -> Column:
        missing = text.isNull() | (text == "") | (F.lower(text) == "nan")
        number = F.when(~missing & text.rlike(NUMBER_RE), text.try_cast("double"))
        return F.struct(missing.alias("missing"), number.alias("number"))

    return F.transform(F.transform(F.array(*columns), strip_ws), read)


def parsed(raw: DataFrame) -> DataFrame:
    """Distinct rows as ``user_id, date``, the number of every measure, and ``_missing``, a
    flag for each of them."""
    read = raw.distinct().select("user_id", parse_date_text("date").alias("date"), cells_of(MEASURES).alias("_cells"))
    numbers = [F.col("_cells")[i]["number"].alias(c) for i, c in enumerate(MEASURES)]
    return read.select("user_id", "date", *numbers, F.transform("_cells", lambda cell: cell["missing"]).alias("_missing"))


def dataset_checks(raw: DataFrame, min_rows: int = 1) -> DataFrame:
    """Per user_id: distinct rows, the first failing fatal check and its failing rows."""
    return _checks(parsed(raw), min_rows)


def _checks(rows: DataFrame, min_rows: int) -> DataFrame:
    non_numeric = F.lit(False)
    for i, c in enumerate(MEASURES):
        non_numeric = non_numeric | (~F.col("_missing")[i] & F.col(c).isNull())
    dup = F.count(F.lit(1)).over(Window.partitionBy("user_id", "date"))
    flagged = rows.select(
        "user_id",
        F.col("date").isNull().alias("bad"),
        (F.col("date").isNotNull() & (dup > 1)).alias("dup"),
        non_numeric.alias("nonnum"),
        F.col("productivity_score").between(0, 100).alias("target"),
    )
    g = flagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("bad").alias("n_bad"),
        F.count_if("dup").alias("n_dup"),
        F.count_if("nonnum").alias("n_nonnum"),
        F.count_if(F.coalesce(F.col("target"), F.lit(False))).alias("n_target"),
    )
    fatal = (F.when(F.col("n_bad") > 0, "bad_date")
             .when(F.col("n_dup") > 0, "duplicate_date")
             .when(F.col("n_nonnum") > 0, "non_numeric")
             .when(F.col("n_target") < min_rows, "too_few_targets"))
    failed = (F.when(F.col("n_bad") > 0, F.col("n_bad"))
              .when(F.col("n_dup") > 0, F.col("n_dup"))
              .when(F.col("n_nonnum") > 0, F.col("n_nonnum"))
              .when(F.col("n_target") < min_rows, F.col("n_target")))
    return g.select("user_id", "rows", fatal.alias("fatal"), failed.alias("failed_rows"))


def import_findings(raw: DataFrame) -> DataFrame:
    """Each invalid date, repeated date and non-numeric value of every dataset, with the
    number of distinct rows that hold it."""
    d = raw.distinct().withColumns({"_date": parse_date_text("date"), "_cells": cells_of(MEASURES)})

    def finding(check: str, column: str, value: Column) -> Column:
        return F.struct(F.lit(check).alias("check_name"), F.lit(column).alias("column_name"), value.alias("value"))

    wrong = [F.when(F.col("_date").isNull(), finding("bad_date", "date", F.col("date"))),
             F.when(F.col("_date").isNotNull(), finding("duplicate_date", "date", F.col("_date").cast("string")))]
    cells = [F.col("_cells")[i] for i in range(len(MEASURES))]
    wrong += [F.when(~cell["missing"] & cell["number"].isNull(), finding("non_numeric", c, F.col(c)))
              for c, cell in zip(MEASURES, cells, strict=True)]
    found = d.select("user_id", F.inline(F.filter(F.array(*wrong), lambda w: w.isNotNull())))
    return found.groupBy("user_id", "check_name", "column_name", "value").agg(F.count("*").alias("failed_rows")) \
        .where("check_name != 'duplicate_date' or failed_rows > 1")


def usable(rows: DataFrame, min_rows: int = 1) -> DataFrame:
    """Parsed rows of the datasets without a fatal finding."""
    ok = _checks(rows, min_rows).where(F.col("fatal").isNull()).select("user_id")
    return rows.join(ok, "user_id", "left_semi")


def quality_report(raw: DataFrame, min_rows: int = 1) -> DataFrame:
    """Per usable dataset and measure: missing, out-of-range and done-above-planned
    counts on raw values; ok when every count of the dataset is 0."""
    return _quality(usable(stage(parsed(raw), "parsed-imports"), min_rows))


def _quality(rows: DataFrame) -> DataFrame:
    aggs = []
    for i, c in enumerate(MEASURES):
        aggs += [
            F.count_if(F.col("_missing")[i]).alias(f"{c}__missing"),
            F.count_if(~F.col(c).between(*RANGES[c])).alias(f"{c}__range"),
        ]
        if c in DONE_PLANNED:
            aggs.append(F.count_if(F.col(c) > F.col(DONE_PLANNED[c])).alias(f"{c}__above"))
    g = rows.groupBy("user_id").agg(*aggs)
    stack = ", ".join(
        f"'{c}', `{c}__missing`, `{c}__range`, "
        + (f"`{c}__above`" if c in DONE_PLANNED else "CAST(NULL AS BIGINT)")
        for c in MEASURES
    )
    long = g.selectExpr(
        "user_id",
        f"stack({len(MEASURES)}, {stack}) AS (column_name, missing, out_of_range, above_planned)",
    )
    bad = F.col("missing") + F.col("out_of_range") + F.coalesce(F.col("above_planned"), F.lit(0))
    ok = F.max(bad).over(Window.partitionBy("user_id")) == 0
    return long.select("user_id", "column_name", "missing", "out_of_range", "above_planned",
                       ok.alias("ok"))


def _cleaned_with_flags(raw: DataFrame, min_rows: int = 1) -> DataFrame:
    """Usable rows cast to doubles, out-of-range values nulled, done capped at planned,
    with per-row counts of nulled and capped values."""
    d = usable(stage(parsed(raw), "parsed-imports"), min_rows)
    valid = {c: F.col(c).between(*RANGES[c]) for c in MEASURES}
    step1 = d.select(
        "user_id", "date", *[F.when(ok, F.col(c)).alias(c) for c, ok in valid.items()],
        sum(F.coalesce(~ok, F.lit(False)).cast("long") for ok in valid.values()).alias("_nulled"),
    )
    capped_cols = []
    n_capped = F.lit(0).cast("long")
    for c in MEASURES:
        if c in DONE_PLANNED:
            p = F.col(DONE_PLANNED[c])
            over = F.col(c).isNotNull() & p.isNotNull() & (F.col(c) > p)
            capped_cols.append(F.when(over, p).otherwise(F.col(c)).alias(c))
            n_capped = n_capped + over.cast("long")
        else:
            capped_cols.append(F.col(c))
    return step1.select("user_id", "date", *capped_cols, "_nulled", n_capped.alias("_capped"))


def dataset_clean(raw: DataFrame, require_target: bool = True, min_rows: int = 1) -> DataFrame:
    """Usable datasets as doubles: out-of-range values NULL, then done values capped at a
    non-NULL plan, then (with require_target) rows without a score dropped."""
    c = _cleaned_with_flags(raw, min_rows).drop("_nulled", "_capped")
    return c.where(F.col("productivity_score").isNotNull()) if require_target else c


def cleaning_summary(raw: DataFrame, min_rows: int = 1) -> DataFrame:
    """Per usable dataset: rows in and out, rows dropped for a missing score, values
    nulled and values capped (both counted over all rows, dropped ones included)."""
    c = _cleaned_with_flags(raw, min_rows)
    return c.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("productivity_score").isNotNull()).alias("rows_out"),
        F.count_if(F.col("productivity_score").isNull()).alias("dropped_missing_target"),
        F.sum("_nulled").alias("values_nulled"),
        F.sum("_capped").alias("values_capped"),
    )


def dataset_profile(raw: DataFrame, min_rows: int = 1) -> DataFrame:
    """Per cleaned dataset (unscored rows kept) and measure: date range, missing total
    and the column's count, mean, sample deviation, minimum and maximum."""
    c = dataset_clean(raw, require_target=False, min_rows=min_rows)
    stack = ", ".join(f"'{m}', `{m}`" for m in MEASURES)
    long = c.selectExpr("user_id", "date", f"stack({len(MEASURES)}, {stack}) AS (column_name, value)")
    per_col = long.groupBy("user_id", "column_name").agg(
        F.count("value").alias("non_null"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    per_set = c.groupBy("user_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.sum(sum(F.col(m).isNull().cast("long") for m in MEASURES)).alias("missing_total"),
    )
    return per_col.join(per_set, "user_id").select(
        "user_id", "column_name", "first_date", "last_date", "missing_total", "non_null",
        "mean", "stddev", "min", "max")


def content_fingerprint(df: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """Per key: row count and a fingerprint of the set of rows.

    Each row hashes (SHA-256) a canonical text with an explicit marker for NULL in
    every column; the four 64-bit slices of the hashes are summed as decimals, so the
    result ignores row order and partitioning and does not overflow."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("∅")) for c in cols]
    h = F.sha2(F.concat_ws("␟", *parts), 256)
    slices = [F.conv(F.substring(h, 1 + 16 * i, 16), 16, 10).cast("decimal(38,0)") for i in range(4)]
    g = df.select(*key, *[s.alias(f"_h{i}") for i, s in enumerate(slices)]).groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(f"_h{i}").alias(f"_s{i}") for i in range(4)])
    text = F.concat_ws("-", F.col("rows").cast("string"),
                       *[F.col(f"_s{i}").cast("string") for i in range(4)])
    return g.select(*key, "rows", F.sha2(text, 256).alias("fingerprint"))


def dataset_fingerprint(raw: DataFrame, min_rows: int = 1) -> DataFrame:
    """Per cleaned dataset (unscored rows kept): rows and a content fingerprint."""
    c = dataset_clean(raw, require_target=False, min_rows=min_rows)
    return content_fingerprint(c, ["user_id"], ["date", *MEASURES])


def import_validate(raw: DataFrame, min_rows: int = 1) -> DataFrame:
    """Per dataset: distinct rows, first fatal check, and for usable datasets the totals
    of missing, out-of-range and above-planned values; ok when all are 0."""
    rows = stage(parsed(raw), "parsed-imports")
    checks = _checks(rows, min_rows)
    q = _quality(usable(rows, min_rows)).groupBy("user_id").agg(
        F.sum("missing").alias("missing_values"),
        F.sum("out_of_range").alias("out_of_range"),
        F.coalesce(F.sum("above_planned"), F.lit(0)).cast("long").alias("above_planned"),
    )
    j = checks.join(q, "user_id", "left")
    ok = (F.col("fatal").isNull() & (F.col("missing_values") == 0)
          & (F.col("out_of_range") == 0) & (F.col("above_planned") == 0))
    return j.select("user_id", "rows", "fatal", "missing_values", "out_of_range",
                    "above_planned", F.coalesce(ok, F.lit(False)).alias("ok"))


def source_combine(file_rows: DataFrame | None, log_rows: DataFrame | None,
                   source: str = "both", min_log_days: int = 60) -> DataFrame:
    """Combine cleaned file rows with log fact rows; on a shared (user_id, date) the log
    row wins, even when its score is NULL.  The log alone needs ``min_log_days`` scored
    rows."""
    if source not in ("file", "log", "both"):
        raise ValueError(f"source must be file, log or both, not {source!r}")
    cols = ["user_id", "date", "origin", *MEASURES]
    if source == "file":
        return file_rows.withColumn("origin", F.lit("file")).select(*cols)
    log = log_rows.withColumn("origin", F.lit("log")).select(*cols)
    if source == "log":
        scored = log.where(F.col("productivity_score").isNotNull()).count()
        if scored < min_log_days:
            raise ValueError(f"the log holds {scored} scored days; at least {min_log_days} needed")
        return log
    f = file_rows.join(log_rows.select("user_id", "date"), ["user_id", "date"], "left_anti")
    return log.unionByName(f.withColumn("origin", F.lit("file")).select(*cols))
