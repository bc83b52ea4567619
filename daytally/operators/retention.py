"""How many of each month's new users keep logging in later months."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.operators.common import DateLike, to_date


def month_count(date: Column) -> Column:
    """Months since year 0, so that differences count calendar months."""
    return F.year(date) * 12 + F.month(date)


def user_retention(marks: DataFrame, blocks: DataFrame, records: DataFrame, as_of: DateLike) -> DataFrame:
    """Per cohort (the month of a user's first entry of any kind) and later month up to that
    of ``as_of``: the cohort's users, those active in that month, and their share.

    A user's months are gathered as a set, which the calendar bounds, so a busy account
    shrinks to a few values before anything is shuffled."""
    until = F.lit(to_date(as_of))
    dated = reduce(DataFrame.unionByName, [t.select("user_id", "date") for t in (marks, blocks, records)])
    users = dated.where(F.col("user_id").isNotNull() & (F.col("date") <= until)) \
        .groupBy("user_id").agg(F.collect_set(F.trunc("date", "month")).alias("months")) \
        .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    number = month_count(F.col("month")) - month_count(F.col("cohort_month"))
    active = users.groupBy("cohort_month", number.alias("month_number")).agg(F.count("*").alias("active_users"))
    last = month_count(until) - month_count(F.col("cohort_month"))
    cohorts = active.where("month_number = 0").select(
        "cohort_month", F.col("active_users").alias("cohort_users"), F.explode(F.sequence(F.lit(0), last)).alias("month_number"))
    found = F.coalesce("active_users", F.lit(0).cast("long"))
    return cohorts.join(active, ["cohort_month", "month_number"], "left").select(
        "cohort_month", "month_number", "cohort_users", found.alias("active_users"),
        (found / F.col("cohort_users")).alias("retention"))
