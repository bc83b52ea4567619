"""Small helpers shared by the operators: date windows and NULL-aware arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = dt.date | str | None


def to_date(value: DateLike) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def check_period(start: DateLike, end: DateLike) -> tuple[dt.date | None, dt.date | None]:
    """Inclusive period bounds; either may be absent, but start after end is an error."""
    s, e = to_date(start), to_date(end)
    if s is not None and e is not None and s > e:
        raise ValueError(f"start date {s} is after end date {e}")
    return s, e


def in_period(df: DataFrame, start: DateLike, end: DateLike, col: str = "date") -> DataFrame:
    """Rows whose ``col`` lies in the inclusive period; the filter reaches the Parquet scan."""
    s, e = check_period(start, end)
    if s is not None:
        df = df.where(F.col(col) >= F.lit(s))
    if e is not None:
        df = df.where(F.col(col) <= F.lit(e))
    return df


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when either is NULL or den is 0."""
    return F.when(den != 0, num / den)


def round4(c: Column) -> Column:
    return F.round(c, 4)
