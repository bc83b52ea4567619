"""Date rules: lenient ISO parsing, schedules and Monday-start weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daytally.functions.text import strip_ws

_DATE_RE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: Column | str, trimmed: bool = False) -> Column:
    """A real calendar date from trimmed 'YYYY-M-D' text (1-2 digit month and day), else NULL.
    ``trimmed`` says the text was already trimmed, which keeps wide projections small."""
    s = _col(c) if trimmed else strip_ws(c)
    y = F.regexp_extract(s, _DATE_RE, 1)
    m = F.regexp_extract(s, _DATE_RE, 2)
    d = F.regexp_extract(s, _DATE_RE, 3)
    padded = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(s.rlike(_DATE_RE), F.try_to_date(padded, "yyyy-MM-dd"))


def is_weekend(d: Column | str) -> Column:
    """Saturday or Sunday (Spark's weekday: Monday 0 .. Sunday 6)."""
    return F.weekday(_col(d)) >= 5


def is_scheduled(schedule: Column | str, start_date: Column | str, d: Column | str) -> Column:
    """True when a habit with this schedule and start date is due on day d."""
    sched = _col(schedule)
    d = _col(d)
    wd = F.weekday(d)
    return (d >= _col(start_date)) & (
        (sched == "daily")
        | ((sched == "weekdays") & (wd < 5))
        | ((sched == "weekends") & (wd >= 5))
    )


def week_start(d: Column | str) -> Column:
    """The Monday on or before d."""
    return F.date_trunc("week", _col(d)).cast("date")
