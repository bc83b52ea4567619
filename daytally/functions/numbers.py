"""Number and clock-time rules for values typed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daytally.functions.text import strip_ws

# A decimal number with optional sign, fraction and exponent; no words, NaN,
# infinities, digit separators or thousands commas.
NUMBER_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_TIME_RE = r"^([0-9]{1,2}):([0-9]{1,2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """Trimmed text is a decimal number."""
    return strip_ws(c).rlike(NUMBER_RE)


def parse_number_text(c: Column | str, trimmed: bool = False) -> Column:
    """The double value of trimmed decimal text, else NULL."""
    s = _col(c) if trimmed else strip_ws(c)
    return F.when(s.rlike(NUMBER_RE), s.try_cast("double"))


def is_whole(x: Column | str) -> Column:
    """A finite double with no fractional part."""
    x = _col(x)
    return x == F.floor(x)


def parse_time_text(c: Column | str, trimmed: bool = False) -> Column:
    """Minute of day from trimmed 24-hour 'H:M' text (hour 0-23, minute 0-59), else NULL."""
    s = _col(c) if trimmed else strip_ws(c)
    h = F.regexp_extract(s, _TIME_RE, 1).try_cast("int")
    m = F.regexp_extract(s, _TIME_RE, 2).try_cast("int")
    ok = s.rlike(_TIME_RE) & h.between(0, 23) & m.between(0, 59)
    return F.when(ok, h * 60 + m)
