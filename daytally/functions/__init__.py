"""Column expressions shared by the jobs: text, date, number and time rules."""

from daytally.functions.text import ascii_lower, blank_to_null, normalise_choice, strip_ws
from daytally.functions.dates import is_scheduled, parse_date_text, week_start
from daytally.functions.numbers import is_whole, parse_number_text, parse_time_text

__all__ = [
    "ascii_lower",
    "blank_to_null",
    "normalise_choice",
    "strip_ws",
    "is_scheduled",
    "parse_date_text",
    "week_start",
    "is_whole",
    "parse_number_text",
    "parse_time_text",
]
