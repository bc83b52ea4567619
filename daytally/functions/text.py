"""Text rules: Unicode whitespace trimming, blank handling, choice normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: ASCII whitespace, the four ASCII
# separators 0x1C-0x1F and the Unicode space separators.  Written as a Java/RE2
# character class so Spark and DuckDB trim the same characters.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_TRIM_RE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace (Spark's trim only removes spaces)."""
    return F.regexp_replace(_col(c), _TRIM_RE, "")


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, or NULL when nothing is left."""
    s = strip_ws(c)
    return F.when(F.length(s) > 0, s)


def normalise_choice(c: Column | str) -> Column:
    """Enum text as typed by a person: trimmed, lower-cased, '-' and ' ' become '_'."""
    return F.translate(F.lower(strip_ws(c)), "- ", "__")


def ascii_lower(c: Column | str) -> Column:
    """Fold A-Z to a-z only, leaving every other character as it is."""
    return F.translate(_col(c), _UPPER, _LOWER)
