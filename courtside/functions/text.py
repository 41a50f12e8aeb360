"""String expressions shared by the jobs (all JVM-side, no Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits.
INT_PATTERN = r"^[+-]?[0-9]+$"
# Optional sign, then digits with at most one point and at least one digit.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def strip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def parse_int(col: Column) -> Column:
    """Integer value of text, null unless the whole trimmed text is an integer."""
    return _value(col, INT_PATTERN).try_cast("int")


def parse_double(col: Column) -> Column:
    """Decimal value of text ('+.032' = 0.032), null unless it is a decimal."""
    return _value(col, DECIMAL_PATTERN).try_cast("double")


def _value(col: Column, pattern: str) -> Column:
    """The trimmed text if it has the pattern, else an empty one; the text is searched once."""
    return F.regexp_extract(col, rf"(?U)^\s*({pattern[1:-1]})\s*$", 1)


def tokens(col: Column, fillers: tuple[str, ...] = ("&nbsp", "|")) -> Column:
    """White-space separated tokens of a text, minus filler tokens."""
    toks = F.regexp_extract_all(col, F.lit(r"(?U)(\S+)"), 1)
    return F.filter(toks, lambda t: ~t.isin(*fillers))
