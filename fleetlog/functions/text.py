"""Text cleaning expressions: white space, blanks and keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as typed in spreadsheets: ASCII white space plus the
# non-breaking and zero-width spaces that pasted text carries.
WHITE_SPACE = " \t\n\x0b\f\r\u00a0\u2007\u202f\ufeff"

# Spellings of "no value" that spreadsheet and pandas exports leave behind.
MISSING_SPELLINGS = ("nan", "none", "null", "nat", "<na>")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def strip_ws(c: str | Column) -> Column:
    """Trim leading and trailing white space, including non-breaking spaces."""
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def remove_ws(c: str | Column) -> Column:
    """Remove every white-space character."""
    return F.translate(col_(c), WHITE_SPACE, "")


def is_empty(c: str | Column) -> Column:
    """Null, or empty after trimming white space."""
    c = col_(c)
    return c.isNull() | (strip_ws(c) == "")


def empty_to_null(c: str | Column) -> Column:
    """Trimmed text, null when empty."""
    s = strip_ws(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def is_blank_cell(c: str | Column) -> Column:
    """Null, empty after trimming, or one of the missing-value spellings in any case."""
    s = F.lower(strip_ws(c))
    return col_(c).isNull() | (s == "") | s.isin(*MISSING_SPELLINGS)


def blank_to_null(c: str | Column) -> Column:
    """Blank cells become null; other text is kept unchanged."""
    return F.when(is_blank_cell(c), F.lit(None).cast("string")).otherwise(col_(c))


def is_unknown(c: str | Column) -> Column:
    """Null, empty after trimming, or UNKNOWN in any case."""
    s = F.upper(strip_ws(c))
    return col_(c).isNull() | (s == "") | (s == "UNKNOWN")


def upper_key(c: str | Column) -> Column:
    """Trimmed, upper-cased text (null stays null)."""
    return F.upper(strip_ws(c))


def upper_key_or_empty(c: str | Column) -> Column:
    """Trimmed, upper-cased text with null as ''."""
    return F.coalesce(F.upper(strip_ws(c)), F.lit(""))


def lower_key_or_empty(c: str | Column) -> Column:
    return F.coalesce(F.lower(strip_ws(c)), F.lit(""))


def compact_plate(c: str | Column) -> Column:
    """Plate with all white space removed, upper-cased: the asset lookup key."""
    return F.upper(remove_ws(c))


def upper_or_null(c: str | Column) -> Column:
    """Trimmed, upper-cased text, null when empty."""
    return F.upper(empty_to_null(c))
