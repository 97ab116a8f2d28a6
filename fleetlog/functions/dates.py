"""Dates and timestamps typed by hand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_, strip_ws

# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"
ISO_STAMP = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?$"
SLASH_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
SLASH_STAMP = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$"
DASH_MON_DATE = r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})$"
SPACE_MON_DATE = r"^(\d{1,2}) ([A-Za-z]{3}) (\d{4})$"


def _part(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i)).try_cast("int")


def _month_number(abbrev: Column) -> Column:
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(abbrev))
    return F.when(pos > 0, pos.cast("int"))


def _stamp(y: Column, m: Column, d: Column, hh: Column | None = None, mm: Column | None = None,
           ss: Column | None = None) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        y, m, d,
        F.coalesce(hh, zero) if hh is not None else zero,
        F.coalesce(mm, zero) if mm is not None else zero,
        (F.coalesce(ss, zero) if ss is not None else zero).cast("decimal(16,6)"),
    )


def parse_asset_date(c: str | Column) -> Column:
    """Delivery dates of the asset list: ISO, else day-first d/M/yyyy, else dd-Mon-yyyy."""
    s = strip_ws(c)
    iso = F.split(s, "-")
    slash = F.split(s, "/")
    return F.to_date(F.coalesce(
        F.when(s.rlike(ISO_DATE), _stamp(_part(iso, 1), _part(iso, 2), _part(iso, 3))),
        F.when(s.rlike(SLASH_DATE), _stamp(_part(slash, 3), _part(slash, 2), _part(slash, 1))),
        F.when(s.rlike(DASH_MON_DATE), _stamp(_part(iso, 3), _month_number(F.try_element_at(iso, F.lit(2))),
                                              _part(iso, 1))),
    ))


def iso_stamp(s: Column) -> Column:
    """Trimmed ``yyyy-MM-dd`` with optional `` HH:mm:ss``; null when not of that shape or invalid."""
    at = lambda start, length: F.substring(s, start, length).try_cast("int")
    return F.when(s.rlike(ISO_STAMP), _stamp(at(1, 4), at(6, 2), at(9, 2), at(12, 2), at(15, 2), at(18, 2)))


def slash_parts(s: Column) -> Column:
    """The numbers of a trimmed ``d/M/yyyy`` with optional ``H:mm`` or ``H:mm:ss``; null for any other text."""
    return F.when(s.rlike(SLASH_STAMP), F.split(F.translate(s, " :", "//"), "/").cast("array<int>"))


def slash_stamp(parts: Column, day_first: bool = True) -> Column:
    """Time of :func:`slash_parts`, read day-first or month-first."""
    a, b, y, hh, mm, ss = (F.get(parts, F.lit(i)) for i in range(6))
    return _stamp(y, b, a, hh, mm, ss) if day_first else _stamp(y, a, b, hh, mm, ss)


def month_name_stamp(s: Column) -> Column:
    """Trimmed ``dd Mon yyyy`` (English abbreviation, any case) at 00:00."""
    p = F.split(s, " ")
    return F.when(s.rlike(SPACE_MON_DATE), _stamp(_part(p, 3), _month_number(F.try_element_at(p, F.lit(2))),
                                                 _part(p, 1)))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed microseconds from ``start`` to ``end`` (wall clock, no zone)."""
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed time in days, floored (as a pandas day gap is)."""
    return F.floor(micros_between(start, end) / F.lit(86_400_000_000)).cast("bigint")


def fractional_days_between(start: str | Column, end: str | Column) -> Column:
    return micros_between(start, end).cast("double") / F.lit(86_400_000_000.0)
