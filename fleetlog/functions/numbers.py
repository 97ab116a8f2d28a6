"""Numbers typed by hand: odometers, repair prices and catalogue money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

MONEY = "decimal(15,2)"


def parse_odometer(c: str | Column) -> Column:
    """Keep only ASCII digits and read them as a whole number; no digits gives 0.

    Signs, points, commas and units are dropped, so ``12.345 km`` is 12345 and ``-5`` is 5.
    """
    digits = F.regexp_replace(col_(c), r"[^0-9]", "")
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def normalize_price(c: str | Column) -> Column:
    """Repair prices typed in shorthand, in rupiah.

    Digits only; a ``k`` anywhere multiplies by 1000; then 1-999 means thousands
    and 1000-9999 is missing one zero. ``75`` -> 75000, ``5k`` -> 50000, ``gratis`` -> 0.
    """
    c = col_(c)
    v = F.coalesce(F.regexp_replace(c, r"[^0-9]", "").try_cast("bigint"), F.lit(0).cast("bigint"))
    v = F.when(F.lower(c).contains("k"), F.coalesce(F.try_multiply(v, F.lit(1000)), F.lit(0))).otherwise(v)
    return (F.when((v >= 1) & (v <= 999), v * 1000)
            .when((v >= 1000) & (v <= 9999), v * 10)
            .otherwise(v)).cast("bigint")


def parse_rupiah(c: str | Column) -> Column:
    """Money text in rupiah form: drop ``Rp``, white space, points and commas; unreadable gives 0."""
    rest = F.regexp_replace(col_(c), r"(?i)rp|\s|\.|,", "")
    return F.coalesce(rest.try_cast(MONEY), F.lit(0).cast(MONEY))


def parse_decimal_amount(c: str | Column) -> Column:
    """Money text in decimal form: keep digits, point and minus; unreadable gives 0."""
    rest = F.regexp_replace(col_(c), r"[^0-9.\-]", "")
    return F.coalesce(rest.try_cast(MONEY), F.lit(0).cast(MONEY))


def parse_int_or_zero(c: str | Column, to: str = "int") -> Column:
    """Trimmed text read as an integer; blank or unreadable gives 0."""
    return F.coalesce(F.trim(col_(c)).try_cast(to), F.lit(0).cast(to))
