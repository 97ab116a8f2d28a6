"""Licence plate normal form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

PLATE_SHAPE = r"^([A-Z])([0-9]{1,4})([A-Z]{0,3})$"


def normalize_plate(c: str | Column) -> Column:
    """Normal plate spelling, or null when the text is not a plate.

    Keeps ASCII letters and digits, upper-cases, cuts to 8 characters; the rest
    must be one letter, 1-4 digits and 0-3 letters, written as groups joined by
    single spaces. ``b-1234-abcd`` -> ``B 1234 ABC``; ``AB 123 CD`` -> null.
    """
    s = F.substring(F.upper(F.regexp_replace(col_(c), r"[^A-Za-z0-9]", "")), 1, 8)
    return F.when(s.rlike(PLATE_SHAPE), F.rtrim(F.regexp_replace(s, PLATE_SHAPE, "$1 $2 $3")))
