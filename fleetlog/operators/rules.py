"""Ordered regular-expression rule tables (mechanics, sites, part patterns).

Rule tables are reference lists kept by hand. They are read to the driver, each
pattern is validated with the JVM's own regex compiler, and the valid rules
become literal ``CASE WHEN`` chains of ``SLICE`` rules each, tried in rule order:
every pattern is compiled once, with no join and no per-row pattern.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE = 200


def collect_rules(rules: DataFrame, order_by: Sequence[str]) -> list:
    """Rows of a rule table in rule order."""
    return rules.orderBy(*order_by).collect()


def valid_pattern(spark, pattern: str | None) -> bool:
    """Whether the JVM regex engine (the one that will run it) accepts ``pattern``."""
    if pattern is None or pattern.strip() == "":
        return False
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(pattern)
        return True
    except Exception:
        return False


def first_match(text: Column, rules: Sequence[tuple[str, Column]], case_insensitive: bool = True) -> Column:
    """Value (never null itself) of the first rule whose pattern is found in ``text``; null when none."""
    flag = "(?i)" if case_insensitive else ""
    chains = []
    for start in range(0, len(rules), SLICE):
        chain = F
        for pattern, value in rules[start:start + SLICE]:
            chain = chain.when(F.coalesce(text.rlike(flag + pattern), F.lit(False)), value)
        chains.append(chain)
    return F.coalesce(*chains) if chains else F.lit(None)
