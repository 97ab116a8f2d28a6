"""Similarity matching without comparing all pairs.

Plates: a Ratcliff/Obershelp ratio of at least 0.85 between strings of at most
10 characters whose lengths differ by at most 1 leaves at most one unmatched
character on each side. Such strings therefore share a key from the set
{s} plus {s minus one character}; an equi-join on those keys finds every pair
that can reach the threshold, and only those pairs are scored.

Lower scores are searched in steps: matching blocks of M characters in all are
a common subsequence of that length, so an equi-join on subsequences finds every
pair that leaves up to k characters of the candidate unmatched. A candidate is
settled once its best score reaches what any other pair could have.
"""

from __future__ import annotations

import sys
from difflib import SequenceMatcher
from itertools import combinations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from ..session import cut_lineage

# Ship this module's task-side functions with the tasks themselves, so Python
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deletion_keys(c: Column) -> Column:
    """The string itself and every string obtained by deleting one character."""
    n = F.length(c)
    return F.transform(F.sequence(F.lit(0), n), lambda i: F.when(i == 0, c).otherwise(
        F.concat(F.substr(c, F.lit(1), i - 1), F.substr(c, i + 1, n))))


@F.pandas_udf(DoubleType())
def sequence_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    """Ratcliff/Obershelp similarity 2M/(|a|+|b|) of each pair (Arrow batches)."""
    return pd.Series([SequenceMatcher(None, x, y, autojunk=False).ratio() for x, y in zip(a, b)], dtype="float64")


def best_similar(candidates: DataFrame, targets: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Best target per candidate string among blocked pairs.

    ``candidates``: column ``cand``. ``targets``: ``target``, ``target_rank`` (ties go to
    the lowest rank) and ``payload``. Returns cand, target, payload, score; target and
    payload are null below ``threshold``; score is null when no target shares a key.
    """
    ck = candidates.select("cand", F.explode(F.array_distinct(deletion_keys(F.col("cand")))).alias("k"))
    tk = targets.select("target", F.explode(F.array_distinct(deletion_keys(F.col("target")))).alias("k"))
    pairs = ck.join(tk, "k").select("cand", "target").distinct()
    pairs = pairs.filter(F.abs(F.length("cand") - F.length("target")) <= 1)
    scored = pairs.withColumn("score", sequence_ratio(F.col("cand"), F.col("target")))
    scored = scored.join(targets, "target")
    best = scored.groupBy("cand").agg(F.max_by(F.struct("target", "payload", "score"),
                                               F.struct(F.col("score"), -F.col("target_rank"))).alias("b"))
    out = candidates.join(best, "cand", "left")
    ok = F.col("b.score") >= threshold
    return out.select("cand", F.when(ok, F.col("b.target")).alias("target"),
                      F.when(ok, F.col("b.payload")).alias("payload"), F.col("b.score").alias("score"))


@F.pandas_udf(ArrayType(StringType()))
def _subsequences(texts: pd.Series, lengths: pd.Series) -> pd.Series:
    """The distinct subsequences of each text that have one of the given lengths."""
    return pd.Series([list({"".join(c) for n in ns if n >= 0 for c in combinations(text, n)}) for text, ns in zip(texts, lengths)])


def best_scores(candidates: DataFrame, targets: DataFrame) -> DataFrame:
    """The best similarity of each short string ``cand`` to any ``target`` whose length differs by at most 1.

    Returns cand and score, without candidates that have no such target. Every step takes one more
    unmatched character and only the candidates still open, so that hopeless ones cost the most.
    """
    n, m = F.length("cand"), F.length("target")
    open_ = cut_lineage(candidates.select("cand").distinct())
    found = []
    unmatched = 0
    while not open_.isEmpty():
        left = F.lit(unmatched)
        keys = open_.select("cand", F.explode(_subsequences("cand", F.array(n - left))).alias("key"))
        others = targets.select("target", F.explode(_subsequences("target", F.array(m - 1 - left, m - left, m + 1 - left))).alias("key"))
        pairs = keys.join(others, "key").filter(F.abs(n - m) <= 1).select("cand", "target").distinct()
        best = pairs.groupBy("cand").agg(F.max(sequence_ratio(F.col("cand"), F.col("target"))).alias("score"))
        # All other pairs match fewer characters, of a target that is one shorter at best.
        rest = 2 * (n - left - 1) / (2 * n - 1)
        step = cut_lineage(open_.join(best, "cand", "left").withColumn("settled", (n <= left) | F.coalesce(F.col("score") >= rest, F.lit(False))))
        found.append(step.filter("settled and score is not null").select("cand", "score"))
        open_ = step.filter("not settled").select("cand")
        unmatched += 1
    scores = candidates.select("cand", F.lit(0.0).alias("score")).limit(0)
    for part in found:
        scores = scores.unionByName(part)
    return scores
