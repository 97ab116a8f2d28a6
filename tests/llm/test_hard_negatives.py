"""Hard negatives on small made-up vectors, against a comparison of all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from fleetlog.llm import hard_negatives
from fleetlog.llm.hard_negatives import mine_hard_negatives


def expected(rows: list[tuple]) -> list[tuple]:
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, vector, label in whole:
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, v, other in whole if len(v) == len(vector) and i != a)
        for score, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            out += [(a, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(fits)]
    return sorted(out)


def test_equal_to_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + 0.3 * draw.normal(size=12)).round(2).tolist(), int(draw.integers(3))) for i in range(600)]
    rows += [(600 + i, rows[0][1], i % 2) for i in range(60)]  # ties
    rows += [(700 + i, [1.0, 0.5, -0.25 * i], i % 2) for i in range(20)]  # vectors of another length
    rows += [(800, [0.0] * 12, 1), (810, None, 1), (820, [None] * 12, 1), (830, [math.nan] * 12, 1), (840, [math.inf] * 12, 1),
             (850, rows[1][1], None), (None, rows[1][1], 1), (860, [], 1), (861, [], 0), (870, [-x for x in rows[0][1]], 2)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("row", F.lit("x"))
    for size in (1 << 15, 40):
        monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", size)
        found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
        assert sorted(tuple(r) for r in found.collect()) == expected(rows)
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
