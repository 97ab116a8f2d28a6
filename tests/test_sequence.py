"""The two-level scans equal plain per-group windows, including for one very hot group."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlog.operators import sequence
from fleetlog.operators.sequence import Scan, global_position, ordered_scan_nullable
from fleetlog.operators.usage import hot_vehicles
from fleetlog.plans.part_log import part_unit_log
from fleetlog.sources.tables import read_table


def make_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        key = "HOT" if rnd.random() < 0.4 else rnd.choice(["A", "B", "C", None])
        t = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20)) if rnd.random() > 0.02 else None
        v = rnd.choice([None, None, rnd.randrange(100)])
        rows.append((i, key, t, v))
    return rows


def test_scans_match_plain_windows(spark):
    df = spark.createDataFrame(make_rows(), "id long, k string, t timestamp_ntz, v long")
    scans = [Scan("row_number", "rn"), Scan("running_sum", "rs", "v"), Scan("last_before", "lb", "v"),
             Scan("last_upto", "lu", "v"), Scan("first_after", "fa", "v"), Scan("first_from", "ff", "v"),
             Scan("lag", "lg", "v")]
    got = {r.id: r for r in ordered_scan_nullable(df, ["k"], ["t", "id"], scans, "t").collect()}
    w = Window.partitionBy("k").orderBy("t", "id")
    ok = F.lit(True)
    valid = df.filter(F.col("k").isNotNull() & F.col("t").isNotNull())
    plain = valid.select(
        "id",
        F.when(ok, F.row_number().over(w)).alias("rn"),
        F.when(ok, F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))).alias("rs"),
        F.when(ok, F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, -1))).alias("lb"),
        F.when(ok, F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, 0))).alias("lu"),
        F.when(ok, F.first("v", True).over(w.rowsBetween(1, Window.unboundedFollowing))).alias("fa"),
        F.when(ok, F.first("v", True).over(w.rowsBetween(0, Window.unboundedFollowing))).alias("ff"),
        F.when(ok, F.lag("v").over(w)).alias("lg"))
    # Rows with a null key or time are left out of every group and get null outputs.
    for i, g in got.items():
        if g.k is None or g.t is None:
            assert all(getattr(g, c) is None for c in ("rn", "rs", "lb", "lu", "fa", "ff", "lg"))
    for r in plain.collect():
        g = got[r.id]
        for c in ("rn", "rs", "lb", "lu", "fa", "ff", "lg"):
            assert getattr(g, c) == getattr(r, c), (r.id, c)


def test_global_position_is_a_permutation_in_order(spark):
    rows = [(i, random.Random(i).choice(["x", "y", "z"]), (i * 7919) % 1009) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, a string, b long")
    got = global_position(df, ["a", "b", "id"])
    ordered = sorted(rows, key=lambda r: (r[1], r[2], r[0]))
    expect = {r[0]: i + 1 for i, r in enumerate(ordered)}
    assert {r.id: r.pos for r in got.collect()} == expect


def test_splitting_only_hot_groups_changes_nothing(spark):
    draw = random.Random(4)
    start = dt.datetime(2025, 1, 1)
    rows = [(i, draw.choice(["hot"] * 5 + ["a", "b", None]), start + dt.timedelta(minutes=draw.randrange(40_000)),
             draw.choice([None, i])) for i in range(900)]
    df = spark.createDataFrame(rows, "id long, k string, t timestamp_ntz, v long")
    kinds = ("row_number", "running_sum", "last_before", "last_upto", "first_after", "first_from", "lag")
    scans = [Scan(kind, kind, "v") for kind in kinds]
    found = [sorted(tuple(r) for r in ordered_scan_nullable(df, ["k"], ["t", "id"], scans, "t", hot=hot).select("id", *kinds).collect())
             for hot in (None, [], ["hot"])]
    assert found[0] == found[1] == found[2]


def test_unit_log_is_the_same_with_a_hot_vehicle(spark, odd_dir, monkeypatch):
    plain = part_unit_log(spark, odd_dir)
    monkeypatch.setattr(sequence, "HOT_ROWS", 1000)
    assert hot_vehicles(read_table(spark, odd_dir, "part_usage")) == ["B 8 QZ"]
    split = part_unit_log(spark, odd_dir)
    assert plain.exceptAll(split).isEmpty() and split.exceptAll(plain).isEmpty()


def test_no_scan_reads_on_to_the_end_of_its_group(spark):
    """Spark computes such a frame anew for every row: quadratic time for a vehicle with many busy hours."""
    df = spark.createDataFrame(make_rows(10), "id long, k string, t timestamp_ntz, v long")
    scans = [Scan("first_after", "fa", "v"), Scan("first_from", "ff", "v")]
    for hot in (None, ["HOT"]):
        plan = ordered_scan_nullable(df, ["k"], ["t", "id"], scans, "t", hot=hot)._jdf.queryExecution().toString()
        assert "unboundedpreceding$" in plan and "unboundedfollowing$" not in plan
