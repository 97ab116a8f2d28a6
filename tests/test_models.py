"""Jobs without a SQL statement, checked against plain Python models written from their rules."""

import datetime as dt
import random
import re
from difflib import SequenceMatcher

from pyspark.sql import functions as F

from fleetlog.operators.odometer import repair_sequence
from fleetlog.operators.similarity import best_scores, best_similar
from fleetlog.plans import work_orders
from fleetlog.sources.tables import Tables


def test_plate_repair_equals_brute_force(spark):
    targets = ["B 1234 ABC", "B 1234 ABD", "B 4321 XYZ", "D 77 K", "F 1 A", "B 1299 ABC"]
    cands = ["B 1243 ABC", "B 1234 ABX", "D 77 KK", "Q 9999 QQQ", "F 1 AB", "B 12 A"]
    tdf = spark.createDataFrame([(t, i, f"VIN{i}") for i, t in enumerate(targets)], "target string, target_rank long, payload string")
    cdf = spark.createDataFrame([(c,) for c in cands], "cand string")
    got = {r.cand: (r.target, r.score) for r in best_similar(cdf, tdf).collect()}
    for c in cands:
        scores = [(SequenceMatcher(None, c, t).ratio(), -i, t) for i, t in enumerate(targets) if abs(len(c) - len(t)) <= 1]
        best = max(scores) if scores else None
        expect = best[2] if best and best[0] >= 0.85 else None
        assert got[c][0] == expect, c
        if expect is not None:
            assert abs(got[c][1] - best[0]) < 1e-9


def test_best_scores_equal_brute_force(spark):
    draw = random.Random(6)
    plate = lambda: f"{draw.choice('BDF')} {draw.randrange(1, 9999)} {''.join(draw.choices('ABC', k=draw.randrange(1, 4)))}"
    targets = {plate() for _ in range(120)}
    cands = {plate() for _ in range(40)} | {"QQQQQQQQ", "1 A", "X", "ABCDEFGHIJKLMNOP"}
    got = best_scores(spark.createDataFrame([(c,) for c in cands], "cand string"),
                      spark.createDataFrame([(t,) for t in targets], "target string"))
    near = {c: [SequenceMatcher(None, c, t, autojunk=False).ratio() for t in targets if abs(len(c) - len(t)) <= 1] for c in cands}
    assert {r.cand: r.score for r in got.collect()} == {c: max(scores) for c, scores in near.items() if scores}


def test_known_plate_scores(spark):
    tdf = spark.createDataFrame([("B 1234 ABC", 1, "V")], "target string, target_rank long, payload string")
    cdf = spark.createDataFrame([("B 1234 ABD",), ("B 1243 ABC",), ("B 1299 ABC",)], "cand string")
    got = {r.cand: r.target for r in best_similar(cdf, tdf).collect()}
    assert got == {"B 1234 ABD": "B 1234 ABC", "B 1243 ABC": "B 1234 ABC", "B 1299 ABC": None}


def _valid(p):
    try:
        return p is not None and p.strip() != "" and re.compile(p) is not None
    except re.error:
        return False


def test_mechanic_rules_match_python_model(spark, small_dir):
    t = Tables(spark, small_dir)
    rules = [r for r in t.mechanic_rules.orderBy("rule_order").collect() if _valid(r.name_pattern)]
    got = {r.source_row: (r.mechanic_name, r.mechanic_id) for r in work_orders.resolve_mechanics(spark, small_dir).collect()}
    classes = {r.source_row: r.service_class for r in work_orders.map_service_types(spark, small_dir).collect()}
    for f in t.service_forms.select("source_row", "mechanic_text").collect():
        text = (f.mechanic_text or "").strip()
        if classes[f.source_row] == "Official Partner Service":
            expect = ("Mechanic Workshop Partner", "MEC-0000")
        elif len(text) < 3:
            expect = (text or None, "MEC-0000")
        else:
            hit = next((r for r in rules if re.search(r.name_pattern, text, re.I)), None)
            expect = (hit.mechanic_name, hit.mechanic_id) if hit else (text, "MEC-0000")
        assert got[f.source_row] == expect, f.source_row


def test_location_rules_match_python_model(spark, small_dir):
    t = Tables(spark, small_dir)
    sites = t.workshop_sites.orderBy("site_id").collect()
    exact = {s.site_name.lower(): s for s in sites}
    got = {r.source_row: r for r in work_orders.resolve_locations(spark, small_dir).collect()}
    for c in work_orders.conform_service_forms(spark, small_dir).select("source_row", "data_source", "location").collect():
        text = (c.location or "").strip()
        r = got[c.source_row]
        if not text:
            assert r.status == f"EMPTY:{c.data_source}" and r.site_id is None
        elif text.lower() in exact:
            assert (r.status, r.site_id) == ("EXACT_MATCH", exact[text.lower()].site_id)
        else:
            hit = next((s for s in sites if _valid(s.name_pattern) and re.search(s.name_pattern, text, re.I)), None)
            if hit:
                assert (r.status, r.site_id, r.site_name) == ("PATTERN_MATCH", hit.site_id, hit.site_name)
            else:
                assert (r.status, r.site_id, r.site_name) == (f"NOT_IN_MASTER:{text}", None, text)


def loop_repair(rows):
    """Plain model of the step-by-step repair for one vehicle (variance 0)."""
    out, p = [], None
    for i, (r, anomaly, age, d) in enumerate(rows):
        if i == 0:
            v = r if (r is not None and r > 0) else (round(150 * age) if (age is not None and age > 0) else r)
        elif p is None:
            v = r
        else:
            dd = d if (d is not None and d > 0) else 0.01
            fast = r is not None and (r - p) / dd > 600
            trusted = (age is not None and age > 0 and r is not None
                       and abs(r - 150 * age) < abs(p - 150 * age) and r > 10 * age)
            if trusted and (r < p or fast):
                v = r
            elif anomaly or r is None or r == 0 or r < p or fast:
                v = round(p + min(max(150 * dd, 10 * dd), 600 * dd))
            else:
                v = r
        out.append(v)
        p = v
    return out


def test_repair_known_vector(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(1, "V", base, 1000, False, None, None), (2, "V", base + dt.timedelta(days=10), 900, True, None, 10.0),
            (3, "V", base + dt.timedelta(days=20), 50000, True, None, 10.0)]
    df = spark.createDataFrame(rows, "source_row long, vin string, created_at timestamp_ntz, r long, "
                                     "is_anomaly boolean, age long, delta_days double")
    got = [r.odometer_clean for r in repair_sequence(df).orderBy("source_row").collect()]
    assert got == [1000, 2500, 4000]


def test_repair_matches_loop_model(spark, small_dir):
    v = work_orders.Visits(spark, small_dir)
    d = v.anomalies.join(v.vin_delivery, "vin", "left").withColumns(
        {"r": F.col("odometer_stage1"), "age": F.datediff(F.to_date("created_at"), F.col("delivery_date"))})
    rows = d.select("source_row", "vin", "created_at", "r", "is_anomaly", "age", "delta_days").collect()
    got = {r.source_row: r.odometer_clean for r in repair_sequence(
        d.select("source_row", "vin", "created_at", "r", "is_anomaly", "age", "delta_days")).collect()}
    by_vin = {}
    for r in rows:
        by_vin.setdefault(r.vin, []).append(r)
    for vin, rs in by_vin.items():
        rs.sort(key=lambda r: (r.created_at, r.source_row))
        expect = loop_repair([(r.r, r.is_anomaly, r.age, r.delta_days) for r in rs])
        assert [got[r.source_row] for r in rs] == expect, vin


def test_strict_repair_is_deterministic_and_complete(spark, small_dir):
    a = work_orders.repair_odometer_strict(spark, small_dir)
    b = work_orders.repair_odometer_strict(spark, small_dir)
    ra = sorted((r.source_row, r.odometer_strict) for r in a.collect())
    assert ra == sorted((r.source_row, r.odometer_strict) for r in b.collect())
    assert len(ra) == work_orders.flag_odometer_anomalies(spark, small_dir).count()
