"""Costly steps are computed once, however many later steps read them; rows written here are made up for the tests."""

from pyspark.sql import functions as F

from fleetlog.functions.text import computed_once
from fleetlog.operators.sequence import Scan, plain_scan
from fleetlog.plans.work_orders import Visits


def test_later_values_are_found_in_a_plain_scan(spark):
    rows = spark.createDataFrame([("a", 1, None), ("a", 2, "x"), ("a", 3, None), ("a", 4, "y"), ("b", 1, None)], "k string, t int, v string")
    got = plain_scan(rows, ["k"], ["t"], [Scan("first_from", "here", "v"), Scan("first_after", "later", "v")])
    assert [(r.here, r.later) for r in got.orderBy("k", "t").collect()] == [("x", "x"), ("x", "y"), ("y", "y"), ("y", None), (None, None)]


def test_computed_once(spark):
    assert spark.range(2).select(computed_once(F.col("id") + 1, lambda x: x * x)).collect() == [(1,), (4,)]


def test_form_times_are_parsed_once(spark, small_dir):
    plan = Visits(spark, small_dir).parsed_times._jdf.queryExecution().toString()
    assert "service_forms" not in plan and "submitted_at#" not in plan
