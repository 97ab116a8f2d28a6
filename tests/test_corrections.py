"""Small fixed inputs with the rows they must give."""

from pathlib import Path

from pyspark.sql import functions as F

from fleetlog.functions.numbers import normalize_price
from fleetlog.operators.rules import first_match
from fleetlog.operators.sequence import group_quantiles
from fleetlog.plans.work_orders import assign_ids
from fleetlog.session import list_names, path_exists
from fleetlog.streaming.snapshots import read_latest, write_version


def test_rules_beyond_one_chain_keep_their_order(spark):
    texts = spark.createDataFrame([("word7",), ("word450 word449",), ("none",)], "text string")
    rules = [(rf"\bword{i}\b", F.lit(i)) for i in range(500)]
    got = texts.select("text", first_match(F.col("text"), rules).alias("rule")).collect()
    assert {r.text: r.rule for r in got} == {"word7": 7, "word450 word449": 449, "none": None}


def test_a_price_too_long_for_its_thousands_counts_as_unreadable(spark):
    row = spark.createDataFrame([("12345678901234567k",)], "p string").select(normalize_price("p").alias("p")).first()
    assert row.p == 0


def test_snapshots_are_found_by_uri(spark, tmp_path: Path):
    root = f"file://{tmp_path}/state"
    assert list_names(spark, root) == [] and read_latest(spark, root, "a long").count() == 0
    write_version(spark.range(3).toDF("a"), root, 0)
    write_version(spark.range(5).toDF("a"), root, 1)
    assert path_exists(spark, f"{root}/v=1/_SUCCESS")
    assert read_latest(spark, root, "a long").count() == 5
    assert read_latest(spark, root, "a long", below=1).count() == 3


def test_new_ids_take_the_numbers_that_stored_ids_leave_free(spark):
    visits = spark.createDataFrame([(i, "V", "2025-01-01") for i in range(3)] + [(9, None, "2025-01-02")],
                                   "source_row long, vin string, day string").selectExpr(
        "source_row", "vin", "cast(day as timestamp_ntz) created_at")
    fresh = {r.source_row: int(r.order_id[3:]) for r in assign_ids(visits).collect()}
    assert fresh[0] == 132633958809735168 and fresh[2] == fresh[0] + 2
    stored = spark.createDataFrame([(f"WO-{fresh[0]}",), (f"WO-{fresh[0] + 2}",)], "order_id string")
    new = {r.source_row: int(r.order_id[3:]) for r in assign_ids(visits, stored_ids=stored).collect()}
    assert new == {0: fresh[0] + 1, 1: fresh[0] + 3, 2: fresh[0] + 4, 9: fresh[9]}


def test_group_quantiles_interpolate_like_a_sorted_list(spark):
    values = {"a": [0.0, 0.0, 0.0, 10.0, 4.0], "b": [3.0], "c": [1.0, 2.0]}
    rows = [(g, v, i) for g, vs in values.items() for i, v in enumerate(vs)]
    got = group_quantiles(spark.createDataFrame(rows, "g string, v double, id long"), "g", "v", "id", [0.25, 0.75])
    assert {r.g: (r.q_0, r.q_1) for r in got.collect()} == {"a": (0.0, 4.0), "b": (3.0, 3.0), "c": (1.25, 1.75)}
