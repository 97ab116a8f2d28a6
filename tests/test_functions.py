"""Edge-case vectors of the column functions."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlog.functions import numbers as N
from fleetlog.functions.dates import parse_asset_date
from fleetlog.functions.labels import snake_code
from fleetlog.functions.plates import normalize_plate
from fleetlog.operators import forms as FM
from fleetlog.operators.usage import explode_quantity, with_vehicle_age


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_plates(spark):
    got = one_col(spark, ["b1234abc", " B 1234 ABC ", "D5678EFG", "B1111", "", None, "12345", "AB 123 CD",
                          "b-1234-abcd"], normalize_plate)
    assert got == ["B 1234 ABC", "B 1234 ABC", "D 5678 EFG", "B 1111", None, None, None, None, "B 1234 ABC"]


def test_odometers_and_prices(spark):
    assert one_col(spark, ["12.345 km", "-5", "n/a", None], N.parse_odometer) == [12345, 5, 0, 0]
    got = one_col(spark, ["100K", "75", "5000", "5k", "Rp 75.000", "gratis"], N.normalize_price)
    assert got == [100000, 75000, 50000, 50000, 75000, 0]


def test_amounts(spark):
    assert [float(x) for x in one_col(spark, ["Rp 75.000"], N.parse_rupiah)] == [75000.0]
    assert [float(x) for x in one_col(spark, ["Rp 75.000"], N.parse_decimal_amount)] == [75.0]
    assert [float(x) for x in one_col(spark, ["", None, "abc"], N.parse_rupiah)] == [0.0, 0.0, 0.0]


def test_asset_dates(spark):
    got = one_col(spark, ["2023-12-18", "20/04/2024", "07-Jul-2023", "31/02/2024", "", None], parse_asset_date)
    assert got == [dt.date(2023, 12, 18), dt.date(2024, 4, 20), dt.date(2023, 7, 7), None, None, None]


def test_snake_codes(spark):
    got = one_col(spark, ["Walk-In Maintenance", "Field Visit (CS)", "  ", None], snake_code)
    assert got == ["walk_in_maintenance", "field_visit_cs", None, None]


def test_part_lists_and_items(spark):
    df = spark.createDataFrame([(["Ban, Rem", "ban, Spion"],), ([None, " ", "a\nb"],), ([None],)], "c array<string>")
    assert [r[0] for r in df.select(FM.combined_part_list(F.col("c"))).collect()] == ["Ban, Rem, Spion", "a\nb", None]
    items = one_col(spark, ["Ban & Rem / Spion, L/R", "nan, x DAN y", None], FM.split_items)
    assert items == [["Ban", "Rem", "Spion", "L/R"], ["x", "y"], None]


def test_complaint_phrases(spark):
    got = one_col(spark, ["Rem blong dan ban bocor. Lampu mati", None], FM.split_complaint_phrases)
    assert got == [["rem blong", "ban bocor lampu mati"], []]


def test_vehicle_age_vectors(spark):
    rows = [(dt.datetime(2026, 3, 10), dt.date(2025, 3, 11)), (dt.datetime(2026, 3, 11), dt.date(2025, 3, 11)),
            (dt.datetime(2025, 2, 28), dt.date(2025, 1, 31)), (dt.datetime(2025, 2, 28), None)]
    df = spark.createDataFrame(rows, "created_at timestamp_ntz, age_delivery_date date")
    got = [(r.bulan_ke, r.age_item) for r in with_vehicle_age(df).collect()]
    assert got == [(11, 11), (12, 11), (0, 0), (0, 6)]


def test_explode_quantity_vectors(spark):
    df = spark.createDataFrame([("a", None), ("b", 0.0), ("c", 2.9), ("d", 3.0)], "k string, q double")
    df = df.select("k", F.col("q").cast("decimal(10,2)").alias("quantity"),
                   F.lit(None).cast("decimal(10,2)").alias("final_quantity"),
                   F.lit(10).cast("decimal(15,2)").alias("final_price"),
                   F.lit(None).cast("decimal(15,2)").alias("subtotal_price"))
    counts = {r.k: r.n for r in explode_quantity(df).groupBy("k").agg(F.count("*").alias("n")).collect()}
    assert counts == {"a": 1, "b": 1, "c": 2, "d": 3}


def test_work_hours_shift_is_deterministic_and_in_range(spark):
    rows = [(i, dt.datetime(2024, 5, 1, i % 7, 30)) for i in range(50)] + [(99, dt.datetime(2024, 5, 1, 12, 0))]
    df = spark.createDataFrame(rows, "source_row long, t timestamp_ntz")
    ts, hit = FM.shift_to_work_hours(F.col("t"), F.col("source_row"))
    a = df.select("source_row", ts.alias("x"), hit.alias("h")).orderBy("source_row").collect()
    b = df.select("source_row", ts.alias("x"), hit.alias("h")).orderBy("source_row").collect()
    assert a == b
    for r in a[:-1]:
        assert r.h and r.x.date() == dt.date(2024, 5, 1) and dt.time(7) <= r.x.time() <= dt.time(23, 59, 59)
    assert not a[-1].h and a[-1].x == dt.datetime(2024, 5, 1, 12, 0)
