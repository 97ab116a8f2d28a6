"""Whole runs on a handful of made-up visits, with the values that their rules give by hand."""

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from fleetlog.operators import sequence
from fleetlog.plans import complaints, work_orders
from fleetlog.sources.tables import SCHEMAS
from fleetlog.sources.text_tables import columns_of

TABLES = {
    "fleet_assets": [
        dict(source_row=1, plate_text="B 1001 AA", vin="VIN1", engine_no="E1", model="H1", color="red", rental_channel="GEL",
             delivery_date_text="2025-01-01", owner_name="Ann"),
        dict(source_row=2, plate_text="b-2002-bb", vin="VIN2", engine_no="E2", model="H3", color="neutral", rental_channel="EKB",
             delivery_date_text="2025-02-01", owner_name="Bob")],
    "service_forms": [
        dict(source_row=1, form_code="S1", submitted_at="2025-03-01 10:00:00", service_date="2025-03-01 11:00:00", plate_text="b1001aa",
             odometer_text="1000 km", mechanic_text="pak budi", service_type_text="Periodic Check", complaint_text="Rem  bunyi",
             location_text="pool cendana", driver_name="Dewi", driver_category_text="courier x", part_cells=["Oil, chain", "oil"]),
        dict(source_row=2, form_code="S1", submitted_at="2025-03-11 10:00:00", plate_text="B 1001 AA", odometer_text="0",
             service_type_text="QC Rejected", location_text="near cendana", part_cells=["oli mesin, oli gardan"]),
        # An unknown plate, but the driver usually rides the first vehicle.
        dict(source_row=3, form_code="S1", submitted_at="2025-03-05 09:00:00", plate_text="B 7777 ZZ", odometer_text="1500",
             driver_name=" Dewi ", location_text="Elsewhere", part_cells=["flux capacitor"]),
        dict(source_row=4, form_code="S1", submitted_at="-", plate_text="B 2002 BB", driver_name="Eko", part_cells=[]),
        dict(source_row=5, form_code="S1", submitted_at="2025-03-06 09:00:00", plate_text="B 8888 YY", part_cells=[]),
        dict(source_row=6, form_code="S1", submitted_at="2025-03-07 09:00:00", odometer_text="5", driver_category_text="b2c rent", part_cells=[]),
        dict(source_row=7, form_code="S4", request_status="pending", workshop_text="X", part_cells=[]),
        # One wrong letter.
        dict(source_row=8, form_code="S2", submitted_at="2025-03-08 09:30:00", plate_text="B 2002 BX", odometer_text="700",
             driver_name="Eko", driver_category_text="Delivery", part_cells=["front tyre"])],
    "part_catalog": [
        dict(rule_order=1, pattern="oil|oli", unit_color="neutral", bike_model="GEN", part_name="Engine Oil", product_name="Oil 1 l",
             sku="oil-1", base_price_text="Rp 60.000", landed_price_text="Rp 50.000", warranty_type="PACKAGE_SERVICE", covered_for="GEL",
             limit_per_year="4"),
        dict(rule_order=2, pattern="chain", part_name="Ignore Part"),
        dict(rule_order=3, pattern="tyre", bike_model="H3", part_name="Tyre", sku="TYR-1", base_price_text="200000",
             warranty_type="WARRANT", covered_for="BOTH", warranty_months="6")],
    "mechanic_rules": [dict(rule_order=1, mechanic_id="MEC-0001", mechanic_name="Budi Santoso", name_pattern="budi")],
    "workshop_sites": [dict(site_id=1, site_name="Pool Cendana", name_pattern="cendana")],
    "complaint_terms": [dict(raw_phrase="rem bunyi", part="rem", problem="bunyi", label="brake_noise", section="front")],
    "part_usage": [dict(order_number="WO-55", created_at=dt.datetime(2025, 3, 2, 8), uploaded_at=dt.datetime(2025, 3, 3), vehicle_plate="b 1001 aa",
                        sku="OIL-1 ", item_name="Engine Oil", quantity=2, final_price=60000, odometer=1100)],
}


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("fleet"))
    for name, schema in SCHEMAS.items():
        columns = [c for c, _ in columns_of(schema)]
        rows = [tuple(row.get(c) for c in columns) for row in TABLES.get(name, [])]
        plain = schema.replace("DECIMAL(10,2)", "BIGINT").replace("DECIMAL(15,2)", "BIGINT")
        table = spark.createDataFrame(rows, plain).select(*(F.col(c).cast(kind) for c, kind in columns_of(schema)))
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def orders(spark, fleet):
    return {r.source_row: r for r in work_orders.work_orders_full_run(spark, fleet).collect()}


def by_row(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_visits_are_recovered_or_rejected(spark, fleet):
    assert by_row(work_orders.recover_from_history(spark, fleet)) == {3: ("B 1001 AA", "VIN1", "Courier")}
    plate, time = ("Invalid/Unknown License Plate",), ("Missing Timestamp",)
    assert by_row(work_orders.quarantine_visits(spark, fleet)) == {
        1: (None,), 2: (None,), 3: (None,), 4: time, 5: plate, 6: (None,), 7: time, 8: (None,)}
    names = by_row(work_orders.fill_customer_names(spark, fleet))
    assert [names[i][0].strip() for i in range(1, 9)] == ["Dewi", "Dewi", "Dewi", "Eko", "Fleet Driver", "Fleet Driver", "Fleet Driver", "Eko"]


def test_orders_of_a_full_run(orders):
    columns = ("vehicle_license_plate", "vehicle_vin", "bike_type", "customer_type", "driver_category", "service_type_code", "completed_by",
               "operator_id", "service_location_name", "service_location_id", "odometer", "part_list", "partner_name")
    assert {i: tuple(r[c] for c in columns) for i, r in orders.items()} == {
        1: ("B 1001 AA", "VIN1", "H1", "GEL", "Courier", "regular", "Budi Santoso", "MEC-0001", "Pool Cendana", 1, 1000, "Oil, chain", "GRAB"),
        2: ("B 1001 AA", "VIN1", "H1", "GEL", "Courier", "urgent", None, "MEC-0000", "Pool Cendana", 1, 2000, "oli mesin, oli gardan", "GRAB"),
        3: ("B 1001 AA", "VIN1", "H1", "GEL", "Courier", "repo_maintenance", None, "MEC-0000", "Elsewhere", None, 1500, "flux capacitor", "GRAB"),
        6: (None, None, None, None, "B2C", "repo_maintenance", None, "MEC-0000", None, None, 5, None, None),
        8: ("B 2002 BB", "VIN2", "H3", "EKB", "Delivery", "repo_maintenance", None, "MEC-0000", None, None, 700, "front tyre", None)}
    by_time = sorted(orders.values(), key=lambda r: r.created_at)
    assert [r.order_id for r in by_time] == sorted((r.order_id for r in orders.values()), key=lambda i: int(i[3:]))


def test_metadata_and_complaints(spark, fleet):
    row = work_orders.build_json_metadata(spark, fleet).filter("source_row = 1").first()
    assert json.loads(row.asset_metadata) == {"vin": "VIN1", "engine": "E1", "color": "red", "model": "H1", "delivery_date": "2025-01-01"}
    assert json.loads(row.asset_telemetry) == {"batteries": [], "odometer": 1000}
    assert json.loads(row.customer_metadata) == {"name": "Dewi", "type": "GEL", "category": "Courier", "partner_name": "GRAB"}
    found = complaints.normalize_complaints(spark, fleet).filter("source_row = 1").first()
    assert found.customer_problems_clean == "Rem Depan Bunyi" and [d.method for d in found.customer_problems_details] == ["exact"]


def test_timeline_is_in_order(spark, fleet):
    rows = {r.source_row: r for r in work_orders.fill_timeline(spark, fleet).collect()}
    assert rows[4].created_at is None and rows[4].prize_finalized_at is None
    for i in (1, 2, 3, 5, 6, 8):
        r = rows[i]
        assert r.created_at < r.updated_at < r.completed_at < r.prize_finalized_at
        assert dt.timedelta(minutes=5) <= r.prize_finalized_at - r.completed_at <= dt.timedelta(minutes=15)
    assert rows[1].created_at == dt.datetime(2025, 3, 1, 10) and rows[2].completed_at - rows[2].updated_at >= dt.timedelta(minutes=30)
