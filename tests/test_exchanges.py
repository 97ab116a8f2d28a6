"""How often jobs send whole usage lines between tasks."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from fleetlog.operators import usage
from fleetlog.plans.part_log import part_unit_log
from fleetlog.sources.tables import SCHEMAS, table_path


@pytest.fixture
def data_dir(spark, tmp_path):
    day = dt.datetime(2025, 3, 1, 9)
    line = {"order_number": "A", "created_at": day, "uploaded_at": day, "vehicle_plate": "B 1", "sku": "S", "odometer": 5}
    rows = {"part_usage": [line, line | {"vehicle_plate": None}], "fleet_assets": [], "part_catalog": []}
    for name, table in rows.items():
        spark.createDataFrame(table, SCHEMAS[name]).write.parquet(table_path(str(tmp_path), name))
    return str(tmp_path)


def whole_line_exchanges(plan: str) -> int:
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return sum("price_finalized_by" in columns for columns in exchanges)


def test_unit_log_deals_lines_once(spark, data_dir, capsys):
    part_unit_log(spark, data_dir).explain("formatted")
    assert whole_line_exchanges(capsys.readouterr().out) == 1


def test_many_lines_are_not_joined_into_large_tasks(spark, monkeypatch):
    monkeypatch.setattr(usage, "TASK_LINES", 2)
    lines = spark.range(50).select(F.col("id").cast("string").alias(usage.HOME))
    assert usage.deal(lines, 50).rdd.getNumPartitions() == 25
    assert usage.deal(lines, 3).rdd.getNumPartitions() < 8
