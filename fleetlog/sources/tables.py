"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema (instead of inferring it) keeps every job's
types stable when an export file changes shape, and lets Parquet prune
columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, str] = {
    "fleet_assets": (
        "source_row BIGINT, plate_text STRING, vin STRING, engine_no STRING, model STRING, "
        "color STRING, rental_channel STRING, delivery_date_text STRING, owner_name STRING, "
        "customer_kind STRING, unit_status STRING"
    ),
    "service_forms": (
        "source_row BIGINT, form_code STRING, submitted_at STRING, service_date STRING, "
        "plate_text STRING, plate_alt_text STRING, odometer_text STRING, mechanic_text STRING, "
        "service_type_text STRING, complaint_text STRING, location_text STRING, driver_name STRING, "
        "driver_category_text STRING, action_text STRING, price_text STRING, request_status STRING, "
        "workshop_text STRING, part_cells ARRAY<STRING>"
    ),
    "part_catalog": (
        "rule_order BIGINT, pattern STRING, unit_color STRING, bike_model STRING, part_name STRING, "
        "product_name STRING, sku STRING, erp_product_id STRING, cost_price_text STRING, "
        "base_price_text STRING, landed_price_text STRING, warranty_type STRING, covered_for STRING, "
        "limit_per_year STRING, warranty_months STRING, warranty_km STRING"
    ),
    "mechanic_rules": "rule_order BIGINT, mechanic_id STRING, mechanic_name STRING, name_pattern STRING",
    "workshop_sites": "site_id BIGINT, site_name STRING, name_pattern STRING",
    "complaint_terms": "raw_phrase STRING, part STRING, problem STRING, label STRING, section STRING",
    "part_usage": (
        "order_number STRING, created_at TIMESTAMP_NTZ, uploaded_at TIMESTAMP_NTZ, vehicle_plate STRING, "
        "sku STRING, item_name STRING, erp_product_id STRING, item_type STRING, service_type STRING, "
        "service_location_name STRING, price_finalized_by STRING, warranty STRING, status STRING, "
        "quantity DECIMAL(10,2), final_quantity DECIMAL(10,2), base_price DECIMAL(15,2), "
        "final_price DECIMAL(15,2), subtotal_price DECIMAL(15,2), odometer BIGINT, bike_type STRING, "
        "customer_type STRING, delivery_date DATE"
    ),
    "tracking_updates": (
        "order_number STRING, sku STRING, vehicle_plate STRING, is_primed BOOLEAN, "
        "changed_at TIMESTAMP_NTZ, changed_by STRING, notes STRING"
    ),
    "roadside_calls": (
        "call_id BIGINT, plate_text STRING, called_at TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ, "
        "incident_kind STRING, rating DOUBLE, area STRING"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, path).part_usage``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


def read_with_position(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table (file or folder) with its declared schema plus its file position.

    ``_file`` and ``_row`` (path and row index within the Parquet file) give
    "first row wins" rules a stable meaning across re-runs and task retries.
    Files of a folder are aligned by column name and unreadable files are skipped.
    """
    df = (spark.read.schema(SCHEMAS[name]).option("mergeSchema", "true").option("ignoreCorruptFiles", "true")
          .parquet(path))
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
