"""The unit-level part log built from part-usage exports, and its building-block jobs.

Every usage line becomes one row per physical unit, with the vehicle's age,
chronological replacement counters, the warranty decision and an odometer
repaired at order level. Later analytics read this table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import MONEY, parse_decimal_amount, parse_rupiah
from ..functions.text import compact_plate, empty_to_null, strip_ws, upper_key
from ..operators import usage as U
from ..operators.assets import assets_by_compact_plate
from ..operators.sequence import split_hot
from ..sources.monthly import read_months
from ..sources.tables import Tables

UNIT_LOG_COLUMNS = [
    "order_number", "created_at", "vehicle_plate", "sku", "item_name", "service_location_name",
    "customer_type", "bike_type", "unit_index", "quantity", "final_price", "subtotal_price", "old_price",
    "odometer", "bulan_ke", "year_cycle", "pergantian_ke_total", "pergantian_ke_yearly",
    "customer_category", "warranty_coverage",
]


def usage_lines(usage: DataFrame, assets: DataFrame, catalog: DataFrame, channel: Column | None = None,
                vehicles: list[str] | None = None) -> DataFrame:
    """Usage lines with their asset, SKU terms and vehicle-age columns attached.

    ``channel``, where it is not null, replaces the asset's rental channel. ``vehicles`` names the plates of the
    lines where they are few, so that the lines aren't gathered by plate.
    """
    terms = U.sku_terms(catalog)
    by_plate = assets_by_compact_plate(assets)
    if vehicles is not None:
        by_plate = F.broadcast(by_plate.filter(F.col("plate_key").isin([compact_plate(F.lit(v)) for v in vehicles])))
    d = U.attach_assets(usage, by_plate)
    if channel is not None:
        d = d.withColumn("asset_channel", F.coalesce(channel, F.col("asset_channel")))
    d = d.withColumn("sku_key", upper_key("sku"))
    d = U.attach_terms(d, terms)
    d = d.withColumn("age_delivery_date", F.coalesce(F.col("delivery_date"), F.col("asset_delivery_date")))
    return U.with_vehicle_age(d)


def unit_frame(usage: DataFrame, assets: DataFrame, catalog: DataFrame, with_odometer: bool = True,
               channel: Column | None = None) -> DataFrame:
    """All intermediate columns of the unit log (one row per unit).

    The lines are dealt to tasks once, by vehicle; only vehicles too large for one task are dealt again.
    """
    hot = U.hot_vehicles(usage)
    if with_odometer:
        d = U.normalize_order_odometer(usage, hot=hot, count=usage.count())
    else:
        d = U.deal(usage.withColumn(U.HOME, U.vehicle_home(hot)), usage.count())

    def whole(lines: DataFrame) -> DataFrame:
        return U.number_replacements(U.explode_quantity(usage_lines(lines, assets, catalog, channel)), hot=[])

    def split(lines: DataFrame) -> DataFrame:
        return U.number_replacements(U.explode_quantity(usage_lines(lines.drop(U.HOME), assets, catalog, channel, hot)))

    d = split_hot(d.withColumn("_vk", upper_key("vehicle_plate")), "_vk", hot, lambda rows: whole(rows).drop(U.HOME), split)
    return U.with_coverage(d.drop("_vk"))


def unit_log_from(usage: DataFrame, assets: DataFrame, catalog: DataFrame,
                  with_delivery_date: bool = False) -> DataFrame:
    """The unit log; ``with_delivery_date`` adds the delivery date the vehicle age was taken from."""
    d = unit_frame(usage, assets, catalog)
    extra = [F.col("age_delivery_date").alias("delivery_date")] if with_delivery_date else []
    return d.select(
        "order_number", "created_at",
        upper_key("vehicle_plate").alias("vehicle_plate"),
        upper_key("sku").alias("sku"),
        "item_name", "service_location_name",
        F.col("asset_channel").alias("customer_type"),
        F.coalesce(empty_to_null("asset_model"), F.upper(strip_ws("bike_type"))).alias("bike_type"),
        "unit_index", "quantity", "final_price", "subtotal_price",
        F.coalesce(F.col("term_landed_price"), F.lit(0).cast(MONEY)).alias("old_price"),
        F.col("order_odometer").alias("odometer"),
        "bulan_ke", "year_cycle", "pergantian_ke_total", "pergantian_ke_yearly",
        "customer_category", "warranty_coverage", *extra,
    )


# Folder beside the input tables with the stored unit log.
STORED_LOG = "unit_log"


def unit_log_table(spark: SparkSession, data_dir: str, with_delivery_date: bool = False) -> DataFrame:
    """The stored unit log, kept by month; built from the usage lines where none is stored."""
    stored = read_months(spark, os.path.join(data_dir, STORED_LOG))
    if stored is not None:
        return stored if with_delivery_date else stored.drop("delivery_date")
    t = Tables(spark, data_dir)
    return unit_log_from(t.part_usage, t.fleet_assets, t.part_catalog, with_delivery_date)


# ------------------------------------------------------------------ jobs


def part_unit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unit-level part log of all usage lines (no test-plate removal, no cross-source dedup)."""
    t = Tables(spark, data_dir)
    return unit_log_from(t.part_usage, t.fleet_assets, t.part_catalog)


def attach_sku_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warranty terms and landed price of each SKU, from its first catalogue row."""
    return U.sku_terms(Tables(spark, data_dir).part_catalog)


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue money text as amounts: rupiah form for all prices, decimal form for the landed price."""
    c = Tables(spark, data_dir).part_catalog
    return c.select(
        "rule_order",
        parse_rupiah("cost_price_text").alias("cost_price"),
        parse_rupiah("base_price_text").alias("base_price"),
        parse_rupiah("landed_price_text").alias("landed_price"),
        parse_decimal_amount("landed_price_text").alias("landed_price_decimal"),
    )


def standardize_part_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage lines in the part-log layout, with asset channel and catalogue landed price."""
    t = Tables(spark, data_dir)
    terms = U.sku_terms(t.part_catalog)
    d = U.attach_assets(t.part_usage, assets_by_compact_plate(t.fleet_assets))
    d = U.attach_terms(d.withColumn("sku_key", upper_key("sku")), terms)
    return U.standardize_part_usage(d)


def explode_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per physical part unit of each usage line."""
    u = U.explode_quantity(Tables(spark, data_dir).part_usage)
    return u.select("order_number", "sku", "created_at", "vehicle_plate", "unit_index", "quantity",
                    "subtotal_price")


def vehicle_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle age at each service line: calendar months, yearly cycle and item-form months."""
    t = Tables(spark, data_dir)
    d = usage_lines(t.part_usage, t.fleet_assets, t.part_catalog)
    return d.select("order_number", "sku", "created_at", F.col("age_delivery_date").alias("delivery_date"),
                    "bulan_ke", "year_cycle", "age_item")


def number_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological replacement numbers per vehicle and part, overall and per year of age."""
    t = Tables(spark, data_dir)
    d = unit_frame(t.part_usage, t.fleet_assets, t.part_catalog, with_odometer=False)
    return d.select("order_number", "sku", "vehicle_plate", "created_at", "unit_index", "year_cycle",
                    "pergantian_ke_total", "pergantian_ke_yearly")


def warranty_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warranty coverage decision of every part unit."""
    t = Tables(spark, data_dir)
    d = unit_frame(t.part_usage, t.fleet_assets, t.part_catalog, with_odometer=False)
    return d.select("order_number", "sku", "vehicle_plate", "created_at", "unit_index", "customer_category",
                    "warranty_coverage")


def warranty_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and spend per warranty coverage class."""
    t = Tables(spark, data_dir)
    d = unit_frame(t.part_usage, t.fleet_assets, t.part_catalog, with_odometer=False)
    return d.groupBy("warranty_coverage").agg(
        F.count(F.lit(1)).alias("units"),
        F.coalesce(F.sum("subtotal_price"), F.lit(0)).cast("decimal(25,2)").alias("spend"),
    )


def normalize_order_odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-level odometer of every usage line, zero readings estimated at 100 km per day."""
    usage = Tables(spark, data_dir).part_usage
    d = U.normalize_order_odometer(usage, hot=U.hot_vehicles(usage))
    return d.select("order_number", "sku", "created_at", "vehicle_plate", F.col("order_odometer").alias("odometer"))
