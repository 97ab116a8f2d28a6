"""Tracking of part lines that must be keyed by hand: current state, statistics, listings and the queue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..operators.part_log_filter import location_class
from ..operators.sequence import global_position
from ..operators.tracking import fold_changes, keyed_changes
from ..sources.tables import Tables
from .part_log import unit_frame


def tracking_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current status row per tracked part line, folded from all tracking changes."""
    return fold_changes(keyed_changes(Tables(spark, data_dir).tracking_updates))


def tracking_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked, primed and pending line counts."""
    s = tracking_state_upsert(spark, data_dir)
    g = s.agg(F.count(F.lit(1)).alias("total"), F.count(F.when(F.col("is_primed"), 1)).alias("primed"))
    return g.select("total", "primed", (F.col("total") - F.col("primed")).alias("pending"))


def list_tracked(spark: SparkSession, data_dir: str, primed_only: bool = False) -> DataFrame:
    """Tracked lines, newest primed first (unprimed last), then most recently updated."""
    s = tracking_state_upsert(spark, data_dir)
    if primed_only:
        s = s.filter(F.col("is_primed"))
    order = [F.col("primed_at").desc_nulls_last(), F.col("updated_at").desc(), F.col("order_number").asc(),
             F.col("sku").asc(), F.col("vehicle_plate").asc()]
    ranked = global_position(s, order, "rank_no")
    return ranked.select(F.col("rank_no").cast("int"), "order_number", "sku", "vehicle_plate", "is_primed",
                         "primed_at")


def manual_input_queue(spark: SparkSession, data_dir: str, sku_deny: Sequence[str] = ()) -> DataFrame:
    """Partner-channel units serviced at own sites and not covered, per line, with their tracking status."""
    t = Tables(spark, data_dir)
    u = unit_frame(t.part_usage, t.fleet_assets, t.part_catalog, with_odometer=False)
    channel = F.coalesce(F.col("asset_channel"), F.upper(strip_ws("customer_type")))
    keep = ((channel == "GEL") & (F.col("warranty_coverage") == "NOT_COVERED")
            & (location_class(F.col("service_location_name")) == "Internal Repair"))
    if sku_deny:
        keep = keep & (F.col("sku").isNull() | ~F.upper(strip_ws("sku")).isin(*sku_deny))
    q = u.filter(keep).select(strip_ws("order_number").alias("order_number"), strip_ws("sku").alias("sku"),
                              strip_ws("vehicle_plate").alias("vehicle_plate"), "created_at")
    g = q.groupBy("order_number", "sku", "vehicle_plate").agg(F.min("created_at").alias("first_created_at"),
                                                             F.count(F.lit(1)).alias("units"))
    state = tracking_state_upsert(spark, data_dir).select("order_number", "sku", "vehicle_plate", "is_primed")
    j = g.join(state, ["order_number", "sku", "vehicle_plate"], "left")
    return j.select("order_number", "sku", "vehicle_plate", "first_created_at", "units",
                    F.coalesce(F.col("is_primed"), F.lit(False)).alias("is_primed"))
