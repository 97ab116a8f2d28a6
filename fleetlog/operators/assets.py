"""Asset-master dimensions, deduplicated before any join.

The asset list grows with the fleet, so it is never forced into a broadcast:
after deduplication it is one row per vehicle and adaptive execution turns
the join into a broadcast only when the runtime size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_asset_date
from ..functions.plates import normalize_plate
from ..functions.text import compact_plate, empty_to_null, upper_or_null

ASSET_ATTRS = ("source_row", "plate_text", "vin", "engine_no", "model", "color", "rental_channel",
               "delivery_date_text", "owner_name", "customer_kind", "unit_status")


def with_asset_fields(assets: DataFrame) -> DataFrame:
    """Parsed and cleaned asset attributes used by the jobs."""
    return assets.withColumns({
        "channel": upper_or_null("rental_channel"),
        "delivery_date": parse_asset_date("delivery_date_text"),
    })


def assets_by_compact_plate(assets: DataFrame) -> DataFrame:
    """One asset per plate with spaces removed and upper-cased; the lowest source_row wins.

    Columns: plate_key, asset_source_row, asset_model, asset_channel, asset_delivery_date,
    asset_vin, asset_color, asset_owner.
    """
    a = with_asset_fields(assets).withColumn("plate_key", compact_plate("plate_text"))
    a = a.filter(F.col("plate_key").isNotNull() & (F.col("plate_key") != ""))
    best = a.groupBy("plate_key").agg(F.min_by(F.struct(
        F.col("source_row").alias("asset_source_row"),
        F.col("model").alias("asset_model"),
        F.col("channel").alias("asset_channel"),
        F.col("delivery_date").alias("asset_delivery_date"),
        F.col("vin").alias("asset_vin"),
        F.col("color").alias("asset_color"),
        F.col("owner_name").alias("asset_owner"),
    ), "source_row").alias("a"))
    return best.select("plate_key", "a.*")


def assets_by_normal_plate(assets: DataFrame, highest_wins: bool = True) -> DataFrame:
    """One asset per normalised plate (see ``normalize_plate``).

    With ``highest_wins`` the asset with the highest source_row is kept (the
    last duplicate row of the sheet), else the lowest.
    Columns: norm_plate, asset_source_row, vin, engine_no, color, model, channel_text,
    delivery_date, rental_channel, owner_name.
    """
    a = with_asset_fields(assets).withColumn("norm_plate", normalize_plate("plate_text"))
    a = a.filter(F.col("norm_plate").isNotNull())
    pick = F.max_by if highest_wins else F.min_by
    best = a.groupBy("norm_plate").agg(pick(F.struct(
        F.col("source_row").alias("asset_source_row"),
        "vin", "engine_no", "color", "model",
        empty_to_null("rental_channel").alias("channel_text"),
        "rental_channel", "delivery_date", "owner_name",
    ), "source_row").alias("a"))
    return best.select("norm_plate", "a.*")
