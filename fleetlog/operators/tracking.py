"""Manual-entry tracking: fold change rows into one current status per tracked part line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws

TRACKING_KEY = ("order_number", "sku", "vehicle_plate")
STATE_COLUMNS = ("order_number", "sku", "vehicle_plate", "is_primed", "primed_at", "primed_by", "notes",
                 "created_at", "updated_at")


def change_order() -> Column:
    """Order in which changes apply: time, then null < false < true, then changed_by, then notes."""
    primed_rank = F.when(F.col("is_primed").isNull(), 0).when(~F.col("is_primed"), 1).otherwise(2)
    return F.struct(F.col("changed_at").alias("t"), primed_rank.alias("p"), F.col("changed_by").alias("b"),
                    F.col("notes").alias("n"))


def keyed_changes(updates: DataFrame) -> DataFrame:
    return updates.withColumns({k: strip_ws(k) for k in TRACKING_KEY})


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per key the change that last set the status, the last note and the span of time (keys already trimmed).

    One aggregate with map-side partial results: a key changed very often is combined before the shuffle.
    """
    o = change_order()
    return changes.groupBy(*TRACKING_KEY).agg(
        F.max_by(F.struct("is_primed", F.col("changed_at").alias("at"), F.col("changed_by").alias("by")),
                 F.when(F.col("is_primed").isNotNull(), o)).alias("status"),
        F.max_by(F.struct(F.col("notes").alias("text"), F.col("changed_at").alias("at")),
                 F.when(F.col("notes").isNotNull(), o)).alias("note"),
        F.min("changed_at").alias("created_at"), F.max("changed_at").alias("updated_at"))


def as_state(latest: DataFrame) -> DataFrame:
    """The stored form of ``latest_changes``: who primed a line, and when, is known only while it is primed."""
    primed = F.coalesce(F.col("status.is_primed"), F.lit(False))
    return latest.select(*TRACKING_KEY, primed.alias("is_primed"), F.when(primed, F.col("status.at")).alias("primed_at"),
                         F.when(primed, F.col("status.by")).alias("primed_by"), F.col("note.text").alias("notes"),
                         "created_at", "updated_at")


def fold_changes(changes: DataFrame) -> DataFrame:
    """Current state per key from change rows (keys already trimmed)."""
    return as_state(latest_changes(changes))


def update_state(state: DataFrame, changes: DataFrame) -> DataFrame:
    """``state`` after ``changes``, some of which may be older than what it holds.

    A stored status counts as set when the line was primed, or at its last update if it is not; a stored
    note as written at the last update. A later change replaces them, one of the same time doesn't, so
    applying the same changes again has no effect.
    """
    set_at = F.when(F.col("is_primed"), F.col("primed_at")).otherwise(F.col("updated_at"))
    stored = state.select(
        *TRACKING_KEY, F.struct("is_primed", set_at.alias("at"), F.col("primed_by").alias("by")).alias("status"),
        F.when(F.col("notes").isNotNull(), F.struct(F.col("notes").alias("text"), F.col("updated_at").alias("at"))).alias("note"),
        "created_at", "updated_at", F.lit(True).alias("stored"))
    rows = stored.unionByName(latest_changes(changes).withColumn("stored", F.lit(False)))

    def newest(part: str) -> Column:
        return F.max_by(part, F.when(F.col(part).isNotNull(), F.struct(F.col(part)["at"], F.col("stored")))).alias(part)

    return as_state(rows.groupBy(*TRACKING_KEY).agg(
        newest("status"), newest("note"), F.min("created_at").alias("created_at"), F.max("updated_at").alias("updated_at")))
