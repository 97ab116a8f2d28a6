"""Tracking state maintained continuously from tracking changes read as a stream.

The fold of a key's changes is a set of ``max_by``/``min``/``max`` aggregates,
which are order-independent, so the streaming aggregation's state store holds
exactly what is needed for changes arriving late or out of order. Each
micro-batch upserts the keys it changed into a new snapshot version of the
state table; offsets and aggregate state live in the checkpoint, so a restart
resumes without losing or re-applying a change.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.tracking import STATE_COLUMNS, TRACKING_KEY, change_order, keyed_changes
from ..session import ensure_checkpoint_dir, scratch_path
from ..sources.tables import SCHEMAS, table_path
from .snapshots import read_latest, stream_path, write_version

STATE_SCHEMA = ("order_number string, sku string, vehicle_plate string, is_primed boolean, "
                "primed_at timestamp_ntz, primed_by string, notes string, created_at timestamp_ntz, "
                "updated_at timestamp_ntz")


def streaming_fold(changes: DataFrame) -> DataFrame:
    o = change_order()
    return keyed_changes(changes).groupBy(*TRACKING_KEY).agg(
        F.max_by("is_primed", F.when(F.col("is_primed").isNotNull(), o)).alias("_primed"),
        F.max_by(F.struct("changed_at", "changed_by"), F.when(F.col("is_primed") == F.lit(True), o)).alias("_last_true"),
        F.max_by("notes", F.when(F.col("notes").isNotNull(), o)).alias("notes"),
        F.min("changed_at").alias("created_at"),
        F.max("changed_at").alias("updated_at"))


def finish_state(agg: DataFrame) -> DataFrame:
    primed = F.coalesce(F.col("_primed"), F.lit(False))
    return agg.select(*TRACKING_KEY, primed.alias("is_primed"),
                      F.when(primed, F.col("_last_true.changed_at")).alias("primed_at"),
                      F.when(primed, F.col("_last_true.changed_by")).alias("primed_by"),
                      "notes", "created_at", "updated_at")


def start_tracking_stream(spark: SparkSession, source: str, state_root: str, checkpoint: str, available_now: bool = True):
    """Start the stream from ``source`` (a folder of change files, or one file) into ``state_root``."""
    changes = spark.readStream.schema(SCHEMAS["tracking_updates"]).parquet(stream_path(spark, source))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        updated = finish_state(batch)
        previous = read_latest(spark, state_root, STATE_SCHEMA, below=batch_id)
        kept = previous.join(updated.select(*TRACKING_KEY), list(TRACKING_KEY), "left_anti")
        write_version(kept.unionByName(updated).select(*STATE_COLUMNS), state_root, batch_id)

    writer = (streaming_fold(changes).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def tracking_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tracking stream over all changes of ``data_dir`` and return the final state table."""
    ensure_checkpoint_dir(spark)
    root = scratch_path(spark, "tracking-stream")
    q = start_tracking_stream(spark, table_path(data_dir, "tracking_updates"), os.path.join(root, "state"),
                              os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return read_latest(spark, os.path.join(root, "state"), STATE_SCHEMA)
